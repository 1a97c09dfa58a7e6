"""Scores against counts over a small corpus held in memory."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskfold.llm import language_model


@pytest.mark.parametrize("fan_in", [512, 3])
def test_same_as_counts(spark, monkeypatch, fan_in):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 40)  # many blocks
    monkeypatch.setattr(language_model, "RANGES", 4)
    monkeypatch.setattr(language_model, "FAN_IN", fan_in)  # three blocks to a merger make a tree of several levels
    texts = ["a b a b", "A c\u00a0d b", None, "", "b b b", "new words a", "a b a b", "c " * 300]
    rows = [(i, t, i != 5, 0.0) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, own boolean, score double")
    tokens = [[w.lower().decode() for w in (t or "").encode().split()] + ["\n"] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i != 5]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["\n", *t], t))
    total, k = words.total(), language_model.PRIOR
    share = lambda w: (words[w] + 0.5) / (total + 0.5 * (len(words) + 1))
    got = {r["doc_id"]: r for r in language_model.score_texts(frame, F.col("own")).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in words for w in own), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(share(w)) for w in own))
        assert got[i]["score"] == pytest.approx(sum(
            math.log10((pairs[u, w] + k * share(w)) / (words[u] + k)) for u, w in zip(["\n", *own], own)))
    assert language_model.score_texts(frame.limit(0), F.col("own")).count() == 0
    assert language_model.score_texts(frame, F.lit(False)).first()["train_tokens"] == 0


def test_messages_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FAN_IN", 4)
    sent = []
    for blocks in (8, 16):
        rows = spark.range(blocks).selectExpr("id AS block", "concat('w', id, ' and') AS text", "true AS training")
        asked = rows.groupBy("block").applyInPandas(lambda b: language_model.count_block(b, 4), language_model.MESSAGES)
        replies = language_model.corpus_counts(asked, blocks, 4)
        assert {r[0] for r in replies.where("range < 4").groupBy("sender").agg(F.sum("total")).select("sum(total)").collect()} == {3 * blocks}
        sent.append((asked.count(), replies.count()))
    assert sent == [(8 * 8, 8 * 8), (16 * 8, 16 * 8)]
