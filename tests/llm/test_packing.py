"""Packed sequences: exact round trip, full coverage, few sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from riskfold.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_round_trip(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source").withColumnRenamed("source", "piece")
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-3, "it's  1½\x1c \u3000x\n\n\n y'LL 'll  ", ""), (-3, "ab " * 5000, "")],
                                "doc_id long, text string, piece string")
    docs = docs.union(odd)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = sorted((r["doc_id"], [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]) for r in docs.collect())
    rows = packing.pack_documents(docs, RANKS, 2).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["sequence_id"]) if r["doc_id"] == -3 and r["piece"] == 0 else (r["doc_id"], 0))
    for doc_id in {r["doc_id"] for r in rows} - {-3}:
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == dict(want)[doc_id]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert all(r["length"] == 1024 for r in own[1:])
    assert sum(r["length"] for r in rows) == sum(len(ids) for _, ids in want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024
    assert len(ends) <= 1.01 * sum(ends.values()) / 1024 + 2


def test_fullest_bin_closes_first():
    number, offset = packing.best_fit([6, 7, 5, 3, 5], 10, open_bins=2)
    assert number.tolist() == [0, 1, 2, 0, 2] and offset.tolist() == [0, 0, 0, 6, 5]


def test_best_fit_against_scan():
    pick = random.Random(1)
    lengths = [pick.randint(1, 50) for _ in range(2000)]
    free: list[int] = []
    number, _ = packing.best_fit(lengths, 50, open_bins=10_000)
    for length, got in zip(lengths, number):
        fits = [f for f in free if f >= length]
        if fits:
            assert free[got] == min(fits)
        else:
            assert got == len(free)
            free.append(50)
        free[got] -= length


def test_long_documents_are_dealt_to_many_groups(spark, monkeypatch):
    # two invented texts of some 20,000 tokens each
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    docs = spark.createDataFrame([(1, "ab " * 20_000), (2, "cd " * 20_000)], "doc_id long, text string")
    rows = packing.pack_documents(docs, RANKS, 2, capacity=64).collect()
    groups = Counter(r["sequence_id"] >> 32 for r in rows)
    assert len(rows) > 500 and max(groups.values()) <= 100
