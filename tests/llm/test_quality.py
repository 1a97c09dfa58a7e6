"""The quality classifier: gradient, held-out accuracy, odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riskfold.llm import quality


def test_chunks_cover_whole_text():
    for length in (0, 1, 127, 128, 129, 192, 193, 1000):
        parts = quality.chunks("é" + "x" * (length - 2) if length > 1 else "x" * length)
        whole = b"".join([parts[0].tobytes(), *(p[-quality.STEP:].tobytes() for p in parts[1:])])
        assert len(whole.rstrip(b"\0")) == length and parts.shape[1] == quality.CHUNK


def test_gradient_is_slope_of_loss():
    texts, labels = ["some words, " * 30, "### junk ###" * 9], np.array([1.0, 0.0])
    model = {k: v.astype(float) for k, v in quality.fit([], labels).items()}
    loss = lambda: -np.mean([np.log(p if y else 1 - p) for p, y in zip((quality.predict(model, t) for t in texts), labels)])
    slopes = quality.gradient(model, [quality.chunks(t) for t in texts], labels)
    for name, value in model.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        value[at] += 1e-4
        up = loss()
        value[at] -= 2e-4
        assert abs((up - loss()) / 2e-4 - slopes[name][at]) < 1e-2 * abs(slopes[name][at]) + 1e-5, name
        value[at] += 1e-4


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", F.lit(1).alias("score"))
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.learn_quality(docs, labels.where(~held_out))
    scored = quality.quality_score(docs, model).where(held_out).join(labels, "doc_id").select("score", "quality").toPandas()
    right = (scored["score"] >= 0.5) == (scored["quality"] == 1)
    assert right.mean() > 0.97
    assert right[scored["quality"] == 1].mean() > 0.99


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 500_000)], "doc_id long, text string")
    model = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r["score"] for r in quality.quality_score(docs, model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)


def test_copies_are_sampled_once(spark, monkeypatch):
    # invented texts; one of them comes a great many times, and so does its label
    docs = spark.createDataFrame([*((i, f"text {i}") for i in range(30)), *[(7, "text 7")] * 3000], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(30)), *[(7, 1)] * 3000], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality, "fit", lambda texts, labels: seen.extend(zip(texts, labels)))
    quality.learn_quality(docs, labels)
    assert sorted(seen) == sorted((f"text {i}", i % 2) for i in range(30))
