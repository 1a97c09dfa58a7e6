"""A byte-level convolutional classifier of document quality, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model learns from, at most, and bytes of the longest.
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 16_384
EPOCHS = 10
BATCH = 64
RATE = 0.006

#: Bytes in a chunk, from one chunk to the next, and in half of a filter.
CHUNK, STEP, HALF = 128, 64, 4
#: Numbers that stand for a byte, filters, and features of a chunk.
EMBEDDING, FILTERS, FEATURES = 8, 32, 16
#: Chunks that are scored at once.
BLOCK = 1024

Model = dict[str, np.ndarray]


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> Model:
    """Fit the classifier on a sample of labelled documents.

    The sample is drawn by a hash of the id and holds up to SAMPLE_ROWS texts
    of up to SAMPLE_BYTES each, so the driver can hold it.  An id that repeats
    counts once, with its first text and label in order.  Null labels, ids and
    texts are left out.  Without any sample the model gives one half.
    """
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    short = texts.where(F.octet_length("text") <= SAMPLE_BYTES)
    drawn = (labelled.groupBy("id").agg(F.min("label").alias("label")).join(short.select("id"), "id", "left_semi")
             .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    rows = short.join(F.broadcast(drawn), "id").groupBy("id", "label").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda row: (row["id"], row["text"]))
    return fit([row["text"] for row in rows], np.array([row["label"] for row in rows], float))


def quality_score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good; null texts count as empty ones.

    Whole texts are read, chunk by chunk.  A column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([predict(shared.value, text) for text in texts], dtype=float)

    return docs.withColumn("score", F.pandas_udf(score, "double")(text_col))


def chunks(text: str | None) -> np.ndarray:
    """Overlapping chunks that cover all bytes of a text, the last one filled up with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def convolve(model: Model, part: np.ndarray) -> np.ndarray:
    """Responses (chunk, place, filter); a filter spans two neighbouring halves."""
    halves = model["bytes"][part].reshape(-1, HALF * EMBEDDING)
    left, right = ((halves @ w).reshape(len(part), -1, FILTERS) for w in (model["left"], model["right"]))
    return left[:, :-1] + right[:, 1:]


def chunk_features(model: Model, peaks: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum(peaks + model["bias"], 0) @ model["mix"] + model["mix_bias"], 0)


def predict(model: Model, text: str | None) -> float:
    """Peaks of the filters in each chunk make its features; their peaks over all chunks decide."""
    pieces, top = chunks(text), np.zeros(FEATURES, np.float32)
    for at in range(0, len(pieces), BLOCK):
        top = np.maximum(top, chunk_features(model, convolve(model, pieces[at:at + BLOCK]).max(1)).max(0))
    return float(1 / (1 + np.exp(-(top @ model["out"] + model["out_bias"])[0])))


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> Model:
    """Train with Adam on the logistic loss."""
    random = np.random.default_rng(seed)

    def start(*shape: int, scale: float) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    width = HALF * EMBEDDING
    model = {
        "bytes": start(256, EMBEDDING, scale=0.5), "left": start(width, FILTERS, scale=0.15), "right": start(width, FILTERS, scale=0.15),
        "bias": np.zeros(FILTERS, np.float32), "mix": start(FILTERS, FEATURES, scale=0.2), "mix_bias": np.full(FEATURES, 0.1, np.float32),
        "out": start(FEATURES, 1, scale=0.2), "out_bias": np.zeros(1, np.float32),
    }
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in model.items()}
    pieces, step = [chunks(text) for text in texts], 0
    for _ in range(EPOCHS if texts else 0):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            batch, step = order[at:at + BATCH], step + 1
            for name, slope in gradient(model, [pieces[i] for i in batch], labels[batch]).items():
                mean, square = moments[name]
                mean += (0.1 * (slope - mean)).astype(np.float32)
                square += (0.001 * (slope * slope - square)).astype(np.float32)
                model[name] -= (RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def gradient(model: Model, docs: list[np.ndarray], labels: np.ndarray) -> Model:
    """Slopes of the loss for a batch; they flow back through the peaks only."""
    part, starts = np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    responses = [convolve(model, part[at:at + BLOCK]) for at in range(0, len(part), BLOCK)]
    place = np.concatenate([r.argmax(1) for r in responses])
    peaks = np.concatenate([r.max(1) for r in responses])
    features = chunk_features(model, peaks)
    winner = np.stack([a + features[a:b].argmax(0) for a, b in zip(starts, starts[1:])])
    top = np.take_along_axis(features, winner, 0)
    error = (1 / (1 + np.exp(-(top @ model["out"] + model["out_bias"]))) - labels[:, None]) / len(docs)

    rows, row = np.unique(winner, return_inverse=True)
    from_top = np.zeros((len(rows), FEATURES), np.float32)
    from_top[row.reshape(winner.shape), np.arange(FEATURES)] = (error @ model["out"].T) * (top > 0)
    active = np.maximum(peaks[rows] + model["bias"], 0)
    to_filter = (from_top @ model["mix"].T) * (active > 0)

    seen = part[rows[:, None, None], place[rows][:, :, None] * HALF + np.arange(2 * HALF)]
    halves = model["bytes"][seen].reshape(len(rows), FILTERS, 2, -1)
    weights = np.stack([model["left"].T, model["right"].T], axis=1)
    to_bytes = (to_filter[:, :, None, None] * weights).reshape(-1, EMBEDDING)
    return {
        "bytes": np.stack([np.bincount(seen.ravel(), column, 256) for column in to_bytes.T], axis=1),
        "left": np.einsum("rf,rfk->kf", to_filter, halves[:, :, 0]),
        "right": np.einsum("rf,rfk->kf", to_filter, halves[:, :, 1]),
        "bias": to_filter.sum(0), "mix": active.T @ from_top, "mix_bias": from_top.sum(0),
        "out": top.T @ error, "out_bias": error.sum(0),
    }
