"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from riskfold.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of vectors in the order of their ids."""
    codes, error, books = [], 0, []
    for part in np.array_split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(2)
            code = distance.argmin(1)
            for e in range(len(book) if step < rounds else 0):
                if (code == e).any():
                    book[e] = part[code == e].sum(0) // (code == e).sum()
        codes.append(code)
        error = error + distance.min(1)
        books.append(book)
    return np.stack(codes, axis=1), error, books


@pytest.mark.parametrize("kind", ["clusters", "even", "ties"])
def test_same_as_plain_version(spark, kind):
    random = np.random.default_rng(5)
    vectors = {
        "clusters": random.integers(-4000, 4000, (12, 24))[random.integers(0, 12, 900)] + random.integers(-90, 90, (900, 24)),
        "even": random.integers(-4096, 4096, (900, 24)),
        "ties": random.integers(0, 2, (900, 24)),
    }[kind]
    vectors[300:600] = vectors[5]  # a third of the rows are copies
    rows = [(i, f"row {i}", v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, error string, vector array<long>").repartition(5)
    coded, books = vector_codes.compress(frame, parts=3, entries=7, rounds=4)
    codes, error, want = plain(vectors, 3, 7, 4)
    got = sorted(coded.collect())
    assert [r["codes"] for r in got] == codes.tolist()
    assert [r["error"] for r in got] == error.tolist()
    assert all((a == b).all() for a, b in zip(books, want, strict=True))


def test_balls_settle_most_points():
    random = np.random.default_rng(6)
    centers = random.integers(-4000, 4000, (10, 8))
    points = centers[random.integers(0, 10, 5000)] + random.integers(-60, 60, (5000, 8))
    tree = vector_codes.plant(points)
    balls, _, single, _ = vector_codes.owners(tree, centers)
    assert len(balls) < 200 and len(single) < 500
    assert (tree.total[0] == points.sum(0)).all()


def test_odd_rows(spark):
    rows = [(3, [1, 2]), (3, [1, 2]), (None, [5, 6]), (4, None), (5, []), (6, [1, None]), (7, [1, 2, 3]), (8, [-9, 4])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    coded, books = vector_codes.compress(frame, parts=2, entries=16, rounds=1)
    assert sorted((r["vec_id"] or 0, r["codes"], r["error"]) for r in coded.collect()) == [
        (0, [3, 3], 0), (3, [0, 0], 0), (3, [0, 0], 0), (8, [2, 2], 0)]
    assert [book.ravel().tolist() for book in books] == [[1, 1, -9, 5], [2, 2, 4, 6]]
    empty, books = vector_codes.compress(frame.where("vec_id = 4"))
    assert (empty.columns, empty.count()) == (["vec_id", "codes", "error"], 0)
    with pytest.raises(Exception, match="below"):
        vector_codes.compress(spark.createDataFrame([(1, [2 ** 40])], "vec_id long, vector array<long>"), parts=1)
