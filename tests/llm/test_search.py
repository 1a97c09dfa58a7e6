"""Exact top-k search against a plain scan."""

from __future__ import annotations

import numpy as np

from riskfold.llm import search


def test_same_as_scan_with_ties_and_many_cells(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-40, 40, (300, 24))
    vectors[100:200] = vectors[7]  # a third of the rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = search.top_k(frame.where("vec_id % 10 = 0"), frame, 5, cell_rows=64).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    for q in range(0, 300, 10):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in scores]


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (None, [9, 9]), (2, None), (3, [1, 2, 3]), (4, []), (5, [-1, 0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<long>, score int")
    found = search.top_k(frame, frame, 5).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(0, 1, 1), (0, 2, 5), (1, 1, 0), (1, 2, 5), (5, 1, 0), (5, 2, 1)}
    assert search.top_k(frame.limit(0), frame, 5).count() == 0
