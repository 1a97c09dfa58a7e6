"""Exact ranking stays exact when values are split over many ranges (as on large inputs)."""

from __future__ import annotations

import pytest

from riskfold.operators import metrics, ranking
from riskfold.plans import applications, binning
from riskfold.plans.oracle import load_sql
from tests.oracle_check import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("module,job", [(binning, "quantile_bin_edges"),
                                        (applications, "feature_auc"),
                                        (applications, "describe_day_offsets")])
def test_many_ranges_match_reference_sql(spark, sf001, monkeypatch, module, job):
    monkeypatch.setattr(ranking, "VALUES_PER_RANGE", 25)
    got = getattr(module, job)(spark, sf001).toPandas()
    assert_same_rows(got, duckdb_frame(sf001, load_sql(job)))


def test_order_statistics_with_weights(spark):
    values = spark.createDataFrame([("a", 1.0, 3), ("a", 2.0, 1), ("a", 5.0, 2)], "k string, v double, n bigint")
    q = ranking.interpolated_quantiles(values, ["k"], "v", [(0, 2), (1, 2), (2, 2)],
                                       weight=values["n"])
    got = {r["_num"]: r["_q"] for r in q.collect()}
    # rows 1, 1, 1, 2, 5, 5: median at position 2.5 -> between 1 and 2
    assert got == {0: 1.0, 1: 1.5, 2: 5.0}


def test_calibration_deciles_match_sorted_rows(spark):
    """Many equal scores, so that ties decide where a decile ends."""
    rows = [("a", i, (i * 7 % 4) / 4, int(i % 3 == 0)) for i in range(57)] + [("b", i, 0.5, 1) for i in range(4)]
    scored = spark.createDataFrame(rows, "m string, id bigint, p double, y int")
    got = {(r["m"], r["DECILE"]): tuple(r)[2:] for r in metrics.calibration(scored, "m", "id", "p", "y").collect()}
    want = {}
    for model in ("a", "b"):
        ordered = sorted((p, i, y) for m, i, p, y in rows if m == model)
        for decile in range(1, 11):
            part = [r for at, r in enumerate(ordered) if 10 * at // len(ordered) + 1 == decile]
            if part:
                positives = sum(y for _, _, y in part)
                want[model, decile] = (len(part), positives, sum(p for p, _, _ in part) / len(part), positives / len(part))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
