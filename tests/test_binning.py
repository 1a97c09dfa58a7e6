"""Binning and WoE: worked cases, reference SQL and a brute-force comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import binning
from riskfold.plans import binning as jobs
from riskfold.plans.oracle import load_sql
from riskfold.sources.tables import read_table
from tests import brute_force
from tests.oracle_check import assert_same_rows, duckdb_frame

Y10 = [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]


def _num(spark, xs, ys):
    return spark.createDataFrame([(float(x) if x is not None else None, y) for x, y in zip(xs, ys)],
                                 "x double, y int")


def test_routing(spark):
    df = spark.createDataFrame([(0, 0, 0), (1, 1, 1), (0, None, 0), (1, 0, 1)], "a int, b int, y int")
    assert binning.continuous_features(df, ["y"]) == ["b"]


@pytest.mark.parametrize("job", ["quantile_bin_edges", "woe_categorical"])
def test_matches_reference_sql(spark, sf001, job):
    got = getattr(jobs, job)(spark, sf001).toPandas()
    assert_same_rows(got, duckdb_frame(sf001, load_sql(job)))


@pytest.mark.parametrize("job", ["quantile_bin_edges", "woe_categorical"])
def test_odd_rows_match_reference_sql(spark, odd_dir, job):
    got = getattr(jobs, job)(spark, odd_dir).toPandas()
    assert_same_rows(got, duckdb_frame(odd_dir, load_sql(job)))


def test_monotone_bins_match_brute_force(spark, sf001):
    got = jobs.monotone_bins(spark, sf001).toPandas()
    train = read_table(spark, sf001, "application_train").toPandas()
    for col, part in got.groupby("COLUMN_NAME"):
        x = train[col].astype(float).to_numpy()
        y = train["TARGET"].to_numpy()
        keep = ~np.isnan(x)
        n, bins = brute_force.monotone(x[keep], y[keep])
        part = part.sort_values("BIN")
        assert int(part["BINS"].iloc[0]) == n, col
        assert list(part["COUNT"]) == [b[2] for b in bins], col
        assert list(part["EVENTS"]) == [b[3] for b in bins], col


def test_woe_numeric_matches_brute_force(spark, sf001):
    got = jobs.woe_numeric(spark, sf001).toPandas()
    train = read_table(spark, sf001, "application_train").toPandas()
    for col, part in got.groupby("VAR_NAME"):
        x = train[col].astype(float).to_numpy()
        y = train["TARGET"].to_numpy()
        keep = ~np.isnan(x)
        _, bins = brute_force.monotone(x[keep], y[keep])
        ce = [(b[2], b[3]) for b in bins]
        if (~keep).any():
            ce.append((int((~keep).sum()), int(y[~keep].sum())))
        _, iv = brute_force.woe_rows(ce)
        assert part["IV"].iloc[0] == pytest.approx(iv, abs=1e-9), col
        assert int(part["COUNT"].sum()) == len(x)


def test_bin_assignment_counts_match_bins(spark, sf0001):
    bins = jobs.monotone_bins(spark, sf0001)
    assigned = jobs.bin_assignment(spark, sf0001).where(F.col("BIN") > 0)
    counts = assigned.groupBy("VAR_NAME", "BIN").agg(F.count(F.lit(1)).alias("ASSIGNED"))
    joined = bins.join(counts.withColumnRenamed("VAR_NAME", "COLUMN_NAME"), ["COLUMN_NAME", "BIN"],
                       "full_outer")
    assert joined.where(F.col("COUNT").isNull() | F.col("ASSIGNED").isNull()
                        | (F.col("COUNT") != F.col("ASSIGNED"))).count() == 0


def test_iv_summary_nonnegative_and_selection(spark, sf0001):
    summary = jobs.iv_summary(spark, sf0001)
    assert summary.where(F.col("IV") < 0).count() == 0
    kept = jobs.select_by_iv(spark, sf0001)
    assert kept.where(F.col("IV") <= 0.02).count() == 0


def test_rank_correlation_bounds(spark, sf0001):
    rho = jobs.bin_rank_correlation(spark, sf0001)
    assert rho.where((F.col("RHO") < -1) | (F.col("RHO") > 1)).count() == 0


def test_rank_correlation_matches_brute_force(spark, sf001):
    got = {(r["COLUMN_NAME"], r["BINS"]): r["RHO"] for r in jobs.bin_rank_correlation(spark, sf001).collect()}
    train = read_table(spark, sf001, "application_train").toPandas()
    cols = {c for c, _ in got}
    want = {}
    for col in cols:
        x = train[col].astype(float).to_numpy()
        y = train["TARGET"].to_numpy()
        keep = ~np.isnan(x)
        want.update({(col, n): rho for n, rho in brute_force.rank_correlations(x[keep], y[keep]).items()})
    assert set(got) == set(want)
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert got[k] == pytest.approx(v, abs=1e-9), k


def test_approx_edges_close_to_exact(spark, sf001):
    approx = jobs.approx_bin_edges(spark, sf001).withColumnRenamed("EDGE", "A")
    exact = jobs.quantile_bin_edges(spark, sf001)
    j = approx.join(exact, ["COLUMN_NAME", "EDGE_INDEX"])
    assert j.count() == exact.count()
    assert j.where((F.col("EDGE_INDEX").isin(0, 20)) & (F.col("A") != F.col("EDGE"))).count() == 0


def test_approx_edges_route_exactly(spark):
    values = [(f"three{i}", float(v)) for i in range(300) for v in (i, i + 1, i + 2)]
    values += [("two", 1.0), ("two", 2.0), ("gap", 1.0), ("gap", 2.0), ("gap", None), ("one", 1.0), ("one", None)]
    edges = binning.approx_edges(spark.createDataFrame(values, "VAR_NAME string, X double"))
    assert {r[0] for r in edges.select("VAR_NAME").distinct().collect()} == {f"three{i}" for i in range(300)} | {"gap"}


def test_monotone_flags_with_large_counts(spark):
    bins = [("v", 3, k, 20_000_000_000 + k, 10_000_000_000 + 2 * k) for k in range(3)]
    row = binning._monotone_flags(spark.createDataFrame(bins, "VAR_NAME string, N int, K int, COUNT long, EVENTS long")).first()
    assert row["_up"] and not row["_down"]
