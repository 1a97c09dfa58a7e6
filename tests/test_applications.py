"""Applicant-table jobs against their reference SQL, plus worked cases."""

from __future__ import annotations

import pytest

from riskfold.operators import profile, split
from riskfold.operators.metrics import roc_auc
from riskfold.plans import applications
from riskfold.plans.oracle import load_sql
from tests.oracle_check import assert_same_rows, duckdb_frame

JOBS = [
    "class_counts", "positive_weight", "balanced_weights", "holdout_split", "stratified_folds",
    "missing_report", "profile_before", "profile_after", "low_cardinality_columns", "high_cardinality_columns",
    "filled_applications", "flag_encoding", "employment_sentinel", "application_ratios",
    "category_vocabulary", "train_test_schema_diff", "duplicate_applications",
    "duplicate_history_rows", "describe_day_offsets", "feature_auc",
]


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql(spark, sf001, job):
    got = getattr(applications, job)(spark, sf001).toPandas()
    want = duckdb_frame(sf001, load_sql(job))
    assert_same_rows(got, want)


@pytest.mark.parametrize("job", ["filled_applications", "duplicate_applications", "profile_after",
                                 "category_vocabulary", "duplicate_history_rows"])
def test_odd_rows(spark, odd_dir, job):
    got = getattr(applications, job)(spark, odd_dir).toPandas()
    want = duckdb_frame(odd_dir, load_sql(job))
    assert_same_rows(got, want)


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(None,)] + [(float(i),) for i in range(7)], "x double")
    assert profile.profile_columns(df, ["x"], 0).collect()[0]["MISSING_PERCENT"] == 12.0
    assert profile.profile_columns(df, ["x"], 2).collect()[0]["MISSING_PERCENT"] == 12.5


def test_weights_worked_case(spark):
    df = spark.createDataFrame([(i, 0) for i in range(8)] + [(8, 1), (9, 1)], "id bigint, y int")
    w = {r["y"]: r["WEIGHT"] for r in split.balanced_weights(df, "y").collect()}
    assert w == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}
    assert split.class_ratio(df, "y").collect()[0]["POSITIVE_WEIGHT"] == 4.0


def test_auc_worked_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert roc_auc(df, "s", "y") == pytest.approx(0.875)


def test_duplicates_worked_case(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", 1)],
                               "id bigint, s string, v int")
    got = sorted((r[0], r[1]) for r in profile.duplicate_rows(df, "id").collect())
    assert got == [(1, 2), (2, 2)]


def test_folds_stable_under_repartition(spark, sf001):
    a = applications.stratified_folds(spark, sf001)
    b = split.stratified_folds(
        a.select("SK_ID_CURR", "TARGET").repartition(5), "SK_ID_CURR", "TARGET", 3, 1)
    assert sorted(map(tuple, a.collect())) == sorted(
        map(tuple, b.select("SK_ID_CURR", "TARGET", "FOLD").collect()))


def test_approx_profile_within_ten_percent(spark, sf001):
    import duckdb

    got = applications.approx_column_profile(spark, sf001).toPandas()
    assert len(got) == got[["TABLE_NAME", "COLUMN_NAME"]].drop_duplicates().shape[0]
    for r in got.itertuples():
        path = f"{sf001}/{r.TABLE_NAME}.parquet"
        col = f'"{r.COLUMN_NAME}"'
        as_num = f"try_cast({col} AS DOUBLE)"
        exact, missing, rows = duckdb.sql(
            f"SELECT count(DISTINCT CASE WHEN isnan({as_num}) THEN NULL ELSE {col} END), "
            f"count_if({col} IS NULL OR coalesce(isnan({as_num}), false)), count(*) FROM '{path}'"
        ).fetchall()[0]
        assert abs(r.APPROX_DISTINCT - exact) <= 0.1 * exact, r
        assert r.MISSING_PERCENT == pytest.approx(100.0 * missing / rows)


def test_auc_of_a_column_without_values(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 0, 0.1, None), (2, 0, 0.4, None), (3, 1, 0.4, None), (4, 1, 0.8, None)],
                                 "SK_ID_CURR long, TARGET int, A double, B double")
    monkeypatch.setattr(applications, "train_table", lambda spark, data_dir: rows)
    got = {r["COLUMN_NAME"]: tuple(r)[1:] for r in applications.feature_auc(spark, "").collect()}
    assert got == {"A": (4, 2, 0.875), "B": (0, 0, None)}


def test_table_shapes_count_levels(spark, sf001):
    """Each text column but a flag gives one column per level after the first."""
    got = {(r["STAGE"], r["SPLIT"]): (r["ROWS"], r["COLUMNS"]) for r in applications.table_shapes(spark, sf001).collect()}
    flags = ("FLAG_OWN_CAR", "FLAG_OWN_REALTY", "EMERGENCYSTATE_MODE")
    for part in ("train", "test"):
        stored = duckdb_frame(sf001, f"SELECT * FROM application_{part}")
        text = [c for c in stored.select_dtypes(["object", "string"]) if c not in flags]
        encoded = stored.shape[1] - len(text) + sum(max(stored[c].nunique() - 1, 0) for c in text)
        assert got["stored", part] == stored.shape and got["encoded", part] == (len(stored), encoded)
        assert got["aligned", part][0] == len(stored)
    assert got["aligned", "train"][1] == got["aligned", "test"][1] + 1
