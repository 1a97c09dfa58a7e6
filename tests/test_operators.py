"""Worked cases of the small operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskfold.functions.expressions import comparison_flag, flag_map, split_hash
from riskfold.operators import clean, encode, sparse


def test_flags(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("maybe",), (None,), ("y",)], "f string")
    assert [r[0] for r in df.select(flag_map("f", "Y", "N")).collect()] == [1, 0, None, None, None]


def test_drop_first_unseen_and_null(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "x string")
    levels = encode.indicator_levels(train, ["x"])
    apply = spark.createDataFrame([(1, "b"), (2, "d"), (3, None), (4, "a")], "k long, x string")
    rows = sparse.indicator_rows(apply, "k", ["x"], levels)
    index = sparse.feature_index(levels.select(sparse.level_name().alias("VAR_NAME")))
    got = sparse.feature_vectors(apply.withColumn("n", F.col("k") * 2), ["n"], rows, index, "k", ["k"]).collect()
    assert {r["k"]: r["features"].toArray().tolist() for r in got} == {1: [2, 1, 0], 2: [4, 0, 0], 3: [6, 0, 0], 4: [8, 0, 0]}


def test_comparison_false_when_missing(spark):
    df = spark.createDataFrame([(None, 5.0), (6.0, 5.0)], "inc double, cred double")
    assert [r[0] for r in df.select(comparison_flag("inc", "cred")).collect()] == [False, True]


def test_fill_counts_as_level(spark):
    df = spark.createDataFrame([(float(i),) for i in range(30)] + [(None,)], "x double")
    counts = clean.distinct_after_fill(df, ["x"], {})
    row = clean.low_cardinality(counts, 30).collect()[0]
    assert row["DISTINCT_VALUES"] == 31 and row["IS_CATEGORY"] is False


def test_text_fill_avoids_existing_level(spark):
    df = spark.createDataFrame([("N",), (None,)], "s string")
    fills = clean.text_fills(df, ["s"])
    assert fills == {"s": "10000"}
    assert [r[0] for r in clean.fill_constant(df, ["s"], fills).collect()] == ["N", "10000"]


def test_split_hash_known_value(spark):
    df = spark.createDataFrame([(42,)], "k bigint")
    assert df.select(split_hash("k", 1)).collect()[0][0] == 2707051513
