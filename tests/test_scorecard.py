"""The scorecard: its laws, and test scores added up again from the published points."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskfold.operators import scorecard, split
from riskfold.operators.metrics import grouped_auc
from riskfold.plans import modeling
from riskfold.plans.common import test_table as stored_test_table
from riskfold.session import job_dir


def _points(card, row):
    total = 0.0
    for r in card:
        name = r["VAR_NAME"]
        if name == scorecard.INTERCEPT:
            total += r["POINTS"]
        elif r["BIN"] == 0:
            total += r["POINTS"] * (row[name] is None)
        elif r["CATEGORY"] is not None:
            total += r["POINTS"] * (row[name] is not None and str(row[name]) == r["CATEGORY"])
        elif row[name] is not None:
            low, high = (-math.inf if r["LOWER"] is None else r["LOWER"]), (math.inf if r["UPPER"] is None else r["UPPER"])
            total += r["POINTS"] * (low < row[name] <= high or r["BIN"] == 1 and row[name] == low)
    return total


def test_values_between_observed_ranges(spark):
    bins = spark.createDataFrame(
        [("X", 0, None, None, 5.0), ("X", 1, 0.0, 2.5, 1.0), ("X", 2, 2.5, 9.0, 2.0), ("Y", 1, None, 4.0, 3.0), ("Y", 2, 4.0, None, 4.0)],
        "VAR_NAME string, BIN int, LOWER double, UPPER double, WOE double").withColumn("CATEGORY", F.lit(None).cast("string"))
    rows = [(0, 0.0, -7.0), (1, 2.5, 4.0), (2, 2.6, 4.1), (3, 9.5, 1e9), (4, -0.1, None), (5, None, 4.0), (6, math.nan, math.nan)]
    found = scorecard.evidence_columns(spark.createDataFrame(rows, "id int, X double, Y double"), bins, ["X", "Y"], ["id"])
    assert sorted(map(tuple, found.collect())) == [
        (0, 1.0, 3.0), (1, 1.0, 3.0), (2, 2.0, 4.0), (3, 0.0, 4.0), (4, 0.0, 0.0), (5, 5.0, 3.0), (6, 5.0, 0.0)]


def test_scorecard(spark, data_root):
    source = f"{data_root}/sf0.1"
    published = modeling.credit_scorecard(spark, source)
    assert published.columns == ["VAR_NAME", "BIN", "CATEGORY", "MIN_VALUE", "MAX_VALUE", "WOE", "COEFFICIENT", "POINTS"]
    stored = spark.read.parquet(f"{job_dir(spark, 'credit_scorecard')}/scorecard")
    card = stored.collect()
    assert published.count() == len(card)
    slopes = {(r["VAR_NAME"], r["COEFFICIENT"]) for r in card}
    assert len(slopes) == len({name for name, _ in slopes}) > 5
    assert all(r["POINTS"] == r["COEFFICIENT"] * r["WOE"] for r in card if r["WOE"] is not None)
    scores = {r[0]: r[1] for r in spark.read.parquet(f"{job_dir(spark, 'credit_scorecard')}/test_scores").collect()}
    rows = stored_test_table(spark, source).collect()
    assert len(scores) == len(rows)
    for row in rows:
        assert scores[row["SK_ID_CURR"]] == pytest.approx(_points(card, row)), row

    train, _ = modeling.split_training(spark, source)
    coefficients = {r["VAR_NAME"]: r["COEFFICIENT"] for r in card} | {
        r["VAR_NAME"]: r["POINTS"] for r in card if r["VAR_NAME"] == scorecard.INTERCEPT}
    fitted = scorecard.log_odds(train, stored, coefficients, "SK_ID_CURR").join(
        split.balanced_weights(train, "TARGET").select("SK_ID_CURR", "TARGET", "WEIGHT"), "SK_ID_CURR")
    chance = 1 / (1 + F.exp(-F.col("LOG_ODDS")))
    mean = fitted.agg(F.sum(chance * F.col("WEIGHT")) / F.sum("WEIGHT")).first()[0]
    assert math.isclose(mean, 0.5, abs_tol=0.01)
    auc = grouped_auc(fitted.withColumn("ALL", F.lit("x")), ["ALL"], "LOG_ODDS", "TARGET").first()["AUC"]
    assert auc >= 0.6
