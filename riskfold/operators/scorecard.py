"""Additive scorecards: a logistic model over each value's weight of evidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskfold.operators import models, split
from riskfold.operators.woe import EDGES, FEATURE
from riskfold.session import cut_lineage

INTERCEPT = "(intercept)"


def fit_scorecard(rows: DataFrame, detail: DataFrame, label: str, min_iv: float = 0.02) -> tuple[DataFrame, dict[str, float]]:
    """(scorecard, coefficients) from labelled rows and their WoE table with edges.

    The scorecard has a row for each bin of each feature with an information
    value above ``min_iv``, and one for the intercept; an undefined WoE is 0.
    Points add up to the log-odds of the label, classes weighted alike.
    """
    finite = F.when(F.abs("WOE") < float("inf"), F.col("WOE")).otherwise(0.0)
    bins = cut_lineage(detail.where(F.col("IV") > min_iv).withColumn("WOE", finite))
    features = sorted(r[0] for r in bins.select(FEATURE).distinct().collect())
    weighted = split.balanced_weights(rows, label)
    evidence = evidence_columns(weighted, bins, features, [label, "WEIGHT"])
    x = VectorAssembler(inputCols=features, outputCol=models.FEATURES).transform(evidence)
    x = cut_lineage(x.select(label, "WEIGHT", models.FEATURES))
    model = models.logistic(label, "WEIGHT", x.count()).fit(x)
    coefficients = dict(zip(features, map(float, model.coefficients))) | {INTERCEPT: float(model.intercept)}
    spark = rows.sparkSession
    slopes = spark.createDataFrame([(f, coefficients[f]) for f in features], "VAR_NAME string, COEFFICIENT double")
    card = bins.join(F.broadcast(slopes), FEATURE).select(
        FEATURE, "BIN", "CATEGORY", "MIN_VALUE", "MAX_VALUE", *EDGES, "WOE", "COEFFICIENT",
        (F.col("COEFFICIENT") * F.col("WOE")).alias("POINTS"))
    intercept = spark.createDataFrame([(INTERCEPT, 0, coefficients[INTERCEPT])], "VAR_NAME string, BIN int, POINTS double")
    return card.unionByName(intercept, allowMissingColumns=True), coefficients


def evidence_columns(df: DataFrame, bins: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and each feature's value replaced by the WoE of its bin.

    A number belongs to the bin whose edges hold it, also where no value was
    observed in training; a value in no bin gets 0.  NaN counts as missing.
    """
    texts = {r[0] for r in bins.where(F.col("CATEGORY").isNotNull()).select(FEATURE).distinct().collect()}
    # A numeric feature has at most twenty bins and one for missing values.
    ranges: dict[str, list] = {f: [] for f in features if f not in texts}
    for r in bins.where(F.col(FEATURE).isin(list(ranges))).collect():
        ranges[r[FEATURE]].append(r)
    columns = {}
    for f, own in ranges.items():
        value = F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))
        columns[f] = F.coalesce(*[F.when(_holds(r, value), r["WOE"]) for r in own], F.lit(0.0))
    for n, f in enumerate(sorted(texts.intersection(features))):
        of_level = bins.where(F.col(FEATURE) == f).select(F.col("CATEGORY").alias(f"_level{n}"), F.col("WOE").alias(f"_woe{n}"))
        df = df.join(of_level, F.col(f).cast("string").eqNullSafe(F.col(f"_level{n}")), "left")
        columns[f] = F.coalesce(f"_woe{n}", F.lit(0.0))
    return df.select(*keep, *[columns[f].alias(f) for f in features])


def _holds(row: Row, value: Column) -> Column:
    """Whether a numeric bin holds ``value``; the first bin includes its lower edge, bin 0 is for missing values."""
    if row["BIN"] == 0:
        return value.isNull()
    lower, upper = (row[edge] for edge in EDGES)
    above = value.isNotNull() if lower is None else value >= lower if row["BIN"] == 1 else value > lower
    return above if upper is None else above & (value <= upper)


def log_odds(df: DataFrame, card: DataFrame, coefficients: dict[str, float], key: str) -> DataFrame:
    """(key, LOG_ODDS): each row's points and the intercept."""
    features = [f for f in coefficients if f != INTERCEPT]
    evidence = evidence_columns(df, card.where(F.col(FEATURE) != INTERCEPT), features, [key])
    total = sum((coefficients[f] * F.col(f) for f in features), F.lit(coefficients[INTERCEPT]))
    return evidence.select(key, total.alias("LOG_ODDS"))
