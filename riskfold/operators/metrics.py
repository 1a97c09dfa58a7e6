"""Ranking metrics computed as distributed aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.ranking import row_positions, value_prefix_sums


def grouped_auc(scored: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """Area under the ROC curve per group; ties count half.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2) / (P * N),
    with the "negatives below" from exact distributed prefix sums.  Returns
    ``keys, ROWS, POSITIVES, AUC`` (AUC NULL when a class is absent).
    """
    keys = list(keys)
    base = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    sums = value_prefix_sums(
        base, keys, score,
        {"_pos": (F.col(label) == 1).cast("bigint"), "_neg": (F.col(label) != 1).cast("bigint")})
    part = sums.groupBy(*keys).agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").alias("POSITIVES"), F.sum("_neg").alias("_negs"))
    auc = F.when((F.col("POSITIVES") > 0) & (F.col("_negs") > 0),
                 F.col("_num") / (F.col("POSITIVES").cast("double") * F.col("_negs")))
    return part.select(*keys, (F.col("POSITIVES") + F.col("_negs")).cast("bigint").alias("ROWS"),
                       F.col("POSITIVES").cast("bigint"), auc.cast("double").alias("AUC"))


def roc_auc(scored: DataFrame, score: str, label: str) -> float | None:
    """AUC of one score column as a number."""
    one = scored.select(F.lit(0).alias("_g"), score, label)
    row = grouped_auc(one, ["_g"], score, label).collect()
    return row[0]["AUC"] if row else None


def accuracy(scored: DataFrame, prediction: str, label: str) -> DataFrame:
    return scored.agg(F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("ACCURACY"))


def calibration(scored: DataFrame, group: str, key: str, score: str, label: str) -> DataFrame:
    """Predicted and observed rate of positives per decile of the score; equal scores are ordered by key."""
    placed = row_positions(scored.select(group, key, score, label), [group], [score, key])
    decile = F.expr("int(10 * _pos div _n) + 1").alias("DECILE")
    return placed.groupBy(group, decile).agg(
        F.count("*").alias("ROWS"), F.count_if(F.col(label) == 1).alias("DEFAULTS"), F.avg(score).alias("PREDICTED_RATE"),
        F.avg((F.col(label) == 1).cast("int")).alias("OBSERVED_RATE"))
