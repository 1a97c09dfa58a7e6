"""Seeded splits, stratified folds and class weights.

Every assignment is a pure function of the key and a seed (an MD5 hash), so
it does not depend on row order, partitioning or a rerun after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.expressions import TWO_POW_32, split_hash

# Folds are numbered inside hash ranges: the top bits of the uniform hash cut
# each class into this many similar-sized ranges, each ranked by its own task.
HASH_RANGES = 4096


def holdout_split(df: DataFrame, key: str, seed: int = 1, fraction: float = 0.2) -> DataFrame:
    """Add ``SPLIT``: "holdout" for about ``fraction`` of keys, "train" for the rest."""
    h = split_hash(key, seed)
    return df.withColumn(
        "SPLIT", F.when(h.cast("double") < F.lit(fraction * TWO_POW_32), F.lit("holdout"))
        .otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Add ``FOLD`` in 1..k: within each class, rows ranked by (hash, key) are dealt round-robin.

    The rank is global per class but computed without a class-wide window:
    rows are ranked inside ``HASH_RANGES`` hash ranges and shifted by the sizes
    of the earlier ranges (a table of classes x ranges).
    """
    h = split_hash(key, seed)
    shift = 32 - (HASH_RANGES.bit_length() - 1)
    x = df.withColumn("_h", h).withColumn("_r", F.shiftrightunsigned(F.col("_h"), shift))
    within = F.row_number().over(Window.partitionBy(label, "_r").orderBy("_h", key)) - 1
    x = x.withColumn("_i", within)
    sizes = x.groupBy(label, "_r").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy(label).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_r", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    # classes x ranges rows: bounded by the label cardinality times HASH_RANGES.
    x = x.join(F.broadcast(offsets), [label, "_r"], "inner")
    fold = (F.pmod(F.col("_off") + F.col("_i"), F.lit(k)) + 1).cast("int")
    return x.withColumn("FOLD", fold).drop("_h", "_r", "_i", "_off")


def class_count_table(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``WEIGHT`` = n / (classes * rows of this row's class)."""
    counts = class_count_table(df, label)
    # One row per class: the global windows and the broadcast span a handful of rows.
    everything = Window.partitionBy()
    n = F.sum("_n_c").over(everything)
    k = F.count(F.lit(1)).over(everything)
    weights = counts.select(label, (n / (k * F.col("_n_c"))).cast("double").alias("WEIGHT"))
    return df.join(F.broadcast(weights), label, "left")


def class_ratio(df: DataFrame, label: str) -> DataFrame:
    """NEGATIVES, POSITIVES and majority / minority count (NULL if a class is absent)."""
    neg = F.count_if(F.col(label) == 0)
    pos = F.count_if(F.col(label) == 1)
    ratio = F.when((neg > 0) & (pos > 0), F.greatest(neg, pos) / F.least(neg, pos))
    return df.agg(neg.cast("bigint").alias("NEGATIVES"), pos.cast("bigint").alias("POSITIVES"),
                  ratio.cast("double").alias("POSITIVE_WEIGHT"))


def positive_weight_value(df: DataFrame, label: str) -> float:
    row = class_ratio(df, label).collect()[0]
    return float(row["POSITIVE_WEIGHT"] or 1.0)
