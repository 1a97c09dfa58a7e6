"""Parent/child rollups: aggregate history rows to one row per applicant.

Each history table is grouped once (all of its aggregates fused into one
``agg``), so it is scanned and shuffled once.  Every aggregate used here is
algebraic (count, sum, avg, min, max), so Spark combines map-side before the
shuffle: a key that owns a large share of the rows (one applicant with 10% of
all payments) arrives at the reducer as one partial row per map task and
never stalls a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.expressions import zero_if_null

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def mean_aggs(cols: Sequence[str], prefix: str) -> list[Column]:
    """``avg`` of each column, skipping NULLs, named ``<prefix><col>``."""
    return [F.avg(F.col(c)).alias(f"{prefix}{c}") for c in cols]


def attach_features(parent: DataFrame, block: DataFrame, key: str, fill_zero: bool = True) -> DataFrame:
    """Left-join a one-row-per-key block; absent history reads as 0."""
    joined = parent.join(block, on=key, how="left")
    if not fill_zero:
        return joined
    block_cols = [c for c in block.columns if c != key]
    return joined.select(
        *[zero_if_null(F.col(c)).alias(c) if c in block_cols else F.col(c) for c in joined.columns]
    )


def unpivot_levels(child: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """(key, COLUMN_NAME, LEVEL) for every row and every listed string column."""
    return child.unpivot(ids=[key], values=list(cols), variableColumnName="COLUMN_NAME",
                         valueColumnName="LEVEL")


def rollup_category_share(child: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Long-format share of each key's rows at each level of each column.

    SHARE = rows with exactly that level / all the key's rows, rows with a NULL
    level included in the denominator.  Levels compare as stored.  Output has
    only levels that occur (share > 0).  The per-(key, column) total is a
    window over already-aggregated rows, bounded by the number of levels.
    """
    counts = (unpivot_levels(child.select(key, *cols), key, cols)
              .groupBy(key, "COLUMN_NAME", "LEVEL").agg(F.count(F.lit(1)).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy(key, "COLUMN_NAME"))
    return (counts.withColumn("_total", total)
            .where(F.col("LEVEL").isNotNull())
            .select(F.col(key), F.col("COLUMN_NAME"), F.col("LEVEL"),
                    (F.col("_n") / F.col("_total")).cast("double").alias("SHARE")))
