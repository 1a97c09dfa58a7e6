"""Cleaning: constant fills, placeholder codes, low-cardinality detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators.profile import STRING, column_value_counts, value_kind
from riskfold.sources.tables import nan_to_null

FILL_NUMBER = 10000
FILL_TEXT = "N"
FILL_TEXT_TAKEN = "10000"


def text_fills(df: DataFrame, cols: Sequence[str], text: str = FILL_TEXT,
               alternative: str = FILL_TEXT_TAKEN) -> dict[str, str]:
    """The fill for each string column: ``text``, or ``alternative`` where ``text`` is a value.

    One aggregation over all the string columns; the driver gets one flag per column.
    """
    strs = [c for c in cols if value_kind(df.schema[c].dataType) == STRING]
    if not strs:
        return {}
    row = df.agg(*[F.max((F.col(c) == F.lit(text)).cast("int")).alias(f"_{i}")
                   for i, c in enumerate(strs)]).collect()[0]
    return {c: (alternative if row[f"_{i}"] == 1 else text) for i, c in enumerate(strs)}


def fill_constant(df: DataFrame, cols: Sequence[str], fills: dict[str, str],
                  number: int = FILL_NUMBER) -> DataFrame:
    """Fill NULL (and NaN) numbers with ``number`` and NULL strings with their fill; types kept."""
    targets = set(cols)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name not in targets:
            out.append(c)
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(fills[f.name])).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.coalesce(nan_to_null(c), F.lit(float(number))).cast(f.dataType).alias(f.name))
        else:
            out.append(F.coalesce(c, F.lit(number)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zero only the named columns; other gaps stay missing."""
    targets = set(cols)
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def fit_sentinel(train: DataFrame, col: str) -> int | float | None:
    """The training maximum of ``col``, taken as its placeholder code."""
    return train.agg(F.max(col)).collect()[0][0]


def null_sentinel(df: DataFrame, col: str, sentinel) -> DataFrame:
    """Blank every cell of ``col`` equal to ``sentinel``."""
    if sentinel is None:
        return df
    return df.withColumn(col, F.when(F.col(col) == F.lit(sentinel), F.lit(None))
                         .otherwise(F.col(col)).cast(df.schema[col].dataType))


def downcast_float(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    targets = set(cols)
    return df.select(*[F.col(c).try_cast("float").alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def distinct_after_fill(df: DataFrame, cols: Sequence[str], fills: dict[str, str],
                        number: int = FILL_NUMBER) -> DataFrame:
    """Distinct (COLUMN_NAME, S, L, D) values of each column after the constant fill."""
    return column_value_counts(fill_constant(df, cols, fills, number), cols)


def low_cardinality(value_counts: DataFrame, at_most: int = 30) -> DataFrame:
    """(COLUMN_NAME, DISTINCT_VALUES, IS_CATEGORY) from filled distinct values."""
    return value_counts.groupBy("COLUMN_NAME").agg(F.count(F.lit(1)).alias("DISTINCT_VALUES")).select(
        "COLUMN_NAME", F.col("DISTINCT_VALUES").cast("bigint"),
        (F.col("DISTINCT_VALUES") <= at_most).alias("IS_CATEGORY"))
