"""Profiling and data-quality reports.

Reports are long-format DataFrames (one row per column or table).  Per-column
missing counts come from one wide aggregation; exact distinct counts come from
one aggregation of distinct (column, value) pairs, which partial aggregation
shrinks map-side, instead of one ``count(DISTINCT)`` per column (Spark expands
every row once per distinct aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators.ranking import interpolated_quantiles
from riskfold.sources.tables import nan_to_null

STRING, LONG, DOUBLE = "S", "L", "D"


def value_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return STRING
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return DOUBLE
    if isinstance(dtype, (T.BooleanType,)):
        return LONG
    return LONG


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(COLUMN_NAME, S, L, D): each cell in the slot of its kind, the others NULL.

    Keeping strings, integers and doubles in separate typed slots keeps
    comparisons exact (no number is rendered as text to be compared).
    """
    entries = []
    for c in cols:
        kind = value_kind(df.schema[c].dataType)
        x = F.col(c)
        entries.append(F.struct(
            F.lit(c).alias("COLUMN_NAME"),
            (x if kind == STRING else F.lit(None).cast("string")).alias("S"),
            (x.cast("bigint") if kind == LONG else F.lit(None).cast("bigint")).alias("L"),
            (nan_to_null(x.cast("double")) if kind == DOUBLE else F.lit(None).cast("double"))
            .alias("D"),
        ))
    return df.select(F.inline(F.array(*entries)))


def column_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct (COLUMN_NAME, S, L, D) with row counts ``N``; NULL cells form one group."""
    return long_values(df, cols).groupBy("COLUMN_NAME", "S", "L", "D").agg(
        F.count(F.lit(1)).alias("N"))


def _is_null_group() -> F.Column:
    return F.col("S").isNull() & F.col("L").isNull() & F.col("D").isNull()


def distinct_and_missing(value_counts: DataFrame) -> DataFrame:
    """(COLUMN_NAME, DISTINCT_VALUES, MISSING, ROWS) from distinct value counts."""
    return value_counts.groupBy("COLUMN_NAME").agg(
        F.count_if(~_is_null_group()).alias("DISTINCT_VALUES"),
        F.coalesce(F.sum(F.when(_is_null_group(), F.col("N"))), F.lit(0)).alias("MISSING"),
        F.sum("N").alias("ROWS"),
    )


def type_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, df.schema[c].dataType.simpleString()) for c in cols],
        "COLUMN_NAME string, DATA_TYPE string")


def profile_columns(df: DataFrame, cols: Sequence[str], decimals: int = 0) -> DataFrame:
    """Per column: missing percent rounded half-even, distinct non-NULL values, type."""
    stats = distinct_and_missing(column_value_counts(df, cols))
    pct = F.bround(F.lit(100.0) * F.col("MISSING") / F.col("ROWS"), decimals)
    return stats.join(F.broadcast(type_names(df, cols)), "COLUMN_NAME").select(
        "COLUMN_NAME", pct.alias("MISSING_PERCENT"),
        F.col("DISTINCT_VALUES").cast("bigint"), "DATA_TYPE")


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(COLUMN_NAME, MISSING_TOTAL, ROWS) from one wide aggregation; NaN counts as missing."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c)
        if value_kind(df.schema[c].dataType) == DOUBLE:
            x = nan_to_null(x.cast("double"))
        aggs.append(F.count_if(x.isNull()).alias(f"_m{i}"))
    one = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"_m{i}").alias("MISSING_TOTAL"))
             for i, c in enumerate(cols)]
    return one.select(F.col("_rows").alias("ROWS"), F.inline(F.array(*pairs)))


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and unrounded percent per column, worst first."""
    m = missing_counts(df)
    return m.select("COLUMN_NAME", F.col("MISSING_TOTAL").cast("bigint"),
                    (F.lit(100.0) * F.col("MISSING_TOTAL") / F.col("ROWS")).alias("MISSING_PERCENT")
                    ).orderBy(F.desc("MISSING_TOTAL"), "COLUMN_NAME")


def approx_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Exact missing percent and HyperLogLog distinct estimate for every column.

    Each cell becomes (column, 64-bit hash of its value or NULL); one
    aggregation grouped by column then counts NULLs and feeds the sketch.  The
    plan stays three aggregate functions wide however many columns the table
    has, and a sketch is a few kilobytes per column.
    """
    cols = df.columns
    cells = []
    for c in cols:
        x = F.col(c)
        if value_kind(df.schema[c].dataType) == DOUBLE:
            x = nan_to_null(x.cast("double"))
        cells.append(F.struct(F.lit(c).alias("COLUMN_NAME"),
                              F.when(x.isNull(), F.lit(None)).otherwise(F.xxhash64(x)).alias("_h")))
    longv = df.select(F.inline(F.array(*cells)))
    agg = longv.groupBy("COLUMN_NAME").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("_h").isNull()).alias("_missing"),
        F.approx_count_distinct("_h", rsd).alias("_distinct"))
    return agg.select(F.lit(table_name).alias("TABLE_NAME"), "COLUMN_NAME",
                      (F.lit(100.0) * F.col("_missing") / F.col("_rows")).alias("MISSING_PERCENT"),
                      F.col("_distinct").cast("double").alias("APPROX_DISTINCT"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    longv = long_values(df, cols).select(
        "COLUMN_NAME", F.coalesce(F.col("D"), F.col("L").cast("double")).alias("V"))
    basic = longv.groupBy("COLUMN_NAME").agg(
        F.count("V").alias("COUNT"), F.avg("V").alias("MEAN"), F.stddev_samp("V").alias("STD"),
        F.min("V").alias("MIN"), F.max("V").alias("MAX"))
    q = interpolated_quantiles(longv, ["COLUMN_NAME"], "V", [(1, 4), (2, 4), (3, 4)])
    quart = q.groupBy("COLUMN_NAME").pivot("_num", [1, 2, 3]).agg(F.first("_q"))
    return basic.join(quart, "COLUMN_NAME", "left").select(
        "COLUMN_NAME", F.col("COUNT").cast("bigint"), "MEAN", "STD", "MIN",
        F.col("1").alias("P25"), F.col("2").alias("P50"), F.col("3").alias("P75"), "MAX")


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose non-key columns equal another row's: (key, GROUP_ROWS).

    NULL matches NULL and NaN matches NaN (Spark's grouping semantics).  Group
    sizes come from a map-side combined aggregation; members are found by a
    null-safe join back, so a very large group never meets one task whole.
    """
    cols = [c for c in df.columns if c != key]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("GROUP_ROWS")).where(
        F.col("GROUP_ROWS") >= 2)
    left = df.alias("r")
    right = groups.alias("g")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in cols]
    return left.join(right, cond, "inner").select(F.col(f"r.{key}").alias(key),
                                                  F.col("g.GROUP_ROWS").cast("bigint"))


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """ROWS, DISTINCT_ROWS and REPEATED_ROWS of a table over all columns, one pass."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.sum("_n").alias("ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS")).select(
        F.lit(table_name).alias("TABLE_NAME"), F.col("ROWS").cast("bigint"),
        F.col("DISTINCT_ROWS").cast("bigint"),
        (F.col("ROWS") - F.col("DISTINCT_ROWS")).cast("bigint").alias("REPEATED_ROWS"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value and their share, largest class first."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("ROWS"))
    # One row per label value: the global window spans a handful of rows.
    share = F.col("ROWS") / F.sum("ROWS").over(Window.partitionBy())
    return counts.select(F.col(label), F.col("ROWS").cast("bigint"),
                         share.alias("SHARE")).orderBy(F.desc("ROWS"), label)


def compare_tables(a: DataFrame, b: DataFrame) -> dict:
    """Row and column counts of two tables and the columns found on one side only."""
    ca, cb = set(a.columns), set(b.columns)
    return {"rows": (a.count(), b.count()), "columns": (len(a.columns), len(b.columns)),
            "only_left": sorted(ca - cb), "only_right": sorted(cb - ca)}
