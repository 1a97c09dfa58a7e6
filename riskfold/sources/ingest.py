"""Ingest: declared-schema reads, NaN to NULL, quarantine of rows without ids.

Each table is written as Parquet under a target folder, replacing any earlier
load (a rerun never doubles rows), and a load report is returned.  The report
counts come from one aggregation per table over the staged input, so a table
is read once for counting and once for writing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.sources.tables import SCHEMAS, SOURCE_TABLES, clean_nans, read_table, scan_csv


def id_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("SK_ID_")]


def nan_cell_count(df: DataFrame) -> F.Column:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    total = F.lit(0).cast("bigint")
    for c in doubles:
        total = total + F.isnan(F.col(c)).cast("bigint")
    return total


def ingest_table(spark: SparkSession, source_dir: str, target_dir: str, name: str) -> DataFrame:
    """Load one table into ``target_dir/<name>`` and ``target_dir/quarantine/<name>``."""
    raw = read_table(spark, source_dir, name, schema=SCHEMAS[name], clean=False)
    ids = id_columns(raw)
    bad = F.lit(False)
    for c in ids:
        bad = bad | F.col(c).isNull()
    staged = raw.select("*", bad.alias("_quarantine"), nan_cell_count(raw).alias("_nans"))
    cleaned = clean_nans(staged.drop("_nans"))
    cleaned.where(~F.col("_quarantine")).drop("_quarantine").write.mode("overwrite").parquet(
        f"{target_dir}/{name}")
    cleaned.where(F.col("_quarantine")).drop("_quarantine").write.mode("overwrite").parquet(
        f"{target_dir}/quarantine/{name}")
    return staged.agg(
        F.count(F.lit(1)).alias("ROWS_READ"),
        F.count_if(~F.col("_quarantine")).alias("ROWS_WRITTEN"),
        F.count_if(F.col("_quarantine")).alias("ROWS_QUARANTINED"),
        F.coalesce(F.sum("_nans"), F.lit(0)).alias("NAN_CELLS"),
    ).select(F.lit(name).alias("TABLE_NAME"), *[F.col(c).cast("bigint") for c in
                                                ["ROWS_READ", "ROWS_WRITTEN", "ROWS_QUARANTINED",
                                                 "NAN_CELLS"]])


def ingest_tables(spark: SparkSession, source_dir: str, target_dir: str,
                  names: Iterable[str] | None = None) -> DataFrame:
    """Load every source table and write the load report to ``target_dir/load_report``."""
    parts = [ingest_table(spark, source_dir, target_dir, n) for n in (names or SOURCE_TABLES)]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report.write.mode("overwrite").parquet(f"{target_dir}/load_report")
    return spark.read.parquet(f"{target_dir}/load_report")


def load_csv_tables(spark: SparkSession, csv_dir: str, target_dir: str,
                    names: Iterable[str] | None = None) -> DataFrame:
    """Load ``<csv_dir>/<name>`` (a CSV file or a folder of them) into ``<target_dir>/<name>`` for every table.

    Returns what arrived, one row per column: see :func:`column_totals`.
    """
    parts = []
    for name in names or SOURCE_TABLES:
        scan_csv(spark, f"{csv_dir}/{name}", SCHEMAS[name]).write.mode("overwrite").parquet(f"{target_dir}/{name}")
        parts.append(column_totals(spark.read.parquet(f"{target_dir}/{name}"), name))
    return reduce(DataFrame.unionByName, parts)


def column_totals(df: DataFrame, name: str) -> DataFrame:
    """(TABLE_NAME, COLUMN_NAME, COLUMN_TYPE, ROWS, MISSING, TOTAL) of every column, in one aggregation.

    TOTAL adds up the values of a column, or the lengths of its texts.
    """
    def total(f: T.StructField) -> F.Column:
        value = F.length(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        return F.coalesce(F.sum(value.cast("double")), F.lit(0.0))

    columns = F.array(*[F.struct(
        F.lit(name).alias("TABLE_NAME"), F.lit(f.name).alias("COLUMN_NAME"), F.lit(f.dataType.simpleString()).alias("COLUMN_TYPE"),
        F.count("*").alias("ROWS"), F.count_if(F.col(f.name).isNull()).alias("MISSING"), total(f).alias("TOTAL"))
        for f in df.schema])
    return df.agg(columns.alias("columns")).select(F.inline("columns"))
