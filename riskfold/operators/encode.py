"""Encoding: yes/no flags, and the levels of text columns as a table.

The level table stays distributed; :mod:`riskfold.operators.sparse` turns it
into indicators, so a column may have any number of levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.expressions import flag_map
from riskfold.operators.ranking import row_positions
from riskfold.operators.rollup import unpivot_levels

# Yes/no columns of the applicant tables and their (yes, no) spellings.
FLAG_COLUMNS: dict[str, tuple[str, str]] = {
    "FLAG_OWN_CAR": ("Y", "N"),
    "FLAG_OWN_REALTY": ("Y", "N"),
    "EMERGENCYSTATE_MODE": ("Yes", "No"),
}


def flag_columns(df: DataFrame, flags: Mapping[str, tuple[str, str]] = FLAG_COLUMNS) -> list[Column]:
    return [flag_map(c, yes, no).alias(c) for c, (yes, no) in flags.items() if c in df.columns]


def map_flags(df: DataFrame, flags: Mapping[str, tuple[str, str]] = FLAG_COLUMNS) -> DataFrame:
    """Each table mapped from its own values: yes -> 1, no -> 0, else NULL."""
    mapped = {c: flag_map(c, yes, no) for c, (yes, no) in flags.items() if c in df.columns}
    return df.select(*[mapped[c].alias(c) if c in mapped else F.col(c) for c in df.columns])


def level_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL (COLUMN_NAME, LEVEL) with LEVEL_RANK by code point."""
    if not cols:
        return df.sparkSession.createDataFrame([], "COLUMN_NAME string, LEVEL string, LEVEL_RANK int")
    levels = (unpivot_levels(df.select(*cols).withColumn("_k", F.lit(0)), "_k", list(cols))
              .where(F.col("LEVEL").isNotNull()).select("COLUMN_NAME", "LEVEL").distinct())
    # Strings order by their UTF-8 bytes, which is code-point order.
    placed = row_positions(levels, ["COLUMN_NAME"], ["LEVEL"])
    return placed.select("COLUMN_NAME", "LEVEL", (F.col("_pos") + 1).cast("int").alias("LEVEL_RANK"))


def indicator_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(COLUMN_NAME, LEVEL) of the levels that get an indicator: all but each column's first."""
    return level_table(df, cols).where("LEVEL_RANK > 1").select("COLUMN_NAME", "LEVEL")
