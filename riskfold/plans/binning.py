"""Jobs that bin training features and rank them by weight of evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import binning, drift, woe
from riskfold.plans.common import test_table, train_table
from riskfold.sources.tables import KEY, LABEL

IV_THRESHOLD = 0.02


def _continuous(spark: SparkSession, data_dir: str):
    """(train, continuous feature names, their value table) from one pass over the rows."""
    train = train_table(spark, data_dir)
    values = binning.value_table(train, binning.numeric_columns(train, [KEY, LABEL]), LABEL)
    cols = binning.continuous_from_values(values)
    return train, cols, values.where(F.col("VAR_NAME").isin(cols))


def quantile_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact twenty-bin equal-frequency edges of every continuous training feature."""
    _, _, values = _continuous(spark, data_dir)
    return binning.quantile_edges(values, 20).withColumnRenamed("VAR_NAME", "COLUMN_NAME")


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate twenty-bin edges in one pass over the rows, for very large inputs."""
    train = train_table(spark, data_dir)
    longv = binning.long_numeric(train, binning.numeric_columns(train, [KEY, LABEL]), LABEL)
    return binning.approx_edges(longv, 20).withColumnRenamed("VAR_NAME", "COLUMN_NAME")


def bin_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of bin mean and event rate for every usable candidate binning."""
    _, _, values = _continuous(spark, data_dir)
    ct = binning.build_cells(values, 20)
    return binning.rank_correlation(binning.usable_binnings(binning.candidate_bins(ct)))


def monotone_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finest monotone equal-frequency binning of each continuous feature, or the fallback."""
    _, _, values = _continuous(spark, data_dir)
    chosen = binning.monotone_bins(binning.build_cells(values, 20))
    return chosen.select(F.col("VAR_NAME").alias("COLUMN_NAME"), "BINS", "BIN", "LOWER", "UPPER",
                         F.col("COUNT").cast("bigint"), F.col("EVENTS").cast("bigint"))


def bin_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monotone bin of every training application for every continuous feature."""
    train, cols, values = _continuous(spark, data_dir)
    ct = binning.build_cells(values, 20)
    chosen = binning.monotone_bins(ct)
    longv = binning.long_numeric(train, cols, LABEL, key=KEY)
    return binning.assign_bins(longv, ct, chosen, KEY)


def woe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE and IV of every continuous training feature over its monotone bins."""
    _, _, values = _continuous(spark, data_dir)
    return woe.woe_from_values(values)


def woe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE and IV of every categorical training feature, one bin per value."""
    train, cont, _ = _continuous(spark, data_dir)
    cats = [c for c in train.columns if c not in (KEY, LABEL) and c not in set(cont)]
    return woe.woe_categorical(train, cats, LABEL)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training feature routed to numeric or categorical binning, stacked."""
    return woe.woe_table(train_table(spark, data_dir), LABEL, [KEY])


def iv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One information value per training feature, in name order."""
    return woe.iv_summary(woe_table(spark, data_dir))


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features whose information value exceeds 0.02."""
    return woe.select_by_iv(iv_summary(spark, data_dir), IV_THRESHOLD)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every feature from the training to the test applications, over the training bins."""
    train, _, values = _continuous(spark, data_dir)
    test = test_table(spark, data_dir)
    inner = binning.quantile_edges(values, 20).where(F.col("EDGE_INDEX").between(1, 19))
    cuts = {r[0]: r[1] for r in inner.groupBy(binning.FEATURE).agg(F.collect_set("EDGE")).collect()}
    return drift.population_stability(train, test, [c for c in test.columns if c != KEY], cuts)
