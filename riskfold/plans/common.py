"""Shared inputs of the jobs: schema-checked, NaN-cleaned scans of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.features import stack_applications
from riskfold.sources.tables import KEY, read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "application_train")


def test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "application_test")


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both applicant tables stacked with a ``SPLIT`` tag ("train" / "test")."""
    return stack_applications(train_table(spark, data_dir), test_table(spark, data_dir))


def application_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SK_ID_CURR) of every application in both tables."""
    return (train_table(spark, data_dir).select(KEY)
            .unionByName(test_table(spark, data_dir).select(KEY)))


def feature_columns(df: DataFrame, first: str = "NAME_CONTRACT_TYPE",
                    last: str = "AMT_REQ_CREDIT_BUREAU_YEAR") -> list[str]:
    """The run of columns from ``first`` to ``last``, both ends included."""
    cols = df.columns
    return cols[cols.index(first): cols.index(last) + 1]


def with_split(df: DataFrame, split: str) -> DataFrame:
    return df.withColumn("SPLIT", F.lit(split))
