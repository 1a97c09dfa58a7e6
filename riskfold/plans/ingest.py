"""The ingest job: stores clean copies of the eight source tables in the work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.session import job_dir
from riskfold.sources.ingest import ingest_tables as load_all


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables of ``data_dir`` into ``<work folder>/ingest``; return the report."""
    return load_all(spark, data_dir, job_dir(spark, "ingest"))
