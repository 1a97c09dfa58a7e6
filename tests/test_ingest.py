"""Ingest: declared schemas, quarantine and idempotent reloads."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from riskfold.sources import tables
from riskfold.sources.ingest import column_totals, ingest_tables


def test_ingest_report_and_rerun(spark, odd_dir, tmp_path):
    target = str(tmp_path / "load")
    first = {r["TABLE_NAME"]: r for r in ingest_tables(spark, odd_dir, target).collect()}
    assert set(first) == set(tables.SOURCE_TABLES)
    for r in first.values():
        assert r["ROWS_READ"] == r["ROWS_WRITTEN"] + r["ROWS_QUARANTINED"]
    counts = {t: spark.read.parquet(f"{target}/{t}").count() for t in tables.SOURCE_TABLES}
    ingest_tables(spark, odd_dir, target)
    assert counts == {t: spark.read.parquet(f"{target}/{t}").count() for t in tables.SOURCE_TABLES}
    bureau = spark.read.parquet(f"{target}/bureau")
    assert bureau.where("isnan(AMT_CREDIT_SUM_LIMIT)").count() == 0


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bureau.parquet")
    spark.createDataFrame([(1, "x")], "SK_ID_CURR bigint, CREDIT_TYPE string").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, str(tmp_path), "bureau")


def test_scan_csv(spark, tmp_path):
    path = tmp_path / "made_up.csv"
    path.write_bytes('n,x,t\n1,2.5," a ""b"", c\nd\r\n"\n,NaN,<NA>\n3,1e3,NONE\n4,"",é\n'.encode())
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("t", T.StringType())])
    got = tables.scan_csv(spark, str(path), schema)
    assert [tuple(r) for r in got.collect()] == [(1, 2.5, ' a "b", c\nd\r\n'), (None, None, None), (3, 1000.0, "NONE"), (4, None, "é")]
    assert [tuple(r) for r in column_totals(got, "T").collect()] == [
        ("T", "n", "bigint", 4, 1, 8.0), ("T", "x", "double", 4, 2, 1002.5), ("T", "t", "string", 4, 1, 18.0)]
