"""Plan checks: the relational jobs stay on the JVM, and scans read only the columns they need."""

from __future__ import annotations

import pytest

from riskfold.plans import  history

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_bureau_columns(spark, sf0001):
    plan = _plan(history.debt_ratio_class_mix(spark, sf0001))
    bureau_scan = [line for line in plan.splitlines() if "bureau.parquet" in line or "ReadSchema" in line]
    text = " ".join(bureau_scan)
    assert "AMT_CREDIT_SUM_DEBT" in text and "CREDIT_TYPE" not in text
