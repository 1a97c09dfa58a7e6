"""History rollups against their reference SQL, plus worked cases."""

from __future__ import annotations

import pytest

from riskfold.operators.features import bureau_summary_block
from riskfold.operators.rollup import attach_features, rollup_category_share

JOBS = [
    "debt_ratio_class_mix",
    "bureau_summary",
    "bureau_numeric_means",
    "previous_features",
    "pos_features",
    "installment_features",
    "card_features",
    "bureau_category_shares",
    "previous_category_shares",
    "pos_category_shares",
    "card_category_shares",
    "bureau_balance_status_shares",
    "lateness_profile",
]


def test_bureau_worked_case(spark):
    rows = [
        (1, 10, "card", 100.0, 50.0, 5.0),
        (1, 11, "car", 300.0, None, 0.0),
        (1, 12, None, None, 50.0, None),
        (2, 20, "card", 0.0, 40.0, 0.0),
        (3, 30, "card", None, None, 7.0),
    ]
    bureau = spark.createDataFrame(
        rows, "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_TYPE string, AMT_CREDIT_SUM double, "
              "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_OVERDUE double")
    parents = spark.createDataFrame([(i,) for i in range(1, 5)], "SK_ID_CURR bigint")
    out = attach_features(parents, bureau_summary_block(bureau), "SK_ID_CURR")
    got = {r["SK_ID_CURR"]: r for r in out.collect()}
    assert got[1]["BUREAU_LOAN_COUNT"] == 3 and got[1]["BUREAU_LOAN_TYPES"] == 2
    assert got[1]["DEBT_CREDIT_RATIO"] == pytest.approx(0.25)
    assert got[1]["OVERDUE_DEBT_RATIO"] == pytest.approx(0.05)
    for i in (2, 3, 4):
        assert got[i]["DEBT_CREDIT_RATIO"] == 0 and got[i]["OVERDUE_DEBT_RATIO"] == 0
    assert got[4]["BUREAU_LOAN_COUNT"] == 0


def test_shares_keep_null_rows_in_denominator(spark):
    child = spark.createDataFrame(
        [(1, "Active"), (1, "active"), (1, None), (2, "Closed")], "SK_ID_CURR bigint, S string")
    got = {(r[0], r[2]): r[3] for r in rollup_category_share(child, "SK_ID_CURR", ["S"]).collect()}
    assert got == {(1, "Active"): pytest.approx(1 / 3), (1, "active"): pytest.approx(1 / 3),
                   (2, "Closed"): 1.0}
