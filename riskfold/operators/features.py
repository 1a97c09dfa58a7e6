"""Feature blocks: applicant ratios and one rollup block per history table.

``feature_table`` stacks train and test applicants with a split tag, so every
rollup is computed once and joined once for both (the tables share the key).
All joins are on ``SK_ID_CURR``; Spark keeps the hash partitioning of the
first sort-merge join for the following ones, or broadcasts a block when AQE
measures it small.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.expressions import (comparison_flag, percent_ratio, ratio_or_zero,
                                            zero_if_null)
from riskfold.operators.rollup import attach_features, mean_aggs, numeric_columns, string_columns
from riskfold.operators.sparse import share_rows
from riskfold.sources.tables import HISTORY_PREFIX, KEY, LABEL

APPLICATION_RATIOS = ["Credit_flag", "Percent_Days_employed", "Annuity_as_percent_income",
                      "Credit_as_percent_income"]

# Ids that are never features of a history table.
HISTORY_IDS = {
    "bureau": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_PREV"],
    "pos_cash_balance": ["SK_ID_PREV"],
    "installments_payments": ["SK_ID_PREV"],
    "credit_card_balance": ["SK_ID_PREV"],
}


def application_ratio_columns() -> list[Column]:
    """The four derived applicant features.

    A ratio is NULL when an input is NULL or its divisor is 0; the flag is
    false when either side is missing.
    """
    return [
        comparison_flag("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("Credit_flag"),
        percent_ratio("DAYS_EMPLOYED", "DAYS_BIRTH").alias("Percent_Days_employed"),
        percent_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("Annuity_as_percent_income"),
        percent_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("Credit_as_percent_income"),
    ]


def application_features(app: DataFrame) -> DataFrame:
    """Append the derived ratios to an applicant table."""
    return app.select("*", *application_ratio_columns())


def bureau_totals(bureau: DataFrame, key: str = KEY) -> list[Column]:
    """Bureau loan count, distinct types, three totals and the two ratios of totals.

    Totals read missing amounts as 0; a zero denominator gives ratio 0.
    """
    credit = F.sum(zero_if_null("AMT_CREDIT_SUM"))
    debt = F.sum(zero_if_null("AMT_CREDIT_SUM_DEBT"))
    overdue = F.sum(zero_if_null("AMT_CREDIT_SUM_OVERDUE"))
    return [
        F.count("SK_ID_BUREAU").alias("BUREAU_LOAN_COUNT"),
        F.count_distinct("CREDIT_TYPE").alias("BUREAU_LOAN_TYPES"),
        credit.cast("double").alias("TOTAL_CREDIT_SUM"),
        debt.cast("double").alias("TOTAL_CREDIT_SUM_DEBT"),
        overdue.cast("double").alias("TOTAL_CUSTOMER_OVERDUE"),
        ratio_or_zero(debt, credit).alias("DEBT_CREDIT_RATIO"),
        ratio_or_zero(overdue, debt).alias("OVERDUE_DEBT_RATIO"),
    ]


BUREAU_SUMMARY_COLUMNS = ["BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES", "TOTAL_CREDIT_SUM",
                          "TOTAL_CREDIT_SUM_DEBT", "TOTAL_CUSTOMER_OVERDUE",
                          "DEBT_CREDIT_RATIO", "OVERDUE_DEBT_RATIO"]


def bureau_summary_block(bureau: DataFrame, key: str = KEY) -> DataFrame:
    return bureau.groupBy(key).agg(*bureau_totals(bureau, key))


def debt_credit_ratio(bureau: DataFrame, key: str = KEY) -> DataFrame:
    """Per applicant: total debt over total credit, missing read as 0, 0/0 as 0."""
    credit = F.sum(zero_if_null("AMT_CREDIT_SUM"))
    debt = F.sum(zero_if_null("AMT_CREDIT_SUM_DEBT"))
    return bureau.groupBy(key).agg(ratio_or_zero(debt, credit).alias("DEBT_CREDIT_RATIO"))


def history_means(child: DataFrame, table: str, key: str = KEY) -> DataFrame:
    """Mean of every numeric column but the ids, as double, prefixed by table."""
    prefix = HISTORY_PREFIX[table]
    cols = numeric_columns(child, [key, *HISTORY_IDS[table]])
    return child.groupBy(key).agg(*[F.avg(c).cast("double").alias(prefix + c) for c in cols])


SHARE_TABLES = ["bureau", "previous_application", "pos_cash_balance", "credit_card_balance"]


def history_block(child: DataFrame, table: str, key: str = KEY) -> DataFrame:
    """Means and totals of one history table in one grouped aggregation."""
    extra: list[Column] = []
    if table == "bureau":
        extra = bureau_totals(child, key)
    elif table == "previous_application":
        extra = [F.count(F.lit(1)).alias("PREV_APP_COUNT")]
    numbers = numeric_columns(child, [key, *HISTORY_IDS[table]])
    return child.groupBy(key).agg(*mean_aggs(numbers, HISTORY_PREFIX[table]), *extra)


def history_shares(children: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """(key, VAR_NAME, X): the share of each applicant's history rows at every level of every text column."""
    return reduce(DataFrame.unionByName, (
        share_rows(children[table], key, string_columns(children[table], [key, *HISTORY_IDS[table]]), HISTORY_PREFIX[table])
        for table in SHARE_TABLES))


def stack_applications(train: DataFrame, test: DataFrame, label: str = LABEL) -> DataFrame:
    """Union of both applicant tables with ``SPLIT``; test rows get a NULL label."""
    test_l = test.withColumn(label, F.lit(None).cast(train.schema[label].dataType))
    cols = [KEY, "SPLIT", label] + [c for c in train.columns if c not in (KEY, label)]
    return (train.withColumn("SPLIT", F.lit("train")).select(*cols)
            .unionByName(test_l.withColumn("SPLIT", F.lit("test")).select(*cols)))


def feature_table(applications: DataFrame, children: Mapping[str, DataFrame],
                  key: str = KEY) -> DataFrame:
    """One row per applicant: applicant columns, ratios, and means and totals of every history table.

    ``applications`` is the stacked (or a single) applicant table; rollups are
    left-joined and absent history reads as 0.
    """
    out = application_features(applications)
    for table in HISTORY_PREFIX:
        if table in children:
            out = attach_features(out, history_block(children[table], table, key), key)
    return out
