"""Jobs that roll history tables up to applicants.

Every job groups its history table once and left-joins the result to the
applicants, so the work grows linearly with the history and the join is one
row per applicant on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.operators.features import (BUREAU_SUMMARY_COLUMNS, HISTORY_IDS,
                                         bureau_summary_block, debt_credit_ratio, feature_table,
                                         history_means)
from riskfold.operators.rollup import (attach_features, numeric_columns, rollup_category_share,
                                       string_columns)
from riskfold.plans.common import application_keys, applications, table, train_table
from riskfold.sources.tables import HISTORY_PREFIX, KEY, LABEL


#: Monthly statuses of a credit at other lenders: closed, unknown, and how late payments are.
BALANCE_STATUSES = ("C", "X", "0", "1", "2", "3", "4", "5")


def debt_ratio_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label among training applicants whose debt exceeds half their credit.

    The ratio is total bureau debt over total bureau credit (missing amounts
    read as 0, a zero denominator as ratio 0).  An applicant without bureau
    rows has ratio 0, so an inner join with the per-applicant ratios keeps
    exactly the applicants that can pass the filter.
    """
    ratio = debt_credit_ratio(table(spark, data_dir, "bureau").select(
        KEY, "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"))
    kept = (train_table(spark, data_dir).select(KEY, LABEL)
            .join(ratio.where(F.col("DEBT_CREDIT_RATIO") > 0.5), KEY, "inner"))
    per_class = kept.groupBy(LABEL).agg(F.count(F.lit(1)).alias("APPLICANTS"))
    # One row per label value: the global window spans at most a handful of rows.
    total = F.sum("APPLICANTS").over(Window.partitionBy())
    return per_class.select(
        F.col(LABEL).cast("int").alias(LABEL),
        F.col("APPLICANTS").cast("bigint"),
        (F.lit(100.0) * F.col("APPLICANTS") / total).alias("PERCENT"),
    )


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: bureau loan count and types, totals and ratios of totals."""
    block = bureau_summary_block(table(spark, data_dir, "bureau"))
    out = attach_features(application_keys(spark, data_dir), block, KEY)
    return out.select(
        KEY,
        F.col("BUREAU_LOAN_COUNT").cast("bigint"),
        F.col("BUREAU_LOAN_TYPES").cast("bigint"),
        *[F.col(c).cast("double") for c in BUREAU_SUMMARY_COLUMNS[2:]],
    )


def _means_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    block = history_means(table(spark, data_dir, name), name)
    out = attach_features(application_keys(spark, data_dir), block, KEY)
    return out.select(KEY, *[F.col(c).cast("double") for c in block.columns if c != KEY])


def bureau_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric bureau column per applicant, 0 without history."""
    return _means_job(spark, data_dir, "bureau")


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of earlier applications and means of their numeric columns per applicant."""
    child = table(spark, data_dir, "previous_application")
    prefix = HISTORY_PREFIX["previous_application"]
    cols = numeric_columns(child, [KEY, *HISTORY_IDS["previous_application"]])
    block = child.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("PREV_APP_COUNT"),
        *[F.avg(c).cast("double").alias(prefix + c) for c in cols])
    out = attach_features(application_keys(spark, data_dir), block, KEY)
    return out.select(KEY, F.col("PREV_APP_COUNT").cast("bigint"),
                      *[F.col(prefix + c).cast("double") for c in cols])


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric point-of-sale and cash balance column per applicant."""
    return _means_job(spark, data_dir, "pos_cash_balance")


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric instalment payment column per applicant.

    The hot applicant is absorbed by map-side partial aggregation: every map
    task ships one partial (sum, count) row per applicant, however many
    payments it holds.
    """
    return _means_job(spark, data_dir, "installments_payments")


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric credit card balance column per applicant."""
    return _means_job(spark, data_dir, "credit_card_balance")


def _shares_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    child = table(spark, data_dir, name)
    cols = string_columns(child, [KEY, *HISTORY_IDS[name]])
    return rollup_category_share(child, KEY, cols)


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's bureau rows at each level of each category column."""
    return _shares_job(spark, data_dir, "bureau")


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's earlier applications at each category level."""
    return _shares_job(spark, data_dir, "previous_application")


def pos_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's point-of-sale rows at each category level."""
    return _shares_job(spark, data_dir, "pos_cash_balance")


def card_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's card statements at each category level."""
    return _shares_job(spark, data_dir, "credit_card_balance")


def bureau_balance_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each bureau credit's months at every status, averaged per applicant, 0 without months."""
    names = {status: f"BALANCE_STATUS_{status}" for status in BALANCE_STATUSES}
    shares = [F.avg(F.col("STATUS").eqNullSafe(F.lit(s)).cast("int")).alias(name) for s, name in names.items()]
    credits = table(spark, data_dir, "bureau_balance").groupBy("SK_ID_BUREAU").agg(*shares)
    # bureau may repeat a credit's row
    owners = table(spark, data_dir, "bureau").groupBy("SK_ID_BUREAU").agg(F.min(KEY).alias(KEY))
    block = owners.join(credits, "SK_ID_BUREAU").groupBy(KEY).agg(*[F.avg(name).alias(name) for name in names.values()])
    return attach_features(application_keys(spark, data_dir), block, KEY)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late rows and most days late per applicant in each payment history, 0 without any."""
    days_late = {
        "installments_payments": F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"),
        "pos_cash_balance": F.col("SK_DPD"),
        "credit_card_balance": F.col("SK_DPD"),
        "bureau": F.col("CREDIT_DAY_OVERDUE"),
    }
    out = application_keys(spark, data_dir)
    for name, days in days_late.items():
        prefix = HISTORY_PREFIX[name]
        block = table(spark, data_dir, name).groupBy(KEY).agg(
            F.avg((days > 0).cast("int")).alias(f"{prefix}LATE_SHARE"),
            F.greatest(F.max(days), F.lit(0)).cast("double").alias(f"{prefix}MAX_DAYS_LATE"))
        out = attach_features(out, block, KEY)
    return out
