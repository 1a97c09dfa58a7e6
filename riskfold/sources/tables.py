"""Declared schemas and loaders for the loan data set.

Every source table is read against a declared schema, never inferred.  Double
columns are cleaned at ingest: Spark treats NaN as a number (it sorts above
every value and poisons ``avg``), so NaN becomes SQL NULL before any operator
sees it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
INT = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Applicant columns in stored order; the test table has the same columns minus TARGET.
_APPLICATION_FEATURES: list[tuple[str, T.DataType]] = [
    ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S), ("FLAG_OWN_CAR", S), ("FLAG_OWN_REALTY", S),
    ("CNT_CHILDREN", L), ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D),
    ("AMT_GOODS_PRICE", D), ("NAME_TYPE_SUITE", S), ("NAME_INCOME_TYPE", S),
    ("NAME_EDUCATION_TYPE", S), ("NAME_FAMILY_STATUS", S), ("NAME_HOUSING_TYPE", S),
    ("REGION_POPULATION_RELATIVE", D), ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L),
    ("DAYS_REGISTRATION", L), ("DAYS_ID_PUBLISH", L), ("OWN_CAR_AGE", D), ("FLAG_MOBIL", L),
    ("FLAG_EMP_PHONE", L), ("FLAG_WORK_PHONE", L), ("FLAG_PHONE", L), ("FLAG_EMAIL", L),
    ("OCCUPATION_TYPE", S), ("CNT_FAM_MEMBERS", D), ("REGION_RATING_CLIENT", L),
    ("WEEKDAY_APPR_PROCESS_START", S), ("HOUR_APPR_PROCESS_START", L), ("ORGANIZATION_TYPE", S),
    ("EXT_SOURCE_1", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D), ("APARTMENTS_AVG", D),
    ("TOTALAREA_MODE", D), ("EMERGENCYSTATE_MODE", S), ("OBS_30_CNT_SOCIAL_CIRCLE", D),
    ("DEF_30_CNT_SOCIAL_CIRCLE", D), ("DAYS_LAST_PHONE_CHANGE", L), ("FLAG_DOCUMENT_3", L),
    ("AMT_REQ_CREDIT_BUREAU_HOUR", D), ("AMT_REQ_CREDIT_BUREAU_DAY", D),
    ("AMT_REQ_CREDIT_BUREAU_WEEK", D), ("AMT_REQ_CREDIT_BUREAU_MON", D),
    ("AMT_REQ_CREDIT_BUREAU_QRT", D), ("AMT_REQ_CREDIT_BUREAU_YEAR", D),
]

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(("SK_ID_CURR", L), ("TARGET", INT), *_APPLICATION_FEATURES),
    "application_test": _schema(("SK_ID_CURR", L), *_APPLICATION_FEATURES),
    "bureau": _schema(
        ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
        ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", D),
        ("DAYS_ENDDATE_FACT", D), ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", L),
        ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D),
        ("AMT_CREDIT_SUM_OVERDUE", D), ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", L),
        ("AMT_ANNUITY", D),
    ),
    "bureau_balance": _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S)),
    "previous_application": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
        ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_DOWN_PAYMENT", D), ("AMT_GOODS_PRICE", D),
        ("WEEKDAY_APPR_PROCESS_START", S), ("HOUR_APPR_PROCESS_START", L),
        ("FLAG_LAST_APPL_PER_CONTRACT", S), ("NFLAG_LAST_APPL_IN_DAY", L),
        ("RATE_DOWN_PAYMENT", D), ("NAME_CASH_LOAN_PURPOSE", S), ("NAME_CONTRACT_STATUS", S),
        ("DAYS_DECISION", L), ("NAME_PAYMENT_TYPE", S), ("CODE_REJECT_REASON", S),
        ("NAME_CLIENT_TYPE", S), ("NAME_GOODS_CATEGORY", S), ("NAME_PORTFOLIO", S),
        ("NAME_PRODUCT_TYPE", S), ("CHANNEL_TYPE", S), ("SELLERPLACE_AREA", L),
        ("NAME_SELLER_INDUSTRY", S), ("CNT_PAYMENT", D), ("NAME_YIELD_GROUP", S),
        ("PRODUCT_COMBINATION", S), ("DAYS_FIRST_DUE", D), ("DAYS_TERMINATION", D),
        ("NFLAG_INSURED_ON_APPROVAL", D),
    ),
    "pos_cash_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
        ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L),
        ("SK_DPD_DEF", L),
    ),
    "installments_payments": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
        ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
        ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
    ),
    "credit_card_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
        ("AMT_CREDIT_LIMIT_ACTUAL", L), ("AMT_DRAWINGS_ATM_CURRENT", D),
        ("AMT_DRAWINGS_CURRENT", D), ("AMT_DRAWINGS_POS_CURRENT", D),
        ("AMT_INST_MIN_REGULARITY", D), ("AMT_PAYMENT_CURRENT", D),
        ("AMT_PAYMENT_TOTAL_CURRENT", D), ("AMT_RECEIVABLE_PRINCIPAL", D),
        ("AMT_TOTAL_RECEIVABLE", D), ("CNT_DRAWINGS_CURRENT", L),
        ("CNT_INSTALMENT_MATURE_CUM", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L),
        ("SK_DPD_DEF", L),
    ),
}

# Column-name prefixes of each history table's rollup features.
HISTORY_PREFIX = {
    "bureau": "BUREAU_",
    "previous_application": "PREV_",
    "pos_cash_balance": "POS_",
    "installments_payments": "INSTA_",
    "credit_card_balance": "CREDIT_",
}

KEY = "SK_ID_CURR"
LABEL = "TARGET"
SOURCE_TABLES = list(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_nans(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double or float column in one projection."""
    return df.select(
        *[
            nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names, order and types all agree."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(f"{name}: missing or retyped {missing}; unexpected {extra}")


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    clean: bool = True,
) -> DataFrame:
    """Read one Parquet table, checking it against its declared schema.

    Only the file footer is consulted for the check; the scan itself stays
    lazy so column pruning and filter pushdown still reach Parquet.
    """
    declared = schema or SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    check_schema(df.schema, declared, name)
    return clean_nans(df) if clean else df


def load_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str] | None = None, clean: bool = True
) -> dict[str, DataFrame]:
    """Lazy, schema-checked scans of the named tables of one data-set folder."""
    return {n: read_table(spark, base_dir, n, clean=clean) for n in (names or SOURCE_TABLES)}


#: Spellings of a missing value in CSV files, besides the empty field.
MISSING_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                  "NA", "NULL", "NaN", "n/a", "nan", "null")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             missing: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Read UTF-8 CSV files with a header that names the columns of ``schema`` in order.

    Quoted fields may hold commas, line breaks and doubled quotes.  Fields are
    read as text first, so that any missing-value token becomes NULL before
    the cast; other text stays as it is, outer spaces included.
    """
    raw = spark.read.csv(path, schema=T.StructType([T.StructField(f.name, T.StringType()) for f in schema]),
                         header=True, enforceSchema=False, multiLine=True, lineSep="\n", escape='"')
    tokens = ["", *missing]
    return raw.select(*[F.when(~F.col(f.name).isin(tokens), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])
