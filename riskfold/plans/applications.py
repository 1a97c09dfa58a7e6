"""Jobs over the applicant tables: profiling, cleaning, encoding, splits, weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.expressions import days_to_years
from riskfold.operators import clean, encode, profile, sparse, split
from riskfold.operators.features import application_ratio_columns
from riskfold.operators.metrics import grouped_auc
from riskfold.operators.rollup import numeric_columns, string_columns
from riskfold.plans.common import applications, feature_columns, table, test_table, train_table
from riskfold.sources.tables import KEY, LABEL, SOURCE_TABLES, read_table

DAY_COLUMNS = ["DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH",
               "DAYS_LAST_PHONE_CHANGE"]
HISTORY_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "installments_payments", "credit_card_balance"]


# ---------------------------------------------------------------- labels and splits

def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications per label value, largest class first."""
    out = profile.class_counts(train_table(spark, data_dir), LABEL)
    return out.select(F.col(LABEL).cast("int"), "ROWS", "SHARE")


def positive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority over minority class count: the weight of positive rows when boosting."""
    return split.class_ratio(train_table(spark, data_dir), LABEL)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weight n / (k * n_c) for every training row."""
    out = split.balanced_weights(train_table(spark, data_dir).select(KEY, LABEL), LABEL)
    return out.select(KEY, F.col(LABEL).cast("int"), "WEIGHT")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """80/20 split of training applications by a seeded hash of the id."""
    return split.holdout_split(train_table(spark, data_dir).select(KEY), KEY, seed)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Three label-stratified folds over the training split."""
    rows = split.holdout_split(train_table(spark, data_dir).select(KEY, LABEL), KEY, seed)
    rows = rows.where(F.col("SPLIT") == "train").drop("SPLIT")
    return split.stratified_folds(rows, KEY, LABEL, 3, seed).select(
        KEY, F.col(LABEL).cast("int"), "FOLD")


# ---------------------------------------------------------------- profiles

def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent per training column, worst first."""
    return profile.missing_report(train_table(spark, data_dir))


def profile_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percent (whole numbers), distinct values and type of every feature column."""
    apps = applications(spark, data_dir)
    return profile.profile_columns(apps, feature_columns(apps), decimals=0)


def _filled_counts(spark: SparkSession, data_dir: str):
    apps = applications(spark, data_dir)
    cols = feature_columns(apps)
    fills = clean.text_fills(apps, cols)
    counts = clean.distinct_after_fill(apps, cols, fills).persist()
    return apps, cols, counts


def low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns with at most 30 distinct values after the constant fill."""
    _, _, counts = _filled_counts(spark, data_dir)
    return clean.low_cardinality(counts, 30)


def profile_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile after fill, category treatment and one indicator per level.

    Everything follows from the distinct values of each filled column: a
    numeric column keeps its distinct count; a category column becomes one int
    indicator per level, which has two values unless the level is the only one.
    """
    apps, cols, counts = _filled_counts(spark, data_dir)
    kinds = {c: apps.schema[c].dataType.simpleString() for c in cols}
    card = counts.groupBy("COLUMN_NAME").agg(F.count(F.lit(1)).alias("_k"))
    with_card = counts.join(F.broadcast(card), "COLUMN_NAME")
    is_cat = (F.col("_k") <= 30) | (F.col("S").isNotNull())
    text = F.coalesce(F.col("S"), F.col("L").cast("string"), F.col("D").cast("string"))
    indicators = with_card.where(is_cat).select(
        F.concat(F.col("COLUMN_NAME"), F.lit("_"), text).alias("COLUMN_NAME"),
        F.lit(0.0).alias("MISSING_PERCENT"),
        F.when(F.col("_k") == 1, F.lit(1)).otherwise(F.lit(2)).cast("bigint").alias("DISTINCT_VALUES"),
        F.lit("int").alias("DATA_TYPE"))
    types = spark.createDataFrame(list(kinds.items()), "COLUMN_NAME string, DATA_TYPE string")
    numeric = (card.where(F.col("_k") > 30).join(F.broadcast(types), "COLUMN_NAME")
               .where(F.col("DATA_TYPE") != "string")
               .select("COLUMN_NAME", F.lit(0.0).alias("MISSING_PERCENT"),
                       F.col("_k").cast("bigint").alias("DISTINCT_VALUES"), "DATA_TYPE"))
    return numeric.unionByName(indicators)


def high_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training columns with more than 1000 distinct non-missing values."""
    train = train_table(spark, data_dir)
    cols = [c for c in train.columns if c not in (KEY, LABEL)]
    stats = profile.distinct_and_missing(profile.column_value_counts(train, cols))
    return stats.select("COLUMN_NAME", F.col("DISTINCT_VALUES").cast("bigint"),
                        (F.col("DISTINCT_VALUES") > 1000).alias("SELECTED"))


def describe_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the day offsets in years."""
    train = train_table(spark, data_dir)
    years = train.select(*[days_to_years(c).alias(c) for c in DAY_COLUMNS])
    return profile.describe_columns(years, DAY_COLUMNS)


def duplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications equal to another one in every column but the id.

    Read without the NaN clean-up so NaN matches only NaN.
    """
    raw = read_table(spark, data_dir, "application_train", clean=False)
    return profile.duplicate_rows(raw, KEY)


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each history table."""
    parts = [profile.repeated_rows(read_table(spark, data_dir, t, clean=False), t)
             for t in HISTORY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact missing percent and approximate distinct count of every column of every table."""
    parts = [profile.approx_profile(table(spark, data_dir, t), t) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each numeric training column used alone as a default score."""
    train = train_table(spark, data_dir)
    cols = numeric_columns(train, [KEY, LABEL])
    entries = F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"),
                                 F.col(c).cast("double").alias("V")) for c in cols])
    longv = train.select(LABEL, F.inline(entries))
    names = spark.createDataFrame([(c,) for c in cols], "COLUMN_NAME string")
    found = names.join(grouped_auc(longv, ["COLUMN_NAME"], "V", LABEL), "COLUMN_NAME", "left")
    return found.fillna(0, ["ROWS", "POSITIVES"])  # a column without any value has no AUC


# ---------------------------------------------------------------- cleaning

def filled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables stacked, numbers filled with 10000 and text with "N" (or "10000")."""
    apps = applications(spark, data_dir)
    cols = feature_columns(apps)
    return clean.fill_constant(apps, cols, clean.text_fills(apps, cols))


def employment_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAYS_EMPLOYED with the training maximum (the placeholder) blanked in both tables."""
    sentinel = clean.fit_sentinel(train_table(spark, data_dir), "DAYS_EMPLOYED")
    apps = applications(spark, data_dir).select(KEY, "SPLIT", "DAYS_EMPLOYED")
    out = clean.null_sentinel(apps, "DAYS_EMPLOYED", sentinel)
    return out.select(KEY, "SPLIT", F.col("DAYS_EMPLOYED").cast("bigint"),
                      F.lit(sentinel).cast("bigint").alias("SENTINEL"))


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four derived applicant features, placeholder employment blanked first."""
    sentinel = clean.fit_sentinel(train_table(spark, data_dir), "DAYS_EMPLOYED")
    apps = clean.null_sentinel(applications(spark, data_dir), "DAYS_EMPLOYED", sentinel)
    return apps.select(KEY, "SPLIT", *application_ratio_columns())


# ---------------------------------------------------------------- encoding

def flag_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/no flags of each table as 1, 0 or NULL, each table mapped from its own values."""
    apps = applications(spark, data_dir)
    return apps.select(KEY, "SPLIT", *encode.flag_columns(apps))


def _category_columns(df: DataFrame) -> list[str]:
    return string_columns(df, [KEY, LABEL, *encode.FLAG_COLUMNS])


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vocabulary of the training string columns; first level dropped."""
    train, test = train_table(spark, data_dir), test_table(spark, data_dir)
    cols = _category_columns(train)
    levels = encode.level_table(train, cols)
    test_levels = encode.level_table(test, cols).select(
        "COLUMN_NAME", "LEVEL", F.lit(True).alias("IN_TEST"))
    return levels.join(test_levels, ["COLUMN_NAME", "LEVEL"], "left").select(
        "COLUMN_NAME", "LEVEL", "LEVEL_RANK", (F.col("LEVEL_RANK") == 1).alias("DROPPED"),
        F.coalesce(F.col("IN_TEST"), F.lit(False)).alias("IN_TEST"))


def one_hot_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables as numbers: flags 0/1, other text as the indicators that are 1, by name in ``LEVELS``.

    Indicators are fitted on train and leave out each column's first level.
    """
    train = train_table(spark, data_dir)
    cols = _category_columns(train)
    apps = encode.map_flags(applications(spark, data_dir))
    rows = sparse.indicator_rows(apps, KEY, cols, encode.indicator_levels(train, cols))
    return sparse.with_levels(apps.drop(*cols), rows, KEY)


def _encoded_names(df: DataFrame, split_name: str) -> DataFrame:
    spark = df.sparkSession
    cats = _category_columns(df)
    plain = [f.name for f in df.schema.fields
             if not isinstance(f.dataType, T.StringType) or f.name in encode.FLAG_COLUMNS]
    base = spark.createDataFrame([(c,) for c in plain], "COLUMN_NAME string")
    levels = encode.level_table(df, cats).where(F.col("LEVEL_RANK") > 1).select(
        F.concat("COLUMN_NAME", F.lit("_"), "LEVEL").alias("COLUMN_NAME"))
    return base.unionByName(levels).withColumn(split_name, F.lit(True))


def train_test_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded column names of each table encoded on its own; keep the shared ones."""
    tr = _encoded_names(train_table(spark, data_dir), "IN_TRAIN")
    te = _encoded_names(test_table(spark, data_dir), "IN_TEST")
    both = tr.join(te, "COLUMN_NAME", "full_outer")
    in_train = F.coalesce(F.col("IN_TRAIN"), F.lit(False))
    in_test = F.coalesce(F.col("IN_TEST"), F.lit(False))
    return both.select("COLUMN_NAME", in_train.alias("IN_TRAIN"), in_test.alias("IN_TEST"),
                       ((in_train & in_test) | (F.col("COLUMN_NAME") == LABEL)).alias("KEPT"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of both tables as stored, encoded on their own, and with shared columns only."""
    names = train_test_schema_diff(spark, data_dir)
    train_columns, test_columns, shared = names.agg(
        F.count_if("IN_TRAIN"), F.count_if("IN_TEST"), F.count_if(F.col("IN_TRAIN") & F.col("IN_TEST"))).first()
    train, test = train_table(spark, data_dir), test_table(spark, data_dir)
    columns = {"train": (len(train.columns), train_columns, shared + 1),  # the label is only there
               "test": (len(test.columns), test_columns, shared)}
    rows = {"train": train.count(), "test": test.count()}
    shapes = [(stage, part, rows[part], counts[i]) for part, counts in columns.items()
              for i, stage in enumerate(("stored", "encoded", "aligned"))]
    return spark.createDataFrame(shapes, "STAGE string, SPLIT string, ROWS bigint, COLUMNS bigint")
