"""Features of category levels as long rows (key, VAR_NAME, X), zeros left out.

A level costs a row where it occurs and never a column of a plan or an entry of
a list on the driver, so a text column may have any number of levels.  Models
get the rows as sparse vectors, in the places that an index table gives them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators.ranking import row_positions
from riskfold.operators.rollup import rollup_category_share, unpivot_levels
from riskfold.session import cut_lineage, run_dir

FEATURES = "features"


def indicator_rows(df: DataFrame, key: str, cols: Sequence[str], levels: DataFrame) -> DataFrame:
    """A row with X = 1 for each level of ``cols`` that a row of ``df`` has and ``levels`` lists.

    ``levels`` has COLUMN_NAME and LEVEL, as stored.
    """
    if not cols:
        return df.select(key, F.lit("").alias("VAR_NAME"), F.lit(1.0).alias("X")).limit(0)
    own = unpivot_levels(df.select(key, *cols), key, cols)
    return own.join(levels, ["COLUMN_NAME", "LEVEL"], "left_semi").select(
        key, level_name().alias("VAR_NAME"), F.lit(1.0).alias("X"))


def level_name(prefix: str = "") -> Column:
    return F.concat(F.lit(prefix), "COLUMN_NAME", F.lit("_"), "LEVEL")


def share_rows(child: DataFrame, key: str, cols: Sequence[str], prefix: str) -> DataFrame:
    """The share of each key's rows at each level, where it isn't 0."""
    return rollup_category_share(child, key, cols).select(
        key, level_name(prefix).alias("VAR_NAME"), F.col("SHARE").alias("X"))


def feature_index(names: DataFrame, order: Sequence[str] = ("VAR_NAME",)) -> DataFrame:
    """(VAR_NAME, PLACE): the different names, numbered from 0 in the given order."""
    placed = row_positions(names.select(*{"VAR_NAME": None, **dict.fromkeys(order)}).distinct(), [], order)
    return cut_lineage(placed.select("VAR_NAME", F.col("_pos").alias("PLACE")))


def with_levels(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Add ``LEVELS``, each key's sparse features by name: array<struct<VAR_NAME, X>>."""
    listed = rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("VAR_NAME", "X"))).alias("LEVELS"))
    return df.join(listed, key, "left").withColumn("LEVELS", F.coalesce("LEVELS", F.array().cast(listed.schema["LEVELS"].dataType)))


def feature_vectors(df: DataFrame, dense: Sequence[str], rows: DataFrame, index: DataFrame, key: str,
                    keep: Sequence[str]) -> DataFrame:
    """(keep..., features): the ``dense`` columns, then the sparse features that ``index`` has.

    ``key`` is unique in ``df``.  Names that aren't in the index are passed over.
    """
    width = len(dense)
    placed = rows.join(index, "VAR_NAME").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct((F.col("PLACE") + width).cast("int").alias("place"), "X"))).alias("_levels"))
    joined = df.join(placed, key, "left")
    nothing = F.array().cast(placed.schema["_levels"].dataType)
    levels = F.coalesce("_levels", nothing)
    numbers = F.array(*(F.col(c).cast("double") for c in dense)) if dense else F.array().cast("array<double>")
    places = F.array(*map(F.lit, range(width))).cast("array<int>")
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(width + index.count()).alias("size"),
                      F.concat(places, F.transform(levels, lambda level: level["place"])).alias("indices"),
                      F.concat(numbers, F.transform(levels, lambda level: level["X"])).alias("values"))
    # in a fixed order, as models add up their rows one by one
    return stored_vectors(joined.sortWithinPartitions(key).select(*keep, vector.alias(FEATURES)))


def stored_vectors(df: DataFrame) -> DataFrame:
    """Store ``df`` and read its column ``features`` back as vectors.

    A stored vector is a struct (type, size, indices, values), so no row has to
    pass through Python to become one.
    """
    path = run_dir(df.sparkSession, "vectors")
    df.write.parquet(path)
    fields = [T.StructField(FEATURES, VectorUDT()) if f.name == FEATURES else f for f in df.schema.fields]
    return df.sparkSession.read.schema(T.StructType(fields)).parquet(path)


def value_counts(rows: DataFrame, labelled: DataFrame, names: DataFrame, key: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., VAR_NAME, X, N, E): rows and events at each value of each named feature, 0 included.

    ``labelled`` has the key and label of the rows that count, and the columns
    ``by`` whose groups are counted apart.
    """
    by = list(by)
    found = cut_lineage(rows.join(labelled.select(key, label, *by), key).groupBy(*by, "VAR_NAME", "X").agg(
        F.count("*").alias("N"), F.sum(label).cast("bigint").alias("E")))
    # one row per group
    totals = labelled.groupBy(*by).agg(F.count("*").alias("_rows"), F.coalesce(F.sum(label), F.lit(0)).alias("_events"))
    other = found.groupBy(*by, "VAR_NAME").agg(F.sum("N").alias("n"), F.sum("E").alias("e"))
    zeros = names.select("VAR_NAME").crossJoin(F.broadcast(totals)).join(other, [*by, "VAR_NAME"], "left").select(
        *by, "VAR_NAME", F.lit(0.0).alias("X"), (F.col("_rows") - F.coalesce("n", F.lit(0))).cast("bigint").alias("N"),
        (F.col("_events") - F.coalesce("e", F.lit(0))).cast("bigint").alias("E"))
    return cut_lineage(found.unionByName(zeros.where("N > 0")))
