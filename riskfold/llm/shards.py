"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import cut_lineage


def balanced_shards(docs: DataFrame, shards: int, size_col: str = "size",
                    order_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in it, from 0) to each row.

    Rows follow ``order_col`` (nulls first, equal keys by a hash of the whole
    row) and are cut where the running total of ``size_col`` passes equal
    shares of the grand total, so shard sizes differ by about one row.  Sizes
    are positive; an empty input stays empty; columns named ``shard`` or
    ``slot`` are replaced.  Only columns of ``docs`` travel, so leave texts out
    where just the assignment is wanted.

    Each range partition adds up its own rows; only those totals, one row per
    partition, are summed in sequence.
    """
    rows = docs.drop("shard", "slot")
    keyed = rows.select(F.struct("*").alias("row"), F.col(order_col).alias("key"), F.xxhash64(*rows.columns).alias("tie"),
                        F.col(size_col).alias("size"))
    ranged = cut_lineage(keyed.repartitionByRange("key", "tie").withColumn("range", F.spark_partition_id()))
    in_range = Window.partitionBy("range").orderBy("key", "tie")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(Window.partitionBy()).alias("total")))
    end = F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    placed = (ranged.withColumn("end", end).withColumn("place", F.row_number().over(in_range) - 1)
              .join(F.broadcast(offsets), "range").withColumn("place", F.col("place") + F.col("rows_before"))
              # a row belongs where its middle byte lies
              .withColumn("shard", F.expr(f"int((2 * (bytes_before + end) - size) * {shards} div (2 * total))")))
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))
