"""Exact ranks, order statistics and prefix sums over values, without a global sort task.

A window ``partitionBy(feature).orderBy(value)`` would send every distinct
value of a feature to one task.  Instead, values are first collapsed to
distinct (key, value) rows with their measures (map-side combined), then cut
into value ranges by approximate quantiles of the distinct values.  Each range
holds a bounded number of distinct values, so the ordered window runs per
(key, range); a small table of range totals supplies the offsets.  The result
is exact: the approximate cut points only decide which task does the work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import cut_lineage

# Target number of distinct values handled by one ordered window task.
VALUES_PER_RANGE = 2_000_000
MAX_RANGES = 4096


def _range_count(distinct_per_key: DataFrame) -> int:
    row = distinct_per_key.agg(F.max("_distinct").alias("m")).collect()[0]
    largest = row["m"] or 0
    return int(min(MAX_RANGES, max(1, math.ceil(largest / VALUES_PER_RANGE))))


def value_prefix_sums(df: DataFrame, keys: Sequence[str], value: str,
                      measures: dict[str, Column]) -> DataFrame:
    """Per distinct (keys, value): each measure's sum at the value and below it.

    Returns ``keys, value, <m>, <m>_below`` for every measure ``m`` (sums of
    the measure over rows of the same key with a strictly smaller value), plus
    ``_range``.  NULL values must be filtered out by the caller.
    """
    return ranged_prefix_sums(df, keys, value, measures)[0]


def ranged_prefix_sums(df: DataFrame, keys: Sequence[str], value: str,
                       measures: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """:func:`value_prefix_sums` plus the range table (keys, _range, _<m>_off, _<m>_tot)."""
    keys = list(keys)
    sums = df.groupBy(*keys, value).agg(*[F.sum(c).alias(m) for m, c in measures.items()])
    sums = sums.persist()
    per_key = sums.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"))
    n_ranges = _range_count(per_key)
    if n_ranges == 1:
        ranged = sums.withColumn("_range", F.lit(0))
    else:
        probs = [i / n_ranges for i in range(1, n_ranges)]
        cuts = sums.groupBy(*keys).agg(
            F.percentile_approx(F.col(value).cast("double"), probs, 10 * n_ranges).alias("_cuts"))
        # One row per key with n_ranges - 1 numbers: bounded by design.
        ranged = (sums.join(F.broadcast(cuts), keys, "left")
                  .withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col(value))))
                  .drop("_cuts"))
    w = Window.partitionBy(*keys, "_range").orderBy(value)
    running = {m: F.sum(m).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
               for m in measures}
    within = ranged.select("*", *[(running[m] - F.col(m)).alias(f"_{m}_within") for m in measures])
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(m).alias(f"_{m}_tot") for m in measures])
    wo = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", *[f"_{m}_tot" for m in measures],
                            *[F.coalesce(F.sum(f"_{m}_tot").over(wo), F.lit(0)).alias(f"_{m}_off")
                              for m in measures])
    # keys x ranges rows: small, joined by broadcast.
    out = within.join(F.broadcast(offsets.drop(*[f"_{m}_tot" for m in measures])),
                      [*keys, "_range"], "inner")
    out = out.select(*keys, value, "_range", *measures,
                     *[(F.col(f"_{m}_off") + F.col(f"_{m}_within")).alias(f"{m}_below")
                       for m in measures])
    return out, offsets


def order_statistics(values: DataFrame, keys: Sequence[str], value: str,
                     positions: DataFrame, weight: Column | None = None) -> DataFrame:
    """Value at each requested 0-based rank of the sorted non-NULL values per key.

    ``positions`` has ``keys`` and ``_pos`` (bigint); the result adds ``_at``,
    the value whose run of equal values covers that rank.  ``weight`` (default
    1) is the number of rows each input row stands for, so a table of distinct
    values with their counts gives the same ranks as the rows themselves.
    """
    keys = list(keys)
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    ranked, ranges = ranged_prefix_sums(values.where(F.col(value).isNotNull()), keys, value,
                                        {"_c": w})
    ranked = ranked.select(*keys, "_range", F.col(value).alias("_at"),
                           F.col("_c_below").alias("_lo"),
                           (F.col("_c_below") + F.col("_c")).alias("_hi"))
    bounds = ranges.select(*keys, "_range", F.col("__c_off").alias("_rlo"),
                           (F.col("__c_off") + F.col("__c_tot")).alias("_rhi"))
    located = positions.join(F.broadcast(bounds), keys, "inner").where(
        (F.col("_pos") >= F.col("_rlo")) & (F.col("_pos") < F.col("_rhi"))
    ).drop("_rlo", "_rhi")
    hit = ranked.join(F.broadcast(located), [*keys, "_range"], "inner").where(
        (F.col("_pos") >= F.col("_lo")) & (F.col("_pos") < F.col("_hi")))
    return hit.drop("_range", "_lo", "_hi")


def interpolated_quantiles(values: DataFrame, keys: Sequence[str], value: str,
                           fractions: Sequence[tuple[int, int]],
                           weight: Column | None = None) -> DataFrame:
    """Linear-interpolation quantiles at 0-based position ``num/den * (m - 1)``.

    ``fractions`` lists (num, den) pairs applied to every key; the position is
    computed exactly in integers, so an edge that lands on a stored value is
    that value.  ``weight`` is as in :func:`order_statistics`.  Returns
    ``keys, _num, _den, _m, _q``.
    """
    keys = list(keys)
    nonnull = values.where(F.col(value).isNotNull())
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    counts = nonnull.groupBy(*keys).agg(F.sum(w).alias("_m"))
    pairs = F.array(*[F.struct(F.lit(int(a)).alias("_num"), F.lit(int(b)).alias("_den"))
                      for a, b in fractions])
    frac = counts.select(*keys, "_m", F.inline(pairs))
    frac = frac.select(*keys, "_num", "_den", "_m",
                       ((F.col("_m") - 1) * F.col("_num")).alias("_p"))
    frac = frac.select("*", F.floor(F.col("_p") / F.col("_den")).cast("bigint").alias("_lo_pos"),
                       F.pmod(F.col("_p"), F.col("_den")).alias("_rem"))
    wanted = (frac.select(*keys, F.col("_lo_pos").alias("_pos"))
              .unionByName(frac.where(F.col("_rem") > 0)
                           .select(*keys, (F.col("_lo_pos") + 1).alias("_pos")))
              .distinct())
    stats = order_statistics(nonnull, keys, value, wanted, weight)
    lo = stats.select(*keys, F.col("_pos").alias("_lo_pos"), F.col("_at").alias("_v_lo"))
    hi = stats.select(*keys, (F.col("_pos") - 1).alias("_lo_pos"), F.col("_at").alias("_v_hi"))
    out = frac.join(lo, [*keys, "_lo_pos"], "left").join(hi, [*keys, "_lo_pos"], "left")
    d = F.col("_rem").cast("double") / F.col("_den").cast("double")
    q = F.when(F.col("_rem") == 0, F.col("_v_lo").cast("double")).otherwise(
        F.col("_v_lo").cast("double") + (F.col("_v_hi") - F.col("_v_lo")).cast("double") * d)
    return out.select(*keys, "_num", "_den", "_m", q.alias("_q"))


def row_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_pos``, each row's 0-based place among its ``keys`` by ``order``, and ``_n``, their row count.

    Rows are dealt out by ranges of the keys and the order, so no group is sorted in one task.
    """
    ranged = cut_lineage(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy(*keys, "_range").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                            F.sum("_rows").over(Window.partitionBy(*keys)).alias("_n"))
    place = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    return (ranged.withColumn("_place", place).join(F.broadcast(offsets), [*keys, "_range"])
            .withColumn("_pos", F.col("_before") + F.col("_place") - 1).drop("_range", "_place", "_before"))
