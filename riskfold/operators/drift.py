"""Drift of feature distributions between two tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.binning import FEATURE


def population_stability(base: DataFrame, other: DataFrame, cols: Sequence[str],
                         cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """(VAR_NAME, PSI, NEW_SHARE): how far each column of ``other`` has moved from ``base``.

    Values fall into bins: between the cuts of the columns in ``cuts`` (a bin
    holds its upper end, the outer ones are open), one bin per value
    elsewhere, and one for NULL.  With a and b a bin's share of either table,
    the population stability index adds up (a - b) ln(a / b) over the bins
    that both tables fill.  NEW_SHARE is the share of ``other`` in bins that
    ``base`` leaves empty.  An empty table gives zeros.
    """
    def bin_of(c: str) -> F.Column:
        if c not in cuts:
            return F.col(c).cast("string")
        below = F.size(F.filter(F.array(*map(F.lit, cuts[c])), lambda cut: cut < F.col(c)))
        return F.when(F.col(c).isNotNull(), below).cast("string")

    bins = F.array(*[F.struct(F.lit(c).alias(FEATURE), bin_of(c).alias("bin")) for c in cols])
    rows = base.select(F.lit(1).alias("a"), F.lit(0).alias("b"), F.inline(bins)).unionByName(
        other.select(F.lit(0).alias("a"), F.lit(1).alias("b"), F.inline(bins)))
    counts = rows.groupBy(FEATURE, "bin").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = counts.groupBy(FEATURE).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    a, b = F.try_divide("a", "all_a"), F.try_divide("b", "all_b")
    shift = F.when((F.col("a") > 0) & (F.col("b") > 0), (a - b) * F.log(a / b))
    return (counts.join(F.broadcast(totals), FEATURE).groupBy(FEATURE)
            .agg(F.coalesce(F.sum(shift), F.lit(0.0)).alias("PSI"),
                 F.coalesce(F.sum(F.when(F.col("a") == 0, b)), F.lit(0.0)).alias("NEW_SHARE")))
