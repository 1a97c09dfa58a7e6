"""Equal-frequency binning, the monotone bin search and its fallback.

A literal search (bin, test, retry with one bin fewer) costs up to 19 passes
per feature.  Here every candidate is scored at once:

1. One exact quantile pass gives the edges of every candidate binning
   (n = 2..max_bins) of every feature, plus the fallback's extra edges.
2. The sorted distinct candidate edges cut each feature's line into small
   "cells"; one pass over the rows counts rows, events, sum, min and max per
   (feature, cell).  This is the only row-level aggregation.
3. Every candidate bin is a run of consecutive cells, so all binnings, their
   monotonicity test and their rank correlation come from the small cell
   table (features x about 200 cells).

Bins are ``(lower, upper]``; the first also holds its lower edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.profile import column_value_counts
from riskfold.operators.ranking import interpolated_quantiles
from riskfold.operators.rollup import numeric_columns
from riskfold.session import cut_lineage
from riskfold.sources.tables import nan_to_null

FEATURE, VALUE, LABEL_Y = "VAR_NAME", "X", "Y"


def continuous_features(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Numeric columns with more than two distinct values, NULL (or NaN) counting as one."""
    cols = numeric_columns(df, exclude)
    if not cols:
        return []
    counts = column_value_counts(df, cols).groupBy("COLUMN_NAME").agg(F.count(F.lit(1)).alias("k"))
    many = {r["COLUMN_NAME"] for r in counts.where(F.col("k") > 2).collect()}
    return [c for c in cols if c in many]


def long_numeric(df: DataFrame, cols: Sequence[str], label: str, key: str | None = None) -> DataFrame:
    """(key?, VAR_NAME, X double, Y int) for every row and feature; NULL X kept."""
    entries = F.array(*[F.struct(F.lit(c).alias(FEATURE), nan_to_null(F.col(c).cast("double")).alias(VALUE))
                        for c in cols])
    ids = [key] if key else []
    return df.select(*ids, F.col(label).cast("int").alias(LABEL_Y), F.inline(entries))


def value_table(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(VAR_NAME, X, N, E): distinct values of every feature with rows and events.

    This is the one pass over the rows that routing, quantiles, cells and the
    missing-value bin all read; it is stored so later steps do not repeat it.
    Its size is the number of distinct (feature, value) pairs, never more
    than the rows and usually far less.
    """
    longv = long_numeric(df, cols, label)
    return cut_lineage(longv.groupBy(FEATURE, VALUE).agg(
        F.count(F.lit(1)).alias("N"), F.sum(LABEL_Y).cast("bigint").alias("E")))


def continuous_from_values(values: DataFrame) -> list[str]:
    """Features with more than two distinct values, NULL counting as one."""
    k = values.groupBy(FEATURE).agg(F.count(F.lit(1)).alias("k"))
    return sorted(r[FEATURE] for r in k.where(F.col("k") > 2).collect())


def quantile_edges(longv: DataFrame, n: int) -> DataFrame:
    """(VAR_NAME, EDGE_INDEX, EDGE) for k = 0..n of one equal-frequency binning."""
    weight = F.col("N") if "N" in longv.columns else None
    q = interpolated_quantiles(longv, [FEATURE], VALUE, [(k, n) for k in range(n + 1)], weight)
    return q.select(F.col(FEATURE), F.col("_num").cast("int").alias("EDGE_INDEX"),
                    F.col("_q").alias("EDGE"))


def approx_edges(longv: DataFrame, n: int = 20, relative_error: float = 0.001,
                 continuous_only: bool = True) -> DataFrame:
    """Approximate equal-frequency edges in one pass (Greenwald-Khanna summaries).

    Inner edges are observed values whose rank is within ``relative_error * m``
    of the exact position; the outer edges are the exact minimum and maximum.
    A feature is continuous with more than two distinct values, NULL counting
    as one: a second pass looks for a value between the minimum and maximum.
    """
    inner = [k / n for k in range(1, n)]
    accuracy = int(1 / relative_error)
    agg = longv.groupBy(FEATURE).agg(
        F.min(VALUE).alias("_min"), F.max(VALUE).alias("_max"),
        F.percentile_approx(VALUE, inner, accuracy).alias("_inner"),
        F.max(F.col(VALUE).isNull().cast("int")).alias("_gap"))
    if continuous_only:
        ends = longv.join(F.broadcast(agg.select(FEATURE, "_min", "_max")), FEATURE)
        between = ends.where((F.col(VALUE) > F.col("_min")) & (F.col(VALUE) < F.col("_max"))).select(FEATURE).distinct()
        agg = agg.join(between.withColumn("_more", F.lit(1)), FEATURE, "left").where(
            F.col("_more").isNotNull() | ((F.col("_gap") == 1) & (F.col("_min") < F.col("_max"))))
    edges = F.concat(F.array("_min"), F.col("_inner"), F.array("_max"))
    return agg.select(FEATURE, F.posexplode(edges).alias("EDGE_INDEX", "EDGE")).select(
        FEATURE, F.col("EDGE_INDEX").cast("int"), "EDGE")


@dataclass
class CellTable:
    """Candidate edges and per-cell counts of every continuous feature."""

    edges: DataFrame  # VAR_NAME, N, K, EDGE (all candidate binnings)
    candidates: DataFrame  # VAR_NAME, CANDIDATES (sorted distinct array)
    cells: DataFrame  # VAR_NAME, CELL, COUNT, EVENTS, SUM_X, MIN_X, MAX_X
    nulls: DataFrame  # VAR_NAME, COUNT, EVENTS of NULL values


def build_cells(values: DataFrame, max_bins: int = 20) -> CellTable:
    """Steps 1 and 2 from the value table: all candidate edges, then cell counts.

    Cells are counted over distinct values weighted by their rows, so no pass
    over the rows is needed here.
    """
    fractions = [(k, n) for n in range(2, max_bins + 1) for k in range(n + 1)]
    q = interpolated_quantiles(values, [FEATURE], VALUE, fractions, F.col("N"))
    edges = cut_lineage(q.select(FEATURE, F.col("_den").alias("N"), F.col("_num").alias("K"),
                                 F.col("_q").alias("EDGE")))
    minimum = edges.where(F.col("K") == 0).groupBy(FEATURE).agg(F.min("EDGE").alias("_min"))
    extra = minimum.select(FEATURE, F.inline(F.array(
        F.struct(F.lit(1.0).alias("EDGE")), F.struct((F.col("_min") / 2).alias("EDGE")))))
    candidates = (edges.select(FEATURE, "EDGE").unionByName(extra)
                  .groupBy(FEATURE).agg(F.array_sort(F.collect_set("EDGE")).alias("CANDIDATES")))
    candidates = cut_lineage(candidates)
    # Features x about 200 doubles: a bounded broadcast.
    present = values.where(F.col(VALUE).isNotNull()).join(F.broadcast(candidates), FEATURE)
    cell = F.size(F.filter("CANDIDATES", lambda c: c < F.col(VALUE)))
    cells = cut_lineage(present.groupBy(FEATURE, cell.alias("CELL")).agg(
        F.sum("N").alias("COUNT"), F.sum("E").alias("EVENTS"),
        F.sum(F.col(VALUE) * F.col("N")).alias("SUM_X"), F.min(VALUE).alias("MIN_X"),
        F.max(VALUE).alias("MAX_X")))
    nulls = values.where(F.col(VALUE).isNull()).select(
        FEATURE, F.col("N").alias("COUNT"), F.col("E").alias("EVENTS"))
    return CellTable(edges, candidates, cells, nulls)


def _edge_index(edge: str) -> F.Column:
    return F.size(F.filter("CANDIDATES", lambda c: c < F.col(edge)))


def candidate_bins(ct: CellTable) -> DataFrame:
    """Every bin of every candidate binning with its stats (empty bins kept, COUNT 0).

    Columns: VAR_NAME, N, K, LOWER, UPPER, EDGES_DISTINCT, COUNT, EVENTS, SUM_X, MIN_X, MAX_X.
    """
    w = Window.partitionBy(FEATURE, "N").orderBy("K")
    bins = (ct.edges.withColumn("LOWER", F.lag("EDGE").over(w)).where(F.col("K") > 0)
            .withColumnRenamed("EDGE", "UPPER"))
    distinct = ct.edges.groupBy(FEATURE, "N").agg(
        (F.count_distinct("EDGE") == F.col("N") + 1).alias("EDGES_DISTINCT"))
    bins = (bins.join(F.broadcast(ct.candidates), FEATURE)
            .withColumn("_lo", F.when(F.col("K") == 1, F.lit(-1)).otherwise(_edge_index("LOWER")))
            .withColumn("_hi", _edge_index("UPPER")).drop("CANDIDATES"))
    cells = ct.cells.withColumnRenamed(FEATURE, "_f")
    joined = bins.join(cells, (F.col(FEATURE) == F.col("_f")) & (F.col("CELL") > F.col("_lo"))
                       & (F.col("CELL") <= F.col("_hi")), "left")
    stats = joined.groupBy(FEATURE, "N", "K", "LOWER", "UPPER", "_lo", "_hi").agg(
        F.coalesce(F.sum("COUNT"), F.lit(0)).alias("COUNT"),
        F.coalesce(F.sum("EVENTS"), F.lit(0)).alias("EVENTS"),
        F.sum("SUM_X").alias("SUM_X"), F.min("MIN_X").alias("MIN_X"), F.max("MAX_X").alias("MAX_X"))
    return stats.join(distinct, [FEATURE, "N"])


def usable_binnings(bins: DataFrame) -> DataFrame:
    """Bins of the binnings whose edges all differ and whose bins are all non-empty."""
    ok = bins.groupBy(FEATURE, "N").agg(
        (F.min(F.col("EDGES_DISTINCT").cast("int")) == 1).alias("_d"),
        (F.min("COUNT") > 0).alias("_ne"))
    good = ok.where(F.col("_d") & F.col("_ne")).select(FEATURE, "N")
    return bins.join(good, [FEATURE, "N"], "inner")


def rank_correlation(bins: DataFrame) -> DataFrame:
    """Spearman correlation of bin mean against bin event rate per (feature, n).

    Ties get average ranks; NULL when all rates are equal; exactly +/-1 when
    the rates are strictly monotone.
    """
    b = bins.select(FEATURE, "N", "K", (F.col("SUM_X") / F.col("COUNT")).alias("_mx"),
                    (F.col("EVENTS") / F.col("COUNT")).alias("_rate"))
    g = Window.partitionBy(FEATURE, "N")
    b = b.select("*",
                 (F.rank().over(g.orderBy("_mx"))
                  + (F.count(F.lit(1)).over(Window.partitionBy(FEATURE, "N", "_mx")) - 1) / 2.0
                  ).alias("_rx"),
                 (F.rank().over(g.orderBy("_rate"))
                  + (F.count(F.lit(1)).over(Window.partitionBy(FEATURE, "N", "_rate")) - 1) / 2.0
                  ).alias("_ry"))
    mono = _monotone_flags(bins)
    # Pearson correlation of the ranks from exact sums; zero variance gives NULL.
    x, y = F.col("_rx"), F.col("_ry")
    agg = b.groupBy(FEATURE, "N").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(x * y).alias("_sxy"), F.sum(x * x).alias("_sxx"), F.sum(y * y).alias("_syy"))
    n = F.col("_n")
    cov = n * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    vx = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    vy = n * F.col("_syy") - F.col("_sy") * F.col("_sy")
    agg = agg.select(FEATURE, "N", F.try_divide(cov, F.sqrt(vx * vy)).alias("_rho"))
    out = agg.join(mono, [FEATURE, "N"])
    rho = (F.when(F.col("_all_equal"), F.lit(None).cast("double"))
           .when(F.col("_up"), F.lit(1.0)).when(F.col("_down"), F.lit(-1.0))
           .otherwise(F.col("_rho")))
    return out.select(F.col(FEATURE).alias("COLUMN_NAME"), F.col("N").cast("int").alias("BINS"),
                      rho.alias("RHO"))


def _monotone_flags(bins: DataFrame) -> DataFrame:
    """Per (feature, n): rates strictly up, strictly down, or all equal (exact integer test)."""
    w = Window.partitionBy(FEATURE, "N").orderBy("K")
    prev_e, prev_c = F.lag("EVENTS").over(w), F.lag("COUNT").over(w)
    # rate_k vs rate_(k-1) by cross-multiplying counts: no rounding, and room for large counts.
    events, prev_e = F.col("EVENTS").cast("decimal(19,0)"), prev_e.cast("decimal(19,0)")
    diff = F.signum(events * prev_c.cast("decimal(18,0)") - prev_e * F.col("COUNT").cast("decimal(18,0)"))
    d = bins.select(FEATURE, "N", diff.alias("_s")).where(F.col("_s").isNotNull())
    return d.groupBy(FEATURE, "N").agg(
        (F.min("_s") == 1).alias("_up"), (F.max("_s") == -1).alias("_down"),
        ((F.min("_s") == 0) & (F.max("_s") == 0)).alias("_all_equal"))


def monotone_bins(ct: CellTable) -> DataFrame:
    """The finest accepted binning per feature, or the median-split fallback.

    Columns: VAR_NAME, BINS, BIN, LOWER, UPPER, COUNT, EVENTS, MIN_X, MAX_X,
    _lo, _hi (cell range of the bin, for assigning rows).
    """
    bins = cut_lineage(candidate_bins(ct))
    usable = usable_binnings(bins)
    mono = _monotone_flags(usable)
    accepted = mono.where(F.col("_up") | F.col("_down") | F.col("_all_equal")).groupBy(FEATURE).agg(
        F.max("N").alias("N"))
    chosen = usable.join(accepted, [FEATURE, "N"], "inner").select(
        FEATURE, F.col("N").cast("int").alias("BINS"), F.col("K").cast("int").alias("BIN"),
        "LOWER", "UPPER", "COUNT", "EVENTS", "MIN_X", "MAX_X", "_lo", "_hi")
    fallback = _fallback_bins(ct, accepted)
    return chosen.unionByName(fallback)


def _fallback_bins(ct: CellTable, accepted: DataFrame) -> DataFrame:
    """{min, median, max}, or {1, min/2, median, max} when only two of those differ.

    The inner sorted distinct values cut the line into bins open at both ends;
    empty bins are dropped.
    """
    three = (ct.edges.where((F.col("N") == 2))
             .groupBy(FEATURE).pivot("K", [0, 1, 2]).agg(F.first("EDGE"))
             .select(FEATURE, F.col("0").alias("_min"), F.col("1").alias("_med"),
                     F.col("2").alias("_max")))
    need = three.join(accepted.select(FEATURE), FEATURE, "left_anti")
    base = F.array_distinct(F.array("_min", "_med", "_max"))
    points = F.when(F.size(base) == 2,
                    F.array_sort(F.array_distinct(F.array(F.lit(1.0), F.col("_min") / 2, F.col("_med"),
                                                          F.col("_max")))))
    points = points.otherwise(F.array_sort(base))
    inner = F.slice(points, 2, F.size(points) - 2)
    cuts = need.select(FEATURE, inner.alias("_inner")).join(F.broadcast(ct.candidates), FEATURE)
    # bin j (0-based) spans (inner[j-1], inner[j]]; first and last bins open.
    nb = F.size("_inner") + 1
    spans = cuts.select(FEATURE, "_inner", "CANDIDATES",
                        F.explode(F.sequence(F.lit(0), nb - 1)).alias("_j"))
    lower = F.when(F.col("_j") == 0, F.lit(None).cast("double")).otherwise(
        F.element_at("_inner", F.col("_j")))
    upper = F.when(F.col("_j") == nb - 1, F.lit(None).cast("double")).otherwise(
        F.element_at("_inner", F.col("_j") + 1))
    spans = spans.select(FEATURE, "_j", lower.alias("LOWER"), upper.alias("UPPER"), "CANDIDATES")
    spans = spans.select(
        FEATURE, "_j", "LOWER", "UPPER",
        F.when(F.col("LOWER").isNull(), F.lit(-1)).otherwise(_edge_index("LOWER")).alias("_lo"),
        F.when(F.col("UPPER").isNull(), F.lit(1 << 30)).otherwise(_edge_index("UPPER")).alias("_hi"))
    cells = ct.cells.withColumnRenamed(FEATURE, "_f")
    joined = spans.join(cells, (F.col(FEATURE) == F.col("_f")) & (F.col("CELL") > F.col("_lo"))
                        & (F.col("CELL") <= F.col("_hi")), "inner")
    stats = joined.groupBy(FEATURE, "_j", "LOWER", "UPPER", "_lo", "_hi").agg(
        F.sum("COUNT").alias("COUNT"), F.sum("EVENTS").alias("EVENTS"),
        F.min("MIN_X").alias("MIN_X"), F.max("MAX_X").alias("MAX_X"))
    w = Window.partitionBy(FEATURE)
    return stats.select(
        FEATURE, F.count(F.lit(1)).over(w).cast("int").alias("BINS"),
        F.row_number().over(w.orderBy("_j")).cast("int").alias("BIN"),
        "LOWER", "UPPER", "COUNT", "EVENTS", "MIN_X", "MAX_X", "_lo", "_hi")


def assign_bins(longv: DataFrame, ct: CellTable, chosen: DataFrame, key: str) -> DataFrame:
    """(key, VAR_NAME, BIN) for every row: the chosen bin's cell range holds the row's cell."""
    present = longv.join(F.broadcast(ct.candidates), FEATURE, "left")
    cell = F.when(F.col(VALUE).isNull(), F.lit(None)).otherwise(
        F.size(F.filter("CANDIDATES", lambda c: c < F.col(VALUE))))
    rows = present.select(key, FEATURE, cell.alias("CELL"))
    # Features x cells rows (a few thousand): a bounded broadcast lookup.
    lookup = (chosen.join(F.broadcast(ct.cells.select(FEATURE, "CELL")), FEATURE)
              .where((F.col("CELL") > F.col("_lo")) & (F.col("CELL") <= F.col("_hi")))
              .select(FEATURE, "CELL", "BIN"))
    out = rows.join(F.broadcast(lookup), [FEATURE, "CELL"], "left")
    return out.select(key, FEATURE, F.coalesce(F.col("BIN"), F.lit(0)).cast("int").alias("BIN"))
