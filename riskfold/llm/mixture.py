"""Mixing sources to target weights: how often each document is taken, by balanced sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.ranking import row_positions
from riskfold.session import cut_lineage

#: Rows that are sampled together, on average.
BLOCK_ROWS = 2_000
#: Sources whose figures fit into every task's memory; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Units of a block that are decided first.
LARGEST = 200
#: Chances closer to 0 or 1 than this are decided.
SETTLED = 1e-9

UNITS = "unit long, number long, block long, size long, tie long, chance double"


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 42, id_col: str = "doc_id",
                size_col: str = "size", source_col: str = "source") -> DataFrame:
    """Say how often to take each document so that the sources come to their target sizes.

    Returns (source_col, id_col, size_col, source_size, target, copies), one
    row per input row.  Sources in the order of their names, null last, have
    the ``weights`` by turns and share the total size of all rows by weight.
    No source gets more than ``most`` times its size; what is left over is
    shared by the others.  ``copies`` is the quotient of target and size,
    rounded up or down.  Null and
    negative ones count as 0, and rows with a null id are sampled like any other.  An empty table gives no
    rows.  Reruns agree, however the rows are partitioned.

    Which rows are rounded up is drawn by the cube method: each has its chance,
    and within a source the sizes and the number of the rows drawn keep to
    what the chances add up to.  Rows are drawn in blocks; the few that a block
    leaves undecided meet in the next round, and the last two are set so
    that the source comes closest to its target.

    Equal rows are counted before they meet, so a great many cost no more.
    """
    size = F.greatest(F.coalesce(size_col, F.lit(0)), F.lit(0)).cast("long")
    units = cut_lineage(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"), size.alias("size"))
                        .groupBy("source", "id", "size").agg(F.count("*").alias("rows")))
    sources = source_targets(units, weights, most)
    sources = F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = units.alias("own").join(sources.alias("of"), F.col("own.source").eqNullSafe(F.col("of.source"))).select(
        "own.*", "number", "units", "source_size", "target", F.floor(ratio).alias("whole"),
        (F.col("rows") * (ratio - F.floor(ratio))).alias("more"), F.monotonically_increasing_id().alias("unit"))
    rated = cut_lineage(rated)
    chance = F.col("more") - F.floor("more")
    drawn = draw(rated.select("unit", "number", "units", "size", F.xxhash64("id", "size").alias("tie"), chance.alias("chance"))
                 .where(F.col("chance").between(SETTLED, 1 - SETTLED)), seed)
    up = F.when(F.col("drawn").isNotNull(), F.floor("more") + F.col("drawn")).otherwise(F.round("more"))
    return _one_by_one(rated.join(drawn, "unit", "left").withColumn("up", up.cast("long"))).select(
        F.col("source").alias(source_col), F.col("id").alias(id_col), F.col("size").alias(size_col), "source_size", "target",
        (F.col("whole") + (F.col("row") < F.col("up")).cast("long")).alias("copies"))


def _one_by_one(units: DataFrame) -> DataFrame:
    """Equal rows apart again, numbered from 0; long runs of them in two steps."""
    run = 10_000
    runs = units.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("rows") - 1) / run))))
    last = F.least(F.col("rows") - 1, (F.col("run") + 1) * run - 1)
    return runs.withColumn("row", F.explode(F.sequence(F.col("run") * run, last)))


def source_targets(units: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """(source, number, units, source_size, target) of each source; units are its different rows.

    Sources that would get more than they may are set to that, and the rest is
    shared anew, until none is above.
    """
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    placed = row_positions(sizes.withColumn("missing", F.col("source").isNull()), [], ["missing", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_pos") % len(weights) + 1).cast("int"))
    sources = cut_lineage(placed.select("source", F.col("_pos").alias("number"), "source_size", "units", weight.cast("long").alias("weight")))
    limit, full = most * F.col("source_size"), F.lit(False)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    before = -1
    while True:
        known, left, count = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        share = F.col("weight") * F.lit(float(total - (known or 0))) / F.lit(float(left or 1))
        if count == before:
            return sources.select("source", "number", "units", "source_size", F.when(full, limit.cast("double")).otherwise(share).alias("target"))
        full, before = full | (share > limit), count


def draw(uncertain: DataFrame, seed: int) -> DataFrame:
    """(unit, drawn): 0 or 1 for each unit, balanced within its source."""
    blocks = F.ceil(F.col("units") / BLOCK_ROWS)
    most = uncertain.agg(F.max(blocks)).first()[0] or 1
    waiting = uncertain.withColumn("block", F.pmod("tie", blocks))
    drawn = []
    while True:
        moved = cut_lineage(waiting.groupBy("number", "block").applyInPandas(_mover(seed, most == 1), UNITS))
        drawn.append(moved.where("chance in (0, 1)").select("unit", F.col("chance").cast("long").alias("drawn")))
        if most == 1:
            return reduce(DataFrame.union, drawn)
        most = math.ceil(most / BLOCK_ROWS)
        waiting = moved.where("chance not in (0, 1)").withColumn("block", F.pmod("block", F.lit(most)))


def _mover(seed: int, last: bool):
    def move(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "tie"], ascending=[False, True], ignore_index=True)
        size, chance = block["size"].to_numpy(), block["chance"].to_numpy()
        random = np.random.default_rng([seed, len(size), int(size.sum())])
        chance = np.array(fly(size.tolist(), settle_largest(size, chance, random).tolist(), random))
        if last:
            left = np.flatnonzero((chance > 0) & (chance < 1))
            chance[left] = land(size[left], chance[left])
        return block.assign(chance=chance)[["unit", "number", "block", "size", "tie", "chance"]]
    return move


def settle_largest(size: np.ndarray, chance: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide the first LARGEST units, all others making up for them, so that no large one is left over.

    For one that is large beside all others, only the total size is kept, not the number.
    """
    totals = np.stack([size / max(size[0], 1), np.ones(len(size))])
    chance = chance.copy()
    for unit in range(min(LARGEST, len(size) - 2)):
        while 0 < chance[unit] < 1:
            free = chance * (1 - chance) / np.maximum(size, 1)
            free[unit] = 0
            kept = totals if size[unit] < (np.minimum(chance, 1 - chance) @ size) / 5 else totals[:1]
            way = -free * (np.linalg.pinv(kept * free @ kept.T) @ kept[:, unit] @ kept)
            way[unit] = 1
            if not np.allclose(kept @ way, 0, atol=1e-6):  # nothing is left to make up for it
                break
            moving = np.flatnonzero((chance > 0) & (chance < 1) & (np.abs(way) > 1e-12))
            up, down = (np.where(way[moving] * sign > 0, 1 - chance[moving], chance[moving]) / np.abs(way[moving]) for sign in (1, -1))
            ahead, behind = up.min(), down.min()
            chance[moving] += way[moving] * (ahead if random.random() * (ahead + behind) < behind else -behind)
            chance = np.where((chance < SETTLED) | (chance > 1 - SETTLED), chance.round(), chance)
    return chance


def fly(sizes: list[int], chance: list[float], random: np.random.Generator) -> list[float]:
    """Move chances to 0 or 1 until at most two are left between.

    Three units at a time have a direction in which neither their number nor
    their total size changes.  They are moved one way or the other until the
    first is decided, so that each one's chance stays as it is on average.
    """
    chance, open_ = list(chance), []
    for unit, coin in enumerate(random.random(len(sizes)).tolist()):
        if 0 < chance[unit] < 1:
            open_.append(unit)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[i] for i in open_)
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        ahead = min((1 - chance[i] if w > 0 else chance[i]) / abs(w) for i, w in zip(open_, way) if w)
        behind = min((chance[i] if w > 0 else 1 - chance[i]) / abs(w) for i, w in zip(open_, way) if w)
        step = ahead if coin * (ahead + behind) < behind else -behind
        for i, w in zip(open_, way):
            chance[i] += step * w
            if not SETTLED < chance[i] < 1 - SETTLED:
                chance[i] = float(round(chance[i]))
        open_ = [i for i in open_ if 0 < chance[i] < 1]
    return chance


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the last two units so that their total size comes closest to what is expected."""
    choices = np.array(list(product((0, 1), repeat=len(size)))).reshape(-1, len(size))
    return choices[np.abs((choices - chance) @ size).argmin()]
