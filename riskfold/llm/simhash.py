"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.session import cut_lineage

SEED = 42
UPPER = bytes(range(65, 91))
LOWER = bytes.maketrans(UPPER, UPPER.lower())
#: Fingerprints with the same half of which all are compared.
CROWD = 16
#: Shingles whose bits are counted at once.
CHUNK = 65536


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint each document and group those whose fingerprints link.

    Returns (id_col, fingerprint bigint, component_id), one row per input row;
    fingerprints with at most ``distance`` differing bits link, and the
    component id is the smallest document id that links lead to.  ``distance``
    is even.  Texts without words, null ones included, have fingerprint zero
    and link like any other.  A component whose ids are all null has a null id.

    Equal fingerprints are merged first, so exact copies cost nothing more.
    Tables that grow with the documents are joined by shuffles at any size, as
    each one that is broadcast passes through the driver's memory.
    """
    sign = F.pandas_udf(_sign(shingle), "long")
    signed = cut_lineage(docs.select(F.col(id_col).alias("id"), sign(text_col).alias("fingerprint")))
    groups = signed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(links(groups.select("fingerprint"), distance)).withColumnsRenamed(
        {"node": "fingerprint", "component": "root"})
    rooted = cut_lineage(groups.join(roots.hint("merge"), "fingerprint", "left")
                         .withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = cut_lineage(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    components = cut_lineage(rooted.join(firsts.hint("merge"), "root").select("fingerprint", "component_id"))
    return signed.join(components.hint("merge"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all different fingerprints within ``distance`` bits.

    A table has an entry for each half of each fingerprint.  Of two
    fingerprints within ``distance``, one half differs by half of that at most,
    so each one looks up the small Hamming ball around both of its halves, and
    complete distances are verified.  Where a great many near copies share a
    half, their pairs aren't listed: those fingerprints are linked by both
    halves at once.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    halves = F.array(F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(2 ** 32 - 1)))
    table = fingerprints.select(F.col("fingerprint").alias("a"), F.posexplode(halves).alias("half", "value"))
    crowded = cut_lineage(table.groupBy("half", "value").count().where(F.col("count") > CROWD).select("half", "value"))
    crowd = table.join(crowded, ["half", "value"], "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    single = table.join(crowded, ["half", "value"], "left_anti").withColumnRenamed("a", "b")
    ball = F.explode(_masks(32, distance // 2)).alias("mask")
    looked_up = table.select("a", "half", "value", ball).withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask")
    # Sizes are estimated without the balls, so Spark would take them for small enough to broadcast.
    near = looked_up.hint("merge").join(single, ["half", "value"]).where(_linked("a", "b", distance)).select("a", "b")
    return near.union(crowd_links(cut_lineage(crowd), distance)).distinct()


def crowd_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """The same for near copies that crowd together.

    Two fingerprints within ``distance`` have one halfway between them in
    common.  Each one there is linked to the smallest, so the links grow with
    the fingerprints and not with their pairs.
    """
    smallest = F.min("a").over(Window.partitionBy("entry"))
    return (fingerprints.select(F.col("fingerprint").alias("a"), F.explode(_masks(64, distance // 2)).alias("mask"))
            .select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("entry")).withColumn("b", smallest)
            .where(_linked("a", "b", distance)).select("a", "b"))


def _linked(a: str, b: str, distance: int) -> Column:
    return (F.col(a) != F.col(b)) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance)


def _masks(bits: int, flips: int) -> Column:
    """All ways to flip up to ``flips`` of the lowest ``bits`` bits."""
    masks = [sum(1 << bit for bit in chosen) for n in range(flips + 1) for chosen in combinations(range(bits), n)]
    return F.array(*(F.lit(int(np.uint64(mask).astype(np.int64))).cast("long") for mask in masks))


def _sign(shingle: int):
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")
    return sign


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the lower-cased words' shingles."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle, len(words))
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, n, CHUNK):
        ends = starts[at + width:at + width + CHUNK]
        hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip(starts[at:], ends)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])
