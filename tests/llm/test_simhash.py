"""Fingerprints bit by bit, and groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from riskfold.llm import simhash
from riskfold.llm.components import connected_components


def plain_fingerprint(text, shingle=3):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def groups(points, distance):
    """Smallest point that each one reaches."""
    left, found = set(points), {}
    while left:
        reached = [left.pop()]
        for p in reached:
            near = {q for q in left if (p ^ q).bit_count() <= distance}
            left -= near
            reached += near
        found |= dict.fromkeys(reached, min(reached))
    return found


def signed(value):
    return value - (value >> 63 << 64)


def test_links_reach_all_neighbours(spark):
    pick = random.Random(2)
    points = {0, 2**64 - 1}
    for _ in range(20):
        point = pick.getrandbits(64)
        for _ in range(15):  # chains of near copies
            points.add(point)
            for _ in range(pick.randint(1, 3)):
                point ^= 1 << pick.randrange(64)
    frame = spark.createDataFrame([(signed(p),) for p in points], "fingerprint long")
    labels = {r["node"]: r["component"] for r in connected_components(simhash.links(frame, 2)).collect()}
    found, want = {}, {}
    for p, first in groups(points, 2).items():
        found.setdefault(labels.get(signed(p), signed(p)), set()).add(p)
        want.setdefault(first, set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_crowded_near_copies_have_few_links(spark):
    # one large group of near copies, all pairs of which would be millions, and single ones around it
    pick, center = random.Random(3), random.Random(4).getrandbits(64)
    points = {center ^ sum(1 << bit for bit in pick.sample(range(64), 2)) for _ in range(3000)} | {center}
    links = simhash.links(spark.createDataFrame([(signed(p),) for p in points], "fingerprint long"), 2).collect()
    assert len(links) < 70 * len(points)
    labels = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links)).collect()}
    assert set(labels) == set(map(signed, points)) and len(set(labels.values())) == 1


def test_documents(spark):
    # made-up texts: copies, a null, an empty one and a very long one
    texts = ["One two\u00a0three four", "one TWO\u00a0three four", None, "", "  ", "x", "w " * 70_000, "one two three five six"] + ["same text again"] * 50
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(None, "x", "x")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    first = groups(set(prints.values()), 2)
    smallest = {}
    for i, p in prints.items():
        if i is not None:
            smallest[first[p]] = min(i, smallest.get(first[p], i))
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {(i, signed(p), smallest[first[p]]) for i, p in prints.items()}


def test_balls_are_not_broadcast(spark):
    # few fingerprints by their size, but each one looks up 66 halves
    limits = {"spark.sql.autoBroadcastJoinThreshold": "1m", "spark.sql.maxBroadcastTableSize": "4m"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        frame = spark.range(20_000).select(F.xxhash64("id").alias("fingerprint")).groupBy("fingerprint").agg(F.min("fingerprint"))
        assert simhash.links(frame.select("fingerprint"), 2).count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_groups_are_not_broadcast(spark):
    # made-up texts of one word each
    limits = {"spark.sql.autoBroadcastJoinThreshold": "10m", "spark.sql.maxBroadcastTableSize": "2m"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
        assert simhash.near_duplicates(docs).count() == 60_000
        chains = spark.range(60_000).select(F.col("id").alias("a"), F.col("id").bitwiseXOR(F.lit(1)).alias("b"))
        assert connected_components(chains).where("component = node - node % 2").count() == 60_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
