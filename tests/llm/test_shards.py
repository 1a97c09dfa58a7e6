"""Contiguous shards: nearly equal sizes, gapless slots, key order."""

from __future__ import annotations

from riskfold.llm import shards


def test_balanced_contiguous_gapless(spark):
    rows = [(i % 900 or None, 1 + (i * 7919) % 97, "x") for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, size long, shard string")
    placed = sorted(((r["shard"], r["slot"], r["doc_id"] or -1, r["size"]) for r in shards.balanced_shards(frame, 16).collect()))
    sizes = [sum(r[3] for r in placed if r[0] == n) for n in range(16)]
    assert max(sizes) - min(sizes) <= 2 * 97
    assert [r[2] for r in placed] == sorted(r[2] for r in placed)
    for n in range(16):
        slots = [r[1] for r in placed if r[0] == n]
        assert slots == list(range(len(slots)))
    assert shards.balanced_shards(frame.limit(0), 16).count() == 0


def test_any_column_names(spark):
    # columns called like the ones used inside
    names = ["key", "tie", "range", "end", "place", "total", "first", "row", "bytes", "rows", "_total"]
    frame = spark.createDataFrame([(i, 5, *([f"x{i}"] * len(names))) for i in range(40)],
                                  ", ".join(["doc_id long", "size long", *(f"{name} string" for name in names)]))
    placed = shards.balanced_shards(frame, 4)
    assert placed.columns == [*frame.columns, "shard", "slot"]
    assert sorted(map(tuple, placed.collect())) == [(i, 5, *([f"x{i}"] * len(names)), i // 10, i % 10) for i in range(40)]
