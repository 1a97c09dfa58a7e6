"""Mixed sources: targets against a plain version, and what balanced sampling promises."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from riskfold.llm import mixture


def plain_targets(sizes):
    """Targets of sources by repeated sharing."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else weight[s] * left / share for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]} - full
        if not above:
            return target
        full |= above


def documents(spark):
    # invented sizes: a source with half of the rows, small ones, equal rows and odd ones
    pick = random.Random(2)
    rows = [(i, int(pick.paretovariate(1.2) * 20), pick.choice(["web"] * 6 + ["books", "code", "Code", "é", None, "news"])) for i in range(4000)]
    rows += [(9000, 11, "web")] * 500 + [(None, 5, "news"), (9001, None, "code"), (9002, 0, "none"), (9003, 7, "tiny")]
    return rows, spark.createDataFrame(rows, "doc_id long, size long, source string")


def test_targets_and_balance(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_ROWS", 700)  # many blocks, so that leftovers meet again
    rows, frame = documents(spark)
    got = mixture.mix_sources(frame).collect()
    assert sorted(map(repr, (r[1:3] + r[0:1] for r in got))) == sorted(repr((i, s or 0, source)) for i, s, source in rows)
    sizes, taken, count, expected = (defaultdict(float) for _ in range(4))
    for r in got:
        sizes[r["source"]] += r["size"]
    target = plain_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        ratio = r["target"] / r["source_size"] if r["source_size"] else 0
        assert int(ratio) <= r["copies"] <= min(3, int(ratio) + 1)
        taken[r["source"]] += r["copies"] * r["size"]
        count[r["source"]] += r["copies"]
        expected[r["source"]] += ratio
    for source, size in sizes.items():
        assert abs(taken[source] - target[source]) <= 25
        if 20 * max(r["size"] for r in got if r["source"] == source) < size:  # no row stands out
            assert abs(count[source] - expected[source]) <= 10
    again = mixture.mix_sources(frame.repartition(3)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert mixture.mix_sources(frame.limit(0)).count() == 0


def test_chances_hold_on_average():
    sizes, chance = [5, 9, 9, 30, 2, 70, 4], [0.2, 0.5, 0.9, 0.3, 0.6, 0.1, 0.4]
    drawn = np.array([mixture.fly(sizes, chance, np.random.default_rng(i)) for i in range(4000)])
    assert ((drawn > 0) & (drawn < 1)).sum(1).max() <= 2
    assert np.allclose(drawn @ sizes, np.dot(chance, sizes)) and np.allclose(drawn.sum(1), sum(chance))
    assert np.abs(drawn.mean(0) - chance).max() < 0.03
