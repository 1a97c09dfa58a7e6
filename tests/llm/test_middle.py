"""Fill-in-the-middle texts against a plain version, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.llm import middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text, share=50):
    """(n, form, prefix, middle, output) by cutting a list of units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or c % 100 >= share:
        return len(units), "plain", None, None, text
    i, j = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if d % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_same_as_plain_version_and_back(spark):
    # invented texts with long, dense and odd ones among them
    pick = random.Random(4)
    texts = ["".join(pick.choices("ab \n\t é𝒳\x1c<", k=pick.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "x", "a <M> b", "< P>", "<", "P> <S", "a " * 70_000 + "b" * 140_000 + " c\n", "𝒳 y" * 40_000, " " * 70_000] * 9
    rows = [*enumerate(texts), (7, "the same id again"), (None, "no id at all")]
    frame = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, output string")
    for share in (50, 100):
        got = middle.fill_in_middle(frame.drop("output").withColumn("Form", F.lit(1)), share=share)
        assert got.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
        found = got.withColumn("back", middle.restored(F.col("output"), F.col("form"))).collect()
        assert sorted(map(repr, (r[0:1] + r[2:7] for r in found))) == sorted(repr((i, *plain(i, t, share))) for i, t in rows)
        assert all(r["back"] == (r["text"] or "") for r in found)
        assert {r["form"] for r in found} == {"plain", "spm", "psm"}
    assert middle.fill_in_middle(frame.limit(0)).count() == 0


@pytest.mark.parametrize("share, kind", [(0.001, "array"), (0.5, "bitmap"), (1, "runs")])
def test_containers_select_every_member(share, kind):
    member = np.random.default_rng(1).random(5000) < share
    size, chosen, data = middle.container(member)
    assert (size, chosen) == (member.sum(), kind)
    assert [middle.select(kind, data, k) for k in range(size)] == np.flatnonzero(member).tolist()
