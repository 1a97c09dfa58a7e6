"""Benchmark passages against a search for each window in each text."""

from __future__ import annotations

import random
import re

import pytest

from riskfold.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        parts = words(other)
        for i in range(max(1, len(parts) - window + 1) if parts else 0):
            part = parts[i:i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("automaton_bytes", [4_000_000, 60])
def test_same_as_plain_search(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", automaton_bytes)
    pick = random.Random(5)
    vocabulary = ["a", "b", "É", "é", "x1", "ß"]

    def text(n):
        return "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", "-", " _ "]) for _ in range(n))

    items = [(i, text(pick.randint(0, 9))) for i in range(8)] + [(8, None), (None, "a"), (9, "...")]
    docs = [(i, text(pick.randint(0, 60)), "old") for i in range(60)] + [(60, None, ""), (61, "", ""), (61, "a\u00a0b A,B", "")]
    found = contamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string, found string"),
                                        spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
    known = [(i, t) for i, t in items if i is not None]
    assert len(found) == len(docs)
    for row in found:
        got = row["found"]
        assert (got["n_words"], got["n_hit"], got["items"]) == expected(row["text"], known, 4)
        assert sum(len(words(row["text"][s["start"]:s["end"]])) for s in got["spans"]) == got["n_hit"]


def test_no_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(docs, none).first()["found"]["n_hit"] == 0
