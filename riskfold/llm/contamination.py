"""Benchmark passages in documents, found with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage

#: Benchmark bytes that one automaton holds; more are scanned for in several passes.
AUTOMATON_BYTES = 4_000_000
#: Lower-cases A-Z and turns all other ASCII but digits and a-z into spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: A word of the text as it stands, the counterpart of what NORMAL leaves.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<n_words: long, n_hit: long, items: array<long>, spans: array<struct<start: long, end: long>>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add ``found`` to each document: what it shares with the benchmark items.

    Its fields are n_words, n_hit (words in shared passages), items (sorted ids
    of the items found) and spans (shared passages as character offsets of the
    text, ends exclusive).  A passage is ``window`` consecutive words of an
    item, or all words of a shorter one; case and punctuation don't count.
    Null and empty texts have no words, items without an id or a word are
    passed over, repeated rows are each searched, long texts are searched
    whole, and an input column ``found`` is replaced.

    The benchmark is measured first.  Each automaton takes a bounded part of
    it; where there are more parts, documents pass through one after another.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / AUTOMATON_BYTES))
    none = F.array().cast("array<long>")
    starts, ends, known = none, none, none
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        scan = F.pandas_udf(_scanner([(r["id"], r["text"]) for r in own], window), FOUND)
        docs = (cut_lineage(docs) if part else docs).withColumn("found", scan(F.col(text_col), starts, ends, known))
        starts, ends, known = F.col("found.spans.start"), F.col("found.spans.end"), F.col("found.items")
    return docs


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(NORMAL).split()


class Passages:
    """An automaton over words, in which each known word is one character."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.letter: dict[bytes, str] = {}
        windows: dict[str, tuple[int, set[int]]] = {}
        for item, text in items:
            words = "".join(self.letter.setdefault(word, letter(len(self.letter))) for word in normal_words(text))
            for i in range(max(1, len(words) - window + 1) if words else 0):
                own = words[i:i + window]
                windows.setdefault(own, (len(own), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for key, value in windows.items():
            self.automaton.add_word(key, value)
        if windows:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, tuple[int, set[int]]]]:
        """(last word, (number of words, items)) of each window that occurs."""
        if not words or not len(self.automaton):
            return []
        return list(self.automaton.iter("".join(map(self.letter.get, words, repeat("\0")))))


def letter(number: int) -> str:
    """A character of its own for each number; zero and surrogates stay free."""
    return chr(number + 1 if number < 0xD7FF else number + 0x801)


def _scanner(items: list[tuple[int, str]], window: int):
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        passages = Passages(items, window)
        for columns in batches:
            yield pd.DataFrame([scan_text(passages, *row) for row in zip(*columns)],
                               columns=["n_words", "n_hit", "items", "spans"])
    return scan


def scan_text(passages: Passages, text: str | None, starts=(), ends=(), known=()
              ) -> tuple[int, int, list[int], list[tuple[int, int]]]:
    """Word count, words in windows, items found and their character spans.

    ``starts``, ``ends`` and ``known`` are spans and items that another
    automaton found in the text; the result covers both.
    """
    words = normal_words(text or "")
    matches = passages.find(words)
    if not matches and not len(starts):
        return len(words), 0, [], []
    places = np.array([m.span() for m in WORD.finditer(text)])
    after = np.array([last + 1 for last, _ in matches], np.int64)
    first = after - np.array([length for _, (length, _) in matches], np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.concatenate([first, np.searchsorted(places[:, 0], starts)]).astype(int), 1)
    np.add.at(edges, np.concatenate([after, np.searchsorted(places[:, 0], ends)]).astype(int), -1)
    hit = np.concatenate([[0], edges.cumsum()[:-1] > 0, [0]]).astype(np.int8)
    turns = np.flatnonzero(np.diff(hit))
    spans = [(int(places[a, 0]), int(places[b - 1, 1])) for a, b in zip(turns[::2], turns[1::2])]
    items = set(map(int, known)).union(*(ids for _, (_, ids) in matches))
    return len(words), int(hit.sum()), sorted(items), spans
