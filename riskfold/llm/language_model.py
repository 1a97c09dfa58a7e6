"""Log-probabilities of texts under a bigram model that is learned from the same table.

The model never lies in one place.  Documents are dealt out to blocks.  Each
block asks for the corpus counts of its own n-grams, builds the part of the
automaton that its texts can visit, and scores them with it.

The counts meet in a tree.  A block sends one message for each of ``RANGES``
ranges of n-gram hashes.  The messages of up to ``FAN_IN`` blocks for a range
are merged, and where there are more blocks, each merger asks on their behalf
within narrower ranges.  So each block adds the same number of messages, no
matter how many blocks there are, and no task sees a whole range of a large corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes in a block, on average.
BLOCK_BYTES = 2_000_000
#: Ranges into which each level of the tree cuts the hashes, a power of two.
RANGES = 128
#: Senders whose messages are merged in one task.
FAN_IN = 512
#: Weight of the word frequencies against a context's own counts.
PRIOR = 20.0
UPPER = bytes(range(65, 91))
LOWER = bytes.maketrans(UPPER, UPPER.lower())
#: The end of a text, which is also the context of its first word; no word holds white space.
END = b"\n"
#: Odd multipliers that mix two word hashes.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

MESSAGES = "range long, sender long, grams binary, counts binary"
REPLIES = "range long, sender long, counts binary, total long, kinds long"
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text with a model of those rows for which ``training`` holds.

    Returns (id_col, n_tokens, n_known, train_tokens, base_score, score), one
    row per input row.  Tokens are words between white space, A-Z lower-cased,
    and an end.  ``base_score`` uses word frequencies alone, half a count
    added; ``score`` uses the word before as well.  Both are log10
    probabilities of whole texts.  Null texts count as empty, and a table
    without training rows gives every word the same probability.  Repeated rows
    count and are scored each time.  A text is never cut, so a task needs
    memory in proportion to the longest one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks))).groupBy("block")
    ranges = RANGES
    replies = corpus_counts(dealt.applyInPandas(lambda block: count_block(block, ranges), MESSAGES), blocks, ranges)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {SCORES}"
    return (dealt.cogroup(replies.groupBy("sender")).applyInPandas(score_block, schema)
            .withColumnRenamed("id", id_col))


class Grams:
    """The words and word pairs of some texts, each kind in the order of its hashes."""

    def __init__(self, texts: pd.Series, training: pd.Series):
        number = {END: 0}
        self.texts = [np.array([0, *(number.setdefault(w, len(number)) for w in t.encode().translate(LOWER).split()), 0])
                      for t in texts]
        self.size = len(number)
        word_hash = np.array([xxhash.xxh64_intdigest(w) for w in number], np.uint64)
        pairs = [t[:-1] * self.size + t[1:] for t in self.texts]
        learned = [p for p, own in zip(pairs, training) if own] or [np.empty(0, np.int64)]
        seen, often = np.unique(np.concatenate(learned), return_counts=True)
        pair = np.unique(np.concatenate(pairs))
        first, second = np.divmod(pair, self.size)
        pair_counts = np.zeros(len(pair), np.uint32)
        pair_counts[np.searchsorted(pair, seen)] = often
        word_counts = np.bincount(second, pair_counts, self.size).astype(np.uint32)
        pair_hash = (word_hash[first] * MIX[0]) ^ ((word_hash[second] + MIX[0]) * MIX[1])
        self.kinds = [self._sorted(np.arange(self.size), word_hash, word_counts), self._sorted(pair, pair_hash, pair_counts)]

    @staticmethod
    def _sorted(grams: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.argsort(hashes, kind="stable")
        return grams[order], hashes[order], counts[order]


def packed(counts: np.ndarray) -> bytes:
    """Counts in the narrowest type that holds them, after its width; nearly all fit a byte."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def unpacked(rows: pd.Series) -> np.ndarray:
    return np.concatenate([np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64) for data in rows])


def planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte by byte; their leading bytes hardly change, so the shuffle packs those well."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def corpus_counts(asked: DataFrame, senders: int, ranges: int, level: int = 1) -> DataFrame:
    """Answer each message with the corpus counts of its n-grams, in their order."""
    if senders <= FAN_IN:
        return asked.groupBy("range").applyInPandas(lambda rows: answers(rows, *merged(rows)[1:]), REPLIES)
    asked = asked.withColumn("merger", F.floor(F.col("sender") / FAN_IN)).groupBy("range", "merger")
    onward = asked.applyInPandas(lambda rows: ask_onward(rows, ranges, level), MESSAGES)
    replies = corpus_counts(onward, math.ceil(senders / FAN_IN), ranges, level + 1)
    wider = replies.withColumn("wider", F.floor(F.col("range") / ranges)).groupBy("wider", "sender")
    return asked.cogroup(wider).applyInPandas(pass_back, REPLIES)


def count_block(block: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """Training counts of a block's n-grams, words in the lower half of the ranges and pairs in the upper."""
    kinds = Grams(block["text"], block["training"]).kinds
    return pd.concat([messages(kind, block["block"].iloc[0], hashes, counts, ranges, 0)
                      for kind, (_, hashes, counts) in enumerate(kinds)])


def messages(within: int, sender: int, hashes: np.ndarray, counts: np.ndarray, ranges: int, level: int) -> pd.DataFrame:
    """Sorted n-grams of one range, a row for each of its own ranges; empty ones ask for the totals."""
    bits = ranges.bit_length() - 1
    place = (hashes >> np.uint64(64 - bits * (level + 1))) & np.uint64(ranges - 1)
    cuts = np.searchsorted(place, np.arange(1, ranges, dtype=np.uint64))
    return pd.DataFrame({"range": within * ranges + np.arange(ranges), "sender": sender,
                         "grams": [planes(part) for part in np.split(hashes, cuts)],
                         "counts": [packed(part) for part in np.split(counts, cuts)]})


def merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different n-grams of some messages, the place of each message's n-grams among them, and their summed counts."""
    grams, place = np.unique(np.concatenate([from_planes(data) for data in rows["grams"]]), return_inverse=True)
    return grams, place, np.bincount(place, unpacked(rows["counts"]), len(grams)).astype(np.int64)


def answers(rows: pd.DataFrame, place: np.ndarray, counts: np.ndarray, total: int | None = None,
            kinds: int | None = None) -> pd.DataFrame:
    """A reply to each message; the totals are those of its whole range."""
    parts = np.split(counts[place], np.cumsum(rows["grams"].map(len) // 8)[:-1])
    return pd.DataFrame({"range": rows["range"], "sender": rows["sender"], "counts": [packed(part) for part in parts],
                         "total": int(counts.sum()) if total is None else total,
                         "kinds": int((counts > 0).sum()) if kinds is None else kinds})


def ask_onward(rows: pd.DataFrame, ranges: int, level: int) -> pd.DataFrame:
    grams, _, counts = merged(rows)
    return messages(rows["range"].iloc[0], rows["merger"].iloc[0], grams, counts, ranges, level)


def pass_back(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    """Hand the corpus counts that a merger received to those who asked it."""
    replies = replies.sort_values("range")
    return answers(rows, merged(rows)[1], unpacked(replies["counts"]), int(replies["total"].sum()), int(replies["kinds"].sum()))


def score_block(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    grams = Grams(block["text"], block["training"])
    replies = replies.sort_values("range")
    half = len(replies) // 2
    words, pairs = (unpacked(part["counts"]) for part in (replies[:half], replies[half:]))
    total, kinds = int(replies["total"][:half].sum()), int(replies["kinds"][:half].sum())
    count = np.empty(grams.size)
    count[grams.kinds[0][0]] = words
    automaton = Automaton(count, grams.kinds[1][0][pairs > 0], pairs[pairs > 0], total, kinds)
    base, known = np.log10(automaton.frequency), count > 0
    tokens = [text[1:] for text in grams.texts]
    return pd.DataFrame({
        "id": block["id"], "n_tokens": [len(t) for t in tokens], "n_known": [int(known[t].sum()) for t in tokens],
        "train_tokens": total, "base_score": [float(base[t].sum()) for t in tokens],
        "score": [automaton.score(t.tolist()) for t in tokens],
    })


class Automaton:
    """A weighted automaton with a state for each context word and one for none.

    From a word's state an arc leads on for each word that followed it in
    training.  Where there is none, the failure arc leads to the state without
    context, which has an arc for every word.  Arc weights are log10 of
    (count + PRIOR * frequency) / (context count + PRIOR), and the failure arc
    carries the rest, so the weights of all words add up to one.
    """

    def __init__(self, count: np.ndarray, pairs: np.ndarray, often: np.ndarray, total: int, kinds: int):
        self.frequency = (count + 0.5) / (total + 0.5 * (kinds + 1))
        self.size = len(count)
        first, second = np.divmod(pairs, self.size)
        weight = np.log10((often + PRIOR * self.frequency[second]) / (count[first] + PRIOR))
        self.arcs = dict(zip(pairs.tolist(), weight.tolist()))
        self.failure = np.log10(PRIOR / (count + PRIOR)).tolist()
        self.root = np.log10(self.frequency).tolist()

    def score(self, tokens: list[int]) -> float:
        """Walk once from left to right, from the state that follows an end."""
        arcs, failure, root, size = self.arcs, self.failure, self.root, self.size
        state, score = 0, 0.0
        for token in tokens:
            weight = arcs.get(state * size + token)
            score += failure[state] + root[token] if weight is None else weight
            state = token
        return score
