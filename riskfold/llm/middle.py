"""Fill-in-the-middle form of texts: some are cut into three pieces and put in another order."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Code points that a container covers.
SPAN = 1 << 16


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Put the texts of ``share`` percent of the rows into fill-in-the-middle form.

    Adds n (units in the text: a word with the white space before it, or white
    space at the end), form, prefix_chars, middle_chars and output.  Both cuts
    lie between units and are drawn by a hash of seed and id, so reruns agree
    and rows with equal ids are cut alike.  Form "spm" (``suffix_first``
    percent) has the suffix, prefix and middle in that order, "psm" has prefix,
    suffix and middle; each piece follows its marker.  Empty texts, texts that
    hold a marker and all others are "plain": output is the text, and both
    lengths are null.  Null texts count as empty and null ids as empty ones;
    columns with the new names are replaced.
    """
    text = F.coalesce(text_col, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= F.contains(text, F.lit(marker))
    form = (F.when((text == "") | marked | (third % 100 >= share), "plain")
            .when(fourth % 100 < suffix_first, "spm").otherwise("psm"))
    new = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [F.col(name) for name in docs.columns if name.lower() not in new]
    cut = docs.select(*kept, text.alias("output"), form.alias("form"), F.pandas_udf(_cut, CUTS)(text, first, second).alias("n"))
    start, end = F.col("n.prefix_end"), F.col("n.middle_end")
    prefix, middle = F.substring("output", F.lit(1), start), F.substring("output", start + 1, end - start)
    suffix = F.substring("output", end + 1, F.length("output"))
    p, s, m = map(F.lit, MARKERS)
    output = (F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(F.col("output")))
    changed = F.col("form") != "plain"
    return cut.select(*kept, F.col("n.n").alias("n"), "form", F.when(changed, start.cast("long")).alias("prefix_chars"),
                      F.when(changed, (end - start).cast("long")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle``."""
    piece = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == "psm", F.concat(piece[1], piece[3], piece[2]))
            .when(form == "spm", F.concat(piece[2], piece[3], piece[1])).otherwise(output))


CUTS = "struct<n: long, prefix_end: int, middle_end: int>"


def _cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, first, second in batches:
        rows = []
        for text, *draws in zip(texts, first, second):
            ends = Boundaries(text)
            rows.append((len(ends), *(ends.select(k) for k in sorted(draw % (len(ends) + 1) for draw in draws))))
        yield pd.DataFrame(rows, columns=["n", "prefix_end", "middle_end"])


class Boundaries:
    """The set of places in a text where a unit ends, in compressed containers of SPAN places each.

    A container is a sorted array, a bitmap or a list of runs, whichever is
    smallest.  ``upto`` has the number of places up to the end of each one.
    """

    def __init__(self, text: str):
        self.containers = [container(unit_ends(text, at)) for at in range(0, len(text), SPAN)]
        self.upto = list(accumulate(size for size, _, _ in self.containers))

    def __len__(self) -> int:
        return self.upto[-1] if self.upto else 0

    def select(self, k: int) -> int:
        """Place k, counted from 1; place 0 is the start of the text."""
        if k == 0:
            return 0
        number = bisect_left(self.upto, k)
        size, kind, data = self.containers[number]
        return number * SPAN + 1 + select(kind, data, k - 1 - (self.upto[number] - size))


def unit_ends(text: str, at: int) -> np.ndarray:
    """Whether a unit ends with each character of the container that begins at ``at``."""
    points = np.frombuffer(text[at:at + SPAN + 1].encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    if len(points) > SPAN:
        return ~space[:-1] & space[1:]
    return np.append(~space[:-1] & space[1:], True)


def container(member: np.ndarray) -> tuple[int, str, np.ndarray]:
    """(members, kind, data) of a container."""
    places = np.flatnonzero(member)
    turns = np.flatnonzero(np.diff(member, prepend=False, append=False)).reshape(-1, 2)
    bytes_of = {"array": 2 * len(places), "bitmap": -(-len(member) // 8), "runs": 4 * len(turns)}
    kind = min(bytes_of, key=bytes_of.get)
    if kind == "array":
        return len(places), kind, places.astype(np.uint16)
    if kind == "bitmap":
        return len(places), kind, np.packbits(member, bitorder="little")
    return len(places), kind, np.column_stack([turns[:, 0], turns[:, 1] - turns[:, 0] - 1]).astype(np.uint16)


def select(kind: str, data: np.ndarray, k: int) -> int:
    """Member k of a container, counted from 0."""
    if kind == "array":
        return int(data[k])
    if kind == "bitmap":
        upto = np.cumsum(np.bitwise_count(data), dtype=np.int64)
        byte = int(np.searchsorted(upto, k, side="right"))
        bits = np.flatnonzero(np.unpackbits(data[byte:byte + 1], bitorder="little"))
        return 8 * byte + int(bits[k - (upto[byte] - len(bits))])
    upto = np.cumsum(data[:, 1].astype(np.int64) + 1)
    run = int(np.searchsorted(upto, k, side="right"))
    return int(data[run, 0]) + int(data[run, 1]) + 1 - int(upto[run] - k)
