"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage

#: Bins that may be open at once; above the usual number that a group fills, so few close early.
OPEN_BINS = 2048
#: Pieces that are packed together, on average.
GROUP_PIECES = 4096
#: How the rank file's vocabulary splits text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, capacity: int = 1024,
                   keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text",
                   special: Mapping[str, int] | None = None) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and pack it into sequences.

    Returns one row per piece: (id_col, piece, start, length, ids_crc32, ids,
    sequence_id, offset).  ``ids`` are the tokens as little-endian 32-bit
    numbers; without ``keep_ids`` that column is left out and never shuffled.
    Documents over ``capacity`` tokens are cut so that all pieces but the first
    are full.  Strings in ``special`` get their own ids, and without it all
    text is ordinary.  A null text counts as empty and a
    repeated row is packed each time; an empty table gives no rows.
    ``ranks_path`` is a byte-level BPE rank file that every executor can open.

    Pieces are dealt out to groups of bounded size, and each group is packed
    by itself, longest pieces first.  Only lengths meet in a group; the ids are
    joined to them afterwards.
    """
    cut = F.pandas_udf(_cutter(ranks_path, end_id, capacity, dict(special or {})),
                       "array<struct<piece: long, start: long, length: long, ids_crc32: long, ids: binary>>")
    pieces = docs.select(F.col(id_col).alias("id"), F.inline(cut(F.coalesce(text_col, F.lit("")))))
    pieces = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()) if keep_ids else pieces.drop("ids"))
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    lengths = pieces.drop("ids")
    deal = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("group")

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        number, offset = best_fit(group["length"].tolist(), capacity, OPEN_BINS)
        return group.assign(sequence_id=group["group"] * 2**32 + number, offset=offset).drop(columns="group")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lengths.schema)
    placed = lengths.select("*", deal).groupBy("group").applyInPandas(packed, f"{schema}, sequence_id long, offset long")
    if keep_ids:
        placed = pieces.join(placed.select("row", "sequence_id", "offset"), "row").drop("row")
    return placed.withColumnRenamed("id", id_col)


def best_fit(lengths: list[int], capacity: int, open_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, placed in the given order.

    An item goes to the open bin that it fills best.  Open bins lie in lists by
    free space, and a bitset has a bit for each list that isn't empty.  At most
    ``open_bins`` stay open: the fullest closes first.
    """
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = count = made = 0
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths):
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_space[space].pop()
            spaces ^= (not by_space[space]) << space
            count -= 1
        else:
            space, bin_, made = capacity, made, made + 1
        number[i], offset[i] = bin_, capacity - space
        if left := space - length:
            by_space[left].append(bin_)
            spaces |= 1 << left
            count += 1
            if count > open_bins:
                fullest = (spaces & -spaces).bit_length() - 1
                by_space[fullest].pop()
                spaces ^= (not by_space[fullest]) << fullest
                count -= 1
    return number, offset


def encoder(ranks_path: str, special: dict[str, int]):
    """The byte-level BPE encoder of a rank file."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _cutter(ranks_path: str, end_id: int, capacity: int, special: dict[str, int]):
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoder(ranks_path, special)

        def ids(text: str) -> list[int]:
            if any(token in text for token in special):
                return encoding.encode(text, allowed_special="all")
            return encoding.encode_ordinary(text)

        for texts in batches:
            yield texts.map(lambda text: _pieces(np.array([*ids(text), end_id], "<u4"), capacity))
    return cut


def _pieces(ids: np.ndarray, capacity: int) -> list[tuple]:
    first = len(ids) % capacity or capacity
    cuts = [0, *range(first, len(ids) + 1, capacity)]
    parts = (ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:]))
    return [(n, a, b - a, zlib.crc32(part), part) for n, (a, b, part) in enumerate(zip(cuts, cuts[1:], parts))]
