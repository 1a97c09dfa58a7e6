"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage

#: Points that a ball holds without halves of its own.
LEAF = 128
#: Components must lie below this, so that squared distances fit 64 bits.
LIMIT = 2 ** 26
#: Allowance for rounding, as a share of a distance, before a ball rules out an entry.
SLACK = 1e-9

Codebooks = list[np.ndarray]


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
             vector_col: str = "vector") -> tuple[DataFrame, Codebooks]:
    """Learn a codebook for each part of the vectors and code all rows with them.

    ``vector_col`` is an ``array<bigint>`` of components below LIMIT; larger
    ones raise an error.  Vectors are cut into ``parts`` equal consecutive
    parts.  A part's codebook starts as that part of the vectors with the
    smallest ids and is moved ``rounds`` times: each part of a vector goes to
    its nearest entry (ties to the lower index), and each entry to the
    componentwise floor of the mean of its parts.  Unused entries stay.

    Returns (rows, codebooks).  The rows lose their vector and gain ``codes``
    (array<int>, an index for each part) and ``error`` (squared distance from
    the vector to its entries); other columns stay, ones with these names are
    replaced.  Rows are left out if their vector is null, empty, holds a null
    or differs in length from that of the smallest id.  Repeated rows count
    each time, null ids come last, and fewer rows than ``entries`` give fewer
    entries.  Without a usable row the result is empty.

    The rows of each Arrow batch are filed in metric trees once.  Each round
    sends the codebooks to the trees, and only sums come back.
    """
    whole = vectors.drop("codes", "error").where(F.forall(vector_col, lambda x: x.isNotNull()) & (F.size(vector_col) > 0))
    order = [F.col(id_col).isNull(), F.col(id_col), F.col(vector_col)]
    smallest = whole.orderBy(*order).select(F.size(vector_col)).first()
    width = smallest[0] if smallest else 0
    rows = whole.where(F.size(vector_col) == width)
    first = np.array([row[0] for row in rows.orderBy(*order).select(vector_col).limit(entries).collect()], np.int64)
    books = np.array_split(first.reshape(len(first), width), parts, axis=1)
    coded = rows.drop(vector_col).withColumn("codes", F.array(F.lit(0))).withColumn("error", F.lit(0).cast("long"))
    trees = cut_lineage(rows.mapInArrow(_planter(vector_col, parts), "trees binary, others binary"))
    for _ in range(rounds if len(first) else 0):
        sums = trees.select("trees").mapInArrow(_adder(books), "part int, entry int, place int, total long")
        books = _moved(books, sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
    return trees.mapInArrow(_coder(books), coded.schema), books


def _moved(books: Codebooks, sums: list[tuple]) -> Codebooks:
    """Each entry at the floor of its parts' mean; place -1 has the number of parts."""
    total = {(part, entry, place): int(value) for part, entry, place, value in sums}
    return [np.array([[total[p, e, i] // total[p, e, -1] if (p, e, -1) in total else int(old) for i, old in enumerate(entry)]
                      for e, entry in enumerate(book)], np.int64).reshape(book.shape) for p, book in enumerate(books)]


class Tree(NamedTuple):
    """Balls within balls; ball 0 holds all points, ball i those from start[i] to end[i].

    ``left`` and ``right`` are the halves of a ball, or -1.  ``total`` adds up
    its points, and ``order`` tells which input row each point was.
    """
    points: np.ndarray
    order: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    end: np.ndarray
    total: np.ndarray


class Ball(NamedTuple):
    rows: np.ndarray
    center: np.ndarray
    radius: float
    halves: tuple[Ball, ...] = ()


def plant(points: np.ndarray) -> Tree:
    """The tree over some points, built from the middle."""
    balls, starts, links = [grow(points.astype(float), np.arange(len(points)))], [0], []
    for number, start in enumerate(starts):
        halves = balls[number].halves
        links.append((len(balls), len(balls) + 1) if halves else (-1, -1))
        for half in halves:
            balls.append(half)
            starts.append(start)
            start += len(half.rows)
    order, start = balls[0].rows, np.array(starts)
    sums = np.vstack([np.zeros(points.shape[1], np.int64), np.cumsum(points[order], axis=0)])
    end = start + np.array([len(ball.rows) for ball in balls])
    left, right = np.array(links).T
    return Tree(points[order].astype(np.int32), order.astype(np.int32), np.array([ball.center for ball in balls]),
                np.array([ball.radius for ball in balls]), left, right, start, end, sums[end] - sums[start])


def ball(points: np.ndarray, rows: np.ndarray, *halves: Ball) -> Ball:
    own = points[rows]
    center = own.mean(0)
    return Ball(rows, center, math.sqrt(((own - center) ** 2).sum(1).max()), halves)


def grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Deal the points to anchors, build the balls below those, then join them pair by pair upwards."""
    groups = anchors(points[rows], math.isqrt(len(rows))) if len(rows) > LEAF else []
    if len(groups) < 2:
        return ball(points, rows)
    balls = [grow(points, rows[group]) for group in groups]
    center, radius = np.array([b.center for b in balls]), np.array([b.radius for b in balls])

    def joined(i) -> np.ndarray:
        """Twice the radius of the ball around balls i and each other one."""
        return np.sqrt(((center - center[i]) ** 2).sum(-1)) + radius + radius[i]

    size = np.array([joined(i) for i in range(len(balls))])
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(balls))
        balls[a] = ball(points, np.concatenate([balls[a].rows, balls[b].rows]), balls[a], balls[b])
        center[a], radius[a], radius[b] = balls[a].center, balls[a].radius, np.inf
        size[a] = size[:, a] = joined(a)
        size[a, a] = size[b] = size[:, b] = np.inf
    return balls[a]


def anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Rows of the points nearest to each of up to ``count`` anchors.

    Each new anchor is the point farthest from its own.  Points closer to
    theirs than half the way between two anchors can't change over.
    """
    pivots, owner = [0], np.zeros(len(points), int)
    distance = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(pivots) < count and distance.max() > 0:
        new = points[distance.argmax()]
        apart = np.sqrt(((points[pivots] - new) ** 2).sum(1))
        pivots.append(int(distance.argmax()))
        rows = np.flatnonzero(2 * distance > apart[owner])
        closer = np.sqrt(((points[rows] - new) ** 2).sum(1))
        won = closer < distance[rows]
        owner[rows[won]], distance[rows[won]] = len(pivots) - 1, closer[won]
    return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])


def owners(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point: (balls, their entries, single points, their entries).

    A ball hands the entries that may own some of its points down to its
    halves, until one is left and owns the ball, or single points decide.
    """
    balls, open_ = np.zeros(1, int), np.ones((1, len(book)), bool)
    whole, single = [], []
    while len(balls):
        away, radius = np.sqrt(((tree.center[balls, None] - book) ** 2).sum(2)), tree.radius[balls, None]
        farthest = np.where(open_, away, np.inf).min(1, keepdims=True) + radius
        open_ = open_ & (away - radius <= farthest + SLACK * (away + radius + 1))
        owned, leaf = open_.sum(1) == 1, tree.left[balls] < 0
        whole.append((balls[owned], open_[owned].argmax(1)))
        last, inner = leaf & ~owned, ~leaf & ~owned
        points = spread(tree, balls[last])
        apart = (book * book).sum(1) - 2 * tree.points[points].astype(np.int64) @ book.T
        allowed = np.repeat(open_[last], (tree.end - tree.start)[balls[last]], axis=0)
        single.append((points, np.where(allowed, apart, np.iinfo(np.int64).max).argmin(1)))
        balls, open_ = np.concatenate([tree.left[balls[inner]], tree.right[balls[inner]]]), np.vstack([open_[inner]] * 2)
    return *map(np.concatenate, zip(*whole)), *map(np.concatenate, zip(*single))


def spread(tree: Tree, balls: np.ndarray) -> np.ndarray:
    """The places of all points in some balls."""
    size = (tree.end - tree.start)[balls]
    return np.arange(size.sum()) + np.repeat(tree.start[balls] - np.cumsum(size) + size, size)


def codes(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of each input row."""
    balls, of_balls, points, of_points = owners(tree, book)
    code, error = np.empty((2, len(tree.points)), np.int64)
    code[tree.order[spread(tree, balls)]] = np.repeat(of_balls, (tree.end - tree.start)[balls])
    code[tree.order[points]] = of_points
    error[tree.order] = ((tree.points - book[code[tree.order]]) ** 2).sum(1)
    return code, error


def _planter(vector_col: str, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column(vector_col).flatten().to_numpy().reshape(len(batch), -1)
            if np.abs(x).max() >= LIMIT:
                raise ValueError(f"vector components must be below {LIMIT}")
            trees = [plant(part) for part in np.array_split(x, parts, axis=1)]
            others = batch.select([name for name in batch.schema.names if name != vector_col])
            yield pa.RecordBatch.from_pydict({"trees": [pickle.dumps(trees)], "others": [pickle.dumps(others)]})
    return run


def _adder(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            for trees in batch.column("trees"):
                for tree, book, total in zip(pickle.loads(trees.as_py()), books, sums):
                    balls, of_balls, points, of_points = owners(tree, book)
                    np.add.at(total, of_balls, np.column_stack([tree.total[balls], (tree.end - tree.start)[balls]]))
                    np.add.at(total, of_points, np.column_stack([tree.points[points], np.ones(len(points), np.int64)]))
        rows = [(p, e, i if i < len(entry) - 1 else -1, int(value)) for p, total in enumerate(sums)
                for e, entry in enumerate(total) if entry[-1] for i, value in enumerate(entry)]
        if rows:
            part, entry, place, value = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(place, pa.int32()),
                                              pa.array(value, pa.int64())], ["part", "entry", "place", "total"])
    return run


def _coder(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees, others in zip(*batch.columns):
                code, error = zip(*(codes(tree, book) for tree, book in zip(pickle.loads(trees.as_py()), books)))
                rows = pickle.loads(others.as_py())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(error[0]) + 1) * len(books), pa.int32()),
                                                 pa.array(np.stack(code, axis=1).ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, pa.array(np.sum(error, axis=0))],
                                                 [*rows.schema.names, "codes", "error"])
    return run
