"""Vectors as short codes: each part of a vector becomes the nearest entry of its codebook.

All arithmetic is on integers, so codes and codebooks are the same on any
cluster. The nearest entry is found in a tree over the codebook that rules out
whole branches by the distances between entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.common import cut
from statloom.session import ship_package

#: Steps of the integer grid in a unit.
GRID = 4096
#: Components beyond this many steps are refused: their squares would not add up in 64 bits.
LIMIT = 1 << 28
#: Room for the rounding of square roots. It only ever keeps a branch that could go.
SLACK = 1e-12
#: Vectors compared at a time.
BLOCK = 8192


class EntryTree:
    """A geometric near-neighbour access tree over the entries of a codebook.

    A node holds a few split points, and below each the entries nearest to it.
    For each split point and each branch it stores the range of distances
    between them. If no entry in that range can be near enough to a query, the
    branch goes unseen.
    """

    def __init__(self, entries: np.ndarray, degree: int = 4) -> None:
        self.entries = entries.astype(np.int64)
        self.degree = degree
        self.root = self._grow(np.arange(len(entries)))

    def _squares(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Squared distances, a row for each point."""
        return ((points[:, None, :] - self.entries[entries][None]) ** 2).sum(2)

    def _grow(self, members: np.ndarray) -> tuple:
        """Split points, ranges (lowest and highest distance by split point and branch) and branches."""
        splits = [0]
        apart = self._squares(self.entries[members], members)
        while len(splits) < min(self.degree, len(members)):  # each as far as can be from those before it
            near = apart[splits].min(0)
            near[splits] = -1
            splits.append(int(near.argmax()))
        rest = np.setdiff1d(np.arange(len(members)), splits)
        home = apart[splits][:, rest].argmin(0)
        branches, low, high = [], [], []
        for j in range(len(splits)):
            own = rest[home == j]
            reach = np.sqrt(apart[splits][:, own].astype(float))
            branches.append(self._grow(members[own]) if len(own) else None)
            low.append(reach.min(1, initial=np.inf) * (1 - SLACK))
            high.append(reach.max(1, initial=0) * (1 + SLACK))
        return members[splits], np.array(low), np.array(high), branches

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the index of the nearest entry, the lowest of equals, and its squared distance."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        index = np.full(len(points), len(self.entries))

        def visit(node: tuple, rows: np.ndarray) -> None:
            splits, low, high, branches = node
            squares = self._squares(points[rows], splits)
            for split, square in zip(splits, squares.T):
                better = (square < best[rows]) | (square == best[rows]) & (split < index[rows])
                best[rows[better]], index[rows[better]] = square[better], split
            apart = np.sqrt(squares.astype(float))
            for j, branch in enumerate(branches):
                if branch is not None and len(rows):
                    reach = np.sqrt(best[rows].astype(float))[:, None] * (1 + SLACK)
                    gone = (apart * (1 - SLACK) - reach > high[j]) | (apart * (1 + SLACK) + reach < low[j])
                    seen = ~gone.any(1)
                    visit(branch, rows[seen])

        if len(points):
            visit(self.root, np.arange(len(points)))
        return index, best


def _vectors(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors on the integer grid: by vector, part and component."""
    if len(column) and pc.any(pc.not_equal(pc.list_value_length(column), parts * width)).as_py():
        raise ValueError(f"all vectors must have {parts * width} components")
    steps = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * GRID)
    if (np.abs(steps) > LIMIT).any():
        raise ValueError(f"a component is beyond {LIMIT // GRID}")
    return steps.astype(np.int64).reshape(-1, parts, width)


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds numbers only, neither null nor infinite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    column = F.col(f"`{vector_col}`")
    return vectors.where(column.isNotNull() & ~F.coalesce(F.exists(column, bad), F.lit(False)))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> np.ndarray | None:
    """Codebooks by part, entry and component, or None if there is no usable vector.

    They start as the vectors of the smallest ids, one for each id, and follow
    the mean (rounded down) of the parts nearest to each entry for ``rounds``
    passes over all vectors. An entry that is nearest to none stays. Where ids
    repeat, the smallest vector counts; rows without an id come last.
    """
    rows = usable(vectors, vector_col).select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("v"))
    first = rows.groupBy("id").agg(F.min("v").alias("v")).orderBy(F.col("id").asc_nulls_last()).limit(entries).collect()
    if not first:
        return None
    width, over = divmod(len(first[0]["v"]), parts)
    if over or not width:
        raise ValueError(f"{len(first[0]['v'])} components cannot be cut into {parts} equal parts")
    kind = rows.schema["v"].dataType.elementType.simpleString()
    start = pa.array([r["v"] for r in first], pa.list_(pa.float32() if kind == "float" else pa.float64()))
    books = _vectors(start, parts, width).transpose(1, 0, 2).copy()
    ship_package(vectors.sparkSession)
    for _ in range(rounds):
        sums = np.zeros((parts, len(first), width + 1), object)
        for r in _sums(rows.select("v"), books).collect():
            sums.reshape(-1)[r["slot"]] = r["total"]
        used = sums[..., -1] > 0
        books[used] = (sums[used][:, :-1] // sums[used][:, -1:]).astype(np.int64)
    return books


def _sums(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """For each entry the sum of the parts nearest to it, by component, and their number."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                block = _vectors(b.column(0).slice(at, BLOCK), parts, width)
                for p, tree in enumerate(trees):
                    index, _ = tree.nearest(block[:, p])
                    np.add.at(sums[p, :, :-1], index, block[:, p])
                    sums[p, :, -1] += np.bincount(index, minlength=entries)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.reshape(-1)[slots])], names=["slot", "total"])

    return rows.mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))


def encode(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
           keep: list[str] | None = None) -> DataFrame:
    """``id``, ``code`` and ``error`` of every usable vector, and the columns in ``keep``.

    The code holds a byte for each part, the index of its entry. The error is
    the squared distance on the integer grid, summed over the parts.
    """
    ship_package(vectors.sparkSession)
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("an index must fit a byte")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                rows = b.slice(at, BLOCK)
                block = _vectors(rows.column(0), parts, width)
                found = [tree.nearest(block[:, p]) for p, tree in enumerate(trees)]
                codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
                error = sum(square for _, square in found)
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                                 names=[*rows.schema.names[1:], "code", "error"])

    rows = usable(vectors, vector_col).select(F.col(f"`{vector_col}`").alias("v"), F.col(f"`{id_col}`").alias("id"),
                                              *[F.col(f"`{c}`") for c in keep or []])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(run, f"{fields}, code binary, error long")


def with_group_error(coded: DataFrame, group_col: str = "label", out_col: str = "label_error") -> DataFrame:
    """``coded`` with the error summed over the rows of equal ``group_col``; rows without one are a group."""
    coded = cut(coded)
    sums = coded.groupBy(F.col(f"`{group_col}`").alias("__group")).agg(F.sum("error").alias(out_col))
    return coded.join(sums, F.col(f"`{group_col}`").eqNullSafe(F.col("__group"))).drop("__group")


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks as decimal numbers joined by commas."""
    return sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
