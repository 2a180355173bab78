"""Near-duplicate documents by SimHash.

A fingerprint is mapped to the numbers of set bits in its segments. The
Manhattan distance of two such vectors never exceeds the Hamming distance of
the fingerprints, so fingerprints within ``bits`` of each other lie within
``bits`` in that space. The space is cut into ``bits + exact`` groups of
coordinates: two such vectors must agree on at least ``exact`` of the groups.
Each choice of ``exact`` groups is a grid whose cells are joined, and pairs
that meet in a cell are tested by the Manhattan distance first and then by
the bits themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.common import cut
from statloom.llm.components import connected_components
from statloom.session import ship_package

#: Bits of a segment whose set bits are counted.
SEGMENT = 2
#: Pairs that a task holds before it reduces them to the links of a forest.
HELD_PAIRS = 2_000_000


def simhash(text: str | None, words: int) -> int:
    """The 64-bit fingerprint of the text's shingles of ``words`` lower-cased words, repeats included."""
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    line = b" ".join(w)
    if len(w) <= words:
        hashes = [xxhash.xxh64_intdigest(line, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, w), np.int64, len(w)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], 42) for a, b in zip(starts, ends[words - 1:].tolist())]
    ones = np.zeros(64, np.int64)
    packed = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    for i in range(0, len(packed), 65_536):
        ones += np.unpackbits(packed[i:i + 65_536], axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of every row. A text of fewer words is one
    shingle; a text without words, null ones included, has the fingerprint 0."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((simhash(t.as_py(), words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
            .mapInArrow(run, f"id {kind}, fingerprint long"))


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The embedding: set bits in each segment of each fingerprint."""
    segments = np.arange(0, 64, SEGMENT, dtype=np.uint64)
    return np.bitwise_count((prints.view(np.uint64)[:, None] >> segments) & np.uint64(2 ** SEGMENT - 1))


def grid_cells(prints: np.ndarray, bits: int, exact: int) -> Iterator[np.ndarray]:
    """For each choice of ``exact`` groups of coordinates, the cell of every fingerprint."""
    counts = segment_counts(prints).astype(np.uint64)
    groups = np.array_split(np.arange(counts.shape[1]), bits + exact)
    codes = []
    for g in groups:
        code = np.zeros(len(prints), np.uint64)
        for j in g:
            code = code * np.uint64(SEGMENT + 1) + counts[:, j]
        codes.append(code)
    for number, chosen in enumerate(combinations(range(len(groups)), exact)):
        cell = np.full(len(prints), number, np.uint64)
        for g in chosen:
            cell = cell * np.uint64((SEGMENT + 1) ** len(groups[g])) + codes[g]
        yield cell.view(np.int64)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a`` and ``b`` do: each node to the smallest of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        new = root.copy()
        for end in (root[u], root[v], u, v):
            np.minimum.at(new, end, low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    away = root != np.arange(len(nodes))
    return nodes[away], nodes[root[away]]


def near_links(prints: DataFrame, bits: int = 4, exact: int = 3) -> DataFrame:
    """Links ``u``, ``v`` that join the distinct longs of column ``fingerprint`` as do all
    pairs with at most ``bits`` differing bits. A task passes on the links of a
    forest, never all pairs of a cell."""
    ship_package(prints.sparkSession)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = b.column(0).to_numpy(zero_copy_only=False)
            for cell in grid_cells(p, bits, exact):
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(p)], names=["cell", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, np.ndarray]] = []
        rest = (np.empty(0, np.int64), np.empty(0, np.int64))
        for b in batches:
            c, p = (np.concatenate([rest[i], b.column(i).to_numpy(zero_copy_only=False)]) for i in (0, 1))
            if not len(c):
                continue
            done = np.searchsorted(c, c[-1])  # the last cell may go on in the next batch
            rest = (c[done:], p[done:])
            out.append(_cell_links(c[:done], p[:done], bits))
        out.append(_cell_links(*rest, bits))
        u, v = forest(*(np.concatenate(x) for x in zip(*out)))
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    dealt = (prints.select("fingerprint").mapInArrow(cells, "cell long, fingerprint long")
             .repartition("cell").sortWithinPartitions("cell", "fingerprint"))
    return dealt.mapInArrow(links, "u long, v long")


def _cell_links(cell: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the close pairs of equal cells; rows are sorted by cell."""
    u, v, held = [], [], 0
    p = prints.view(np.uint64)
    counts = segment_counts(prints).astype(np.int8)
    left = np.arange(len(cell))
    step = 0
    while True:
        step += 1
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            break
        near = left[np.abs(counts[left] - counts[left + step]).sum(1) <= bits]
        near = near[np.bitwise_count(p[near] ^ p[near + step]) <= bits]
        u.append(prints[near])
        v.append(prints[near + step])
        held += len(near)
        if held > HELD_PAIRS:
            a, b = forest(np.concatenate(u), np.concatenate(v))
            u, v, held = [a], [b], 0
    if not u:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return forest(np.concatenate(u), np.concatenate(v))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    bits: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (a long) and ``component``, the smallest id that is
    reachable over links between fingerprints with at most ``bits`` differing bits.

    One row per row of ``docs``; rows without words share the fingerprint 0 and
    are linked like any other. Null ids are never the smallest, so a component
    of nothing else has a null ``component``. An empty table gives no rows.
    """
    prints = cut(fingerprints(docs, id_col, text_col, words))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(firsts, bits))
    firsts = (firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = firsts.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(firsts.join(named, "root").select("fingerprint", "component"), "fingerprint") \
        .select("id", "fingerprint", "component")
