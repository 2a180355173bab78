"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with an index of its values. A query probes
every index with all values that differ from its own in ``radius`` bits, and
the radius grows until the distance of its k-th verified neighbour is covered:
a code that no probe up to ``radius`` has met differs in more than ``radius``
bits in each segment.

Spark deals the codes to blocks, each with its own indexes. Every query visits
every block, and the answers of the blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.common import cut
from statloom.session import ship_package

SEGMENTS, WIDTH = 4, 16
#: Blocks are this many times fewer than the root of the number of codes, so both their size and their number stay small.
SPREAD = 32
#: Index values that one step probes at most, and pairs of a query and a code that it expects at most.
PROBES = 1_000_000


def sign_code(vector: str, dims: int = SEGMENTS * WIDTH) -> Column:
    """The signs of a vector's numbers as bits of a long. Shorter vectors than ``dims`` (64 at most) leave bits
    unset, longer ones are an error, null vectors have no code."""
    bits = F.transform(F.col(f"`{vector}`"),
                       lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(F.col(f"`{vector}`")) > dims, F.raise_error(F.lit(f"a vector has more than {dims} numbers")).cast("long")).otherwise(code)


@cache
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` set bits."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(WIDTH), radius)], np.int64)


def segment(codes: np.ndarray, i: int) -> np.ndarray:
    return (codes >> np.uint64(WIDTH * i) & np.uint64(2 ** WIDTH - 1)).astype(np.int64)


class MultiIndex:
    """One index per segment over an array of distinct codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        values = [segment(codes, i) for i in range(SEGMENTS)]
        self.orders = [np.argsort(v, kind="stable") for v in values]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(v, minlength=2 ** WIDTH))]) for v in values]

    def met(self, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, code (both as positions) and distance of the pairs whose nearest segments differ in ``radius`` bits."""
        for i in range(SEGMENTS):
            values = (segment(asked, i)[:, None] ^ flips(radius)).ravel()
            first = self.starts[i][values]
            n = self.starts[i][values + 1] - first
            hit = np.flatnonzero(n)
            first, n = first[hit], n[hit]
            query = np.repeat(hit // len(flips(radius)), n)
            code = self.orders[i][np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]
            differ = asked[query] ^ self.codes[code]
            # Segments probed before this one have met every pair that is as near there.
            new = np.ones(len(query), bool)
            for j in range(SEGMENTS):
                apart = np.bitwise_count(segment(differ, j))
                new &= apart > radius if j < i else apart >= radius
            yield query[new], code[new], np.bitwise_count(differ[new])

    def nearest(self, asked: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``most`` nearest codes of every query as query, code and distance, in the order of query, distance and code."""
        most = min(most, len(self.codes))
        found = np.empty(0, np.int64)  # query, distance and code in one number, so that one sort orders all three
        still = np.arange(len(asked))
        for radius in range(WIDTH + 1):
            step = max(1, PROBES // max(len(flips(radius)), len(self.codes)))
            for some in np.split(still, range(step, len(still), step)):
                new = [some[q] << 39 | d.astype(np.int64) << 32 | c for q, c, d in self.met(asked[some], radius)]
                found = np.concatenate([found, self._first(np.concatenate(new), most)])
            found = self._first(found, most)
            query, distance = found >> 39, found >> 32 & 127
            # Every code within this distance has been met by now.
            near = distance < SEGMENTS * (radius + 1)
            held = np.bincount(query[near | (most == len(self.codes))], minlength=len(asked))
            still = still[held[still] < most]
            if not len(still):
                break
        return found >> 39, found & (2 ** 32 - 1), found >> 32 & 127

    @staticmethod
    def _first(found: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` smallest entries of each query."""
        found = np.sort(found)
        query = found >> 39
        return found[np.arange(len(found)) - np.searchsorted(query, query) < most]


def _answers(index: MultiIndex, ids: pa.ListArray, queries: np.ndarray, asked: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest ids of each query among the codes of a block."""
    query, code, distance = index.nearest(asked, k + 1)
    starts, copies = ids.offsets.to_numpy(), ids.value_lengths().to_numpy()[code].astype(np.int64)
    at = np.arange(copies.sum()) + np.repeat(starts[code] - np.cumsum(copies) + copies, copies)
    query, distance, near = np.repeat(query, copies), np.repeat(distance, copies), ids.values.to_numpy()[at]
    other = near != queries[query]
    query, distance, near = query[other], distance[other], near[other]
    order = np.lexsort((near, distance, query))
    query, distance, near = query[order], distance[order], near[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.RecordBatch.from_arrays([pa.array(queries[query[best]]), pa.array(asked[query[best]].view(np.int64)), pa.array(near[best]),
                                       pa.array(distance[best].astype(np.int32))], names=["query", "code", "id", "distance"])


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query: ``query``, ``rank`` (from 1), ``id`` and ``distance``.

    Both inputs have ``id`` and ``code`` (longs). Neighbours are ordered by
    Hamming distance, then id; a query is not its own neighbour. Rows without
    an id or a code neither ask nor answer, and repeated rows count once; an id
    with several codes asks and answers with each. With fewer than ``k``
    others, all are returned. Of equal codes only the ``k + 1`` smallest ids
    can be in an answer, so the index keeps these, whatever the number of copies.
    """
    ship_package(codes.sparkSession)
    copies = Window.partitionBy("code").orderBy("id")
    known = cut(codes.select("id", "code").dropna().distinct()
                .withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    blocks = max(1, ceil(sqrt(known.count()) / SPREAD))
    index = known.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block"), F.lit(None).cast("long").alias("query"), "code", "ids")
    asked = queries.select(F.col("id").alias("query"), "code").dropna().distinct()
    visits = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "query", "code",
                          F.lit(None).cast("array<long>").alias("ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's codes come first, by their smallest id, then the queries."""
        at, held, built = None, [], None
        for b in batches:
            block, asks = b.column(0).to_numpy(), b.column(1).is_valid().to_numpy(zero_copy_only=False)
            ends = np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *ends], [*ends, b.num_rows]):
                piece = b.slice(start, stop - start)
                if block[start] != at:
                    at, held, built = block[start], [], None
                if not asks[start]:
                    held.append(piece)
                elif held:
                    if built is None:
                        table = pa.Table.from_batches(held).combine_chunks()
                        built = MultiIndex(table["code"].to_numpy().view(np.uint64)), pa.concat_arrays(table["ids"].chunks)
                    yield _answers(*built, piece.column(1).to_numpy(zero_copy_only=False).astype(np.int64),
                                   piece.column(2).to_numpy().view(np.uint64), k)

    found = (index.unionByName(visits).repartition(blocks, "block")
             .sortWithinPartitions("block", F.col("query").asc_nulls_first(), F.get("ids", F.lit(0)))
             .mapInArrow(search, "query long, code long, id long, distance int"))
    order = Window.partitionBy("query", "code").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "distance")
