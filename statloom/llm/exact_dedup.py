"""Exact deduplication by Grace hashing.

Texts are dealt by their SHA-256 to partitions, whose shuffle files are the
first level of spill files. A task whose share exceeds its memory bound
deals it to local spill files by the next byte of the digest, and those
again, until a bucket fits an open-addressing table. The table compares
complete texts, never only digests.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.common import WHITE, text_of
from statloom.session import ship_package

TEXTS = pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("keep", pa.int64()), ("n", pa.int64())])
GROUPS = "digest binary, keep long, n long"


def normal_text(column: str) -> Column:
    """The text with each run of ASCII white space as one blank; null as empty."""
    # A lone blank already is what it would be replaced by.
    return F.regexp_replace(text_of(column), rf"[\x09-\x0D][{WHITE}]*|\x20[{WHITE}]+", " ")


class ContentTable:
    """An open-addressing hash table from complete texts to the smallest id and the number of rows."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.rows: list[list] = []
        self.size = 0  # bytes of the texts held

    def add(self, digest: bytes, content: bytes, keep: int | None, n: int) -> None:
        at = self._find(digest, content)
        if self.slots[at] >= 0:
            row = self.rows[self.slots[at]]
            row[2] = min((x for x in (row[2], keep) if x is not None), default=None)
            row[3] += n
            return
        self.slots[at] = len(self.rows)
        self.rows.append([digest, content, keep, n])
        self.size += len(content)
        if 2 * len(self.rows) > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for i, row in enumerate(self.rows):
                self.slots[self._find(row[0], row[1])] = i

    def _find(self, digest: bytes, content: bytes) -> int:
        """The slot that holds ``content``, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (i := self.slots[at]) >= 0:
            row = self.rows[i]
            if row[1] == content:
                return at
            if row[0] == digest:
                raise ValueError(f"two different texts have the SHA-256 {digest.hex()}")
            at = (at + 1) & mask
        return at


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(b.column(i).to_pylist() for i in range(4)))


def _held(table: ContentTable) -> Iterator[pa.RecordBatch]:
    """The rows of a table, some at a time."""
    for i in range(0, len(table.rows), 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*table.rows[i:i + 1000]), TEXTS)], schema=TEXTS)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of a batch as one row, so that a very common text moves once per batch."""
    for b in batches:
        table = ContentTable()
        for row in _rows([b]):
            table.add(*row)
        yield from _held(table)


def _groups(batches: Iterable[pa.RecordBatch], memory: int, level: int = 0) -> Iterator[pa.RecordBatch]:
    """One row per distinct text. Copies join the table as they arrive, so only different texts take memory.
    ``level``: the byte of the digest that deals what doesn't fit."""
    table = ContentTable()
    batches = iter(batches)
    for b in batches:
        for row in _rows([b]):
            table.add(*row)
        if table.size > memory and len(table.rows) > 1:
            break
    else:
        for b in _held(table):
            yield b.select(["digest", "keep", "n"])
        return
    with tempfile.TemporaryDirectory(prefix="dedup-") as folder:
        spills: dict[int, pa.ipc.RecordBatchStreamWriter] = {}
        for source in (_held(table), batches):
            for b in source:
                key = pa.array([d[level] for d in b.column(0).to_pylist()], pa.int16())
                for k in key.unique().to_pylist():
                    if k not in spills:
                        spills[k] = pa.ipc.new_stream(os.path.join(folder, str(k)), TEXTS)
                    spills[k].write_batch(b.filter(pa.compute.equal(key, k)))
            table = None
        for k, writer in spills.items():
            writer.close()
            with pa.OSFile(os.path.join(folder, str(k))) as file:
                yield from _groups(pa.ipc.open_stream(file), memory, level + 1)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     memory_bytes: int = 64 << 20) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256 of the normalised text),
    ``keep`` (the smallest id that has it) and ``n`` (its rows).

    Texts are equal when they agree after each run of ASCII white space is one
    blank; null counts as empty. ``memory_bytes`` bounds the different texts
    that a task holds before it spills.
    """
    ship_package(docs.sparkSession)
    texts = (docs.select(normal_text(text_col).alias("content"), F.col(f"`{id_col}`").cast("long").alias("keep"))
             .select(F.unhex(F.sha2("content", 256)).alias("digest"), F.col("content").cast("binary"), "keep",
                     F.lit(1).cast("long").alias("n")))
    schema = "digest binary, content binary, keep long, n long"
    dealt = texts.mapInArrow(_combine, schema).repartition("digest")
    return dealt.mapInArrow(lambda batches: _groups((b for b in batches if b.num_rows), memory_bytes), GROUPS)


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` as ``row`` (a struct, so no column name clashes) with ``text_sha256``,
    ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the smallest id is kept. Where that id stands on
    several rows with the text, one of them is kept. Rows with a null id are
    kept only where no other row has their text, and then one of them.
    """
    groups = (duplicate_groups(docs, id_col, text_col, **options)
              .select(F.lower(F.hex("digest")).alias("of"), F.col("keep").alias("keep_id"), F.col("n").alias("group_size")))
    d = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"),
                    F.sha2(normal_text(text_col), 256).alias("text_sha256"))
    # Copies of one id and text are numbered apart from the join, so that a very common text is one
    # partition in neither: the join splits it, and the numbering deals it by id.
    same = F.row_number().over(Window.partitionBy("id", "text_sha256").orderBy("id"))
    return (d.withColumn("copy", same).join(groups, F.col("text_sha256") == F.col("of"))
            .select("row", "text_sha256", "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept")))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, with their columns."""
    keep = (duplicate_groups(docs, id_col, text_col, **options)
            .select(F.lower(F.hex("digest")).alias("of"), F.col("keep").alias("keep_id")))
    d = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"),
                    F.sha2(normal_text(text_col), 256).alias("text_sha256"))
    # Joined by id and text, of which only equal rows have several, each text moves once.
    same = F.row_number().over(Window.partitionBy("id", "text_sha256").orderBy("id"))
    return (d.join(keep, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("text_sha256") == F.col("of")), "left_semi")
            .withColumn("copy", same).where("copy = 1").select("row.*"))
