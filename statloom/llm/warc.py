"""Web captures in WARC files, and their merged index.

Each record is a gzip member of its own, as readers of such archives expect.
Tasks pack the members, and Spark's text writer puts them into files, so that
those are committed like any other output and can lie in any store. Of equal
payloads one is stored, and the others become revisit records that refer to it.

Reading gives one sorted run of index entries per file. Tasks that each own a
range of the index merge their pieces of all runs with a loser tree, which
puts the captures in the order of URL key and time over the whole archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.common import cut
from statloom.session import checkpoint_dir, ship_package

END = "\r\n\r\n"
FIELDS = ("url_key string, captured_at timestamp, id long, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string, file string")
#: Runs merged at a time; more are merged to longer runs first.
FAN_IN = 64
#: What the name of a record begins with where its number is the id of the capture.
NAME = "urn:capture:"
#: Seconds from 1970 to the year 10000, which dates of four digits can't tell.
CLOCK = 253_402_300_800
#: Packs of records in a file.
PACKS = 32


def url_key(url):
    """The URL with its host reversed (``com,example)/path``), so that captures of a site stand together."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[^:/?#]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def pack(records: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Records as gzip members, joined to packs of about ``size`` bytes.

    A pack lacks its last byte, which is always zero: the writer of lines adds
    it. A member ends in its length, little end first, so that only records of
    16 MB or more end in another byte; an empty member follows those.
    """
    held = bytearray()
    for record in records:
        held += gzip.compress(record, 6, mtime=0)
        if held[-1]:
            held += gzip.compress(b"", mtime=0)
        if len(held) >= size:
            yield bytes(held[:-1])
            held.clear()
    if held:
        yield bytes(held[:-1])


def write_archive(captures: DataFrame, folder: str, least: int = 1000, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", time_col: str | None = None, file_bytes: int = 32 << 20) -> None:
    """Write a record per row to gzipped WARC files of about ``file_bytes`` in the new folder ``folder``.

    Payloads of ``least`` bytes or more that are equal are stored once, with the
    largest id. A null payload is empty and a null URL is left out. Without
    ``time_col`` the ids count the seconds of the crawl, from 1970 again after
    the year 9999. Rows with a null id get a name that tells no id; they revisit
    an equal payload with an id, and are stored whole where there is none.
    """
    ship_package(captures.sparkSession)
    c = captures.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.regexp_replace(F.col(f"`{url_col}`"), r"[\r\n]", "").alias("url"),
                        F.coalesce(F.col(f"`{payload_col}`"), F.lit("")).alias("body"),
                        (F.col(f"`{time_col}`") if time_col else F.timestamp_seconds(F.pmod(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(0)),
                                                                                           F.lit(CLOCK)))).alias("at"))
    c = c.withColumn("size", F.octet_length("body")).withColumn("sha1", F.sha1("body"))
    first = c.where(F.col("size") >= least).groupBy(F.col("sha1").alias("of")).agg(F.max("id").alias("stored"))
    c = c.join(first, (F.col("sha1") == F.col("of")) & (F.col("size") >= least), "left")
    again = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("id"))
    name = lambda i: F.concat(F.lit(f"<{NAME}"), i.cast("string"), F.lit(">"))
    own = F.coalesce(name(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("body")))
    line = lambda field, value: F.coalesce(F.concat(F.lit(field + ": "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", own),
        line("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")), F.when(again, line("WARC-Refers-To", name(F.col("stored")))).otherwise(""),
        F.when(again, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit(END))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in pack((r.as_py() for b in batches for r in b.column(0)), max(1, file_bytes // PACKS)):
            yield pa.RecordBatch.from_arrays([pa.array([members], pa.binary())], names=["members"])

    packs = c.select(record.cast("binary").alias("record")).mapInArrow(run, "members binary")
    # The cast keeps the bytes as they are, and so does the writer.
    packs.select(F.col("members").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", PACKS).text(folder)


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of each record in an unpacked WARC file, one at a time."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record of an archive doesn't begin with its version")
        head = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        yield head, file.read(int(head["content-length"]))


def unpacked(content: bytes) -> BinaryIO:
    """An archive as a stream: gzipped as a whole, record by record, or not at all."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _entry(head: dict[str, str], block: bytes, path: str) -> tuple:
    """What the index says of a record."""
    http, _, payload = block.partition(b"\r\n\r\n") if head["warc-type"] != "resource" else (b"", b"", block)
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")[1:])}
    kind, _, told = head.get("warc-payload-digest", "").partition(":")
    digest = (told.lower() if len(told) == 40 else base64.b32decode(told.upper()).hex()) if kind.lower() == "sha1" else None
    if head["warc-type"] == "revisit":
        size = int(fields[b"content-length"]) if b"content-length" in fields else None
    else:
        size, found = len(payload), hashlib.sha1(payload).hexdigest()
        # Digests of payloads that were sent in an encoding may be those before or after it.
        if digest not in (None, found) and not fields.keys() & {b"transfer-encoding", b"content-encoding"}:
            raise ValueError(f"a record of {path} doesn't hold what its headers say")
        digest = found
    number = lambda name: int(name.strip("<>").removeprefix(NAME)) if name.startswith("<" + NAME) else None
    return (head.get("warc-target-uri"), head["warc-date"], number(head["warc-record-id"]), head["warc-type"],
            number(head.get("warc-refers-to", "")), size, digest, path)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The index entries of all captures in ``folder``, sorted within each file.

    Sizes and digests are those of the payload; but for revisits they are taken
    from the bytes stored, and a digest that differs is an error. Archives of
    other writers can be read too: their records have no ``id``, and those that
    hold no capture, like requests, are passed over.
    """
    ship_package(spark)
    names = [f.split()[0] for f in FIELDS.split(", ")]
    schema = pa.schema([(n, pa.int64() if n in ("id", "refers_to", "payload_bytes") else pa.string()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, content in zip(b.column(0).to_pylist(), b.column(1)):
                rows = []
                for head, block in parse_records(unpacked(content.as_py())):
                    if head["warc-type"] in ("response", "revisit", "resource"):
                        rows.append(_entry(head, block, path))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    entries = (spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
               .mapInArrow(run, FIELDS.replace("timestamp", "string")))
    return (entries.withColumn("captured_at", F.to_timestamp("captured_at")).withColumn("url_key", url_key(F.col("url_key")))
            .sortWithinPartitions("file", "url_key", "captured_at", "id"))


class LoserTree:
    """Merges iterators of keys and rows that are sorted by key. Each inner node keeps the loser of the match below it, so the next smallest
    entry costs one match per level."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        self.winner = self._play(1) if runs else -1

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x[0], a) <= (y[0], b)

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        win, lose = (a, b) if self._beats(a, b) else (b, a)
        self.losers[node] = lose
        return win

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            at = self.winner
            self.heads[at] = next(self.runs[at], None)
            node = (at + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], at):
                    self.losers[node], at = at, self.losers[node]
                node //= 2
            self.winner = at


KEYS = 3  # the leading columns that order the index


def merge_runs(batches: Iterable[pa.RecordBatch], held: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Merge ascending runs, which follow each other in ``batches``, in the order of the first columns.
    Runs lie in local files until they are merged, ``held`` rows of all runs together in memory."""
    schema = None
    with tempfile.TemporaryDirectory(prefix="index-") as folder:
        files: list[str] = []

        def store(run: Iterable[pa.RecordBatch]) -> None:
            path = os.path.join(folder, uuid.uuid4().hex)
            with pa.ipc.new_stream(path, schema) as out:
                for b in run:
                    out.write_batch(b)
            files.append(path)

        def rows(path: str, step: int) -> Iterator[tuple]:
            with pa.OSFile(path) as file:
                for b in pa.ipc.open_stream(file):
                    for i in range(0, b.num_rows, step):
                        yield from ((tuple(r.values())[:KEYS], r) for r in b.slice(i, step).to_pylist())

        def merged(paths: list[str]) -> Iterator[pa.RecordBatch]:
            step = max(1, held // max(1, len(paths)))
            out = []
            for _, row in LoserTree([rows(p, step) for p in paths]):
                out.append(row)
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)

        run: list[pa.RecordBatch] = []
        last = None
        for b in batches:
            schema = schema or b.schema
            keys = list(zip(*(b.column(i).to_pylist() for i in range(KEYS))))
            start = 0
            for i, key in enumerate(keys):
                if last is not None and key < last:
                    run.append(b.slice(start, i - start))
                    store(run)
                    run, start = [], i
                last = key
            run.append(b.slice(start))
        if run:
            store(run)
        while len(files) > FAN_IN:
            group, files[:FAN_IN] = files[:FAN_IN], []
            store(merged(group))
        yield from merged(files)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of an archive in the order of URL key, time and id; a URL's captures stand together as its history."""
    entries = cut(read_archive(spark, folder))
    dealt = entries.repartitionByRange("url_key", "captured_at", "id")
    return dealt.mapInArrow(merge_runs, FIELDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for an archive beside the session's checkpoints."""
    return f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
