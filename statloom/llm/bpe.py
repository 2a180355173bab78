"""Byte-level BPE encoding and decoding with a queue of merge ranks.

The pieces of a text are linked lists of tokens. Every pair of neighbours
that can merge waits in the bucket of its merge rank, and a bitmap of
bitmaps tells the lowest bucket in use by finding the first set bit. An entry
whose pair has changed since is skipped when it comes up. The cost of a piece
grows with its length only, however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.common import slices
from statloom.session import ship_package

#: Where a text is split before merging; no merge crosses these borders.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Any white space, for Arrow's regular expressions.
SPACE = r"[\s\v\x{85}\p{Z}]"
#: Bits of a bitmap word; a bit stands for a merge rank, and a bit of the top bitmap for a word.
WORD = 256
#: The mark of a token that is merged into the one before it.
GONE = -2
BLANK, APOSTROPHE = 0x20, 0x27
#: For each code point 0 for white space, 1 for letters, 2 for numbers and 3 for all else. Filled as they occur.
_KINDS = np.full(0x110000, -1, np.int8)
#: Bytes of text encoded at a time.
SLICE = 1 << 20


class Encoder:
    """Encodes texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.span = max(ranks.values(), default=0) + 2
        words: list[bytes | None] = [None] * self.span
        for token, rank in ranks.items():
            words[rank] = token
        self.words = pa.array(words, pa.binary())
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                a, b = ranks.get(token[:i]), ranks.get(token[i:])
                if a is not None and b is not None:
                    pairs[a * self.span + b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()] + [-1], np.int32)
        self.pairs = np.append(self.pairs, np.iinfo(np.int64).max)
        # Tokens that can go on to merge at a lower rank than their own: of these, a piece merges one at a time.
        self.eager = np.zeros(self.span, bool)
        for side in (self.pairs[:-1] // self.span, self.pairs[:-1] % self.span):
            self.eager[side[self.merged[:-1] < side]] = True
        self.split = regex.compile(SPLIT)
        # A piece that is a token itself is that token, also where merging doesn't lead there.
        self.whole: dict[bytes, int] = {}
        tokens = list(ranks)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        heads = np.cumsum(lengths) - lengths
        ids = self.merge(np.frombuffer(b"".join(tokens), np.uint8), heads)
        self.whole = {t: ranks[t] for t, i in zip(tokens, ids[heads].tolist()) if i != ranks[t]}

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge ranks of pairs of tokens, -1 for those that don't merge."""
        key = a * np.int64(self.span) + b
        key[(a < 0) | (b < 0)] = -1
        at = self.pairs.searchsorted(key)
        return np.where(self.pairs[at] == key, self.merged[at], np.int32(-1))

    def merge(self, data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes ``data`` of pieces that begin at ``heads``.

        Returns the token that begins at each byte, or GONE.
        In each piece the neighbours with the lowest rank merge first, the
        leftmost of equals. All pieces share a queue; pieces don't touch each
        other, so those that wait at one rank merge in one step.
        """
        n = len(data)
        token = np.append(self.single[data], np.int32(-1))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[heads[1:] - 1] = n  # position n stands for nothing and merges with nothing
        after[n - 1:], before[heads], before[n] = n, n, n
        piece = np.zeros(n, np.int32)
        piece[heads[1:]] = 1
        piece = piece.cumsum(dtype=np.int32)
        waiting = self.rank(token, token[after])
        words: dict[int, list[np.ndarray]] = {}  # positions by bitmap word
        top = 0

        def push(at: np.ndarray) -> int:
            """Let positions wait at their ranks; the bits of their words."""
            at = at[waiting[at] >= 0]
            bits = 0
            for w, p in _by_value(waiting[at] // WORD, at):
                words.setdefault(w, []).append(p)
                bits |= 1 << w
            return bits

        top |= push(np.flatnonzero(waiting >= 0))
        while top:
            high = (top & -top).bit_length() - 1
            top &= top - 1
            at = _distinct(np.concatenate(words.pop(high)))
            at = at[waiting[at] // WORD == high]  # the others are stale
            buckets = {r: [p] for r, p in _by_value(waiting[at], at)}
            bits = sum(1 << r % WORD for r in buckets)
            later = []
            while bits:
                rank = high * WORD + (bits & -bits).bit_length() - 1
                bits &= bits - 1
                bucket = buckets.pop(rank)
                at = bucket[0] if len(bucket) == 1 else _distinct(np.concatenate(bucket))
                at = at[waiting[at] == rank]
                if not len(at):
                    continue
                if len(at) > 1:
                    if self.eager[rank]:
                        first = np.append(True, piece[at[1:]] != piece[at[:-1]])
                    else:  # of overlapping pairs, every other one from the left
                        clash = np.append(False, after[at[:-1]] == at[1:])
                        run = np.arange(len(at))
                        first = (run - np.maximum.accumulate(np.where(clash, 0, run))) % 2 == 0
                    if not first.all():
                        buckets[rank] = [at[~first]]
                        bits |= 1 << rank % WORD
                        at = at[first]
                right = after[at]
                end = after[right]
                token[at], token[right], waiting[right] = rank, GONE, -1
                after[at], before[end] = end, at
                before[n] = n
                changed = np.concatenate([before[at], at])
                new = self.rank(token[changed], token[after[changed]])
                waiting[changed] = new
                waiting[n] = -1
                changed = changed[new >= 0]
                if not len(changed):
                    continue
                word = waiting[changed] // WORD
                near = word <= high
                later.append(changed[~near])
                if near.any():
                    if (word < high).any():  # these go first: what waits here waits again
                        rest = [p for b in buckets.values() for p in b]
                        words.setdefault(high, []).extend(rest)
                        top |= push(changed[near]) | 1 << high if rest else push(changed[near])
                        break
                    for r, p in _by_value(waiting[changed[near]], changed[near]):
                        buckets.setdefault(r, []).append(p)
                        bits |= 1 << r % WORD
            if later:
                top |= push(np.concatenate(later))
        token = token[:n]
        if self.whole:
            for a, b in zip(heads.tolist(), [*heads[1:].tolist(), n]):
                if (known := self.whole.get(data[a:b].tobytes())) is not None:
                    token[a], token[a + 1:b] = known, GONE
        return token

    def heads(self, texts: pa.Array) -> np.ndarray:
        """The bytes of ``texts``, one after the other, at which a piece begins."""
        starts = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))])
        joined = "".join(texts.to_pylist())
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = _KINDS[points]
        if (kind < 0).any():
            for c in np.unique(points[kind < 0]).tolist():
                _KINDS[c] = "ZLN".find(_letter_kind(chr(c))) % 4
            kind = _KINDS[points]
        head = np.append(True, kind[1:] != kind[:-1])
        filled = starts[:-1][np.diff(starts) > 0]
        blank = filled[points[filled] == BLANK]
        head[(blank + 1)[blank + 1 < len(head)]] = False  # a piece takes the blank before it along
        head[filled] = True
        # Other white space and apostrophes follow rules that need the pattern itself.
        knots = (kind == 0) | (points == APOSTROPHE)
        knots[blank] = False
        for i in _distinct(np.searchsorted(starts, np.flatnonzero(knots), "right") - 1).tolist():
            a, b = int(starts[i]), int(starts[i + 1])
            ends = a + np.cumsum([len(p) for p in self.split.findall(joined[a:b])])
            head[a + 1:b] = False
            head[ends[:-1]] = True
        width = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)
        return (np.cumsum(width) - width)[head]

    def encode_parts(self, texts: pa.Array) -> pa.Array:
        """A list of tokens for each text, all of them merged in one queue."""
        data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        token = self.merge(data, self.heads(texts))
        left = np.concatenate([[0], np.cumsum(token != GONE)])
        ends = left[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token[token != GONE], pa.int32()))

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """A list of tokens for each text; null texts are empty.

        Between a character that isn't white space and a blank followed by
        another, a piece always begins. Texts without other white space beside
        a blank are cut there, and each different word is encoded once.
        """
        texts = pc.fill_null(texts, "")
        knotty = pc.match_substring_regex(texts, rf" {SPACE}|{SPACE} ")
        words = pc.split_pattern(pc.if_else(knotty, "", texts), " ")
        flat = words.flatten()
        heads = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        firsts = pc.if_else(knotty, texts, flat.take(pa.array(heads)))
        flat = flat.dictionary_encode()
        follow = pc.binary_join_element_wise("", flat.dictionary, " ")
        at = flat.indices.to_numpy().copy()
        at[heads] = len(follow) + np.arange(len(heads))  # a text's first word has no blank before it
        tokens = self.encode_parts(pa.concat_arrays([follow, firsts])).take(pa.array(at))
        return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(np.append(heads, len(at)))), tokens.values)

    def decode_column(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of tokens stands for; a null list gives none."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        found = self.words.take(ids.flatten())
        if found.null_count:
            raise ValueError("an id stands for no token")
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), found)
        return pc.binary_join(lists, b"")

    def encode(self, text: str) -> list[int]:
        return self.encode_column(pa.array([text], pa.string()))[0].as_py()


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _by_value(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The values of each key, keys in order and values as they stood."""
    if len(keys):
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from zip(keys[np.append(0, cuts)].tolist(), np.split(values, cuts))


def _letter_kind(c: str) -> str:
    """L for letters, N for numbers, Z for white space, else another letter."""
    kind = unicodedata.category(c)[0]
    return kind if kind in "LN" else "Z" if c.isspace() and c not in "\x1c\x1d\x1e\x1f" else "P"


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks in a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=4)
def load_encoder(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Encoder:
    """The encoder for a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Encoder(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def encode(docs: DataFrame, encoder: Encoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` (an array of ints) for every row of ``docs``.

    Null and empty texts have no ids. Every text is encoded whole. The encoder
    is sent to the executors once; its size is that of the vocabulary.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, 1, SLICE):
                yield pa.RecordBatch.from_arrays([part.column(0), sent.value.encode_column(part.column(1))],
                                                 names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
            .mapInArrow(run, f"id {kind}, ids array<int>"))


def round_trips(docs: DataFrame, encoder: Encoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text of ``docs``, decode its ids and tell both by digests.

    Returns ``id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined
    by blanks) and ``decoded_sha256`` (of the decoded bytes). Null texts count
    as empty. Ids and bytes exist for one slice of texts at a time only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(encoder)

    def digests(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v.as_buffer()).hexdigest() for v in values], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, 1, SLICE):
                ids = sent.value.encode_column(part.column(1))
                decimals = pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.list_value_length(ids).cast(pa.int64()), digests(pc.binary_join(decimals, " ")),
                     digests(sent.value.decode_column(ids))], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
            .mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def decode(tokens: DataFrame, encoder: Encoder, ids_col: str = "ids", out_col: str = "bytes") -> DataFrame:
    """``tokens`` with a last column ``out_col`` (binary), decoded from ``ids_col``.

    A null array gives no bytes; an id that the vocabulary lacks is an error.
    """
    spark = tokens.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(encoder)
    at = tokens.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, sent.value.decode_column(b.column(at))],
                                             names=[*b.schema.names, out_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, `{out_col}` binary")
