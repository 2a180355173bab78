"""Toxicity of texts, also where abusive words are disguised.

A disguised word is read as the output of a noisy channel: letters replaced
by look-alikes, masked, repeated or set apart. The characters span a lattice
of possible letters, and Viterbi decoding picks the reading that a character
language model of the whole corpus likes best. The restored words are scored
by a lexicon learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from statloom.llm.common import cut
from statloom.llm.language_id import BLANK, letters
from statloom.session import ship_package

#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "€": "e"}
#: The character that stands for any letter, and those that may stand between letters.
MASK_SIGN, GAPS = "*", ".-_~*"
#: Costs of the channel (negative logarithms): a look-alike, a mask, a gap or repeated letter left out.
SWAP, MASK, DROP = 1.0, 3.3, 0.5
EDGES = ".,;:!?\"'()[]{}<>#%&|-_~"
#: Single letters, or signs for one, each with a dot or dash before the next or with punctuation and a blank after it.
_SIGN = r"(?:[^\W\d_]|[*" + re.escape("".join(LOOKALIKES)) + "])"
_CLOSE = r"[.,;:!?\"')\]}>%&~_-]*+"
_UNIT = rf"{_SIGN}(?:[.\-_](?={_SIGN})|{_CLOSE}[ ])"
SPACED = re.compile(rf"(?<!\S)[\"'(\[{{<#]*+((?>{_UNIT}){{2,}}{_SIGN})(?={_CLOSE}(?!\S))")
SIGNS = re.compile(rf"({_SIGN})(?:[.\-_](?={_SIGN})|{_CLOSE}(?:[ ]|$))")
NOISY = re.compile(r"[^\W\d_](?:[0-9@$!|+€*.~_-]+[^\W\d_]|[0-9@$+€*]{1,2}$)|^[0-9@$+€*]{1,2}[^\W\d_]")
REPEATED = re.compile(r"([^\W\d_])\1\1")
#: Lengths of the word beginnings that are features beside whole words.
STEMS = (4, 5, 6)
#: Words whose weight a task remembers.
REMEMBERED = 300_000
ALPHABET = 28  # blank, a to z, other letters


def _plain(point: int) -> int:
    """The number of a folded letter: 0 for blank, 1 to 26 for a to z with or without accent, else 27."""
    if point == BLANK:
        return 0
    n = ord(unicodedata.normalize("NFD", chr(point))[0]) - 96
    return n if 1 <= n <= 26 else 27


_PLAIN = np.full(0x110000, -1, np.int16)


def trigram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each letter follows two others, over all texts."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from statloom.llm.toxicity import _PLAIN
        total = np.zeros(ALPHABET ** 3, np.int64)
        for b in batches:
            for text in b.column(0):
                points = letters(text.as_py() or "")
                s = _PLAIN[points]
                if (s < 0).any():
                    for p in set(points[s < 0].tolist()):
                        _PLAIN[p] = _plain(p)
                    s = _PLAIN[points]
                s = s.astype(np.int64)
                total += np.bincount((s[:-2] * ALPHABET + s[1:-1]) * ALPHABET + s[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["gram", "n"])

    rows = (docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(ALPHABET ** 3, np.int64)
    for r in rows:
        out[r["gram"]] = r["n"]
    return out.reshape(ALPHABET, ALPHABET, ALPHABET)


@dataclass
class Restorer:
    """Restores disguised words by a character model: ``costs[a][b][c]`` is that of letter c after a and b,
    ``likely[a][b]`` are the letters tried for a mask there."""

    costs: list
    likely: list

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Restorer:
        share = (counts + 0.1) / (counts + 0.1).sum(2, keepdims=True)
        best = np.argsort(-share[:, :, 1:27], axis=2, kind="stable")[:, :, :5]
        return cls((-np.log(share)).tolist(), [[[(chr(97 + x), MASK) for x in b] for b in a] for a in best.tolist()])

    def decode(self, word: str, known: Lexicon | None = None) -> str:
        """The likeliest letters behind a lower-case word.

        A blank in it is a border of words or nothing. As three letters tell little of borders, words of the
        lexicon ``known`` are likelier by their weight, so a path also holds its word as long as one begins so.
        Paths point back to the letters before, so time and memory grow with the length of the word.
        """
        weights, starts = (known.weights, known.starts) if known else ({}, ())
        first = "" if known else None
        paths: dict[tuple[int, int, str | None], tuple[float, tuple | None]] = {(0, 0, first): (0.0, None)}
        last = ""
        for c in word:
            ways = []
            if c.isalpha():
                ways.append((c, 0.0))
            elif c == " ":
                ways += [("", 0.0), (" ", 0.0)]
            ways += [(x, SWAP) for x in LOOKALIKES.get(c, "")]
            if c in GAPS or c == last:
                ways.append(("", DROP))
            last = c
            new: dict[tuple[int, int, str | None], tuple[float, tuple | None]] = {}
            for (a, b, begun), (cost, before) in paths.items():
                follow = self.likely[a][b] if c == MASK_SIGN else ()
                for letter, price in [*ways, *follow] or [("", DROP)]:
                    if letter:
                        n = _plain(ord(letter))
                        total, grown = cost + price + self.costs[a][b][n], None
                        if begun is not None:
                            total -= weights.get(begun if letter == " " else begun + "-", 0.0)
                            grown = begun + letter if begun + letter in starts else None
                        key = b, n, first if letter == " " else grown
                    else:
                        key, total = (a, b, begun), cost + price
                    if key not in new or total < new[key][0]:
                        new[key] = total, (before, letter) if letter else before
            paths = new
        _, at = min(((cost + self.costs[a][b][0] - weights.get(begun, 0.0), end) for (a, b, begun), (cost, end) in paths.items()),
                    key=lambda path: path[0])
        text = []
        while at:
            at, letter = at
            text.append(letter)
        return "".join(reversed(text))

    def words(self, text: str) -> list[str]:
        """The different words of ``text`` in lower case, without outer punctuation and disguise."""
        text = text.lower()
        return [*map(self.restore, set(text.split())), *self.spelled(text)]

    def spelled(self, text: str, known: Lexicon | None = None) -> list[str]:
        """The words that stand in a lower-case text letter by letter, and each run of letters as one word."""
        return [word for run in spaced(text) for word in {*self.decode(run, known).split(), self.decode(run.replace(" ", ""), known)}]

    def restore(self, word: str) -> str:
        """A lower-case word without outer punctuation, decoded if it looks disguised."""
        word = word.strip(EDGES)
        return self.decode(word) if REPEATED.search(word) or not word.isalpha() and NOISY.search(word) else word


def spaced(text: str) -> list[str]:
    """Runs of single letters, or signs for them, in ``text``, with one blank between any two."""
    runs = (" ".join(SIGNS.findall(m[1])) for m in SPACED.finditer(text))
    return [run for run in runs if any(map(str.isalpha, run))]


def features(word: str) -> list[str]:
    """A word and its beginnings (marked by a hyphen)."""
    return [word, *(word[:k] + "-" for k in STEMS if len(word) > k)] if word.isalpha() else []


@dataclass
class Lexicon:
    """Log-odds of features, and the score of a text with none of them."""

    weights: dict[str, float]
    prior: float
    floor: float

    @cached_property
    def starts(self) -> set[str]:
        """All beginnings of the features."""
        return {f[:k] for f in self.weights for k in range(1, len(f.rstrip("-")) + 1)}

    def score(self, evidence: float) -> float:
        if not evidence:
            return self.floor
        return max(self.floor, 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + evidence)))))


def learn_lexicon(docs: DataFrame, labels: DataFrame, restorer: Restorer, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic", most: int = 20_000, support: int = 3,
                  penalty: int = 10, cover: int = 3) -> Lexicon:
    """A small lexicon that marks the toxic texts among ``most`` labelled ones, drawn by a hash of their id.

    Features are taken one by one, each time the one found in most toxic texts
    that have fewer than ``cover`` features so far, less ``penalty`` for each
    clean text with it, while that is at least ``support``. Words that many
    toxic texts share only because they are copies of each other gain nothing
    once those copies are covered.
    """
    known = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
             .dropna().groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sorted({f for w in restorer.words(t or "") for f in features(w)}) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.string()))],
                                             names=["label", "features"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = cut(texts.join(F.broadcast(known), "id").select("label", "text").mapInArrow(split, "label int, features array<string>"))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon({}, 0.0, 0.0)
    usual = (rows.select("label", F.explode("features").alias("f")).groupBy("f")
             .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
             .where((F.col("bad") >= support) & (F.col("bad") > penalty * F.col("good"))))
    counts = {r["f"]: (r["bad"], r["good"]) for r in usual.collect()}
    marked = [set(r["features"]) & counts.keys() for r in rows.where("label = 1").select("features").toLocalIterator()]
    gain = Counter({f: -penalty * good for f, (_, good) in counts.items()})
    where = defaultdict(list)
    for i, found in enumerate(marked):
        gain.update(found)
        for f in found:
            where[f].append(i)
    left, weights = [cover] * len(marked), {}
    while gain:
        f = max(gain, key=lambda x: (gain[x], -len(x), x))
        if gain.pop(f) < support:
            break
        bad, good = counts[f]
        weights[f] = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        for i in where[f]:
            left[i] -= 1
            if left[i] == 0:
                for x in marked[i]:
                    if x in gain:
                        gain[x] -= 1
    missed = sum(not (m & weights.keys()) for m in marked)
    return Lexicon(weights, math.log((toxic + 0.5) / (clean + 0.5)), (missed + 0.5) / (missed + clean + 1))


def score(docs: DataFrame, lexicon: Lexicon, restorer: Restorer, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) for every row of ``docs``.

    Null and empty texts get the score of a text with no word of the lexicon,
    as do all texts when nothing toxic was labelled.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, float]] = {}

        def weigh(word: str) -> tuple[str, float]:
            """A word without disguise, and its weight in the lexicon."""
            return word, max((lexicon.weights.get(f, 0.0) for f in features(word)), default=0.0)

        def judge(text: str) -> float:
            text = text.lower()
            if len(known) > REMEMBERED:
                known.clear()
            hits = {}
            for w in set(text.split()):
                if (found := known.get(w)) is None:
                    found = known[w] = weigh(restorer.restore(w))
                if found[1]:
                    hits[found[0]] = found[1]
            for word, weight in map(weigh, restorer.spelled(text, lexicon)):
                if weight:
                    hits[word] = weight
            return lexicon.score(sum(hits.values()))

        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([judge(t.as_py() or "") for t in b.column(1)],
                                                                    pa.float64())], names=["id", "score"])

    kind = StructType([StructField("id", docs.schema[id_col].dataType), StructField("score", DoubleType())])
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
            .mapInArrow(run, kind))
