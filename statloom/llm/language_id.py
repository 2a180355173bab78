"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order. A
document's own list is compared with each: every n-gram counts the places
by which its rank is off, or the full length of a profile where the profile
lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import ship_package

BLANK = 32
#: Prediction for texts without any letter.
UNDETERMINED = "und"
#: Code points as they are compared: letters in lower case, all else blank. Filled as they occur.
_FOLDED = np.full(0x110000, -1, np.int64)


def letters(text: str) -> np.ndarray:
    """The folded letters of ``text``, with one blank around and between words."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = _FOLDED[points]
    if (folded < 0).any():
        for p in np.unique(points[folded < 0]).tolist():
            _FOLDED[p] = ord(chr(p).lower()[0]) if chr(p).isalpha() else BLANK
        folded = _FOLDED[points]
    return folded[np.concatenate([[True], (folded[1:] != BLANK) | (folded[:-1] != BLANK)])]


def ngrams(text: str) -> np.ndarray:
    """All 1-, 2- and 3-grams of the words in ``text``, as numbers of 21 bits a letter."""
    s = letters(text)
    if len(s) < 3:
        return np.empty(0, np.int64)
    pairs = s[:-1] << 21 | s[1:]
    return np.concatenate([s[s != BLANK], pairs, (pairs[:-1] << 21 | s[2:])[s[1:-1] != BLANK]])


def ranked(text: str, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties in the order of their letters."""
    grams, n = np.unique(ngrams(text), return_counts=True)
    return grams[np.argsort(-n, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 400) -> DataFrame:
    """The profiles ``lang``, ``gram``, ``rank`` (from 0) of every language in ``docs``.

    Rows without a language or text are passed over.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            fresh: dict[str, list[np.ndarray]] = {}
            waiting = 0

            def settle() -> None:
                for lang, parts in fresh.items():
                    held.setdefault(lang, []).append(np.unique(np.concatenate(parts), return_counts=True))
                fresh.clear()

            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                grams = ngrams(text.as_py())
                fresh.setdefault(lang, []).append(grams)
                waiting += len(grams)
                if waiting > 4_000_000:
                    settle()
                    waiting = 0
            settle()
            for lang, parts in held.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([k for _, k in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(n)], names=["lang", "gram", "n"])

    known = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").cast("string")) \
        .dropna()
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    return (known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
            .select("lang", "gram", "rank"))


def predict(docs: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            size: int = 400) -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``score`` is 1 for a document ordered like the profile and 0 for one that
    shares no n-gram with it. Null texts and texts without a letter are
    ``und`` with score 0, as is every text when there is no profile; of equal
    distances the first language in code-point order wins. ``profiles`` holds
    ``size`` rows a language and is sent to every task.
    """
    ship_package(docs.sparkSession)
    rows = profiles.select("lang", "gram", "rank").collect()
    langs = sorted({r["lang"] for r in rows})
    known = np.array(sorted({r["gram"] for r in rows}), np.int64)
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for r in rows:
        ranks[np.searchsorted(known, r["gram"]), langs.index(r["lang"])] = r["rank"]

    def judge(text: str | None) -> tuple[str, float]:
        own = ranked(text or "", size)
        if not len(own) or not langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        places = ranks[at]
        off = np.where(places < 0, size, np.abs(places - np.arange(len(own))[:, None])).sum(0)
        best = int(off.argmin())
        return langs[best], 1 - float(off[best]) / (size * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lang, score = zip(*(judge(t.as_py()) for t in b.column(1))) if b.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
            .mapInArrow(run, f"id {kind}, lang_pred string, score double"))
