"""Vector codes against plain searches through the codebooks."""

import math
import random

import numpy as np
import pytest

from statloom.llm import vector_codes


@pytest.mark.parametrize("entries", [1, 2, 5, 16, 100])
def test_tree_finds_the_nearest_entry(entries):
    rng = np.random.default_rng(entries)
    for scale in (2, 50, 1 << 27):  # small grids are full of ties
        book = rng.integers(-scale, scale, (entries, 3))
        points = np.concatenate([rng.integers(-scale, scale, (500, 3)), book])
        squares = ((points[:, None] - book[None]) ** 2).sum(2)
        index, best = vector_codes.EntryTree(book).nearest(points)
        assert (index == squares.argmin(1)).all() and (best == squares.min(1)).all()


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))


def test_codes_and_codebooks(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.25, -0.25]) for _ in range(8)], rng.choice([None, 0, 1])) for i in range(200)]
    rows += [(i, rows[0][1], 2) for i in range(200, 260)]
    bad = [(-1, None, 0), (-2, [None] + [0.0] * 7, 0), (-3, [math.nan] + [0.0] * 7, 0), (-4, [math.inf] + [0.0] * 7, 0)]
    schema = "vec_id long, embedding array<double>, label int, id string"
    vectors = spark.createDataFrame([(*r, "extra") for r in rows + bad], schema).repartition(4)
    parts = {i: [tuple(math.floor(4096 * x) for x in v[k:k + 2]) for k in range(0, 8, 2)] for i, v, _ in rows}
    books = [[parts[i][p] for i in range(5)] for p in range(4)]
    for _ in range(3):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in parts.values():
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else book[j] for j, m in enumerate(own)]
    got = vector_codes.learn_codebooks(vectors, parts=4, entries=5, rounds=3)
    assert got.tolist() == [[list(e) for e in b] for b in books]
    coded = vector_codes.with_group_error(vector_codes.encode(vectors, got, keep=["label"])).collect()
    want = {i: [nearest(v[p], books[p]) for p in range(4)] for i, v in parts.items()}
    assert {r["id"]: (list(r["code"]), r["error"]) for r in coded} == {i: ([j for _, j in f], sum(d for d, _ in f)) for i, f in want.items()}
    for r in coded:
        assert r["label_error"] == sum(c["error"] for c in coded if c["label"] == r["label"])


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(None, [9.0, 9.0]), (4, [1.0, 2.0]), (4, [1.0, 2.0]), (5, [3.0, 2.0])], schema)
    assert vector_codes.learn_codebooks(few, parts=2, entries=2, rounds=0).tolist() == [[[4096], [12288]], [[8192], [8192]]]
    assert vector_codes.learn_codebooks(few.limit(0)) is None
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.learn_codebooks(few, parts=3)
    ragged = few.union(spark.createDataFrame([(6, [1.0])], schema))
    with pytest.raises(Exception, match="must have 2 components"):
        vector_codes.encode(ragged, np.zeros((2, 1, 1), int)).collect()
