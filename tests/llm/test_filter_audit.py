"""The audit of filters against running each order of them over the rows."""

import random
import re
from collections import Counter
from itertools import permutations

from statloom.llm import filter_audit


def test_plain_changes_reach_every_order():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for i in filter_audit.plain_changes(n):
            order[i:i + 2] = reversed(order[i:i + 2])
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


def failures(docs, text, doc_id):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in zip("ABCDE", [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text),
        doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in docs)]) if fails}


def test_every_order_matches_a_run_of_it(spark):
    rng = random.Random(8)
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", "A B", "a b # c", long, long + " #", long.upper(), "same words " * 150, "a\x0bb\x1cc", "é" * 40 + "Ä", "Ab" * 1]
    docs = [(rng.choice([None, *range(25)]), rng.choice(texts), rng.choice([None, "", "x", "y"]), "extra") for _ in range(90)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in [*range(20), 3, 3, None]]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, source string, part string").repartition(4)
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(filter_audit.document_masks(docs_df, labels_df), "ABCDE").collect()}
    parts = {"", "x", "y"}
    assert len(got) == len(parts) * 120 * 5
    for part in parts:
        fails = [(i, failures(docs, text or "", i)) for i, text, source, _ in docs if (source or "") == part]
        want, total = {}, Counter()
        for order in map("".join, permutations("ABCDE")):
            left = fails
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[name] += len(gone)
                want[part, order, step] = (len(left), len(gone), sum(name in f for _, f in fails) - len(gone), sum(f == {name} for _, f in fails),
                                           sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
        for key, counts in want.items():
            assert got[key] == (*counts, total[key[1][key[2] - 1]])
    empty = filter_audit.document_masks(docs_df.limit(0), labels_df)
    assert filter_audit.audit(empty, "ABCDE").count() == 0
