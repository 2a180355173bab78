"""How the filters of a corpus act together, in every order.

Each part of the corpus is summed up by its failure masks: which filters a
document fails, and how many documents fail just those. A decision diagram
over the masks, with a count at every node, answers for one order of the
filters; exchanging two neighbouring levels turns it into the diagram of the
next order. No order needs the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.common import WHITE, cut, text_of
from statloom.session import ship_package

#: The filters on texts: short, repetitive, many capitals, symbols, copies.
FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

Counts = tuple[int, ...]
#: A node holds its counts and, above the last level, the nodes of those that pass and of those that fail.
Node = tuple


class Diagram:
    """The masks of one part as a diagram in which every path tests all filters.

    Equal nodes are one node, so masks that nobody has take no room.
    """

    def __init__(self, filters: str, masks: dict[int, Counts]) -> None:
        """``masks``: the counts of each mask, in which bit i stands for a failed filter i."""
        self.order = list(filters)
        self.nodes: dict[Node, Node] = {}
        self.none: Counts = (0,) * len(next(iter(masks.values())))
        self.root = self._grow(masks, 0)

    def _node(self, counts: Counts, *children: Node) -> Node:
        node = (counts, *children)
        return self.nodes.setdefault((counts, *map(id, children)), node)

    def _branch(self, passed: Node, failed: Node) -> Node:
        return self._node(tuple(a + b for a, b in zip(passed[0], failed[0])), passed, failed)

    def _grow(self, masks: dict[int, Counts], level: int) -> Node:
        if level == len(self.order):
            return self._node(next(iter(masks.values()), self.none))
        sides: tuple[dict[int, Counts], dict[int, Counts]] = ({}, {})
        for mask, counts in masks.items():
            sides[mask >> level & 1][mask] = counts
        return self._branch(self._grow(sides[0], level + 1), self._grow(sides[1], level + 1))

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and below it."""
        done: dict[int, Node] = {}

        def change(node: Node, depth: int) -> Node:
            if id(node) not in done:
                _, passed, failed = node
                if depth < level:
                    done[id(node)] = self._branch(change(passed, depth + 1), change(failed, depth + 1))
                else:
                    done[id(node)] = self._branch(self._branch(passed[1], failed[1]), self._branch(passed[2], failed[2]))
            return done[id(node)]

        self.root = change(self.root, 0)
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def steps(self) -> Iterator[tuple[str, Counts, Counts, Counts]]:
        """Along the path of those that pass everything: each filter, the counts that it keeps and removes, and those that fail it alone."""
        node = self.root
        for name in self.order:
            _, node, failed = node
            alone = failed
            while len(alone) > 1:
                alone = alone[1]
            yield name, node[0], failed[0], alone[0]


def plain_changes(n: int) -> Iterator[int]:
    """Positions of the neighbours to exchange, one pair after the other, to see all orders of ``n`` things."""
    if n > 1:
        down = True
        for inner in [*plain_changes(n - 1), None]:
            yield from reversed(range(n - 1)) if down else range(n - 1)
            if inner is not None:
                yield inner + down
            down = not down


def audit_masks(filters: str, masks: dict[int, Counts]) -> list[tuple]:
    """``filter_order``, ``step`` and :data:`COUNTS` for each order of ``filters`` and step in it.

    ``masks`` gives documents, good ones and toxic ones for each failure mask.
    """
    diagram = Diagram(filters, masks)
    fails = {name: sum(c[0] for mask, c in masks.items() if mask >> i & 1) for i, name in enumerate(filters)}
    rows, total = [], dict.fromkeys(filters, 0)
    for swap in [None, *plain_changes(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (name, kept, removed, alone) in enumerate(diagram.steps(), 1):
            rows.append((order, step, kept[0], removed[0], fails[name] - removed[0], alone[0], removed[1], removed[2]))
            total[name] += removed[0]
    return [(*row, total[row[0][row[1] - 1]]) for row in rows]


def audit(masks: DataFrame, filters: str) -> DataFrame:
    """All orders of ``filters`` for each part.

    ``masks`` has one row per ``part`` and ``mask`` (bit i: fails filter i)
    with ``documents``, ``good`` and ``toxic``, so a part is a few rows,
    however many documents it has. Returns ``part``, ``filter_order``,
    ``step`` (from 1) and, for the filter at that step, how many documents are
    kept after it and removed by it, fail it but were removed before
    (redundant), fail nothing else (unique_fails), how many good and toxic
    ones it removes, and what it removes over all orders together (shapley).
    """
    ship_package(masks.sparkSession)

    def orders(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {int(r.mask): (int(r.documents), int(r.good), int(r.toxic)) for r in rows.itertuples()}
        out = pd.DataFrame(audit_masks(filters, counts), columns=["filter_order", "step", *COUNTS])
        out.insert(0, "part", rows["part"].iloc[0])
        return out

    return masks.groupBy("part").applyInPandas(
        orders, ", ".join(["part string, filter_order string, step int", *(f"{c} long" for c in COUNTS)]))


def text_failures(text: Column) -> list[Column]:
    """Whether ``text`` has under 200 words, under half of them different, over 2% capitals, or any of ``#$%&*|``."""
    words = F.filter(F.split(text, f"[{WHITE}]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]")]


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The failure masks of ``docs`` under :data:`FILTERS` by source, as :func:`audit` takes them.

    The last filter removes a document whose text also stands under a smaller
    ``doc_id``, anywhere in the table. Null texts are empty, null sources are
    part ``''``. Documents without an id are neither copies nor labelled.
    Repeated rows each count; a document is good or toxic if any of its labels
    says so.

    Texts are compared by SHA-256. The smallest id of each text is found first
    and then joined by text *and* id: a text that a third of all documents
    share is spread by their ids.
    """
    text = text_of("text")
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("t")))), F.lit(0))
    rows = docs.select("doc_id", text_of("source").alias("part"), text.alias("t")).select(
        "doc_id", "part", F.unhex(F.sha2("t", 256)).alias("digest"), bits.alias("mask"))
    rows = cut(rows.groupBy("doc_id", "part", "digest", "mask").agg(F.count("*").alias("n")))
    named = rows.where("doc_id is not null")
    first = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("bad"))
    judged = named.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", F.when(F.col("first"), F.col("mask")).otherwise(F.col("mask") + (1 << 4)).alias("mask"), "n", "good", "bad")
    nameless = rows.where("doc_id is null").select("part", "mask", "n", F.lit(False).alias("good"), F.lit(False).alias("bad"))
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0))
    return judged.unionByName(nameless).groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), count("good").alias("good"), count("bad").alias("toxic"))
