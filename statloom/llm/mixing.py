"""Mixing sources to target weights, in blocks of equal length.

Every source gets a target number of words. Blocks of ``block`` words are
apportioned to the sources by Sainte-Laguë (the highest quotients
``votes / (2k + 1)`` win a block each), and each source's blocks to its
shards in the same way, so every shard has an integer quota. Inside a shard
documents stand in a seeded order, as one ring of words; the mix takes as
many whole rounds as the quota holds and then the blocks that follow a
seeded starting block. All of it is DataFrame expressions and windows over
one shard at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.common import WHITE, text_of


def word_count(column: str) -> Column:
    """Number of runs without ASCII white space; null and empty texts have none."""
    return F.regexp_count(text_of(column), F.lit(f"[^{WHITE}]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Add ``target`` to one row per source with ``src`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes by them. No target exceeds ``most`` times the
    source's size; what is cut off is shared again among the others.
    """
    in_turn = Window.orderBy(F.col("src").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("src").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int"))
    # Sources are full in the order of their room per weight. With those before a row full, `level`
    # is what one unit of weight gets; it rises as long as sources fill up, so its maximum is final.
    return (sizes.withColumn("weight", w).withColumn("room", most * F.col("source_size") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everywhere)
                                  - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("target", F.least((most * F.col("source_size")).cast("double"),
                                          F.max("level").over(everywhere) * F.col("weight")))
            .drop("weight", "room", "level"))


def apportion(cells: DataFrame, within: list[str], votes: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``quota``: the seats that each row wins by Sainte-Laguë.

    Rows that agree on ``within`` share their common value of ``seats`` by
    ``votes``; ties go to the first in ``order``. The seats that a row wins
    for certain follow from its share, so only the few quotients around that
    share are ranked.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    q = (cells.withColumn("_n", F.count("*").over(group)).withColumn("_all", F.sum(votes).over(group))
         .withColumn("_part", F.when(F.col("_all") > 0, F.col(votes) / F.col("_all")).otherwise(0.0))
         .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_part") * (F.col(seats) - F.col("_n") / 2) - 1)))
         .withColumn("_top", F.floor(F.col("_part") * (F.col(seats) + F.col("_n") / 2) + 0.5) + 1)
         .withColumn("_open", F.col(seats) - F.sum("_sure").over(group)))
    ranked = Window.partitionBy(*(within or [F.lit(0)])).orderBy(F.col("_quotient").desc(), *order)
    won = (q.withColumn("_k", F.explode(F.expr("sequence(_sure, _top)")))
           .withColumn("_quotient", F.col(votes) / (2 * F.col("_k") + 1))
           .withColumn("_won", ((F.row_number().over(ranked) <= F.col("_open")) & (F.col(votes) > 0)).cast("long")))
    keep = [c for c in cells.columns]
    return (won.groupBy(*[F.col(f"`{c}`") for c in keep])
            .agg((F.first("_sure") + F.sum("_won")).cast("long").alias("quota")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), most: int = 3, block: int = 32,
                shard_words: int = 4_000_000, seed: int = 17,
                keep: list[str] | None = None) -> DataFrame:
    """How often and which words of each document the mix takes.

    One row per row of ``docs``: ``row`` (the input row, or its columns ``keep``,
    as a struct, so names never clash), ``size``, ``source_size``, ``target``, ``taken`` and
    ``parts``, an array of word ranges ``(first, last)`` with ``last``
    exclusive: ``(0, size)`` for each full copy and a shorter range for the
    at most two documents of a shard that a block boundary cuts.

    The words taken of a source are its target up to half a block per shard;
    no document is taken more than ``most`` times. Texts without a word,
    null ones included, have size 0 and no part. A null source is a source
    of its own. The same rows and seed give the same mix however the rows are
    partitioned; equal rows may swap places. An empty table gives an empty mix.
    """
    kept = [F.col(f"`{c}`") for c in keep or docs.columns]
    d = docs.select(F.struct(*kept).alias("row"), F.col(f"`{id_col}`").alias("id"),
                    F.col(f"`{source_col}`").cast("string").alias("src"),
                    word_count(text_col).alias("size"), F.xxhash64(text_of(text_col)).alias("content"))
    d = d.withColumn("draw", F.xxhash64(F.lit(seed), F.col("id").cast("string"), "content"))
    sources = source_targets(d.groupBy("src").agg(F.sum("size").alias("source_size")), weights, most)
    total = Window.partitionBy(F.lit(0))
    sources = (sources.withColumn("blocks", F.round(F.sum("target").over(total) / block).cast("long"))
               .withColumn("shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).cast("long")))
    sources = apportion(sources, [], "target", "blocks", [F.col("src").asc_nulls_last()]) \
        .withColumnRenamed("quota", "source_blocks").drop("blocks").withColumnRenamed("src", "of")
    d = (d.join(sources, F.col("src").eqNullSafe(F.col("of"))).drop("of")
         .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "draw"), F.col("shards"))))
    cells = (d.groupBy("src", "shard", "source_blocks").agg(F.sum("size").alias("shard_size")))
    quotas = (apportion(cells, ["src"], "shard_size", "source_blocks", ["shard"])
              .select(F.col("src").alias("of"), F.col("shard").alias("part"), "shard_size", "quota"))
    d = d.join(quotas, F.col("src").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))).drop("of", "part")

    ring = (Window.partitionBy("src", "shard").orderBy("draw", "id", "content")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("b", F.sum("size").over(ring)).withColumn("a", F.col("b") - F.col("size"))
    words = F.least(F.col("quota") * block, most * F.col("shard_size"))
    d = (d.withColumn("rounds", F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0))
         .withColumn("rest", words - F.col("rounds") * F.col("shard_size"))
         .withColumn("start", block * F.pmod(F.xxhash64(F.lit(seed + 2), "src", "shard"),
                                             F.greatest(F.lit(1), F.floor(F.col("shard_size") / block))))
         .withColumn("stop", F.col("start") + F.col("rest")))

    def within(low: Column, high: Column) -> Column:
        """The document's words in ``[low, high)`` of the ring, counted from its first word."""
        return F.struct((F.greatest(F.col("a"), low) - F.col("a")).cast("long").alias("first"),
                        (F.least(F.col("b"), high) - F.col("a")).cast("long").alias("last"))

    whole = F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last"))
    parts = F.filter(F.concat(F.array_repeat(whole, F.col("rounds").cast("int")),
                              F.array(within(F.col("start"), F.col("stop")),
                                      within(F.lit(0), F.col("stop") - F.col("shard_size")))),
                     lambda p: p["last"] > p["first"])
    return (d.withColumn("parts", parts)
            .withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"), lambda s, p: s + p["last"] - p["first"]))
            .select("row", "size", "source_size", "target", "taken", "parts"))


def mixed_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars",
                    **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a row for each
    part that :func:`mix_sources` takes. Full copies keep their text as it is;
    a cut document keeps the white space between the words that it keeps, and
    ``length_col``, where the table has it, is its new length."""
    part = F.col("part")
    pieces = F.regexp_extract_all(F.col("_text"), F.lit(f"[{WHITE}]*[^{WHITE}]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, (part["first"] + 1).cast("int"), (part["last"] - part["first"]).cast("int")), "")
    d = (mix_sources(docs, text_col=text_col, **options).select("row", "size", F.explode("parts").alias("part"))
         .withColumn("_text", F.col("row").getField(text_col))
         .withColumn("_whole", part["last"] - part["first"] == F.col("size"))
         .withColumn("_text", F.when(F.col("_whole"), F.col("_text")).otherwise(cut)))
    new = {text_col: F.col("_text")}
    if length_col in docs.columns:
        old = F.col("row").getField(length_col)
        new[length_col] = F.when(F.col("_whole"), old).otherwise(F.char_length("_text").cast(docs.schema[length_col].dataType))
    return d.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
