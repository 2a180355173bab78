"""Secrets in texts, and weak parts of credentials that belong together.

Strong patterns are reported wherever they match. Weak ones (a login name, a
bare token, an endpoint) are common in harmless text; they are reported only
where parts that complete each other stand in one scope, found by an interval
join over cells of positions. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.common import stored, text_of

_ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_LOGIN = r"(?i:user(?:name)?|login|client_?id|account)[\"']?"
#: Bare tokens are whole runs of these characters, with the padding of base64. Words don't count: a token has
#: letters and digits, or a capital after a small letter.
_RUN = "[A-Za-z0-9+/_-]"
_MIXED = rf"(?:(?={_RUN}*[0-9])(?={_RUN}*[A-Za-z])|(?={_RUN}*[a-z][A-Z]))"
#: Access ids and runs of hex digits have kinds of their own.
_FREE = rf"(?!(?:AKIA[A-Z0-9]{{16,}}|[0-9a-f]{{24,}})(?!{_RUN}))"
_BARE = rf"(?<!{_RUN})(?={_RUN}{{16}}){_FREE}{_MIXED}{_RUN}{{16,}}+={{0,2}}"
#: The path of a URL would be one run, so tokens in URLs are runs of letters and digits alone.
_URL_PART = rf"(?<![A-Za-z0-9]){_FREE}\b(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{{16,}}+\b"
#: Kinds in the order in which spans at one start are told: pattern, the role the part plays, and
#: whether it counts by itself. A run of hex digits or of an access id matches as a whole or not at all.
KINDS = {
    "assign": (_ASSIGN, "secret", True),
    "access": (r"AKIA[A-Z0-9]{16,}", "identifier", True),
    "hex": (r"[0-9a-f]{24,}", "secret", True),
    "login": (rf"\b{_LOGIN}\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{{3,}}", "identifier", False),
    "short": (_BARE, "secret", False),
    "endpoint": (r"\bhttps?://[^\s\"'<>]+", "endpoint", False),
    "url_part": (_URL_PART, "secret", False),
}
LOGIN, SHORT, ENDPOINT, URL_PART = (list(KINDS).index(k) for k in ("login", "short", "endpoint", "url_part"))
#: A kind's matches whose first group is shorter are dropped.
SHORTEST = {"assign": 6}


def _hits(kind: str, pattern: str) -> Column:
    """The matches of a kind with the length of the text before each, since the match before."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.split("text", pattern, -1)
    good = lambda hit: (F.length(F.regexp_extract(hit, pattern, 1)) >= SHORTEST[kind]) if kind in SHORTEST else F.lit(True)
    return F.when(F.col("text").rlike(pattern), F.transform(found, lambda hit, i: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), i.alias("i"), F.char_length(F.get(gaps, i)).alias("gap"),
        F.char_length(hit).alias("n"), good(hit).alias("good")))).otherwise(F.array())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """``id`` and ``spans`` for every row of ``docs``.

    ``spans`` is an array of ``kind`` (its number in :data:`KINDS`), ``start``
    and ``end`` (code points, end exclusive), ordered by start and kind. Weak
    parts are among them if a part of another role, one of the two a secret,
    starts within ``scope`` code points. Bare tokens are of kind ``short``, in
    URLs too; the names behind a login word are none. Null and empty texts have no spans;
    rows with equal id and text have equal spans.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text_of(text_col).alias("text"))
    keyed = texts.withColumn("h", F.xxhash64("text"))
    hits = (keyed.select("id", "h", F.explode(F.concat(*[_hits(k, p) for k, (p, _, _) in KINDS.items()])).alias("s"))
            .select("id", "h", "s.*").dropDuplicates(["id", "h", "kind", "i"]))
    order = Window.partitionBy("id", "h", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    roles = F.array(*[F.lit(r) for _, r, _ in KINDS.values()])
    strong = F.array(*[F.lit(s) for _, _, s in KINDS.values()])
    parts = (hits.withColumn("end", F.sum(F.col("gap") + F.col("n")).over(order)).where("good")
             .select("id", "h", "kind", (F.col("end") - F.col("n")).alias("start"), "end",
                     F.get(roles, F.col("kind")).alias("role"), F.get(strong, F.col("kind")).alias("strong"),
                     F.floor((F.col("end") - F.col("n")) / scope).alias("cell")))
    # A token is in a URL or behind a login word if the last of those to start ends behind its own start.
    before = Window.partitionBy("id", "h").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    parts = parts.select("*", inside(ENDPOINT).alias("in_url"), inside(LOGIN).alias("named"))
    parts = stored(parts.where(~F.col("kind").isin(SHORT, URL_PART) | ~F.col("named") & (F.col("in_url") == (F.col("kind") == URL_PART)))
                   .withColumn("kind", F.when(F.col("kind") == URL_PART, SHORT).otherwise(F.col("kind"))).drop("in_url", "named"))
    # A cell is as long as the scope, so partners stand in the same cell or a neighbour, and the first
    # and last part of each role tell whether one is near enough: no pair of parts is ever listed.
    cells = (parts.groupBy(F.col("id").alias("id2"), F.col("h").alias("h2"), F.col("cell").alias("cell2"),
                           F.col("role").alias("role2"))
             .agg(F.min("start").alias("low"), F.max("start").alias("high")))
    weak = parts.where("not strong").withColumn("cell2", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])))
    linked = weak.join(cells, weak["id"].eqNullSafe(cells["id2"]) & (weak["h"] == cells["h2"]) & (weak["cell2"] == cells["cell2"])
                       & (F.col("role") != F.col("role2")) & ((F.col("role") == "secret") | (F.col("role2") == "secret"))
                       & (F.col("low") <= F.col("start") + scope) & (F.col("high") >= F.col("start") - scope), "left_semi")
    spans = (parts.where("strong").select("id", "h", "start", "kind", "end")
             .unionByName(linked.select("id", "h", "start", "kind", "end").distinct())
             .groupBy(F.col("id").alias("id2"), F.col("h").alias("h2"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    return (keyed.select("id", "h").join(spans, F.col("id").eqNullSafe(F.col("id2")) & (F.col("h") == F.col("h2")), "left")
            .select("id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans")))
