"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder that holds the tables and
returns one DataFrame. Long results (texts, spans) are told as counts and
digests here; the operators themselves return them whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import (bpe, chat, exact_dedup, filter_audit, hamming, language_id, mixing, secrets, simhash, toxicity,
                          url_rules, vector_codes, warc)
from statloom.llm.common import read

#: Texts with this toxicity score or more are rejected.
TOXIC = 0.3
#: Which parts of the crawl may be used.
URL_POLICY = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes when sources weigh 1, 2, 3 in turn."""
    mix = mixing.mix_sources(read(spark, base_dir, "documents"), keep=["doc_id"])
    return mix.select("row.doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    marked = exact_dedup.mark_duplicates(read(spark, base_dir, "documents"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicates(read(spark, base_dir, "documents"), words=4, bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def tokens(docs: DataFrame) -> DataFrame:
    """Number and digest of each text's byte-level BPE ids, and the digest of what they decode to."""
    return bpe.round_trips(docs, bpe.load_encoder()).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`tokens` of every document."""
    return tokens(read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return (language_id.predict(docs, profiles).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def _held_out() -> Column:
    """Whether a document is kept from the learning of toxicity, as a quarter are."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> tuple[toxicity.Lexicon, toxicity.Restorer]:
    """The lexicon of three quarters of the labelled documents, and the restorer of words by the letters of ``docs``."""
    labels = read(spark, base_dir, "labels").where(~_held_out())
    restorer = toxicity.Restorer.from_counts(toxicity.trigram_counts(docs))
    return toxicity.learn_lexicon(read(spark, base_dir, "documents"), labels, restorer), restorer


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, and whether it is to be rejected."""
    docs = read(spark, base_dir, "documents")
    scores = toxicity.score(docs, *toxicity_model(spark, base_dir, docs)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors whose signs are nearest to those of every fiftieth vector."""
    codes = read(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code"))
    return hamming.nearest_codes(codes, codes.where(F.col("id") % 50 == 0)).withColumnRenamed("query", "query_id") \
        .withColumnRenamed("id", "vec_id")


def page_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC files and tell what the merged index of the archive says of each."""
    folder = warc.archive_folder(spark)
    warc.write_archive(read(spark, base_dir, "pages"), folder)
    return warc.capture_index(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                    "refers_to", "url_key", "captured_at")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules of the crawl and those for its aliases."""
    return url_rules.judge(read(spark, base_dir, "pages"), URL_POLICY).select("row.page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    kinds = F.array(*[F.lit(k) for k in secrets.KINDS])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secrets.find_secrets(read(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(told(base), 256).alias("base_sha256"), told("spans").alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What each conversation in ``turns`` holds, as read back from its training text."""
    return chat.read_back(chat.format_conversations(turns)).withColumnRenamed("id", "conv_id")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters on the documents remove from each source, in all orders."""
    masks = filter_audit.document_masks(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return filter_audit.audit(masks, filter_audit.FILTERS)


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every vector, eight bytes for eight parts, and what it loses."""
    vectors = read(spark, base_dir, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    if books is None:
        return vectors.limit(0).select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")],
                                       F.lit("").alias("codebooks_sha256"))
    coded = vector_codes.with_group_error(vector_codes.encode(vectors, books, keep=["label"]))
    return coded.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
