"""Corpus jobs over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import (
    byte_pairs,
    embeddings,
    filter_audit,
    fingerprints,
    importance,
    packing,
    passages,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_trust,
)
from tierflow.llm import personal_data as private
from tierflow.llm.tables import read, whole_text

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKEN_LIMIT = 512
URL_RULES = [
    url_trust.Rule("block", "net", "/"),
    url_trust.Rule("allow", "example.net", "/en/"),
    url_trust.Rule("block", "example.com", "/de/"),
    url_trust.Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    counts = token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def hex64(value: Column) -> Column:
    """A 64-bit integer as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has, its group, and whether it stands for the group."""
    return embeddings.near_duplicates(read(spark, tables_dir, "embeddings"), min_cosine=0.98)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good, from its text, source and language."""
    return quality.quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page is allowed, by rule or by its host's standing among the links."""
    return url_trust.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document's are.

    In the edited text, the second half of the document is replaced by the start of the next one.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", whole_text().alias("text"))
    paired = fingerprints.with_next(docs.withColumn("sketch", fingerprints.sketch(F.col("text"))), "doc_id", ["text", "sketch"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left("next.text", half))
    return (
        paired.withColumn("edited", edited)
        .withColumn("edited_sketch", fingerprints.sketch(F.col("edited")))
        .select(
            "doc_id",
            n_chars.cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.written(F.col("sketch")).alias("fingerprint"),
            fingerprints.written(F.col("edited_sketch")).alias("edited_fingerprint"),
            fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            fingerprints.likeness(F.col("sketch"), F.col("next.sketch")).alias("near_next"),
        )
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in each document, in the usual notations and in others."""
    found = private.find(read(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(count, private.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document has in common with an earlier one."""
    return passages.repeated_passages(read(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-pair tokens, and of the bytes they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.load_ranks(path)
    ids = F.col("ids")
    return byte_pairs.tokenize(read(spark, tables_dir, "documents").select("doc_id", "text"), path).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.packed_ids(ids, ranks), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, at every step of every order of them.

    A: too short; B: repeats its words; C: too many capitals; D: has symbols; E: repeats an earlier text.
    """
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    n_words = F.size(words).cast("long")
    checks = [
        n_words < 200,
        100 * F.size(F.array_distinct(words)).cast("long") < 50 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.char_length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    patterns = filter_audit.failure_patterns(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), checks)
    return filter_audit.audit(patterns, "ABCDE")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    weighted = importance.importance(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return importance.draw(weighted, percent=10).select("doc_id", "n_features", "weight", "score", "rank")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of them, by a hash of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))
