"""From raw documents to packed training sequences.

Rejects poor documents, keeps one of each group of near-duplicates, cuts passages that earlier
documents have, replaces personal data, and packs what is left.  Each stage's result is stored
and read again by the next, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import packing, passages, personal_data, quality, simhash
from tierflow.llm.queries import END_ID, SEQUENCE_TOKENS, tokenizer_file
from tierflow.llm.tables import read
from tierflow.session import new_work_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the quality classifier rejects."""
    rejected = quality.quality(docs, read(spark, sf_dir, "labels")).where("NOT keep").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each near-duplicate group, once; rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    copies = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has."""
    return _measured(passages.without_repeats(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    found = personal_data.find(docs.select(F.struct(*docs.columns).alias("doc"), F.col("text")))
    clean = found.select("doc.*", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean_text"))
    return _measured(clean.withColumn("text", F.col("clean_text")).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills training sequences with the documents' tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", one_of_each),
    ("substring dedup", without_repeats),
    ("PII", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs, root = read(spark, sf_dir, "documents"), new_work_root(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs


def _measured(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs
