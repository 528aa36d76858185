"""Near-duplicate documents by SimHash."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.components import connected_components
from tierflow.llm.tables import settled, whole_text

_SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """64-bit SimHash over word shingles, as a signed integer; 0 for a text without words.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count each time.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) for every row; a null text counts as empty."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def hashed(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            values = [simhash(text.as_py(), shingle_words) for text in rows.column(1)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(hashed, f"id {id_type}, fingerprint long").withColumnRenamed("id", id_col)


def near_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``max_distance`` or fewer differing bits.

    Each fingerprint is sent to every value within half the distance.  Those that meet at a
    value are all within the full distance of each other, and any two within it do meet, so
    linking each to the least one there keeps every connection without listing all pairs.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that both sides can go half the way")
    flips = [sum(1 << bit for bit in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*(F.lit(int(np.array(m, np.uint64).astype(np.int64))) for m in flips))
    met = distinct.select(F.col("fingerprint").alias("a"), F.explode(masks).alias("mask")).select(
        "a", F.col("a").bitwiseXOR(F.col("mask")).alias("met_at")
    )
    least = F.min("a").over(Window.partitionBy("met_at"))
    pairs = met.select("a", least.alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the least id that can be reached over links between fingerprints with
    at most ``max_distance`` (even) differing bits.  Documents without words share the
    fingerprint 0 and link like any others.  Rows with a null id take part but never name a
    component that holds another id; repeated rows are returned as often as they come.
    """
    marked = settled(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    components = connected_components(near_pairs(distinct, max_distance))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(named, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(id_col, "fingerprint", "component_id")
