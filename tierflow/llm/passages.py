"""Passages that documents share, found with compact windows and cut from all but the first.

Every run of words has a least hash among its five-word shingles.  A compact window groups all
runs around one position that have their least hash there, so a few windows stand for all of a
text's runs of some length (they are the upper nodes of the hashes' Cartesian tree).  Where two
documents have windows with the same least hash, the runs inside them may be near-duplicates:
the shingles there are compared.

Many windows can have the same least hash because of one common line, so each is compared with
the first document only.  Runs around such a hash that the first document lacks are looked up
by all of their shingles in a second step, which leads to the first document that has them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import whole_text

SHINGLE_WORDS = 5
MIN_WORDS = 50
#: Independent hash functions.  One and the second step find every exact repeat; of near ones, with
#: four fifths of the shingles in common, all have no least hash in common for a share of
#: 0.2 ** FUNCTIONS at most.
FUNCTIONS = 3
#: Of two runs of equal length whose shingles have a Jaccard similarity of 0.8, this share is common.
COMMON_SHARE = 8 / 9

_WORD = re.compile(rb"[^ \t\n\r\x0b\x0c]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, FUNCTIONS, np.uint64)


def word_codes(text: str) -> np.ndarray:
    """A 16-bit code for each word, case ignored; words end at ASCII white space."""
    return np.array([crc32(word) for word in text.lower().encode().split()], np.uint32).astype("<u2")


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the shingle that starts at each word."""
    n = max(len(codes) - SHINGLE_WORDS + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = (hashes + codes[k : k + n] + np.uint64(1)) * _ODD
        hashes ^= hashes >> np.uint64(31)
    return hashes


def has_repeats(hashes: np.ndarray) -> bool:
    ordered = np.sort(hashes)
    return bool((ordered[1:] == ordered[:-1]).any())


def among(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in the sorted array ``others``."""
    if not len(others):
        return np.zeros(len(hashes), bool)
    return others[np.searchsorted(others, hashes).clip(max=len(others) - 1)] == hashes


def compact_windows(hashes: np.ndarray, least: int, repeats: bool | None = None) -> Iterator[tuple[int, int, int]]:
    """(Position of the least hash, start, end) of every window with at least ``least`` positions.

    ``repeats`` tells whether some hash comes twice, where that is known already.
    """
    pending = [(0, len(hashes))] if len(hashes) >= least else []
    if repeats is None:
        repeats = has_repeats(hashes)
    while pending:
        start, end = pending.pop()
        part = hashes[start:end]
        at = start + int(part.argmin())
        if repeats:
            # Repeated text has many equal minima; taking the middle one keeps the tree shallow.
            minima = (part == hashes[at]).nonzero()[0]
            at = start + int(minima[len(minima) // 2])
        yield at, start, end
        if at - start >= least:
            pending.append((start, at))
        if end - at - 1 >= least:
            pending.append((at + 1, end))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """(key, id, start, end): for each distinct least hash of a document, the range of its compact windows."""
    id_type = docs.schema["id"].dataType.simpleString()
    least = min_words - SHINGLE_WORDS + 1

    def windows(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            source, keys, starts, ends = [], [], [], []
            for i, text in enumerate(rows.column(1)):
                shingles = shingle_hashes(word_codes(text.as_py()))
                repeats = has_repeats(shingles)  # each function keeps different shingles apart
                for k in range(FUNCTIONS):
                    hashes = (shingles ^ _SEEDS[k]) * _ODD
                    found: dict[int, tuple[int, int]] = {}
                    for at, start, end in compact_windows(hashes, least, repeats):
                        first, last = found.get(key := int(hashes[at]), (start, end))
                        found[key] = min(first, start), max(last, end)
                    source += [i] * len(found)
                    keys += found
                    starts += [start for start, _ in found.values()]
                    ends += [end for _, end in found.values()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    rows.column(0).take(pa.array(source, pa.int64())),
                    pa.array(starts, pa.int32()),
                    pa.array(ends, pa.int32()),
                ],
                ["key", "id", "start", "end"],
            )

    return docs.mapInArrow(windows, f"key long, id {id_type}, start int, end int")


def common_runs(shingles: np.ndarray, others: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Word ranges of at least ``min_words`` whose shingles, but for a ninth at most, are among ``others``."""
    common = np.concatenate([[False], among(shingles, others), [False]])
    edges = np.flatnonzero(common[1:] != common[:-1]).reshape(-1, 2)
    runs, current, matched = [], None, 0
    for start, end in edges.tolist():
        if current and matched + end - start >= COMMON_SHARE * (end - current[0]):
            current, matched = (current[0], end), matched + end - start
        else:
            runs += [current] if current else []
            current, matched = (start, end), end - start
    runs += [current] if current else []
    runs = [(start, end + SHINGLE_WORDS - 1) for start, end in runs]
    return [(start, end) for start, end in runs if end - start >= min_words]


def runs_to_look_up(shingles: np.ndarray, others: np.ndarray, least: int) -> np.ndarray:
    """Hashes of the runs that share their least hash with ``others`` but are not wholly among them.

    Besides those of ``least`` shingles, which any longer exact repeat contains, there are their
    parts of the length that one changed word leaves unbroken in a near repeat.
    """
    if len(shingles) < least:
        return np.zeros(0, np.uint64)
    known = among(shingles, others)
    # The last bit tells whether the others have the shingle, so each run's minimum tells it, too.
    lowest, width = ((shingles ^ _SEEDS[0]) * _ODD) >> np.uint64(1) << np.uint64(1) | known, 1
    while width < least:
        step = min(width, least - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    shared = (lowest & np.uint64(1)).astype(int)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
    new = np.concatenate([[0], np.cumsum(~known)])
    found = []
    for length in (least, least * 4 // 9 + 1):
        inside = np.convolve(shared, np.ones(least - length + 1, int)) > 0
        starts = np.flatnonzero(inside & (new[length:] > new[:-length]))
        found.append(sums[starts + length] - sums[starts])
    return np.unique(np.concatenate(found))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, source_id, start, end): passages that an earlier document has, too.

    ``start`` and ``end`` (exclusive) count words.  Passages have at least ``min_words`` words and
    a Jaccard similarity of 0.8 or more on five-word shingles to text of the document
    ``source_id``, which has the smaller id.  Those with different sources, or found in both
    steps, can overlap.  Each window and each run is compared with the first document that has
    it, so thousands of copies cost one comparison each.  Every exact repeat is found; a near one
    can be missed if all its unbroken parts are also in earlier, unrelated documents.

    Null, empty and short texts have no passages, and rows without an id are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    windows = _windows(texts, min_words)
    holders = windows.groupBy("key").agg(F.min("id").alias("source_id"), F.count("*").alias("holders")).where("holders > 1")
    pairs = (
        windows.join(holders, "key")
        .where("id > source_id")
        .groupBy(F.col("id").alias("of"), "source_id")
        .agg(F.min("start").alias("from"), F.max("end").alias("upto"), (F.max("holders") > 2).alias("more"))
    )

    def encode(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            codes = [word_codes(text.as_py()).tobytes() for text in rows.column(1)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(codes, pa.binary())], ["id", "codes"])

    coded = texts.mapInArrow(encode, f"id {id_type}, codes binary")
    # Both uses below read all columns of the same exchange, so the texts are compared once.
    first = _compared(pairs, coded, min_words).repartition("id", "source_id")
    passage = f"id {id_type}, source_id {id_type}, start int, end int"

    def placed(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            yield rows.filter(rows.column(2).is_valid()).select(["id", "source_id", "start", "end"])

    def listed(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            runs = [np.frombuffer(found.as_py() or b"", np.int64) for found in rows.column(4)]
            source = np.repeat(np.arange(len(runs)), [len(found) for found in runs])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *runs])), rows.column(0).take(pa.array(source))], ["run", "id"])

    runs = first.mapInArrow(listed, f"run long, id {id_type}")
    firsts = runs.groupBy("run").agg(F.min("id").alias("source_id"), F.max("id").alias("last_id")).where("source_id < last_id")
    further = runs.join(firsts, "run").where("id > source_id").select(F.col("id").alias("of"), "source_id").distinct()
    whole = further.select("*", F.lit(0).alias("from"), F.lit(1 << 29).alias("upto"), F.lit(False).alias("more"))
    found = first.mapInArrow(placed, passage).union(_compared(whole, coded, min_words).drop("runs"))
    return found.distinct().withColumnRenamed("id", id_col)


def _compared(pairs: DataFrame, coded: DataFrame, min_words: int) -> DataFrame:
    """(id, source_id, start, end, runs): passages of the document ``of`` between ``from`` and ``upto`` that ``source_id`` has.

    Where ``more`` documents may have them, a row without a passage has the runs to look up.
    """
    id_type = coded.schema["id"].dataType.simpleString()
    least = min_words - SHINGLE_WORDS + 1

    def compare(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, others = None, None
        for rows in arrivals:
            source, starts, ends, runs = [], [], [], []
            for i in range(rows.num_rows):
                _, source_id, begin, more, codes, source_codes = (column[i].as_py() for column in rows.columns)
                if source_id != last:
                    last, others = source_id, np.sort(shingle_hashes(np.frombuffer(source_codes, "<u2")))
                shingles = shingle_hashes(np.frombuffer(codes, "<u2"))
                for start, end in common_runs(shingles, others, min_words):
                    source.append(i)
                    starts.append(begin + start)
                    ends.append(begin + end)
                    runs.append(None)
                if more and len(left := runs_to_look_up(shingles, others, least)):
                    source.append(i)
                    starts.append(None)
                    ends.append(None)
                    runs.append(left.tobytes())
            places = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(places), rows.column(1).take(places), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(runs, pa.binary())],
                ["id", "source_id", "start", "end", "runs"],
            )

    # Only the words between the ends travel to the source's text.
    part = F.substring("codes", 2 * F.col("from") + 1, 2 * (F.col("upto") - F.col("from") + SHINGLE_WORDS - 1))
    # Both joins take ``coded`` as it is, so that one exchange of it serves them all.
    return (
        pairs.join(coded, F.col("of") == F.col("id"))
        .select("of", "source_id", "from", "more", part.alias("part"))
        .join(coded, F.col("source_id") == F.col("id"))
        .select("of", "source_id", "from", "more", "part", "codes")
        .mapInArrow(compare, f"id {id_type}, source_id {id_type}, start int, end int, runs binary")
    )


def without_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``ranges`` and the white space after them."""
    data = text.encode()
    starts = [word.start() for word in _WORD.finditer(data)] + [len(data)]
    kept, at = [], 0
    for start, end in sorted(ranges):
        if starts[end] > at:
            kept.append(data[at : max(starts[start], at)])
            at = starts[end]
    return b"".join([*kept, data[at:]]).decode()


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each repeated passage left only in the first document that has it.

    All columns stay as they are but the text.  Documents of which nothing is left are dropped.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([text if r is None else without_words(text, [(x["start"], x["end"]) for x in r]) for text, r in zip(texts, ranges)], dtype=object)

    cut_once = cut.asNondeterministic()  # else the filter below would run it a second time
    found = repeated_passages(docs, min_words, id_col, text_col)
    ranges = found.groupBy(F.col(id_col).alias("__cut_id")).agg(F.collect_set(F.struct("start", "end")).alias("__ranges"))
    left = docs.join(ranges, F.col(id_col) == F.col("__cut_id"), "left").withColumn(text_col, cut_once(F.col(text_col), F.col("__ranges")))
    return left.where(F.col("__ranges").isNull() | (F.trim(text_col) != "")).select(*docs.columns)
