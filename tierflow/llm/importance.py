"""Drawing documents that resemble a target corpus, by importance resampling.

Words and runs of words are counted in hashed buckets, in the corpus and in the target.  A
document weighs the more, the more of its features are in buckets that the target favours;
drawing the greatest weights after adding Gumbel noise samples without replacement.

Texts repeat many of their lines (licences, menus, whole copies), so each distinct line is
taken apart only once and counts as often as it occurs.  Runs of words that cross from one line
into the next come from the joints between lines, which repeat, too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import settled, whole_text

#: Lines and joints that make up more than one in this many are frequent; there can be no more than this many.
FREQUENT = 1_000

#: Lower-cases A-Z; whatever else is ASCII and no digit or letter separates words.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def runs(words: list[bytes], longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` consecutive words."""
    yield from words
    for n in range(2, longest + 1):
        yield from (b" ".join(words[i : i + n]) for i in range(len(words) - n + 1))


def joints(text: str, longest: int) -> list[str]:
    """For each line that has words, its last words and those that follow in later lines, with a newline between."""
    lines = [words_of(line) for line in text.split("\n")]
    found, following = [], []
    for words in reversed(lines):
        if words and following:
            found.append(b" ".join(words[1 - longest :]) + b"\n" + b" ".join(following))
        following = (words + following)[: longest - 1]
    return [joint.decode() for joint in found]


def joint_runs(joint: str, longest: int) -> Iterator[bytes]:
    """The runs of up to ``longest`` words that start before the newline and end after it."""
    before, after = (part.split() for part in joint.encode().split(b"\n"))
    for start in range(len(before)):
        for end in range(1, min(len(after), longest - len(before) + start) + 1):
            yield b" ".join(before[start:] + after[:end])


def _segments(texts: DataFrame, longest: int) -> DataFrame:
    """``texts`` with a row for every line and joint of ``text``; equal ones have equal keys."""
    segments = F.split("text", "\n")
    if longest > 1:
        joined = F.pandas_udf(lambda text: text.map(lambda t: joints(t, longest)), "array<string>")
        segments = F.concat(segments, joined("text"))
    return texts.withColumn("text", F.explode(segments)).withColumn("key", F.unhex(F.md5("text")))


def _measured(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """(key, n, words, buckets) for every distinct segment: how often it occurs and where its features fall."""
    number = "<u2" if buckets <= 1 << 16 else "<u4"

    def features(segment: str) -> tuple[bytes, int]:
        joint = "\n" in segment
        words = [] if joint else words_of(segment)
        found = np.fromiter(map(crc32, joint_runs(segment, longest) if joint else runs(words, longest)), np.uint32)
        return (found % np.uint32(buckets)).astype(number).tobytes(), len(words)

    def measure(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            found = [features(segment) for segment in rows.column(2).to_pylist()]
            columns = [*rows.columns[:2], pa.array([n for _, n in found], pa.int64()), pa.array([x for x, _ in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "words", "buckets"])

    distinct = _segments(texts, longest).groupBy("key").agg(F.count("*").alias("n"), F.first("text").alias("text"))
    return settled(distinct.mapInArrow(measure, "key binary, n long, words long, buckets binary"))


def _histogram(measured: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds, all occurrences counted."""
    number = "<u2" if buckets <= 1 << 16 else "<u4"

    def add(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for rows in arrivals:
            parts = [np.frombuffer(x.as_py(), number) for x in rows.column(1)]
            if parts:
                times = np.repeat(rows.column(0).to_numpy(), [len(part) for part in parts])
                held += np.bincount(np.concatenate(parts), times, buckets).astype(np.int64)
        full = held.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(held[full])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    sums = measured.select("n", "buckets").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # one row for each bucket at most
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more the target favours each bucket than the corpus, in thousandths of a natural logarithm."""
    buckets, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = lambda s, t: (t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) for every row of ``docs``: how much it resembles ``target``.

    Features are all runs of 1 to ``longest`` words; ``weight`` adds up their gains.  Null and
    empty texts have no features and the weight 0.  Repeated rows count, and are returned, as often
    as they come.  An empty target favours rare features.
    """
    number = "<u2" if buckets <= 1 << 16 else "<u4"
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    segments = _measured(texts.select("text"), buckets, longest)
    wanted = _measured(target.select(whole_text(text_col).alias("text")), buckets, longest)
    gain = gains(_histogram(segments, buckets), _histogram(wanted, buckets))

    def weigh(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            found = [np.frombuffer(x.as_py(), number) for x in rows.column(3)]
            sizes, weights = [len(x) for x in found], [int(gain[x].sum()) for x in found]
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["key", "n", "words", "features", "weight"])

    known = segments.mapInArrow(weigh, "key binary, n long, words long, features long, weight long")
    # So few segments can be frequent that they go to every task; no task gets all occurrences of one.
    often = F.col("n") > (segments.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent, rare = F.broadcast(known.where(often)), known.where(~often)
    placed = settled(_segments(texts, longest).select("row", "id", "key"))
    found = placed.join(frequent, "key").union(placed.join(frequent.select("key"), "key", "left_anti").join(rare, "key"))
    totals = found.groupBy("row", "id").agg(F.sum("words").alias("n_words"), F.sum("features").alias("n_features"), F.sum("weight").alias("weight"))
    return totals.drop("row").withColumnRenamed("id", id_col)


def draw(weighted: DataFrame, percent: int, min_words: int = 20, seed: str = "2024", id_col: str = "doc_id") -> DataFrame:
    """``weighted`` with ``score`` and ``rank``: the drawn documents in order, null for the others.

    Draws ``percent`` of the documents with ``min_words`` or more; ties go to the smaller id.
    The score adds noise that depends on the seed and the id alone.
    """
    chance = (F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), F.lit(8)), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).withColumn("long_enough", F.col("n_words") >= min_words)
    order = [F.col("long_enough").desc(), F.col("score").desc(), F.col(id_col)]
    # Ranks go on from one sorted partition to the next, so no task has to hold all rows.
    placed = settled(scored.orderBy(*order)).withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("long_enough").alias("eligible"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = (sizes.agg(F.sum("eligible")).first()[0] or 0) * percent // 100
    rank = F.col("before") + F.col("at") + 1
    return (
        placed.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
        .withColumn("rank", F.when(rank <= drawn, rank))
        .drop("part", "at", "before", "long_enough")
    )
