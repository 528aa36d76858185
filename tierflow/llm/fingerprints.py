"""Document fingerprints that can be compared and merged, however unequal the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import whole_text

SHINGLE_WORDS = 5
#: One shingle in so many is kept.
SCALE = 8
#: Documents that lie together while neighbours are looked up ...
NEIGHBOURHOOD = 1_000
#: ... unless that makes more ranges than this; then each is longer and sorted on disk.
MOST_RANGES = 10_000


def sketch(text: Column) -> Column:
    """The distinct hashes of five-word shingles that fall below a fixed fraction of all hashes, ascending.

    The fraction is the same for every text, so the sketch of two texts together is the union
    of theirs, and containment can be estimated for a short text in a long one.  A text none of
    whose hashes falls below it keeps its smallest; fewer than five words are one shingle, and
    a text without words has an empty sketch.
    """
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    hashed = lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))),
        )
    )
    limit = -(1 << 63) + (1 << 64) // SCALE
    kept = lambda h: F.when(F.exists(h, lambda x: x < limit), F.array_sort(F.array_distinct(F.filter(h, lambda x: x < limit)))).otherwise(
        F.filter(F.array(F.array_min(h)), lambda x: x.isNotNull())
    )
    return _with(_with(words, hashed), kept)


def _with(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), use)[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two sketches, 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has, too; an empty sketch is contained in any."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def written(hashes: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Adds ``next``: a struct of ``columns`` of the row with the next larger id; after the last comes the first.

    Ids are cut into ranges of about equal numbers of rows, and each range is ordered by itself;
    its last row is followed by the first of the next range.  Only the ranges' first ids, a bounded
    number, pass through the driver.  Null ids come first, and rows with equal ids in the
    order of ``columns``.
    """
    ids = docs.select(id_col)
    starts = [
        row.start
        for row in ids.where(F.col(id_col).isNotNull())
        .repartitionByRange(min(ids.count() // NEIGHBOURHOOD + 1, MOST_RANGES), id_col)
        .groupBy(F.spark_partition_id())
        .agg(F.min(id_col).alias("start"))
        .select("start")
        .sort("start")
        .collect()
    ]
    placed = docs.withColumn("range", F.greatest(_place(F.col(id_col), starts), F.lit(1)))
    order = [F.col(id_col), *columns]
    opening = placed.where(F.col(id_col).isNull() | F.col(id_col).isin(starts))
    firsts = opening.groupBy("range").agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("first"))
    before = F.when(F.col("range") == 1, max(len(starts), 1)).otherwise(F.col("range") - 1)
    upcoming = F.lead(F.struct(*columns)).over(Window.partitionBy("range").orderBy(*order))
    # The rows already lie by range, so merging moves only the first ones, and none is broadcast.
    return (
        placed.withColumn("next", upcoming)
        .join(firsts.select(before.alias("range"), "first").hint("merge"), "range", "left")
        .withColumn("next", F.coalesce("next", "first"))
        .drop("range", "first")
    )


def _place(value: Column, starts: list) -> Column:
    """How many of the ascending ``starts`` are at most ``value``, by halving; 0 for null."""
    if not starts:
        return F.lit(0)
    edges, steps = F.lit(starts), F.lit([1 << k for k in reversed(range(len(starts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= value, at + step).otherwise(at))
