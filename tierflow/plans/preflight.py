"""Checking the latest feeds before the daily run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.operators.dedup import distinct_rows
from tierflow.operators.sizing import DEFAULT_BROADCAST_BYTES
from tierflow.operators.upsert import blocking_rows, merge_effects
from tierflow.plans.bronze import batch_buffer, read_latest, read_raw
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import read_wide
from tierflow.plans.upserts import touched_partitions
from tierflow.sinks.tables import overwrite_table
from tierflow.sources.feeds import FeedFolder
from tierflow.specs import DATE, FACT_KEYS, FEEDS, UPSERT_ORDER


def daily_preflight(
    spark: SparkSession,
    feeds: FeedFolder,
    lake: Lakehouse,
    quarantine: str,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """What each merge of the daily run would change, and which one would stop it.

    One row for each merge in the order of the run, the wide table last: the counts of
    :func:`~tierflow.operators.upsert.merge_effects` and a ``verdict``: ``fails`` for the first merge
    with blocking rows, ``not reached`` for those after it, otherwise ``runs``.  Every merge is
    counted against the tables as they are now, and no table changes.

    Blocking rows are written to ``quarantine`` as they came, with the merge they would stop in
    ``merge``; the feeds' columns stand side by side, NULL where a feed lacks them.
    """
    latest = read_latest(spark, feeds)
    merges = []
    for name in UPSERT_ORDER:
        spec = FEEDS[name]
        merges.append((name, read_raw(spark, lake, spec), latest[name] if spec.is_fact else distinct_rows(latest[name]), spec.keys))
    merges.append(("wide", read_wide(spark, lake), batch_buffer(latest, broadcast_max_bytes), FACT_KEYS))

    effects, blocking = [], []
    for position, (name, stored, batch, keys) in enumerate(merges):
        if DATE in keys:
            stored = touched_partitions(stored, batch, DATE)
        effects.append(merge_effects(stored, batch, keys).select(F.lit(position).alias("position"), F.lit(name).alias("table_name"), "*"))
        blocking.append(blocking_rows(stored, batch, keys).select(F.lit(name).alias("merge"), "*"))
    overwrite_table(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocking), quarantine)

    blocked = F.col("blocking_rows") > 0
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each merge
    verdict = F.when(F.max(blocked).over(before), "not reached").when(blocked, "fails").otherwise("runs")
    return reduce(DataFrame.union, effects).withColumn("verdict", verdict).drop("position")
