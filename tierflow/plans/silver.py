"""Wide layer: full rebuilds from the raw tables and merges of the daily buffer."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators.dedup import distinct_row_count
from tierflow.operators.joins import at_reporting_places, build_profile, dealt_by_day, denormalize
from tierflow.operators.sizing import DEFAULT_BROADCAST_BYTES, stored_within
from tierflow.plans.bronze import read_raw
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.upserts import upsert_table
from tierflow.runlog import RunLog
from tierflow.sinks.tables import (
    UNSPLIT_BYTES,
    dealt_by_range,
    overwrite_partitioned,
    partition_sizes,
    promote_buffer,
    refresh_registered,
    register_table,
)
from tierflow.sources.tables import table_scan
from tierflow.specs import DATE, DEMOGRAPHICS, FACT_KEYS, FACTS, HEALTH, LOCATION, wide_schema


#: Unless this is off, Spark shuffles frames dealt out by day once more to join them by day and place.
_JOIN_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@contextmanager
def _joined_where_dealt(spark: SparkSession) -> Iterator[None]:
    """Lets joins that run meanwhile use frames as they are dealt out; changes no result."""
    before = spark.conf.get(_JOIN_BY_ALL_KEYS)
    spark.conf.set(_JOIN_BY_ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(_JOIN_BY_ALL_KEYS, before)


def read_wide(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The stored wide table by location, all stored columns in declared order."""
    return table_scan(spark, lake.wide, wide_schema())


def _raw_profile(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return build_profile(read_raw(spark, lake, DEMOGRAPHICS), read_raw(spark, lake, HEALTH))


def rebuild_wide(
    spark: SparkSession,
    lake: Lakehouse,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
    place: Callable[[DataFrame], DataFrame] | None = None,
    groups: int = 0,
) -> DataFrame:
    """The wide table as the six raw tables define it; places without a profile drop out.

    ``place`` is that of :func:`~tierflow.operators.joins.denormalize`, ``groups`` that of
    :func:`~tierflow.operators.joins.dealt_by_day`; with 0 the joins deal out the facts as they need.
    """
    facts = at_reporting_places({spec.name: read_raw(spark, lake, spec) for spec in FACTS}, broadcast_max_bytes)
    if groups:
        facts = dealt_by_day(facts, groups)
    return denormalize(facts, _raw_profile(spark, lake), "inner", broadcast_max_bytes, place)


def silver_full_build(
    spark: SparkSession, lake: Lakehouse, log: RunLog, broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> int:
    """Rebuild the wide table from the raw tables, stored by date and clustered by place.

    The whole table is replaced, so dates absent now disappear.  Rows are dealt out and sorted by date
    and place, which clusters each date's rows by place in the same pass; the catalog name is then
    recreated over the files.  Most bytes of a wide row are profile values, so a profile small enough to
    broadcast is attached after the facts are dealt out, and never travels with them.  Large facts are
    dealt out once, before they are joined.
    """
    small_profile = stored_within(_raw_profile(spark, lake), broadcast_max_bytes)
    place, groups = None, 0
    if small_profile:
        days = Counter()
        for spec in FACTS:
            days.update(partition_sizes(spark, lake.raw(spec.name), DATE))
        if days.total() > UNSPLIT_BYTES:
            groups = 1 + max(days.values()) // UNSPLIT_BYTES
        else:
            place = lambda facts: dealt_by_range(facts, DATE, LOCATION)
    wide = rebuild_wide(spark, lake, broadcast_max_bytes, place, groups)
    with _joined_where_dealt(spark) if groups else nullcontext():
        rows = overwrite_partitioned(wide, lake.wide, DATE, LOCATION, lake.checks.get("wide"), spread=not small_profile)
    register_table(spark, lake.table_name, lake.wide, wide_schema(), DATE)
    log.record_count(rows)
    return rows


def silver_incremental_merge(
    spark: SparkSession, lake: Lakehouse, log: RunLog, broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> int:
    """Promote the raw buffer and merge it into the wide table on ``(date, location_key)``.

    Matched rows are replaced in every column, values cast to the wide table's types;
    unmatched buffer rows are inserted.  Only the dates the buffer touches are read and
    rewritten, and the catalog name then shows them.  An ambiguous match fails before anything
    is written.  Returns rows rewritten.
    """
    raw_buffer = spark.read.parquet(lake.raw_buffer)
    promote_buffer(spark, lake.raw_buffer, lake.wide_buffer, raw_buffer.schema)
    buffer = spark.read.parquet(lake.wide_buffer)
    distinct = distinct_row_count(buffer).first()[0]
    log.info(f"Distinct rows in the buffer:{distinct}")
    rows = upsert_table(
        spark,
        lake.wide,
        wide_schema(),
        buffer,
        FACT_KEYS,
        partition_col=DATE,
        cluster_by=LOCATION,
        table="wide",
        broadcast_max_bytes=broadcast_max_bytes,
        check=lake.checks.get("wide"),
    )
    refresh_registered(spark, lake.table_name)
    log.info(f"wide: {rows} rows rewritten by the merge")
    return rows
