"""Raw layer: full loads of the six feeds and the daily keyed upserts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.casts import conform
from tierflow.operators.dedup import distinct_rows
from tierflow.operators.joins import build_profile, denormalize
from tierflow.operators.sizing import DEFAULT_BROADCAST_BYTES
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.upserts import upsert_table
from tierflow.runlog import RunLog
from tierflow.sinks.tables import overwrite_partitioned, overwrite_table
from tierflow.sources.feeds import FeedFolder, read_feed
from tierflow.sources.tables import table_scan
from tierflow.specs import DATE, FACTS, FEEDS, LOCATION, PROFILES, UPSERT_ORDER, FeedSpec


#: Columns that a tracked load adds to the raw tables.
LOADED, LOADED_VALUE = "loaded", "loaded_value"


def read_raw(spark: SparkSession, lake: Lakehouse, spec: FeedSpec) -> DataFrame:
    """A stored raw table with its declared columns and types."""
    return table_scan(spark, lake.raw(spec.name), spec.schema())


def write_raw(df: DataFrame, lake: Lakehouse, spec: FeedSpec) -> int:
    """Replace a raw table, schema included; facts are stored one partition per date."""
    if spec.is_fact:
        return overwrite_partitioned(df, lake.raw(spec.name), DATE, LOCATION, lake.checks.get(spec.name))
    return overwrite_table(df, lake.raw(spec.name), lake.checks.get(spec.name))


def bronze_full_load(
    spark: SparkSession, feeds: FeedFolder, lake: Lakehouse, log: RunLog, track_revisions: bool = False
) -> dict[str, int]:
    """Load the six full feeds into raw tables, replacing each; returns rows per table.

    With ``track_revisions`` each row also remembers that this load brought it (``loaded``) and its
    first value then (``loaded_value``).  Later upserts leave both alone, so :func:`revision_report`
    can tell what they changed.

    Fact feeds keep every row with ``date`` parsed; the two profiles keep their distinct
    rows.  Columns the feeds carry beyond the declared ones are stored after them.  The tables
    do not depend on each other and are written at the same time.
    """

    def load(spec: FeedSpec) -> int:
        df = conform(read_feed(spark, feeds.full(spec), spec, feeds.fmt), spec.schema(), extra=True)
        df = df if spec.is_fact else distinct_rows(df)
        if track_revisions:
            df = df.withColumns({LOADED: F.lit(True), LOADED_VALUE: F.col(spec.first_value)})
        return write_raw(df, lake, spec)

    specs = FACTS + PROFILES
    with ThreadPoolExecutor(len(specs)) as pool:
        written = dict(zip([spec.name for spec in specs], pool.map(load, specs)))
    for name, rows in written.items():
        log.record_count(rows, f"raw {name}")
    return written


def read_latest(spark: SparkSession, feeds: FeedFolder) -> dict[str, DataFrame]:
    """The newest batch of each feed, dates parsed, value types as landed."""
    return {name: read_feed(spark, feeds.latest(spec), spec, feeds.fmt) for name, spec in FEEDS.items()}


def batch_buffer(latest: dict[str, DataFrame], broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The staging buffer: the latest feeds joined with each other only.

    Stored history is not read.  Places without a profile are kept with NULL profile
    columns, and value columns keep the batch's types.
    """
    profile = build_profile(latest["demographics"], latest["health"])
    facts = {spec.name: latest[spec.name] for spec in FACTS}
    return denormalize(facts, profile, "left", broadcast_max_bytes)


def upsert_raw(
    spark: SparkSession,
    lake: Lakehouse,
    spec: FeedSpec,
    batch: DataFrame,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> int:
    """Apply one feed's batch to its raw table by key; returns rows rewritten.

    Facts match on ``(date, location_key)`` and rewrite only the dates the batch touches;
    profiles drop exact repeats from the batch first and match on ``location_key``.
    """
    if not spec.is_fact:
        batch = distinct_rows(batch)
    return upsert_table(
        spark,
        lake.raw(spec.name),
        spec.schema(),
        batch,
        spec.keys,
        spec.merge_columns,
        partition_col=DATE if spec.is_fact else None,
        cluster_by=LOCATION if spec.is_fact else None,
        table=spec.name,
        broadcast_max_bytes=broadcast_max_bytes,
        check=lake.checks.get(spec.name),
    )


def bronze_incremental_load(
    spark: SparkSession,
    feeds: FeedFolder,
    lake: Lakehouse,
    log: RunLog,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> None:
    """Daily raw load: write the joined batch as the buffer, then upsert the six raw tables.

    The whole batch is applied, with no date filter, in the fixed order of
    :data:`~tierflow.specs.UPSERT_ORDER`.  An ambiguous match stops the run at that
    table: tables before it keep their change, it and later ones are untouched.
    """
    latest = read_latest(spark, feeds)
    rows = overwrite_table(batch_buffer(latest, broadcast_max_bytes), lake.raw_buffer)
    log.record_count(rows, "raw buffer")
    for name in UPSERT_ORDER:
        try:
            rows = upsert_raw(spark, lake, FEEDS[name], latest[name], broadcast_max_bytes)
        except Exception as err:
            log.error(f"upsert of {name} failed: {err}")
            raise
        log.info(f"{name}: {rows} rows rewritten by the upsert")


def _value_sum(column: str, kind: T.DataType) -> Column:
    """Sum as DOUBLE; integers are summed exactly first, as DECIMAL(38,0), which cannot overflow."""
    value = F.col(column)
    return F.sum(value.cast("decimal(38,0)") if isinstance(kind, T.IntegralType) else value).cast("double")


def raw_table_report(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """One row per raw table: row count, rows with a NULL key, and the first value's sum."""
    parts = []
    for spec in FACTS + PROFILES:
        null_key = reduce(or_, (F.col(k).isNull() for k in spec.keys))
        parts.append(
            read_raw(spark, lake, spec).agg(
                F.lit(spec.name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(null_key).cast("bigint").alias("null_key_rows"),
                _value_sum(spec.first_value, spec.type_of(spec.first_value)).alias("value_sum"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def revision_report(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """What changed in each raw table since a full load with ``track_revisions``.

    ``kept_rows`` came with that load, ``inserted_rows`` later, and ``revised_rows`` are kept rows whose
    first value is no longer the loaded one; a value that became NULL counts, too.
    """
    parts = []
    for spec in FACTS + PROFILES:
        schema = spec.schema().add(LOADED, T.BooleanType()).add(LOADED_VALUE, spec.type_of(spec.first_value))
        revised = F.col(LOADED) & ~F.col(spec.first_value).eqNullSafe(F.col(LOADED_VALUE))
        parts.append(
            table_scan(spark, lake.raw(spec.name), schema).agg(
                F.lit(spec.name).alias("table_name"),
                F.count_if(F.col(LOADED)).alias("kept_rows"),
                F.count_if(F.col(LOADED).isNull()).alias("inserted_rows"),
                F.count_if(revised).alias("revised_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
