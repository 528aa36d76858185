"""Runnable jobs over a folder of landed feeds, each returning its result as a DataFrame.

Every function takes a Spark session and the folder where the feeds have landed as
``<name>.parquet`` (full history) and ``<name>_latest.parquet`` (newest batch).  Jobs that
store tables work in a fresh folder under the cluster's shared checkpoint folder and
return what they read back from storage, so the result shows what was really written.
Jobs that need earlier state (a merge needs a wide table) run the steps before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.dedup import distinct_row_count, distinct_rows, row_count
from tierflow.operators.filters import preview_rows, previous_day, project_by_header, recent_days
from tierflow.operators.joins import attach_fact, attach_profile, build_profile, denormalize
from tierflow.operators.reports import mobility_case_lag as case_lag
from tierflow.operators.reports import outbreak_waves as waves
from tierflow.operators.reports import reporting_delay as delay
from tierflow.operators.reports import weekly_situation as situation
from tierflow.operators.upsert import AmbiguousMatchError
from tierflow.plans.bronze import (
    batch_buffer,
    bronze_full_load,
    bronze_incremental_load,
    raw_table_report,
    read_latest,
    read_raw,
    upsert_raw,
    write_raw,
)
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.publish import publish_daily as append_previous_day
from tierflow.plans.publish import publish_days, read_published
from tierflow.plans.publish import publish_full as replace_serving
from tierflow.plans.refresh import daily_refresh as run_daily_refresh
from tierflow.plans.refresh import full_refresh as run_full_refresh
from tierflow.plans.silver import read_wide, silver_full_build as build_wide
from tierflow.plans.silver import silver_incremental_merge as merge_buffer
from tierflow.runlog import RunLog
from tierflow.session import new_work_root
from tierflow.sinks.tables import compact_and_cluster as rewrite_clustered
from tierflow.sinks.tables import overwrite_partitioned, overwrite_table, promote_buffer
from tierflow.sinks.tables import register_table as register_name
from tierflow.sources.feeds import FeedFolder, feed_header, read_feed
from tierflow.sources.logs import log_table
from tierflow.sources.tables import table_scan as scan
from tierflow.specs import (
    DATE,
    DEMOGRAPHICS,
    EPIDEMIOLOGY,
    FACTS,
    FEEDS,
    HEALTH,
    HOSPITALIZATIONS,
    LOCATION,
    MOBILITY,
    VACCINATIONS,
    latest_name,
    wide_returned_columns,
    wide_schema,
)
from tierflow.streaming.upserts import start_feed_upserts

# Run dates of the published examples: the latest batches end on 2022-09-30.
DAILY_RUN_DATE = dt.date(2022, 10, 1)
BACKFILL_FIRST_DAY = dt.date(2022, 9, 24)
BACKFILL_LAST_DAY = dt.date(2022, 9, 30)
PREVIOUS_DAY_RUN_DATE = dt.date(2022, 9, 28)
RECENT_DAYS_RUN_DATE = dt.date(2022, 9, 27)
PREVIEW_ROWS = 5
VACCINATION_HEADER_WIDTH = 8


def _feed(spark: SparkSession, tables_dir: str, spec, latest: bool = False) -> DataFrame:
    folder = FeedFolder(tables_dir)
    return read_feed(spark, folder.latest(spec) if latest else folder.full(spec), spec)


def _returned(df: DataFrame) -> DataFrame:
    return df.select(*wide_returned_columns())


def new_lake(spark: SparkSession, label: str) -> Lakehouse:
    """A fresh lakehouse with catalog names of its own, so results of two runs never clash."""
    root = new_work_root(spark, label)
    suffix = root.rsplit("-", 1)[-1]
    return Lakehouse(root, table_name=f"tierflow_wide_{suffix}", log_table_name=f"tierflow_run_log_{suffix}")


def _full_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_profile(_feed(spark, tables_dir, DEMOGRAPHICS), _feed(spark, tables_dir, HEALTH))


def _full_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = {spec.name: _feed(spark, tables_dir, spec) for spec in FACTS}
    return denormalize(facts, _full_profile(spark, tables_dir), "inner")


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_buffer(read_latest(spark, FeedFolder(tables_dir)))


# --- single operators over the feeds -------------------------------------------------


def cast_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epidemiology feed with its date text parsed to DATE; every row and column kept."""
    return _feed(spark, tables_dir, EPIDEMIOLOGY)


def distinct_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demographics feed without exact repeat rows, as the raw profile load keeps it."""
    return distinct_rows(_feed(spark, tables_dir, DEMOGRAPHICS))


def location_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place in either profile feed, demographics beside health figures."""
    return _full_profile(spark, tables_dir)


def cases_with_hospital_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case counts with hospital figures attached; days without them are kept."""
    return attach_fact(_feed(spark, tables_dir, EPIDEMIOLOGY), _feed(spark, tables_dir, HOSPITALIZATIONS), "left")


def cases_with_mobility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case counts with mobility attached; days without mobility are dropped."""
    return attach_fact(_feed(spark, tables_dir, EPIDEMIOLOGY), _feed(spark, tables_dir, MOBILITY), "inner")


def cases_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case counts with the location profile; places without one are dropped."""
    return attach_profile(_feed(spark, tables_dir, EPIDEMIOLOGY), _full_profile(spark, tables_dir), "inner")


def cases_with_optional_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case counts with the location profile; places without one are kept with NULLs."""
    return attach_profile(_feed(spark, tables_dir, EPIDEMIOLOGY), _full_profile(spark, tables_dir), "left")


def wide_from_full_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table built from the six full feeds (headline columns)."""
    return _returned(_full_wide(spark, tables_dir))


def batch_from_latest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging buffer built from the six latest feeds alone (headline columns)."""
    return _returned(_batch(spark, tables_dir))


def batch_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct rows of the staging buffer, rows holding NULLs included."""
    return distinct_row_count(_batch(spark, tables_dir))


def wide_previous_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-table rows dated the day before the example run date."""
    return _returned(previous_day(_full_wide(spark, tables_dir), PREVIOUS_DAY_RUN_DATE))


def wide_recent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-table rows dated the example run date or the day before."""
    return _returned(recent_days(_full_wide(spark, tables_dir), RECENT_DAYS_RUN_DATE))


def vaccinations_from_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vaccination columns cut back out of the buffer by the feed's header (first eight)."""
    header = feed_header(spark, FeedFolder(tables_dir).latest(VACCINATIONS))
    return project_by_header(_batch(spark, tables_dir), header, VACCINATION_HEADER_WIDTH)


def wide_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A few wide-table rows for a person to look at."""
    return preview_rows(_returned(_full_wide(spark, tables_dir)), PREVIEW_ROWS)


def weekly_situation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, deaths, hospital load, mobility and vaccine doses of each place and week."""
    facts = {spec.name: _feed(spark, tables_dir, spec) for spec in FACTS}
    columns = [LOCATION, "week_start", "confirmed", "deceased", "doses", "hospitalized", "workplaces", "confirmed_per_100k"]
    return situation(facts, _feed(spark, tables_dir, DEMOGRAPHICS)).select(*columns)


def mobility_case_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each place's new cases follow its workplace mobility, by days of lag."""
    return case_lag(_feed(spark, tables_dir, EPIDEMIOLOGY), _feed(spark, tables_dir, MOBILITY))


def outbreak_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each place's waves of infection began, peaked and ended, and what they cost."""
    return waves(*(_feed(spark, tables_dir, spec) for spec in (EPIDEMIOLOGY, HOSPITALIZATIONS, DEMOGRAPHICS)))


def reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's case total changed from one landed epidemiology file to the next."""
    return delay(read_feed(spark, FeedFolder(tables_dir).path("epidemiology_landed"), EPIDEMIOLOGY))


# --- storage operators ------------------------------------------------------------------


def _stored_wide(spark: SparkSession, tables_dir: str, label: str) -> Lakehouse:
    lake = new_lake(spark, label)
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, FeedFolder(tables_dir), lake, log)
    build_wide(spark, lake, log)
    log.archive()
    return lake


def overwritten_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw epidemiology table replaced, rows and schema, by the mobility feed."""
    lake = new_lake(spark, "table-overwrite")
    path = lake.raw(EPIDEMIOLOGY.name)
    write_raw(_feed(spark, tables_dir, EPIDEMIOLOGY), lake, EPIDEMIOLOGY)
    overwrite_partitioned(_feed(spark, tables_dir, MOBILITY), path, DATE, LOCATION)
    return scan(spark, path, MOBILITY.schema())


def overwritten_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide table replaced by the buffer: dates the buffer lacks disappear."""
    lake = _stored_wide(spark, tables_dir, "partitioned-overwrite")
    batch = _batch(spark, tables_dir)
    overwrite_partitioned(batch, lake.wide, DATE, LOCATION)
    return _returned(scan(spark, lake.wide, batch.schema))


def promoted_buffer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide layer's buffer after copying the raw layer's buffer over it."""
    lake = new_lake(spark, "buffer-promote")
    batch = _batch(spark, tables_dir)
    overwrite_table(batch, lake.raw_buffer)
    promote_buffer(spark, lake.raw_buffer, lake.wide_buffer, batch.schema)
    return _returned(spark.read.parquet(lake.wide_buffer))


def registered_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide table read through a catalog name recreated over its files."""
    lake = _stored_wide(spark, tables_dir, "register-table")
    return _returned(register_name(spark, lake.table_name, lake.wide, wide_schema(), DATE))


def compacted_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide table after an in-place rewrite into few, place-ordered files per date."""
    lake = _stored_wide(spark, tables_dir, "compact")
    rewrite_clustered(spark, lake.wide, wide_schema(), DATE, LOCATION, lake.table_name)
    return _returned(read_wide(spark, lake))


def scanned_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide table read back by location with its declared schema."""
    lake = _stored_wide(spark, tables_dir, "table-scan")
    return _returned(scan(spark, lake.wide, wide_schema()))


def wide_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of rows of the wide table just written."""
    lake = _stored_wide(spark, tables_dir, "record-count")
    return row_count(read_wide(spark, lake))


# --- pipelines -------------------------------------------------------------------------


def tolerate_ambiguity(step, *args) -> bool:
    """Run a step that may stop on an ambiguous match; True when it ran to the end."""
    try:
        step(*args)
        return True
    except AmbiguousMatchError:
        return False


def raw_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six full feeds into raw tables; one summary row per table read back."""
    lake = new_lake(spark, "bronze-full")
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, FeedFolder(tables_dir), lake, log)
    log.archive()
    return raw_table_report(spark, lake)


def _raw_after_daily_load(spark: SparkSession, tables_dir: str, label: str, runs: int = 1) -> Lakehouse:
    lake = new_lake(spark, label)
    feeds = FeedFolder(tables_dir)
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, feeds, lake, log)
    for _ in range(runs):
        tolerate_ambiguity(bronze_incremental_load, spark, feeds, lake, log)
    log.archive()
    return lake


def raw_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tables after the daily load of the latest batch; one summary row per table."""
    return raw_table_report(spark, _raw_after_daily_load(spark, tables_dir, "bronze-daily"))


def raw_daily_load_replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tables after the daily load ran twice with the same batch, as a rerun does."""
    return raw_table_report(spark, _raw_after_daily_load(spark, tables_dir, "bronze-replay", runs=2))


def wide_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table rebuilt from the raw tables and read back from storage."""
    return _returned(read_wide(spark, _stored_wide(spark, tables_dir, "silver-full")))


def merged_lake(spark: SparkSession, tables_dir: str, label: str, merges: int = 1, publish: bool = False) -> Lakehouse:
    lake = new_lake(spark, label)
    feeds = FeedFolder(tables_dir)
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, feeds, lake, log)
    build_wide(spark, lake, log)
    if publish:
        replace_serving(spark, lake, log)
    tolerate_ambiguity(bronze_incremental_load, spark, feeds, lake, log)
    for _ in range(merges):
        tolerate_ambiguity(merge_buffer, spark, lake, log)
    log.archive()
    return lake


def wide_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table after the daily buffer is merged into it."""
    return _returned(read_wide(spark, merged_lake(spark, tables_dir, "silver-merge")))


def wide_after_merge_replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table after the same buffer is merged a second time."""
    return _returned(read_wide(spark, merged_lake(spark, tables_dir, "silver-replay", merges=2)))


def wide_rebuilt_after_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table rebuilt from the raw tables after the daily raw load."""
    lake = _raw_after_daily_load(spark, tables_dir, "silver-rebuild")
    log = RunLog(spark, lake.logs)
    build_wide(spark, lake, log)
    log.archive()
    return _returned(read_wide(spark, lake))


def serving_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after it is replaced by the whole wide table."""
    lake = _stored_wide(spark, tables_dir, "publish-full")
    log = RunLog(spark, lake.logs)
    replace_serving(spark, lake, log)
    log.archive()
    return _returned(read_published(spark, lake))


def serving_after_daily_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after yesterday's merged rows are appended once."""
    lake = merged_lake(spark, tables_dir, "publish-daily", publish=True)
    log = RunLog(spark, lake.logs)
    append_previous_day(spark, lake, DAILY_RUN_DATE, log)
    log.archive()
    return _returned(read_published(spark, lake))


def twice_appended_lake(spark: SparkSession, tables_dir: str, label: str) -> Lakehouse:
    lake = merged_lake(spark, tables_dir, label, publish=True)
    log = RunLog(spark, lake.logs)
    append_previous_day(spark, lake, DAILY_RUN_DATE, log)
    append_previous_day(spark, lake, DAILY_RUN_DATE, log)
    log.archive()
    return lake


def serving_after_daily_append_replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after the daily append ran twice for the same run date."""
    return _returned(read_published(spark, twice_appended_lake(spark, tables_dir, "publish-replay")))


def serving_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after a range of merged days is appended."""
    lake = merged_lake(spark, tables_dir, "publish-backfill", publish=True)
    log = RunLog(spark, lake.logs)
    publish_days(spark, lake, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY, log)
    log.archive()
    return _returned(read_published(spark, lake))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving table after the full run: raw load, wide rebuild, serving replacement."""
    lake = new_lake(spark, "full-refresh")
    run_full_refresh(spark, FeedFolder(tables_dir), lake)
    return _returned(read_published(spark, lake))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving table after a full run followed by the daily run for the example run date."""
    lake = new_lake(spark, "daily-refresh")
    feeds = FeedFolder(tables_dir)
    run_full_refresh(spark, feeds, lake)
    tolerate_ambiguity(run_daily_refresh, spark, feeds, lake, DAILY_RUN_DATE)
    return _returned(read_published(spark, lake))


def named_table_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table by day as its catalog name shows it after a full run, a daily run and a compaction."""
    lake = new_lake(spark, "named-readings")
    feeds = FeedFolder(tables_dir)
    stored = f"{lake.root}/readings"

    def take(reading: str) -> None:
        by_day = spark.table(lake.table_name).groupBy(DATE).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(LOCATION).alias("places"),
            F.sum("new_confirmed").alias("confirmed_sum"),
        )
        by_day.select(F.lit(reading).alias("reading"), "*").write.mode("append").parquet(stored)

    run_full_refresh(spark, feeds, lake)
    take("full")
    tolerate_ambiguity(run_daily_refresh, spark, feeds, lake, DAILY_RUN_DATE)
    take("daily")
    rewrite_clustered(spark, lake.wide, wide_schema(), DATE, LOCATION, lake.table_name)
    take("compacted")
    return spark.read.parquet(stored)


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived log line of a full run, as one text table."""
    lake = new_lake(spark, "run-log")
    run_full_refresh(spark, FeedFolder(tables_dir), lake)
    return log_table(spark, lake.logs, lake.log_table_name)


# --- upserts ---------------------------------------------------------------------------


def _upserted(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spec = FEEDS[name]
    lake = new_lake(spark, f"upsert-{name}")
    full = _feed(spark, tables_dir, spec)
    write_raw(full if spec.is_fact else distinct_rows(full), lake, spec)
    tolerate_ambiguity(upsert_raw, spark, lake, spec, _feed(spark, tables_dir, spec, latest=True))
    return read_raw(spark, lake, spec)


def upsert_epidemiology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw epidemiology table after the latest batch is applied by day and place."""
    return _upserted(spark, tables_dir, "epidemiology")


def upsert_hospitalizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw hospitalizations table after the latest batch is applied by day and place."""
    return _upserted(spark, tables_dir, "hospitalizations")


def upsert_mobility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw mobility table after the latest batch is applied by day and place."""
    return _upserted(spark, tables_dir, "mobility")


def upsert_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw vaccinations table after the latest batch is applied by day and place."""
    return _upserted(spark, tables_dir, "vaccinations")


def upsert_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw demographics table after the latest profile is applied by place."""
    return _upserted(spark, tables_dir, "demographics")


def upsert_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw health table after the latest profile is applied by place."""
    return _upserted(spark, tables_dir, "health")


def streamed_epidemiology_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw epidemiology table after the latest feed's files are streamed into it."""
    lake = new_lake(spark, "stream-upsert")
    write_raw(_feed(spark, tables_dir, EPIDEMIOLOGY), lake, EPIDEMIOLOGY)
    query = start_feed_upserts(
        spark,
        tables_dir,
        f"{latest_name(EPIDEMIOLOGY.name)}*.parquet",
        EPIDEMIOLOGY,
        lake.raw(EPIDEMIOLOGY.name),
        f"{lake.root}/_stream_checkpoint",
    )
    query.awaitTermination()
    return read_raw(spark, lake, EPIDEMIOLOGY)
