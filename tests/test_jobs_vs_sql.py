"""Jobs compared with the DuckDB SQL stating their results, over the real tables.

The single-operator jobs run on the smallest sample and on the odd tables (nulls,
repeated rows and keys); a few stored-table jobs run on the smallest sample.
"""

import collections
import math
import os

import duckdb
import pytest

from tierflow import workloads
from tierflow.reference_sql import expected_sql

FAST = {
    "cast_date": workloads.cast_date,
    "distinct_rows": workloads.distinct_demographics,
    "join_dimensions_full": workloads.location_profile,
    "join_optional_fact": workloads.cases_with_hospital_load,
    "join_required_fact": workloads.cases_with_mobility,
    "join_profile_inner": workloads.cases_with_profile,
    "join_profile_left": workloads.cases_with_optional_profile,
    "denormalize_full": workloads.wide_from_full_feeds,
    "denormalize_batch": workloads.batch_from_latest_feeds,
    "distinct_row_count": workloads.batch_distinct_rows,
    "filter_previous_day": workloads.wide_previous_day,
    "filter_recent_days": workloads.wide_recent_days,
    "project_by_header": workloads.vaccinations_from_batch,
    "weekly_situation": workloads.weekly_situation,
    "mobility_case_lag": workloads.mobility_case_lag,
    "outbreak_waves": workloads.outbreak_waves,
    "reporting_delay": workloads.reporting_delay,
}
STORED = {
    "upsert_epidemiology": workloads.upsert_epidemiology,
    "upsert_vaccinations": workloads.upsert_vaccinations,
    "upsert_demographics": workloads.upsert_demographics,
    "upsert_health": workloads.upsert_health,
    "buffer_promote": workloads.promoted_buffer,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v.isoformat() if hasattr(v, "isoformat") else v


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _check(spark, folder, name, job):
    df = job(spark, folder)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = _duck(folder).execute(expected_sql()[name])
    want = collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(FAST))
def test_single_operator_jobs(spark, test_data_dir, sample, name):
    _check(spark, os.path.join(test_data_dir, sample), name, FAST[name])


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_table_jobs(spark, test_data_dir, name):
    _check(spark, os.path.join(test_data_dir, "odd"), name, STORED[name])


def test_preview_is_a_sub_multiset(spark, smallest):
    wide = collections.Counter(tuple(r) for r in workloads.wide_from_full_feeds(spark, smallest).collect())
    preview = collections.Counter(tuple(r) for r in workloads.wide_preview(spark, smallest).collect())
    assert sum(preview.values()) == min(5, sum(wide.values()))
    assert not preview - wide


def test_the_catalog_name_shows_what_each_run_left(spark, smallest):
    readings = collections.defaultdict(dict)
    for row in workloads.named_table_readings(spark, smallest).collect():
        readings[row.reading][row.date] = (row.row_count, row.places, row.confirmed_sum)
    con = _duck(smallest)
    for reading, job in (("full", "denormalize_full"), ("daily", "silver_incremental_merge"), ("compacted", "silver_incremental_merge")):
        by_day = con.execute(
            "SELECT date, count(*), count(DISTINCT location_key), CAST(sum(new_confirmed) AS BIGINT) "
            f"FROM ({expected_sql()[job]}) GROUP BY date"
        )
        assert readings[reading] == {day: tuple(rest) for day, *rest in by_day.fetchall()}
    assert readings["full"] != readings["daily"]
