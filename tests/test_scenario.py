"""The end-to-end scenario: a full run, a daily run, a replay and a rebuild.

Each feed carries one value column; d1 and d2 are consecutive days in two months, the run
date is the day after d2, and NA is a real place code, not a missing value.
"""

import datetime as dt
import re

import pytest

from tierflow.plans import (
    Lakehouse,
    bronze_full_load,
    bronze_incremental_load,
    read_wide,
    silver_full_build,
)
from tierflow.plans import silver
from tierflow.plans.bronze import read_raw
from tierflow.runlog import RunLog
from tierflow.sources.feeds import FeedFolder
from tierflow.specs import EPIDEMIOLOGY

from feeds import write_feed

D1, D2, RUN = "2021-01-31", "2021-02-01", dt.date(2021, 2, 2)
d1, d2 = dt.date(2021, 1, 31), dt.date(2021, 2, 1)
HEADLINE = ["location_key", "date", "new_confirmed", "new_hospitalized_patients", "mobility_parks",
            "new_persons_vaccinated", "population", "life_expectancy"]


def fact(col, rows):
    return [{"date": d, "location_key": k, col: v} for d, k, v in rows]


def profile(col, rows):
    return [{"location_key": k, col: v} for k, v in rows]


FULL = {
    "epidemiology": fact("new_confirmed", [(D1, "AA", 10), (D1, "BB", 20), (D1, "CC", 30), (D1, "DD", 40),
                                            (D1, "NA", 50), (D1, None, 60)]),
    "hospitalizations": fact("new_hospitalized_patients", [(D1, "AA", 1), (D1, "ZZ", 9)]),
    "mobility": fact("mobility_parks", [(D1, "AA", -5.0), (D1, "BB", 3.0), (D1, "CC", 7.0), (D1, "NA", 0.0),
                                         (D1, None, 1.0)]),
    "vaccinations": fact("new_persons_vaccinated", [(D1, "AA", 100)]),
    "demographics": profile("population", [("AA", 1000), ("AA", 1000), ("BB", 2000), ("DD", 4000)]),
    "health": profile("life_expectancy", [("AA", 80.5), ("NA", 63.5)]),
}
LATEST = {
    "epidemiology": fact("new_confirmed", [(D1, "AA", 11.0), (D2, "BB", 21.0), (D2, "CC", 31.0), (D2, "NA", 51.0),
                                            (D1, None, 60.0)]),
    "hospitalizations": fact("new_hospitalized_patients", [(D2, "AA", 2.0)]),
    "mobility": fact("mobility_parks", [(D1, "AA", -6.0), (D2, "BB", 4.0), (D2, "CC", 8.0), (D1, "NA", 2.0)]),
    "vaccinations": [],
    "demographics": profile("population", [("AA", 1000), ("BB", 2100)]),
    "health": profile("life_expectancy", [("AA", 80.5), ("NA", 63.5)]),
}

FULL_BUILD = {("AA", d1, 10, 1, -5.0, 100, 1000, 80.5), ("BB", d1, 20, None, 3.0, None, 2000, None),
              ("NA", d1, 50, None, 0.0, None, None, 63.5)}
AFTER_MERGE = {("AA", d1, 11, None, -6.0, None, 1000, 80.5), ("BB", d1, 20, None, 3.0, None, 2000, None),
               ("BB", d2, 21, None, 4.0, None, 2100, None), ("CC", d2, 31, None, 8.0, None, None, None),
               ("NA", d1, 50, None, 0.0, None, None, 63.5)}
REBUILT = {("AA", d1, 11, 1, -6.0, 100, 1000, 80.5), ("BB", d1, 20, None, 3.0, None, 2100, None),
           ("BB", d2, 21, None, 4.0, None, 2100, None), ("NA", d1, 50, None, 2.0, None, None, 63.5)}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in FULL.items():
        write_feed(spark, folder, name, rows)
    for name, rows in LATEST.items():
        write_feed(spark, folder, name, rows, latest=True)
    return FeedFolder(folder)


def rows(df):
    return sorted((tuple(r) for r in df.select(*HEADLINE).collect()), key=repr)


def test_a_small_profile_is_attached_after_facts_are_dealt_out(spark, landed, tmp_path):
    plans = []

    def look(written):
        plans.append(written._jdf.queryExecution().optimizedPlan().toString())
        return written

    lake = Lakehouse(str(tmp_path / "lake"), checks={"wide": look})
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, landed, lake, log)
    silver_full_build(spark, lake, log)
    silver_full_build(spark, lake, log, broadcast_max_bytes=0)
    # A plan lists the last step first.
    small, large = (plan.index("RepartitionByExpression") - plan.index("Join Inner, (location_key") for plan in plans)
    assert small > 0 > large
    assert set(rows(read_wide(spark, lake))) == FULL_BUILD


def test_large_facts_are_shuffled_once_for_the_wide_table(spark, landed, tmp_path, monkeypatch):
    plans = []

    def look(written):
        plans.append(written._jdf.queryExecution().executedPlan().toString())
        return written

    lake = Lakehouse(str(tmp_path / "lake"), checks={"wide": look})
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, landed, lake, log)
    monkeypatch.setattr(silver, "UNSPLIT_BYTES", 1000)  # as for days too large for one task
    threshold, strict = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(threshold), spark.conf.get(strict)
    spark.conf.set(threshold, "-1")
    try:
        silver_full_build(spark, lake, log)
    finally:
        spark.conf.set(threshold, before[0])
    by_day = re.findall(r"Exchange (\w+)\(date#\d+L?, (\w+)#", plans[0])
    assert by_day == [("hashpartitioning", "_places")] * 4 and "rangepartitioning" not in plans[0]
    assert spark.conf.get(strict) == before[1]
    assert set(rows(read_wide(spark, lake))) == FULL_BUILD


def test_rebuild_after_daily_raw_load_differs_from_merge(spark, landed, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, landed, lake, log)
    bronze_incremental_load(spark, landed, lake, log)
    silver_full_build(spark, lake, log)
    assert set(rows(read_wide(spark, lake))) == REBUILT


def test_raw_replay_inserts_null_keys_again(spark, landed, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    log = RunLog(spark, lake.logs)
    bronze_full_load(spark, landed, lake, log)
    bronze_incremental_load(spark, landed, lake, log)
    bronze_incremental_load(spark, landed, lake, log)
    assert read_raw(spark, lake, EPIDEMIOLOGY).count() == 11
