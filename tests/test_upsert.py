"""The upsert rules: rows are (key, listed, unlisted); only key and listed are assigned."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierflow.operators import AmbiguousMatchError, distinct_rows, merge_rows
from tierflow.operators.sizing import stored_within
from tierflow.operators.upsert import assert_unambiguous
from tierflow.plans.upserts import upsert_table
from tierflow.sinks.tables import overwrite_partitioned, overwrite_table
from tierflow.sources.tables import table_scan

SCHEMA = "key string, listed bigint, unlisted bigint"
BATCH = "key string, listed bigint, unlisted bigint"
ASSIGNED = ["key", "listed"]

CASES = [
    ("update, keep, insert", [("a", 1, 7), ("b", 2, 8)], [("a", 5, 9), ("c", 3, 9)],
     [("a", 5, 7), ("b", 2, 8), ("c", 3, None)]),
    ("null overwrites", [("a", 1, 7)], [("a", None, 9)], [("a", None, 7)]),
    ("null key never matches", [(None, 1, 7)], [(None, 2, 9)], [(None, 1, 7), (None, 2, None)]),
    ("repeated new key", [("a", 1, 7)], [("b", 2, 9), ("b", 3, 9)], [("a", 1, 7), ("b", 2, None), ("b", 3, None)]),
    ("repeated target key", [("a", 1, 7), ("a", 2, 8)], [("a", 5, 9)], [("a", 5, 7), ("a", 5, 8)]),
    ("empty batch", [("a", 1, 7)], [], [("a", 1, 7)]),
    ("empty target", [], [("a", 1, 9)], [("a", 1, None)]),
]


def _sorted(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["full-join", "broadcast"])
@pytest.mark.parametrize("name,target,batch,expected", CASES, ids=[c[0] for c in CASES])
def test_merge_cases(spark, name, target, batch, expected, broadcast_rows):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(batch, BATCH)
    assert_unambiguous(t, s, ["key"])
    out = merge_rows(t, s, ["key"], ASSIGNED, broadcast_max_bytes=broadcast_rows)
    assert out.columns == ["key", "listed", "unlisted"]
    assert _sorted(tuple(r) for r in out.collect()) == _sorted(expected)


@pytest.mark.parametrize("batch", [[("a", 2, 9), ("a", 3, 9)], [("a", 2, 9), ("a", 2, 9)]], ids=["differing", "exact"])
def test_ambiguous_match_is_rejected(spark, batch):
    t = spark.createDataFrame([("a", 1, 7)], SCHEMA)
    with pytest.raises(AmbiguousMatchError):
        assert_unambiguous(t, spark.createDataFrame(batch, BATCH), ["key"])


def test_exact_repeats_are_dropped_first_for_profiles(spark):
    t = spark.createDataFrame([("a", 1, 7)], SCHEMA)
    s = distinct_rows(spark.createDataFrame([("a", 2, 9), ("a", 2, 9)], BATCH))
    assert_unambiguous(t, s, ["key"])
    assert [tuple(r) for r in merge_rows(t, s, ["key"], ASSIGNED).collect()] == [("a", 2, 7)]


def test_batch_values_are_cast_to_target_types(spark):
    t = spark.createDataFrame([("a", 1, 7)], SCHEMA)
    s = spark.createDataFrame([("a", 5.9), ("b", -2.7)], "key string, listed double")
    out = _sorted(tuple(r) for r in merge_rows(t, s, ["key"], ASSIGNED).collect())
    assert out == [("a", 5, 7), ("b", -2, None)]


def test_rejected_upsert_leaves_stored_table_intact(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.createDataFrame([("a", 1, 7), ("b", 2, 8)], SCHEMA), path)
    schema = table_scan(spark, path, spark.createDataFrame([], SCHEMA).schema).schema
    batch = spark.createDataFrame([("a", 2, 9), ("a", 3, 9), ("c", 1, 1)], BATCH)
    with pytest.raises(AmbiguousMatchError):
        upsert_table(spark, path, schema, batch, ["key"], ASSIGNED)
    assert _sorted(tuple(r) for r in table_scan(spark, path, schema).collect()) == [("a", 1, 7), ("b", 2, 8)]


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    import datetime as dt
    import os

    path = str(tmp_path / "facts")
    schema_ddl = "day date, key string, listed bigint, unlisted bigint"
    days = [dt.date(2021, 1, d) for d in range(1, 6)]
    rows = [(d, k, i, 0) for i, d in enumerate(days) for k in ("a", "b")] + [(None, "z", 1, 1)]
    overwrite_partitioned(spark.createDataFrame(rows, schema_ddl), path, "day", "key")
    schema = spark.createDataFrame([], schema_ddl).schema

    def files_of(part):
        folder = os.path.join(path, part)
        return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")}

    untouched = {p: files_of(p) for p in ("day=2021-01-01", "day=2021-01-02", "day=__HIVE_DEFAULT_PARTITION__")}
    batch = spark.createDataFrame([(dt.date(2021, 1, 3), "a", 100), (dt.date(2021, 1, 9), "c", 5)],
                                  "day date, key string, listed bigint")
    upsert_table(spark, path, schema, batch, ["day", "key"], ["day", "key", "listed"], partition_col="day",
                 cluster_by="key")
    for part, files in untouched.items():
        assert files_of(part) == files
    out = {(r.day, r.key): (r.listed, r.unlisted) for r in table_scan(spark, path, schema).collect()}
    assert out[(dt.date(2021, 1, 3), "a")] == (100, 0)
    assert out[(dt.date(2021, 1, 3), "b")] == (2, 0)
    assert out[(dt.date(2021, 1, 9), "c")] == (5, None)
    assert out[(None, "z")] == (1, 1)
    assert len(out) == 12


def test_touched_partitions_prune_the_scan(spark, tmp_path):
    import datetime as dt

    from tierflow.plans.upserts import touched_partitions

    path = str(tmp_path / "facts")
    schema_ddl = "day date, key string, v bigint"
    overwrite_partitioned(
        spark.createDataFrame([(dt.date(2021, 1, d), "a", d) for d in range(1, 6)], schema_ddl), path, "day"
    )
    target = table_scan(spark, path, spark.createDataFrame([], schema_ddl).schema)
    batch = spark.createDataFrame([(dt.date(2021, 1, 2), "a", 0)], schema_ddl)
    picked = touched_partitions(target, batch, "day")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert pushed and "2021-01-02" in pushed[0]
    assert [r.v for r in picked.collect()] == [2]


keys = st.text(alphabet="abc", min_size=1, max_size=2)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.dictionaries(keys, st.integers(-5, 5), max_size=6),
    batch=st.dictionaries(keys, st.one_of(st.none(), st.integers(-5, 5)), max_size=6),
)
def test_upsert_with_unique_keys_is_a_dictionary_update(spark, target, batch):
    t = spark.createDataFrame([(k, v, 1) for k, v in target.items()], SCHEMA)
    s = spark.createDataFrame([(k, v, 2) for k, v in batch.items()], BATCH)
    once = merge_rows(t, s, ["key"], ASSIGNED)
    expected = dict(target)
    expected.update(batch)
    assert {r.key: r.listed for r in once.collect()} == expected
    assert once.count() == len(expected)
    twice = merge_rows(once, s, ["key"], ASSIGNED)
    assert _sorted(tuple(r) for r in twice.collect()) == _sorted(tuple(r) for r in once.collect())


def test_shuffled_merge_streams_the_target(spark):
    t = spark.createDataFrame([("a", i, i) for i in range(50)] + [("b", 1, 1)], SCHEMA)
    s = spark.createDataFrame([("a", 9, 9), ("c", 1, 1)], BATCH)
    out = merge_rows(t, s, ["key"], ASSIGNED, broadcast_max_bytes=0)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan and "LeftOuter" in plan and "LeftAnti" in plan
    rows = [tuple(r) for r in out.collect()]
    assert sorted(rows, key=repr) == sorted([("a", 9, i) for i in range(50)] + [("b", 1, 1), ("c", 1, None)], key=repr)


def test_columns_that_the_schema_does_not_declare_keep_their_values(spark, tmp_path):
    declared = spark.createDataFrame([], "day date, key string, v bigint").schema
    table = spark.sql("SELECT date'2021-01-01' day, 'a' key, 1L v, 'mine' note UNION ALL SELECT date'2021-01-02', 'b', 2L, 'too'")
    batch = spark.sql("SELECT date'2021-01-01' day, 'a' key, 5L v UNION ALL SELECT date'2021-01-01', 'c', 6L")
    expected = [("a", 5, "mine"), ("b", 2, "too"), ("c", 6, None)]
    overwrite_partitioned(table, str(tmp_path / "fact"), "day", "key")
    upsert_table(spark, str(tmp_path / "fact"), declared, batch, ["day", "key"], partition_col="day")
    overwrite_table(table, str(tmp_path / "profile"))
    upsert_table(spark, str(tmp_path / "profile"), declared, batch, ["day", "key"])
    for name in ("fact", "profile"):
        stored = spark.read.parquet(str(tmp_path / name)).select("key", "v", "note")
        assert _sorted(tuple(r) for r in stored.collect()) == expected


def test_a_failed_write_leaves_whole_tables_as_they_were(spark, tmp_path):
    path, wide = str(tmp_path / "profile"), str(tmp_path / "wide")
    schema = "key string, since date"
    overwrite_table(spark.sql("SELECT 'a' key, date'2021-01-01' since"), path)
    overwrite_partitioned(spark.sql("SELECT 'a' key, date'2021-01-01' since"), wide, "key")
    declared = spark.createDataFrame([], schema).schema
    setting = "spark.sql.parquet.datetimeRebaseModeInWrite"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "EXCEPTION")  # dates before 1582 then fail while they are written
    try:
        with pytest.raises(Exception, match="1582|INCONSISTENT_BEHAVIOR|rebase"):
            upsert_table(spark, path, declared, spark.sql("SELECT 'b' key, date'1500-01-01' since"), ["key"])
        with pytest.raises(Exception, match="1582|INCONSISTENT_BEHAVIOR|rebase"):
            overwrite_partitioned(spark.sql("SELECT 'b' key, date'1500-01-01' since"), wide, "key")
    finally:
        spark.conf.set(setting, before)
    for table in (path, wide):
        assert [r.key for r in spark.read.parquet(table).collect()] == ["a"]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["profile", "wide"]


def test_a_small_stored_batch_is_broadcast_and_a_large_one_is_not(spark, tmp_path):
    path = str(tmp_path / "batch")
    overwrite_table(spark.range(100).selectExpr("id AS key", "id AS v"), path)
    batch = spark.read.parquet(path)
    assert stored_within(batch.join(batch.withColumnRenamed("v", "w"), "key", "full"), 1 << 20)
    assert not stored_within(batch, 10)


def test_upserts_of_a_large_table_leave_stored_rows_in_place_until_files_are_many(spark, tmp_path, monkeypatch):
    from tierflow.sinks import tables

    monkeypatch.setattr(tables, "UNSPLIT_BYTES", 2000)  # so that a table of a few kilobytes is large
    monkeypatch.setattr(tables, "FEW_FILES", 1)
    path, ddl = str(tmp_path / "facts"), "day date, key string, listed bigint"
    days = [dt.date(2021, 1, d) for d in range(1, 6)]
    expected = {(day, key): 0 for day in days for key in ("a", "b")}
    frame = lambda rows: spark.createDataFrame([(*key, value) for key, value in rows.items()], ddl).coalesce(1)
    overwrite_partitioned(frame(expected), path, "day", "key")
    moved = []

    def note_plan(rows):
        moved.append("rangepartitioning" in rows._jdf.queryExecution().toString())
        return rows

    for i in range(4):
        batch = {(day, key): i + 1 for day in days for key in ("a", f"new{i}")}
        expected |= batch
        landed = str(tmp_path / f"batch{i}")
        frame(batch).write.parquet(landed)
        upsert_table(spark, path, frame(batch).schema, spark.read.parquet(landed), ["day", "key"],
                     partition_col="day", cluster_by="key", check=note_plan)
        rows = table_scan(spark, path, frame(batch).schema).collect()
        assert len(rows) == len(expected) and {(r.day, r.key): r.listed for r in rows} == expected
    assert not moved[0] and any(moved)
