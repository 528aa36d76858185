"""CSV binding, table reads and writes, catalog names, clustering and the serving layout."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tierflow.sinks import (
    append_serving,
    compact_and_cluster,
    overwrite_partitioned,
    overwrite_serving,
    overwrite_table,
    promote_buffer,
    refresh_registered,
    register_table,
    replace_partitions,
)
from tierflow.sinks import tables
from tierflow.sinks.serving import month_by_month, read_serving
from tierflow.sources import read_csv_feed, table_scan
from tierflow.specs import EPIDEMIOLOGY

CSV = (
    'cumulative_tested,location_key,new_confirmed,date,new_deceased,new_recovered,new_tested,'
    'cumulative_confirmed,cumulative_deceased,cumulative_recovered,extra\n'
    '1,NA,12.0,2021-01-05,,3,4,5,6,7,x\n'
    '2,"AA,""quoted""",1,2021-1-5,2,3,4,5,6,7,y\n'
    '3, BB ,-2,2021-02-30,,,,,,,z\n'
    '4,,5,05/01/2021,,,,,,,\n'
    '5,null,7,2021-01-05 10:00:00,NaN,,,,,,\n'
)


@pytest.fixture
def csv_feed(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text(CSV)
    return str(folder)


def test_csv_binds_columns_by_header_name(spark, csv_feed):
    df = read_csv_feed(spark, csv_feed, EPIDEMIOLOGY)
    assert df.columns == EPIDEMIOLOGY.columns
    rows = {r.cumulative_tested: r for r in df.collect()}
    assert rows[1].location_key == "NA" and rows[1].new_confirmed == 12 and rows[1].new_deceased is None
    assert rows[1].date == dt.date(2021, 1, 5) and rows[1].new_recovered == 3
    assert rows[2].location_key == 'AA,"quoted"' and rows[2].date == dt.date(2021, 1, 5)
    assert rows[3].location_key == " BB " and rows[3].date is None and rows[3].new_confirmed == -2
    assert rows[4].location_key is None and rows[4].date is None
    assert rows[5].location_key == "null" and rows[5].new_deceased is None
    assert dict(df.dtypes)["new_confirmed"] == "bigint" and dict(df.dtypes)["date"] == "date"


def test_csv_extra_columns_pass_through(spark, csv_feed):
    df = read_csv_feed(spark, csv_feed, EPIDEMIOLOGY, extra=True)
    assert df.columns[-1] == "extra"


def test_overwrite_replaces_rows_and_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.createDataFrame([(1, "a")], "x bigint, y string"), path)
    overwrite_table(spark.createDataFrame([(2.5,)], "z double"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["z"] and back.collect()[0].z == 2.5


def test_partitioned_overwrite_drops_missing_dates(spark, tmp_path):
    path = str(tmp_path / "w")
    ddl = "k string, date date, v bigint"
    schema = spark.createDataFrame([], ddl).schema
    overwrite_partitioned(
        spark.createDataFrame([("a", dt.date(2021, 1, 1), 1), ("a", dt.date(2021, 1, 2), 2)], ddl), path, "date", "k"
    )
    overwrite_partitioned(spark.createDataFrame([("b", dt.date(2021, 1, 2), 3)], ddl), path, "date", "k")
    assert [name for name in os.listdir(path) if "=" in name] == ["date=2021-01-02"]
    back = table_scan(spark, path, schema)
    assert back.columns == ["k", "date", "v"] and [tuple(r) for r in back.collect()] == [("b", dt.date(2021, 1, 2), 3)]


def test_replace_partitions_keeps_others(spark, tmp_path):
    path = str(tmp_path / "w")
    ddl = "k string, date date, v bigint"
    schema = spark.createDataFrame([], ddl).schema
    overwrite_partitioned(
        spark.createDataFrame([("a", dt.date(2021, 1, 1), 1), ("a", dt.date(2021, 1, 2), 2)], ddl), path, "date"
    )
    current = table_scan(spark, path, schema).where(F.col("date") == dt.date(2021, 1, 2))
    replace_partitions(current.withColumn("v", F.col("v") * 10), path, "date", "k")
    assert sorted(r.v for r in table_scan(spark, path, schema).collect()) == [1, 20]


def test_overwrite_may_read_the_table_it_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = spark.createDataFrame([], "x bigint").schema
    overwrite_table(spark.createDataFrame([(1,), (2,)], "x bigint"), path)
    overwrite_table(table_scan(spark, path, schema).withColumn("x", F.col("x") + 1), path)
    assert sorted(r.x for r in table_scan(spark, path, schema).collect()) == [2, 3]


def test_empty_table_reads_as_zero_rows(spark, tmp_path):
    path = str(tmp_path / "w")
    ddl = "k string, date date, v bigint"
    schema = spark.createDataFrame([], ddl).schema
    overwrite_partitioned(spark.createDataFrame([], ddl), path, "date", "k")
    back = table_scan(spark, path, schema)
    assert back.columns == ["k", "date", "v"] and back.count() == 0


def test_promote_buffer_replaces_previous_batch(spark, tmp_path):
    src, dst = str(tmp_path / "a"), str(tmp_path / "b")
    schema = spark.createDataFrame([], "x bigint").schema
    overwrite_table(spark.createDataFrame([(9,)], "x bigint"), dst)
    overwrite_table(spark.createDataFrame([(1,), (1,)], "x bigint"), src)
    promote_buffer(spark, src, dst, schema)
    assert [r.x for r in spark.read.parquet(dst).collect()] == [1, 1]


def test_register_table_sees_every_partition(spark, tmp_path):
    path = str(tmp_path / "w")
    ddl = "k string, date date, v bigint"
    schema = spark.createDataFrame([], ddl).schema
    rows = [("a", dt.date(2021, 1, d), d) for d in range(1, 4)] + [("z", None, 0)]
    overwrite_partitioned(spark.createDataFrame(rows, ddl), path, "date", "k")
    before = sorted(os.listdir(path))
    df = register_table(spark, "tierflow_test_wide", path, schema, "date")
    assert df.columns == ["k", "date", "v"] and df.count() == 4
    df = register_table(spark, "tierflow_test_wide", path, schema, "date")
    assert df.count() == 4 and sorted(os.listdir(path)) == before


def _parquet_files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]


def test_compact_and_cluster_orders_rows_by_key(spark, tmp_path):
    path = str(tmp_path / "w")
    ddl = "k string, date date, v bigint"
    schema = spark.createDataFrame([], ddl).schema
    rows = [(f"k{i % 37:02d}", dt.date(2021, 1, 1 + i % 3), i) for i in range(300)]
    spark.createDataFrame(rows, ddl).repartition(12).write.partitionBy("date").parquet(path)
    compact_and_cluster(spark, path, schema, "date", "k")
    back = table_scan(spark, path, schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    for day in os.listdir(path):
        if not day.startswith("date="):
            continue
        for f in _parquet_files(os.path.join(path, day)):
            keys = pq.read_table(f).column("k").to_pylist()
            assert keys == sorted(keys)


def test_serving_layout_by_month(spark, tmp_path):
    path = str(tmp_path / "serving")
    ddl = "k string, date date, v bigint"
    schema = spark.createDataFrame([], ddl).schema
    rows = [("b", dt.date(2021, 1, 31), 1), ("a", dt.date(2021, 1, 5), 2), ("c", dt.date(2021, 2, 1), 3)]
    overwrite_serving(spark.createDataFrame(rows, ddl), path, "date", "k")
    assert sorted(d for d in os.listdir(path) if d.startswith("month=")) == ["month=2021-01-01", "month=2021-02-01"]
    append_serving(spark.createDataFrame(rows[2:], ddl), path, "date", "k")
    back = read_serving(spark, path, schema)
    assert back.columns == ["k", "date", "v"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows + rows[2:])
    for f in _parquet_files(os.path.join(path, "month=2021-01-01")):
        keys = pq.read_table(f).column("k").to_pylist()
        assert keys == sorted(keys)


def test_months_of_a_table_stored_by_day_are_written_without_a_shuffle(spark, tmp_path):
    path, serving = str(tmp_path / "wide"), str(tmp_path / "serving")
    days = [dt.date(2021, 1, 30), dt.date(2021, 1, 31), dt.date(2021, 2, 1), None]
    df = spark.createDataFrame([(d, f"P{i:02d}", i) for d in days for i in range(20)], "date date, location_key string, v bigint")
    overwrite_partitioned(df, path, "date", "location_key")
    sizes = tables.partition_sizes(spark, path, "date")
    assert set(sizes) == {"2021-01-30", "2021-01-31", "2021-02-01", None} and min(sizes.values()) > 0

    rows = month_by_month(table_scan(spark, path, df.schema), "date", sizes)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert overwrite_serving(rows, serving, "date", "location_key", spread=False) == 80
    assert sorted(map(repr, read_serving(spark, serving, df.schema).collect())) == sorted(map(repr, df.collect()))
    months = [name for name in os.listdir(serving) if name.startswith("month=")]
    assert len(months) == 3
    for month in months:
        files = [name for name in os.listdir(f"{serving}/{month}") if name.endswith(".parquet")]
        assert len(files) <= 2
        for file in files:
            places = pq.ParquetFile(f"{serving}/{month}/{file}").read(["location_key"])["location_key"].to_pylist()
            assert places == sorted(places)


def test_the_number_of_files_follows_the_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "UNSPLIT_BYTES", 0)  # as for input too large to leave days whole
    small, large = str(tmp_path / "small"), str(tmp_path / "large")
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    before = {key: spark.conf.get(key) for key in settings}
    day = ["date'2021-01-01' AS date", "'XQ' AS k", "sha2(string(id), 512) AS v"]  # one place has every row
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        overwrite_partitioned(spark.range(5000).selectExpr(*day), small, "date", "k")
        overwrite_partitioned(spark.range(60000).selectExpr(*day), large, "date", "k")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = [len([f for f in os.listdir(f"{path}/date=2021-01-01") if f.endswith(".parquet")]) for path in (small, large)]
    assert files[0] <= 2 < files[1] < 50


def test_a_registered_name_shows_new_and_rewritten_dates(spark, tmp_path):
    path, ddl = str(tmp_path / "named"), "k string, date date, v bigint"
    schema = spark.createDataFrame([], ddl).schema
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    overwrite_partitioned(spark.createDataFrame([("a", days[0], 1)], ddl), path, "date", "k")
    register_table(spark, "tierflow_test_named", path, schema, "date")
    assert spark.table("tierflow_test_named").count() == 1
    replace_partitions(spark.createDataFrame([("a", days[0], 2), ("b", days[1], 3)], ddl), path, "date", "k")
    refresh_registered(spark, "tierflow_test_named")
    assert sorted(r.v for r in spark.table("tierflow_test_named").collect()) == [2, 3]
    compact_and_cluster(spark, path, schema, "date", "k", "tierflow_test_named")
    assert sorted(r.v for r in spark.table("tierflow_test_named").collect()) == [2, 3]
    spark.sql("DROP TABLE tierflow_test_named")


def test_small_input_makes_one_file_for_each_day(spark, tmp_path):
    path = str(tmp_path / "days")
    rows = spark.range(3000).selectExpr("date_add(date'2021-01-01', int(id % 30)) AS date", "string(id) AS k")
    overwrite_partitioned(rows, path, "date", "k")
    days = [name for name in os.listdir(path) if name.startswith("date=")]
    assert len(days) == 30
    assert all(len([f for f in os.listdir(f"{path}/{day}") if f.endswith(".parquet")]) == 1 for day in days)
