"""Swapping rows into stored tables: failures, versions that can be put back, and what a write reads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierflow.plans.upserts import upsert_table
from tierflow.sinks import versions
from tierflow.sinks.tables import overwrite_partitioned, overwrite_table, replace_partitions
from tierflow.sources.tables import table_scan

DDL = "k string, date date, v bigint"
DAYS = [dt.date(2021, 1, day) for day in range(1, 5)]


def _rows(spark, *rows):
    return spark.createDataFrame([(k, DAYS[day], v) for k, day, v in rows], DDL)


def _stored(spark, path, schema=None):
    return sorted(tuple(r) for r in table_scan(spark, path, schema or spark.createDataFrame([], DDL).schema).collect())


def _table(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_partitioned(_rows(spark, ("a", 0, 1), ("a", 1, 2), ("b", 1, 3)), path, "date", "k")
    return path


def test_a_failure_between_two_partitions_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path = _table(spark, tmp_path)
    before, move, moves = _stored(spark, path), versions.TableFolder.move, []

    def failing(self, source, target):
        moves.append(source)
        if len(moves) == 4:  # the first partition is in place, the second is on its way out
            raise OSError("storage is gone")
        move(self, source, target)

    monkeypatch.setattr(versions.TableFolder, "move", failing)
    with pytest.raises(OSError, match="storage is gone"):
        replace_partitions(_rows(spark, ("a", 0, 10), ("a", 1, 20), ("a", 2, 30)), path, "date", "k")
    assert _stored(spark, path) == before


def test_a_failure_while_rows_are_written_leaves_the_table_as_it_was(spark, tmp_path):
    path = _table(spark, tmp_path)
    before = _stored(spark, path)
    stop = lambda rows: rows.where(F.when(F.col("v") < 20, True).otherwise(F.raise_error(F.lit("bad value")).cast("boolean")))
    for write in (overwrite_partitioned, replace_partitions):
        with pytest.raises(Exception, match="bad value"):
            write(_rows(spark, ("a", 0, 10), ("a", 1, 20)), path, "date", "k", check=stop)
    assert _stored(spark, path) == before
    assert sorted(os.listdir(tmp_path)) == ["table"]


def test_restore_undoes_rewrites_and_replacements(spark, tmp_path):
    path = _table(spark, tmp_path)
    mark, before = versions.savepoint(spark, [path]), _stored(spark, path)
    replace_partitions(_rows(spark, ("a", 1, 20), ("c", 3, 5)), path, "date", "k")
    middle, middle_rows = versions.savepoint(spark, [path]), _stored(spark, path)
    assert middle_rows == [("a", DAYS[0], 1), ("a", DAYS[1], 20), ("c", DAYS[3], 5)]
    overwrite_partitioned(_rows(spark, ("z", 2, 9)), path, "date", "k")
    versions.restore(spark, middle)
    assert _stored(spark, path) == middle_rows
    versions.restore(spark, mark)
    assert _stored(spark, path) == before
    versions.restore(spark, mark)
    assert _stored(spark, path) == before


def test_only_replaced_rows_that_this_run_wrote_are_removed(spark, tmp_path, monkeypatch):
    path, other = _table(spark, tmp_path), str(tmp_path / "table-2")
    replace_partitions(_rows(spark, ("a", 1, 20)), path, "date", "k")
    overwrite_table(_rows(spark, ("a", 0, 1)), other)
    overwrite_table(_rows(spark, ("a", 0, 2)), other)
    assert len(versions.TableFolder(spark, path).versions()) == 1
    assert len(versions.remove_versions(spark, path, min_age_seconds=3600)) == 1
    current = _stored(spark, path)
    assert versions.remove_versions(spark, path) == []
    assert _stored(spark, path) == current
    assert len(versions.TableFolder(spark, other).versions()) == 1

    monkeypatch.setattr(versions, "_MADE", set())  # as in a later run
    overwrite_table(_rows(spark, ("a", 0, 3)), other)
    assert len(versions.remove_versions(spark, other)) == 2
    overwrite_table(_rows(spark, ("a", 0, 4)), other)
    assert len(versions.remove_versions(spark, other)) == 2
    assert _stored(spark, other) == [("a", DAYS[0], 4)]


def test_an_upsert_opens_no_file_of_another_date(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = _rows(spark, ("a", 0, 1), ("a", 1, 2), ("b", 1, 3)).withColumn("own", F.col("v") * 100)
    overwrite_partitioned(rows, path, "date", "k")
    for folder, _, files in os.walk(f"{path}/date=2021-01-01"):
        for name in files:
            with open(f"{folder}/{name}", "wb") as file:
                file.write(b"unreadable")  # made up for the test
    schema = spark.createDataFrame([], DDL).schema
    upsert_table(spark, path, schema, _rows(spark, ("b", 1, 30), ("c", 1, 4)), ["date", "k"], partition_col="date", cluster_by="k")
    found = spark.read.schema(rows.schema).parquet(path).where(F.col("date") == DAYS[1])
    assert sorted((r.k, r.v, r.own) for r in found.collect()) == [("a", 2, 200), ("b", 30, 300), ("c", 4, None)]
