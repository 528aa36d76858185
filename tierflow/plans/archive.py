"""Loading an archive of CSV feed files whose columns changed over time."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tierflow.sinks.tables import overwrite_table
from tierflow.sources.csv import read_csv_archive
from tierflow.specs import FeedSpec


def load_csv_archive(spark: SparkSession, landing: str, spec: FeedSpec, target: str, quarantine: str) -> tuple[int, int]:
    """Replace the table ``target`` by the archive's records and ``quarantine`` by its broken ones.

    The table has the file's name and the feed's columns, the quarantine (file_name, record) with each
    line as it came.  Returns how many rows each got.
    """
    records = read_csv_archive(spark, landing, spec)
    loaded = overwrite_table(records.where(~F.col("broken")).drop("record", "broken"), target)
    return loaded, overwrite_table(records.where("broken").select("file_name", "record"), quarantine)
