"""Landed feeds: where they are and how they are read as typed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.dates import parse_feed_date
from tierflow.sources.csv import read_csv_feed
from tierflow.specs import DATE, FeedSpec, latest_name


@dataclass(frozen=True)
class FeedFolder:
    """A folder where each feed has landed as ``<name>.parquet`` or ``<name>.csv``.

    The full history of a feed is ``<name>``, its newest batch ``<name>_latest``.
    """

    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def full(self, spec: FeedSpec) -> str:
        return self.path(spec.name)

    def latest(self, spec: FeedSpec) -> str:
        return self.path(latest_name(spec.name))


def read_feed(spark: SparkSession, path: str, spec: FeedSpec, fmt: str = "parquet") -> DataFrame:
    """A feed's rows as landed, with a fact feed's ``date`` parsed to DATE in place.

    Every row is kept, repeats included.  Value columns keep the types they landed with:
    a feed inferred separately may carry DOUBLE where the stored table holds BIGINT, and
    the upsert casts them.  CSV feeds are bound by header name (:func:`read_csv_feed`).
    """
    if fmt == "csv":
        return read_csv_feed(spark, path, spec)
    df = spark.read.parquet(path)
    if spec.is_fact:
        df = df.withColumn(DATE, parse_feed_date(DATE))
    return df


def feed_header(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """A feed's column names in their landed order; reads only file metadata or the header."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path).columns
    return spark.read.parquet(path).columns
