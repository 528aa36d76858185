"""The serving table: the wide table stored by calendar month, clustered by place."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.sinks.tables import Check, append_partitioned, overwrite_partitioned, replace_partitions
from tierflow.sources.tables import table_scan

# Storage-only column: the first day of the row's month.  Readers never see it.
MONTH = "month"

#: Stored bytes of a table read by day that one task reads to write a month's file.
TASK_BYTES = 64 << 20


def _with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(MONTH, F.trunc(F.col(date_col), "month"))


def month_by_month(table: DataFrame, date_col: str, day_sizes: Mapping[str | None, int]) -> DataFrame:
    """The rows of a table stored by day, each task reading days of a single month.

    ``day_sizes`` has the stored bytes of every day.  Such rows make few files a month without a shuffle.
    """
    months: dict[str | None, list[str | None]] = {}
    for day in day_sizes:
        months.setdefault(day and day.rsplit("-", 1)[0], []).append(day)
    parts = []
    for month, days in months.items():
        stored = F.col(date_col).isNull() if month is None else F.col(date_col).isin([F.lit(day).cast("date") for day in days])
        # Two tasks at least: Spark runs a union of frames that have one task each as a single task.
        parts.append(table.where(stored).coalesce(max(2, -(-sum(day_sizes[day] for day in days) // TASK_BYTES))))
    return reduce(DataFrame.union, parts)


def overwrite_serving(
    df: DataFrame, path: str, date_col: str, cluster_by: str, check: Check | None = None, spread: bool = True
) -> int:
    """Replace the serving table's content with ``df``, stored by month of ``date_col``.

    Rows are range-partitioned and sorted on ``(month, cluster_by)`` so that each month
    holds few files ordered by place.  With ``spread=False`` they are only sorted where they are, for
    rows that :func:`month_by_month` reads.  Returns rows written.
    """
    return overwrite_partitioned(_with_month(df, date_col), path, MONTH, cluster_by, check, spread)


def append_serving(df: DataFrame, path: str, date_col: str, cluster_by: str) -> int:
    """Append ``df`` to the serving table in the same month and place layout.

    No duplicate check: rows already sent are sent again.  Returns rows written.
    """
    return append_partitioned(_with_month(df, date_col), path, MONTH, cluster_by)


def replace_serving_days(df: DataFrame, path: str, date_col: str, cluster_by: str, days: Sequence[dt.date]) -> int:
    """Replace the rows of ``days`` in the serving table by ``df``'s rows of those days.

    Only the months that hold them are rewritten; other days there keep their rows.  Returns rows written.
    """
    months = sorted({day.replace(day=1) for day in days})
    replaced = F.col(date_col).isin(list(days))
    rest = _stored(df.sparkSession, path, df.schema).where(F.col(MONTH).isin(months) & ~replaced)
    rows = rest.unionByName(_with_month(df.where(replaced), date_col))
    return replace_partitions(rows, path, MONTH, cluster_by, emptied=months)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return table_scan(spark, path, T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())]))


def read_serving(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The serving table with ``schema``'s columns; the month column is not returned."""
    return _stored(spark, path, schema).select(*schema.fieldNames())
