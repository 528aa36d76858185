"""Whole-row deduplication and the counts the run log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse into one; NULL counts as equal to NULL.

    No survivor is picked per key: rows that share a key but differ anywhere all stay.
    Spark plans this as a partial aggregate before the shuffle, so repeats of one hot row
    are folded map-side instead of landing in one task.
    """
    return df.dropDuplicates()


def distinct_row_count(df: DataFrame, name: str = "distinct_rows") -> DataFrame:
    """One row holding the number of distinct rows, rows with NULLs counted too.

    ``count(DISTINCT a, b, ...)`` would skip every row holding a NULL, so the rows are
    deduplicated first and then counted.
    """
    return df.distinct().agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "record_count") -> DataFrame:
    """One row holding the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias(name))
