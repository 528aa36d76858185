"""Reading stored tables back by location with their declared schema."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierflow.sources.files import read_text, write_text

#: File in a table's folder that lists its columns; Spark skips it when it reads the table.
COLUMN_LIST = "_columns.json"


def table_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows at ``path`` with ``schema``'s columns, in declared order and types.

    The schema is given, never inferred: a partition column stays where the schema puts
    it instead of moving last, keeps its declared type, and a stored table with no rows
    reads as zero rows with the same columns.  Filters on the partition column prune
    directories, and selecting fewer columns prunes the Parquet read.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def keep_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Writes the table's column list into its folder, so that nobody has to look for columns in its files."""
    write_text(spark, f"{path}/{COLUMN_LIST}", schema.json())


def stored_columns(spark: SparkSession, path: str) -> T.StructType:
    """All columns of the table at ``path``.

    Tables written by other tools have no column list; there every file is asked once.
    """
    if listed := read_text(spark, f"{path}/{COLUMN_LIST}"):
        return T.StructType.fromJson(json.loads(listed))
    try:
        return spark.read.option("mergeSchema", True).parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a table without files has no columns
            raise
        return T.StructType([])


def with_stored_columns(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """``schema`` and whatever other columns the table at ``path`` holds."""
    stored = stored_columns(spark, path)
    return T.StructType([*schema.fields, *(f for f in stored.fields if f.name not in schema.fieldNames())])
