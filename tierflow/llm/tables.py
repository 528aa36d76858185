"""Reading tables and cutting lineage, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.session import ensure_checkpoint_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Lost executors cost no recomputation of earlier steps, and later steps that read it
    several times do not repeat the work.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole_text(text_col: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(text_col), F.lit(""))
