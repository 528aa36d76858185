"""Building small landed feeds for tests: rows name only the columns they care about."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tierflow.specs import FEEDS, latest_name


def feed_schema(name: str, latest: bool) -> T.StructType:
    """Landed schema: date as text; a latest fact batch carries DOUBLE values."""
    spec = FEEDS[name]
    fields = []
    for f in spec.schema().fields:
        if f.name == "date":
            fields.append(T.StructField("date", T.StringType()))
        elif latest and spec.is_fact and f.name not in spec.keys:
            fields.append(T.StructField(f.name, T.DoubleType()))
        else:
            fields.append(f)
    return T.StructType(fields)


def write_feed(spark: SparkSession, folder: str, name: str, rows: list[dict], latest: bool = False) -> None:
    schema = feed_schema(name, latest)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    table = latest_name(name) if latest else name
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
