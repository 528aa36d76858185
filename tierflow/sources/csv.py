"""CSV feeds: distributed parse, columns bound by the header name of each file."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.casts import conform
from tierflow.sources.files import first_line
from tierflow.specs import DATE, FeedSpec

#: Quotes follow RFC 4180: a quote inside a quoted field is doubled.
_QUOTES = {"quote": '"', "escape": '"'}
_QUOTED_FIELD = r'"(?:[^"]|"")*"'
_WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?$"


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files under ``path``, grouped by their header line.

    Only first lines are read.  A feed has few different headers, however many files it has.
    """
    groups: dict[str, list[str]] = {}
    for uri in sorted(spark.read.text(path).inputFiles()):
        file = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI.create(uri)).toString()
        if header := first_line(spark, file):
            groups.setdefault(header, []).append(file)
    return groups


def read_csv_feed(
    spark: SparkSession,
    path: str,
    spec: FeedSpec,
    *,
    cast_values: bool = True,
    extra: bool = False,
) -> DataFrame:
    """Read a CSV feed with header lines into typed rows, binding columns by name.

    Each file's own header says where its columns are, so files of one feed may order them
    differently; a column that only some files have is NULL in the others, and one that none has
    is an error.  Every field is read as text first and then cast.  Only an empty field is NULL:
    ``NA``, ``null`` and ``NaN`` stay text in text columns.  ``date`` goes through the feed date
    rule; whole-number text such as ``12.0`` reads as 12.

    With ``cast_values=False`` value columns stay text; with ``extra=True`` undeclared columns pass
    through after the declared ones.
    """
    reader = spark.read.options(header=True, inferSchema=False, mode="PERMISSIVE", **_QUOTES)
    groups = list(files_by_header(spark, path).values()) or [path]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (reader.csv(files) for files in groups))
    # A quoted empty field reads as empty text; the feeds mean "missing" by any empty field.
    raw = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    if cast_values:
        schema = spec.schema()
    else:
        schema = T.StructType(
            [T.StructField(c, T.DateType() if c == DATE else T.StringType()) for c in spec.columns]
        )
    return conform(raw, schema, extra=extra)


def read_csv_archive(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """(file_name, the feed's columns, record, broken) for every record of an archive of CSV files.

    Columns are found by each file's own header; others are ignored and absent ones are NULL, as are
    fields missing at a record's end.  ``record`` is the line as it stands in the file.  A record is
    ``broken`` if it has more fields than its header or text where a count should be.  Each record
    is one line; a header line that comes again is skipped.
    """
    schema = spec.schema()
    counts = [f.name for f in schema.fields if isinstance(f.dataType, T.LongType)]

    def parsed(header: str, files: list[str]) -> DataFrame:
        names = next(csv.reader([header]))
        lines = spark.read.text(files).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("record"))
        commas = F.regexp_count(F.regexp_replace("record", _QUOTED_FIELD, ""), F.lit(","))
        fields = F.from_csv("record", ", ".join(f"f{i} string" for i in range(len(names))), _QUOTES)
        text = lambda name: F.nullif(F.col("fields")[f"f{names.index(name)}"], F.lit("")) if name in names else F.lit(None).cast("string")
        return (
            lines.where(F.col("record") != header)
            .select("*", fields.alias("fields"), (commas >= len(names)).alias("too_long"))
            .select("file_name", *(text(f.name).alias(f.name) for f in schema.fields), "record", "too_long")
        )

    returned = T.StructType([T.StructField("file_name", T.StringType()), *schema.fields, T.StructField("record", T.StringType()), T.StructField("broken", T.BooleanType())])
    groups = files_by_header(spark, path)
    if not groups:
        return spark.createDataFrame([], returned)
    rows = reduce(DataFrame.union, (parsed(header, files) for header, files in groups.items()))
    whole = lambda c: F.col(c).isNull() | (F.col(c).rlike(_WHOLE_NUMBER) & F.col(c).try_cast("decimal(38,18)").try_cast("bigint").isNotNull())
    broken = reduce(lambda a, c: a | ~whole(c), counts, F.col("too_long"))
    return conform(rows.withColumn("broken", broken), returned)
