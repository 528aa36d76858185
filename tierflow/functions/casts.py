"""Casting feed columns to the types of the table they are stored in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.dates import parse_feed_date

# Whole-number text such as "12.0" does not cast straight to BIGINT; going through a
# decimal wide enough for any BIGINT keeps every digit and drops the fraction toward zero.
_INTEGRAL_VIA = "decimal(38,18)"


def to_type(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert ``column`` of type ``source`` to ``target`` without failing on bad values.

    Dates go through :func:`parse_feed_date`; text bound for an integer goes through a
    decimal; numbers are truncated toward zero; anything that does not convert is NULL.
    """
    if source == target:
        return column
    if isinstance(target, T.DateType):
        return parse_feed_date(column)
    if isinstance(source, T.StringType) and isinstance(target, T.IntegralType):
        return column.try_cast(_INTEGRAL_VIA).try_cast(target)
    return column.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, *, extra: bool = False) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, each cast to its declared type.

    A declared column missing from ``df`` is an error.  With ``extra=True`` columns of
    ``df`` that the schema does not name pass through after the declared ones.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    cols = [to_type(F.col(f.name), present[f.name], f.dataType).alias(f.name) for f in schema.fields]
    if extra:
        declared = set(schema.fieldNames())
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)
