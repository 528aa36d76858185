"""Applying a batch to a stored table: check, merge, and rewrite only what changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.casts import conform
from tierflow.operators.sizing import DEFAULT_BROADCAST_BYTES, stored_within
from tierflow.operators.upsert import assert_unambiguous, merge_parts, merge_rows
from tierflow.sinks.tables import Check, in_few_files, overwrite_table, replace_partitions
from tierflow.sources.tables import table_scan, with_stored_columns


def touched_partitions(target: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Target rows in the partitions the batch has rows for, the NULL partition included.

    The batch's distinct partition values are listed (one per day, so the calendar bounds
    them) and become a static filter, so the scan prunes every untouched partition directory
    before reading it.
    """
    part = F.col(partition_col)
    listed = [r[0] for r in batch.select(part).distinct().collect()]
    present = [v for v in listed if v is not None]
    keep = part.isin(present) if present else F.lit(False)
    return target.where(keep | part.isNull() if len(present) < len(listed) else keep)


def upsert_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    batch: DataFrame,
    keys: Sequence[str],
    assigned: Sequence[str] | None = None,
    *,
    partition_col: str | None = None,
    cluster_by: str | None = None,
    table: str = "table",
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
    check: Check | None = None,
) -> int:
    """Upsert ``batch`` into the stored table at ``path``; returns rows rewritten.

    For a table partitioned on a key column only the partitions the batch touches are
    read and rewritten; an unpartitioned table is replaced
    whole.  When the batch is small enough to broadcast and the table is large, stored rows are not
    shuffled: each partition gets one more file with the inserted rows, until the files become many
    and an upsert clusters them anew.  A target row matched by two or more batch rows raises
    :class:`~tierflow.operators.upsert.AmbiguousMatchError` before anything is written.
    Stored columns that ``schema`` does not declare keep their values, and are NULL in
    inserted rows.
    """
    assigned = list(schema.fieldNames() if assigned is None else assigned)
    typed = conform(batch, T.StructType([schema[c] for c in assigned]))
    target = table_scan(spark, path, with_stored_columns(spark, path, schema))
    if partition_col is not None:
        if partition_col not in keys:
            raise ValueError("a partitioned upsert needs the partition column among the keys")
        target = touched_partitions(target, typed, partition_col)
    assert_unambiguous(target, typed, keys, table)
    if partition_col is not None and stored_within(typed, broadcast_max_bytes) and in_few_files(target):
        stored, inserted = merge_parts(target, typed, keys, assigned, broadcast_max_bytes)
        merged = stored.unionByName(inserted.repartition(partition_col))
        return replace_partitions(merged, path, partition_col, cluster_by, check, spread=False)
    merged = merge_rows(target, typed, keys, assigned, broadcast_max_bytes)
    if partition_col is not None:
        return replace_partitions(merged, path, partition_col, cluster_by, check)
    return overwrite_table(merged, path, check)
