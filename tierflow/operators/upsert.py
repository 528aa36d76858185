"""Keyed upsert as a pure transform: the rows a MERGE with update and insert leaves.

Semantics, for target rows ``T`` and batch rows ``S`` matched on equal, non-NULL keys:

* a matched target row takes the assigned columns of its batch row, NULLs included, and
  keeps its other columns;
* one batch row may update several target rows (facts are stored with repeats);
* a target row matched by two or more batch rows is ambiguous and the merge must not run;
* unmatched target rows stay; every unmatched batch row is inserted, NULL-keyed rows and
  repeats included, with NULL in the columns it does not assign.

The transform never decides whether a row came from the batch by looking at its values;
marker columns carry that, so a batch that sets a value to NULL is honoured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.casts import conform
from tierflow.operators.sizing import DEFAULT_BROADCAST_BYTES, stored_within

_FROM_BATCH = "__tierflow_batch"


class AmbiguousMatchError(RuntimeError):
    """A stored row matches two or more batch rows; the merge was not applied."""


def _keys_present(keys: Sequence[str], alias: str | None = None) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{alias}.{k}" if alias else k).isNotNull()
    return cond


def ambiguous_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that two or more batch rows carry and at least one target row matches.

    Only the batch is aggregated; the target contributes its key columns, so the check
    reads a narrow slice of a wide target.  The target streams through the semi-join,
    which lets adaptive execution split a partition holding a hot key.
    """
    keys = list(keys)
    repeated = (
        batch.select(*keys)
        .where(_keys_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    return target.select(*keys).join(repeated, keys, "left_semi").distinct()


def blocking_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch rows that stop the merge: others match the same stored row."""
    return batch.join(ambiguous_keys(target, batch, keys), list(keys), "left_semi").select(*batch.columns)


def merge_effects(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row saying what :func:`merge_rows` would do, without doing it.

    ``updated_rows`` are stored rows that match a batch row, ``inserted_rows`` batch rows that match
    none, ``null_key_rows`` batch rows with a NULL key (inserted, too) and ``blocking_rows`` those of
    :func:`blocking_rows`.  Both sides are counted by key before they meet.
    """
    keys = list(keys)
    stored = target.select(*keys).where(_keys_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("stored"))
    new = batch.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("new"))
    counts = {
        "updated_rows": F.col("stored"),
        "inserted_rows": F.when(F.col("stored").isNull(), F.col("new")),
        "null_key_rows": F.when(~_keys_present(keys), F.col("new")),
        "blocking_rows": F.when(F.col("stored").isNotNull() & (F.col("new") > 1), F.col("new")),
    }
    return new.join(stored, keys, "left").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in counts.items()))


def assert_unambiguous(target: DataFrame, batch: DataFrame, keys: Sequence[str], table: str = "table") -> None:
    """Raise :class:`AmbiguousMatchError` when some target row matches several batch rows."""
    sample = ambiguous_keys(target, batch, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r)) for r in sample)
        raise AmbiguousMatchError(
            f"{table}: stored rows match more than one batch row on {list(keys)}, e.g. {shown}; nothing was changed"
        )


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    assigned: Sequence[str] | None = None,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Rows of ``target`` after upserting ``batch`` on ``keys``; target's columns and types.

    ``assigned`` lists the columns the upsert writes (keys included); ``None`` means every
    target column.  Each assigned column must exist in ``batch`` and is cast to the target
    type; other batch columns are ignored.  The caller checks ambiguity first
    (:func:`assert_unambiguous`).

    The target streams through a left join with the batch, so each stored row comes out
    once, updated or kept; batch rows whose key no stored row has are inserted.  When the
    batch is proven small it is broadcast and the target is never shuffled.  Otherwise
    both sides shuffle on the keys: the target stays the streamed side, where adaptive
    execution can split a hot key's partition, and the target's keys are deduplicated
    map-side before they meet the batch.
    """
    kept_or_updated, inserted = merge_parts(target, batch, keys, assigned, broadcast_max_bytes)
    return kept_or_updated.unionByName(inserted)


def merge_parts(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    assigned: Sequence[str] | None = None,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`merge_rows` in two frames: stored ones, updated or kept, and inserted ones."""
    keys = list(keys)
    assigned = list(target.columns if assigned is None else assigned)
    missing_keys = [k for k in keys if k not in assigned]
    if missing_keys:
        raise ValueError(f"keys must be among the assigned columns: {missing_keys}")
    schema = T.StructType([target.schema[c] for c in assigned])
    src = conform(batch, schema)
    return _merge(target, src, keys, assigned, small_batch=stored_within(src, broadcast_max_bytes))


def _output(target: DataFrame, assigned: Sequence[str], from_t: str, from_s: str) -> list[Column]:
    cols = []
    for f in target.schema.fields:
        c = f.name
        if c in assigned:
            value = F.when(F.col(f"{from_s}.{_FROM_BATCH}"), F.col(f"{from_s}.{c}")).otherwise(F.col(f"{from_t}.{c}"))
        else:
            value = F.col(f"{from_t}.{c}")
        cols.append(value.cast(f.dataType).alias(c))
    return cols


def _match(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = term if cond is None else cond & term
    return cond


def _merge(target: DataFrame, src: DataFrame, keys, assigned, small_batch: bool) -> tuple[DataFrame, DataFrame]:
    marked = src.withColumn(_FROM_BATCH, F.lit(True))
    s = (F.broadcast(marked) if small_batch else marked).alias("s")
    kept_or_updated = target.alias("t").join(s, _match(keys), "left").select(*_output(target, assigned, "t", "s"))

    batch_keys = src.select(*keys).where(_keys_present(keys)).distinct()
    if small_batch:
        matched_keys = target.select(*keys).join(F.broadcast(batch_keys), keys, "left_semi").distinct()
    else:
        matched_keys = target.select(*keys).distinct()
    inserted = src.join(matched_keys, keys, "left_anti")
    inserted = inserted.select(
        *[
            (F.col(f.name) if f.name in assigned else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )
    return kept_or_updated, inserted
