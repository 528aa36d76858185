"""Writing tables as Parquet: whole replacement, partition rewrites and clustering.

* :func:`overwrite_table` / :func:`overwrite_partitioned` replace a whole table.
* :func:`replace_partitions` rewrites only the partitions present in the new rows.

All write the new rows beside the table first and swap them in once they are complete, so they may
be computed from the table itself, and a failed write leaves the table as it was.  What they
replace is kept as a version (:mod:`tierflow.sinks.versions`).

``check`` is applied to the rows as they are written, in their final order.  It returns the same
rows and may add a condition that raises, which stops the write and keeps the old table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators.sizing import stored_within
from tierflow.sinks.versions import TableFolder, swap_partitions, swap_table
from tierflow.sources.tables import keep_columns, stored_columns, table_scan, with_stored_columns

Check = Callable[[DataFrame], DataFrame]

#: Stored bytes behind a write up to which each partition value is written by one task.
UNSPLIT_BYTES = 32 << 20
#: Files per partition, besides one for every UNSPLIT_BYTES, from which a rewrite clusters a table anew.
FEW_FILES = 4
#: Spark's name for the partition of NULL.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _write_beside(df: DataFrame, path: str, partition_col: str | None, check: Check | None, swap: Callable[[TableFolder, str], None]) -> int:
    """Writes ``df`` beside the table at ``path``, then lets ``swap`` put it in place; returns rows written."""
    spark, written = df.sparkSession, Observation("written")
    rows = (check(df) if check else df).observe(written, F.count(F.lit(1)).alias("rows"))
    folder = TableFolder(spark, path)
    new = folder.beside("new")
    try:
        (rows.write.partitionBy(partition_col) if partition_col else rows.write).parquet(new)
        if swap is swap_table:
            keep_columns(spark, new, df.schema)
        swap(folder, new)
    finally:
        folder.remove_own(new)
    return int(written.get["rows"])


def overwrite_table(df: DataFrame, path: str, check: Check | None = None) -> int:
    """Replace the table at ``path`` with ``df``'s rows and schema; returns rows written."""
    return _write_beside(df, path, None, check, swap_table)


def dealt_by_range(df: DataFrame, partition_col: str, cluster_by: str | None) -> DataFrame:
    """Deal rows out to tasks so that each partition value lands in few files.

    Range partitioning samples the data to cut even ranges, and adaptive execution joins
    neighbouring ranges that are small, so the number of files follows the amount of data: a
    small day makes one file, and a large one spreads over several tasks.  A hash of
    the whole row is the last range key: it splits even a single hot ``(day, place)``
    group across tasks, and being a function of the row it sends every row to the same
    task again if a task is retried.

    Rows from a few small stored files need no ranges: each partition value goes to one task,
    and all cores share the work of creating the partitions' folders.
    """
    order = [partition_col] + ([cluster_by] if cluster_by else [])
    if stored_within(df, UNSPLIT_BYTES):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, partition_col)
    return df.repartitionByRange(*order, F.xxhash64(*[F.col(c) for c in df.columns]))


def _clustered(df: DataFrame, partition_col: str, cluster_by: str | None, spread: bool = True) -> DataFrame:
    """Rows ordered by key in each task, dealt out by :func:`dealt_by_range` first if ``spread``."""
    placed = dealt_by_range(df, partition_col, cluster_by) if spread else df
    return placed.sortWithinPartitions(*filter(None, (partition_col, cluster_by)))


def partition_sizes(spark: SparkSession, path: str, partition_col: str) -> dict[str | None, int]:
    """Stored bytes of each partition of the table at ``path``, by its value as text; NULL is None."""
    folder, start = TableFolder(spark, path), f"{partition_col}="
    sizes = {name.removeprefix(start): folder.size(f"{path}/{name}") for name in folder.folders(path) if name.startswith(start)}
    return {None if value == _NULL_PARTITION else value: size for value, size in sizes.items()}


def in_few_files(table: DataFrame) -> bool:
    """True for a large partitioned table whose partitions hold few files.

    Rewriting its partitions needs no shuffle: rows can stay in the tasks that read them.  Only paths are
    looked at, for the whole table.
    """
    files = table.inputFiles()
    excess = len(files) - FEW_FILES * len({file.rsplit("/", 1)[0] for file in files})
    return not stored_within(table, max(excess, 1) * UNSPLIT_BYTES)


def overwrite_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_by: str | None = None,
    check: Check | None = None,
    spread: bool = True,
) -> int:
    """Replace the whole table at ``path``, one directory per ``partition_col`` value.

    Every old partition goes, including those the new rows lack.  Rows are clustered by
    ``cluster_by`` within each partition.  With ``spread=False`` they are only sorted where they are, for
    rows that :func:`dealt_by_range` has dealt out already.  Returns rows written.
    """
    return _write_beside(_clustered(df, partition_col, cluster_by, spread), path, partition_col, check, swap_table)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_by: str | None = None,
    check: Check | None = None,
    emptied: Iterable[object] = (),
    spread: bool = True,
) -> int:
    """Rewrite only the partitions that ``df`` has rows for; the others stay untouched.

    Partitions whose value is among ``emptied`` are replaced even if ``df`` has no row for them.
    Safe when ``df`` reads the partitions it replaces.  If one of them cannot be swapped in, all
    old ones return.  With ``spread=False`` rows are only sorted where they are, for rows that come from
    few files per partition already (:func:`in_few_files`).  Returns rows written.
    """

    def swap(folder: TableFolder, new: str) -> None:
        for value in emptied:
            folder.make(f"{new}/{partition_col}={value}")
        swap_partitions(folder, new)

    spark, known = df.sparkSession, stored_columns(df.sparkSession, path)
    rows = _write_beside(_clustered(df, partition_col, cluster_by, spread), path, partition_col, check, swap)
    if not set(df.columns) <= set(known.fieldNames()):
        keep_columns(spark, path, T.StructType([*known.fields, *(f for f in df.schema.fields if f.name not in known.fieldNames())]))
    return rows


def append_partitioned(df: DataFrame, path: str, partition_col: str, cluster_by: str | None = None) -> int:
    """Add ``df``'s rows to the table's partitions, clustered like the rest; returns rows written."""
    written = Observation("written")
    rows = _clustered(df, partition_col, cluster_by).observe(written, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").partitionBy(partition_col).parquet(path)
    return int(written.get["rows"])


def promote_buffer(spark: SparkSession, source: str, target: str, schema: T.StructType) -> int:
    """Copy a staged batch unchanged to another buffer, replacing the batch before."""
    return overwrite_table(table_scan(spark, source, schema), target)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, partition_col: str | None = None
) -> DataFrame:
    """Drop ``name`` if present and create it again over the files at ``path``.

    No data moves.  The declared schema is used instead of inferring one, and partition
    directories are recovered so that reading through the name sees every partition.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if partition_col:
        data = T.StructType([f for f in schema.fields if f.name != partition_col] + [schema[partition_col]])
        spark.sql(
            f"CREATE TABLE {name} ({_ddl(data)}) USING parquet "
            f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
        )
        spark.catalog.recoverPartitions(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
    return spark.table(name).select(*schema.fieldNames())


def refresh_registered(spark: SparkSession, name: str) -> None:
    """Bring a partitioned table's catalog name up to date with its files, if it is registered."""
    if spark.catalog.tableExists(name):
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)


def compact_and_cluster(
    spark: SparkSession, path: str, schema: T.StructType, partition_col: str, cluster_by: str, name: str | None = None
) -> int:
    """Rewrite a partitioned table in place: few files per partition, rows ordered by key.

    Each partition is replaced by its own rows, range-partitioned and sorted on
    ``(partition_col, cluster_by)``; the multiset of rows does not change.
    ``name`` is the table's catalog name, which then reads the new files.
    """
    rows = table_scan(spark, path, with_stored_columns(spark, path, schema))
    written = replace_partitions(rows, path, partition_col, cluster_by)
    if name:
        refresh_registered(spark, name)
    return written
