"""Swapping new rows into a stored table, and the versions of the table that this leaves.

New rows are written to a hidden folder beside the table and take their place by renames, so a
failure at any moment leaves the table as it was.  What they replace stays beside the table:

* ``_replaced-<table>-<id>`` holds a whole table,
* ``_partitions-<table>-<id>`` holds the partitions that a rewrite replaced; an empty folder in it
  stands for a partition that the table did not have before,
* ``_undone-<table>-<id>`` holds rows that :func:`restore` took out again.

Ids grow with time.  This needs storage that renames folders, and one writer for each table.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

#: Folders whose whole content this process has written; no others are ever removed.
_MADE: set[str] = set()


class TableFolder:
    """The folder of one table and its hidden neighbours, on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        table = self._files.makeQualified(self._path(path))
        self.path, self.name = table.toString(), table.getName()
        self._parent = table.getParent().toString().rstrip("/")

    def beside(self, state: str) -> str:
        """A new hidden folder's path beside the table; later ones sort after earlier ones."""
        path = f"{self._parent}/_{state}-{self.name}-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        _MADE.add(path)
        return path

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, sorted."""
        return sorted(f.getPath().getName() for f in self._files.listStatus(self._path(path)) if f.isDirectory())

    def is_empty(self, path: str) -> bool:
        return len(self._files.listStatus(self._path(path))) == 0

    def size(self, path: str) -> int:
        """Bytes of all files under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Renames a folder; whether this process has written it goes with it."""
        own = source in _MADE or _parent(source) in _MADE
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")
        _MADE.discard(source)
        if own:
            _MADE.add(target)
        else:
            _MADE.difference_update((target, _parent(target)))

    def remove_own(self, path: str) -> None:
        """Removes a folder if this process has written all of it."""
        if path not in _MADE:
            return
        self._files.delete(self._path(path), True)
        _MADE.discard(path)

    def is_state(self, path: str, *states: str) -> bool:
        """Whether ``path`` is a hidden folder of this table in one of ``states``."""
        parent, name = path.rsplit("/", 1)
        return parent == self._parent and bool(re.fullmatch(rf"_({'|'.join(states)})-{re.escape(self.name)}-\d{{20}}-\w{{6}}", name))

    def versions(self) -> list[str]:
        """Paths of the versions that can be put back, oldest first."""
        found = (f"{self._parent}/{name}" for name in self.folders(self._parent))
        return sorted((path for path in found if self.is_state(path, "replaced", "partitions")), key=_version_id)


def _parent(path: str) -> str:
    return path.rsplit("/", 1)[0]


def _version_id(folder: str) -> str:
    return "-".join(folder.rsplit("-", 2)[1:])


def swap_table(folder: TableFolder, new: str) -> None:
    """Puts the complete table at ``new`` in the table's place."""
    if not folder.exists(folder.path):
        folder.move(new, folder.path)
        return
    old = folder.beside("replaced")
    folder.move(folder.path, old)
    try:
        folder.move(new, folder.path)
    except Exception:
        folder.move(old, folder.path)
        raise


def swap_partitions(folder: TableFolder, new: str) -> None:
    """Puts every partition at ``new`` in the place of the table's own; on a failure all old ones return."""
    old = folder.beside("partitions")
    folder.make(old)
    try:
        for part in folder.folders(new):
            if folder.exists(f"{folder.path}/{part}"):
                folder.move(f"{folder.path}/{part}", f"{old}/{part}")
            else:
                folder.make(f"{old}/{part}")
            folder.move(f"{new}/{part}", f"{folder.path}/{part}")
    except Exception:
        _put_back_partitions(folder, old)
        raise


def _put_back_partitions(folder: TableFolder, old: str) -> None:
    undone = folder.beside("undone")
    folder.make(undone)
    for part in folder.folders(old):
        if folder.exists(f"{folder.path}/{part}"):
            folder.move(f"{folder.path}/{part}", f"{undone}/{part}")
        if not folder.is_empty(f"{old}/{part}"):
            folder.move(f"{old}/{part}", f"{folder.path}/{part}")
    # The old folder has only empty ones left; under the new name nobody takes it for a version.
    folder.move(old, f"{undone}/_put_back")


def savepoint(spark: SparkSession, paths: Iterable[str]) -> dict[str, str]:
    """Marks the present state of the tables at ``paths`` for :func:`restore`."""
    marks = {}
    for path in paths:
        found = TableFolder(spark, path).versions()
        marks[path] = _version_id(found[-1]) if found else ""
    return marks


def restore(spark: SparkSession, marks: dict[str, str]) -> None:
    """Puts every table back as it was at the :func:`savepoint`, by renames alone.

    Undoes whole replacements and partition rewrites, newest first.  Appended rows are not undone:
    they replace nothing and so leave no version.
    """
    for path, mark in marks.items():
        folder = TableFolder(spark, path)
        for old in reversed([v for v in folder.versions() if _version_id(v) > mark]):
            if folder.is_state(old, "partitions"):
                _put_back_partitions(folder, old)
            else:
                folder.move(folder.path, folder.beside("undone"))
                folder.move(old, folder.path)


def remove_versions(spark: SparkSession, path: str, min_age_seconds: float = 0) -> list[str]:
    """Removes replaced and undone rows of the table at ``path``; returns the versions that stay.

    Only rows that this process wrote itself go, and only when they were replaced more than
    ``min_age_seconds`` ago.  The table is never touched.  Versions of earlier runs are returned, for
    whoever looks after the storage to remove.
    """
    folder = TableFolder(spark, path)
    latest = f"{time.time_ns() - int(min_age_seconds * 1e9):020d}"
    for old in sorted(v for v in _MADE if folder.is_state(v, "replaced", "partitions", "undone") and _version_id(v) < latest):
        folder.remove_own(old)
    return folder.versions()
