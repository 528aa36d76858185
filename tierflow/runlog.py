"""Run logs: lines kept on the driver during a run, archived as a text file per run."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import SparkSession

LOG_FORMAT = "%(asctime)s - {name} - %(levelname)s - %(message)s"


class _Lines(logging.Handler):
    def __init__(self, name: str) -> None:
        super().__init__(logging.DEBUG)
        self.lines: list[str] = []
        self.setFormatter(logging.Formatter(LOG_FORMAT.format(name=name)))

    def emit(self, record: logging.LogRecord) -> None:
        self.lines.append(self.format(record))


class RunLog:
    """Collects a run's log lines and archives them under a shared log folder.

    Lines read ``TIME - NAME - LEVEL - MESSAGE``.  A run holds a few dozen lines at most,
    so they stay on the driver until :meth:`archive` writes them as one text file in a
    sub-folder of its own under ``log_root``; :func:`tierflow.sources.log_table` reads
    every archived line back.
    """

    def __init__(self, spark: SparkSession, log_root: str, name: str = "tierflow") -> None:
        self.spark = spark
        self.log_root = log_root.rstrip("/")
        self.run_id = dt.datetime.now().strftime("%Y-%m-%d-%H-%M-%S") + "-" + uuid.uuid4().hex[:8]
        self._handler = _Lines(name)
        self.logger = logging.getLogger(f"tierflow.run.{self.run_id}")
        self.logger.setLevel(logging.DEBUG)
        self.logger.propagate = False
        self.logger.addHandler(self._handler)

    @property
    def lines(self) -> list[str]:
        return list(self._handler.lines)

    def info(self, message: str) -> None:
        self.logger.info(message)

    def error(self, message: str) -> None:
        self.logger.error(message)

    def record_count(self, rows: int, table: str | None = None) -> None:
        """The line the run log keeps for a table just written: ``Number of records:N``."""
        self.info(f"Number of records:{rows}" + (f" ({table})" if table else ""))

    def archive(self) -> str:
        """Write the lines so far as one text file under ``log_root``; returns its folder."""
        target = f"{self.log_root}/log{self.run_id}"
        rows = [(line,) for line in self._handler.lines]
        self.spark.createDataFrame(rows, "value string").coalesce(1).write.mode("overwrite").text(target)
        return target
