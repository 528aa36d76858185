"""Small files read and written on the driver, on any storage that Spark can use."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), file


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes one small text file, replacing the one before."""
    files, file = _open(spark, path)
    out = files.create(file, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole text of a small file, or None if there is none."""
    files, file = _open(spark, path)
    if not files.exists(file):
        return None
    source = files.open(file)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, without reading on."""
    files, file = _open(spark, path)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(files.open(file), "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("﻿")
    finally:
        reader.close()
