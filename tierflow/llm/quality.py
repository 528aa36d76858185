"""Document quality from the text and from the company it keeps.

A classifier trained on labelled documents gives the evidence of each text.  Where a document
comes from tells more: hosts, and paths within hosts, get their own rate of good documents.
Few documents say little about a place, so each path's rate is drawn towards its host's and
each host's towards the rate of the whole corpus, by strengths estimated from the data
(empirical Bayes).  The place's rate is then the prior for the text's evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import settled, whole_text

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
#: Evidence of one text counts for this much at most (natural logarithm of odds).
MOST_EVIDENCE = 12.0

_NOT_SYMBOLS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b) in " \t\r\n.,;:!?'\"-()")
_DIGITS = re.compile("[0-9]")


def features(text: str) -> list[float]:
    """What sets running text apart from lists of symbols, repeated words and repeated lines."""
    data, words, lines = text.encode(), text.split(), text.split("\n")
    n = max(len(words), 1)
    return [
        min(4 * len(data.translate(None, _NOT_SYMBOLS)) / n, 2.0),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        min(len(text) / n, 50.0) / 10,
        min(len(_DIGITS.findall(text)) / n, 5.0),
        np.log1p(len(words)) / 5,
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, float]:
    """Classifier weights and the log odds of good documents among those it was fitted on.

    Takes up to TRAINING_ROWS labelled documents, picked by a hash of their id.  Without both
    good and bad ones there is nothing to learn, and all evidence is 0.
    """
    picked = labels.where("id IS NOT NULL AND good IS NOT NULL").orderBy(F.xxhash64("id"), "good").limit(TRAINING_ROWS)
    known = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(F.broadcast(picked), "id")

    def measure(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            found = [features(text.as_py()) for text in rows.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), rows.column(1)], ["features", "good"])

    rows = known.select("text", F.col("good").cast("double")).mapInArrow(measure, "features array<double>, good double").collect()
    y = np.array([row.good for row in rows])
    if not 0 < y.sum() < len(y):
        return np.zeros(len(features("")) + 1), 0.0
    return fit_logistic(np.array([row.features for row in rows]), y), float(np.log(y.sum() / (len(y) - y.sum())))


def quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
    good: Column | None = None,
) -> DataFrame:
    """(id, host, path, evidence, host_rate, path_rate, quality, keep) for every row of ``docs``.

    ``labels`` has the id column and ``good`` (default: its column ``quality``), 1 or 0.
    ``host_col`` says where a document comes from and ``path_col`` which part of it; null is a
    place of its own.  ``quality`` is the probability that the document is good, and it is kept
    at one half or more.  An empty text has the features of no words and is judged like others;
    repeated rows count, and are returned, as often as they come.
    """
    good = F.col("quality") if good is None else good
    weights, base = train(docs, labels.select(F.col(id_col).alias("id"), good.alias("good")), id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            x = np.array([features(text.as_py()) for text in rows.column(3)]).reshape(rows.num_rows, -1)
            evidence = np.clip(x @ weights[:-1] + weights[-1] - base, -MOST_EVIDENCE, MOST_EVIDENCE) if rows.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(evidence)], ["id", "host", "path", "evidence"])

    texts = docs.select(
        F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"), whole_text(text_col).alias("text")
    )
    scored = settled(texts.mapInArrow(weigh, f"id {id_type}, host string, path string, evidence double"))
    rates = place_rates(scored.withColumn("p", _probability(F.col("evidence") + F.lit(base))))
    same_place = scored.host.eqNullSafe(rates.host) & scored.path.eqNullSafe(rates.path)
    odds = F.log(F.col("path_rate") / (1 - F.col("path_rate")))
    return (
        scored.join(rates, same_place)
        .select(scored.id.alias(id_col), scored.host, scored.path, "evidence", "host_rate", "path_rate", _probability(F.col("evidence") + odds).alias("quality"))
        .withColumn("keep", F.col("quality") >= 0.5)
    )


def place_rates(scored: DataFrame) -> DataFrame:
    """(host, path, host_rate, path_rate): shrunk rates of good documents, from ``p`` of each document."""
    paths = settled(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = ((total.good or 0.0) + 1) / ((total.n or 0) + 2)
    known = hosts.withColumn("parent_rate", F.lit(overall))
    hosts = known.select(F.col("host").alias("of_host"), _shrunk(_strength(known)).alias("host_rate"))
    below = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).withColumn("parent_rate", F.col("host_rate"))
    return below.select("host", "path", "host_rate", _shrunk(_strength(below)).alias("path_rate"))


def _strength(places: DataFrame) -> float:
    """How many documents the parent's rate is worth, by the method of moments.

    The more the places' rates differ beyond chance, the less their parents' rates count.
    """
    rate, gap = F.col("parent_rate"), F.col("good") / F.col("n") - F.col("parent_rate")
    noise = rate * (1 - rate)
    sums = places.agg(F.sum(F.col("n") * gap * gap).alias("spread"), F.sum(noise).alias("chance"), F.sum(F.col("n") * noise).alias("scale")).first()
    beyond = ((sums.spread or 0.0) - (sums.chance or 0.0)) / max((sums.scale or 0.0) - (sums.chance or 0.0), 1e-9)
    return float(np.clip(1 / max(beyond, 1e-9) - 1, 1.0, 1e6))


def _shrunk(strength: float) -> Column:
    return (F.col("good") + strength * F.col("parent_rate")) / (F.col("n") + strength)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
