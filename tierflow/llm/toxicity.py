"""Toxic documents, found by how much their words resemble insults.

A string kernel compares words by the subsequences they share: any three characters in order,
with a few others between them, so an insult is known again when characters are put in, left out
or spaced apart.  Comparing with some landmark words instead of all training text (Nyström's
method) gives every word a short vector.  A sentence is the sum of its words, and a support
vector machine learns from labelled sentences which landmarks are toxic; a logistic regression
then tells from all sentences of a document how likely it is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.quality import fit_logistic
from tierflow.llm.tables import settled, whole_text

#: Labelled documents to learn from, at most, and sentences of each, picked at random.
TRAINING_ROWS = 5_000
TRAINING_SENTENCES = 8
TRAINING_PARTITIONS = 16
#: Landmarks typical of toxic documents and of clean ones.
LANDMARKS = 100
#: Landmarks resemble each other less than this.
MOST_ALIKE = 0.7
#: Words that share less of a landmark are unlike it.
LEAST_ALIKE = 0.5
#: Weight of a subsequence for each character it leaves out.
DECAY = 0.7
#: Words that score less say nothing about a document.
LEAST_SCORE = 0.15

#: Positions of the second and third character after the first, with two left out at most.
_PLACES = [(i, j) for j in range(2, 5) for i in range(1, j)]
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_REST = np.uint64(44)
_PIECE, _BATCH, _REMEMBERED, _TEXTS = 32, 1_000, 400_000, 100
_SENTENCE_END = re.compile(r"[.!?]+\s|\n")
_SPACED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
_MARKS = re.compile(r"[\W_]+")


def sentences(text: str) -> list[list[str]]:
    """The lower-case words of each sentence; letters that stand apart are joined to words."""
    joined = _SPACED.sub(lambda letters: letters[0].replace(" ", ""), text.lower())
    return [words for part in _SENTENCE_END.split(joined) if (words := part.split())]


def subsequences(words: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word's index, code, weight) of every subsequence of three characters, each once for a word.

    A mark before the word counts as a character, so that beginnings of words stand out.  Codes
    that ``wanted`` rules out by their first bits are left out.
    """
    codes = np.frombuffer("".join(f"^{word}\0\0\0\0" for word in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    of = np.repeat(np.arange(len(words)), [len(word) + 5 for word in words])
    n, found = max(len(codes) - 4, 0), []
    for i, j in _PLACES:
        code = (codes[:n] * _MIX[0] + codes[i : n + i]) * _MIX[1] + codes[j : n + j]
        code = (code ^ code >> np.uint64(29)) * _MIX[2]
        inside = (codes[:n] > 0) & (codes[i : n + i] > 0) & (codes[j : n + j] > 0)
        inside = np.flatnonzero(inside if wanted is None else inside & wanted[code >> _REST])
        found.append((of[inside], code[inside], np.full(len(inside), DECAY ** (j - 2), np.float32)))
    of, code, weight = map(np.concatenate, zip(*found))
    order = np.lexsort((-weight, code, of))
    of, code, weight = of[order], code[order], weight[order]
    first = np.ones(len(of), bool)
    first[1:] = (of[1:] != of[:-1]) | (code[1:] != code[:-1])
    return of[first], code[first], weight[first]


class Landmarks:
    """Compares words with the landmark ``words``: 1 for those that hold one wholly, 0 for unlike ones."""

    def __init__(self, words: tuple[str, ...]):
        of, code, weight = subsequences(list(words))
        self._codes, places = np.unique(code, return_inverse=True)
        self._weights = np.zeros((len(self._codes), len(words)), np.float32)
        self._weights[places, of] = weight
        self._weights /= np.maximum((self._weights**2).sum(0), 1e-6)
        self._most = self._weights.max(1)
        self._wanted = np.zeros(1 << 64 - int(_REST), bool)
        self._wanted[self._codes >> _REST] = True

    def alike(self, words: list[str]) -> np.ndarray:
        """A row for each word and a column for each landmark."""
        found = np.zeros((len(words), self._weights.shape[1]), np.float32)
        of, code, weight = subsequences(words, self._wanted)
        at = np.searchsorted(self._codes, code).clip(max=len(self._codes) - 1)
        # Most words cannot reach half of any landmark, whatever their subsequences add up to.
        shared = np.where(self._codes[at] == code, weight, 0)
        known = np.flatnonzero((shared > 0) & (np.bincount(of, shared * self._most[at], len(words)) >= LEAST_ALIKE)[of])
        if len(known):
            of = of[known]
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            shares = np.add.reduceat(self._weights[at[known]] * weight[known, None], starts, axis=0)
            shares[shares < LEAST_ALIKE] = 0
            found[of[starts]] = shares * shares * shares  # a polynomial of the kernel: half-alike words count little
        return found


class Model(NamedTuple):
    """What the classifier learned: landmarks and their weights, then those of a document's features."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    document: tuple[float, ...] = ()


class WordScores:
    """How toxic words are; they are scored when first met and forgotten when there are too many.

    ``toxic`` has the words that score more than LEAST_SCORE, and by how much.
    """

    def __init__(self, model: Model):
        self._known: set[str] = set()
        self.toxic: dict[str, float] = {}
        self._landmarks, self._weights = Landmarks(model.landmarks), np.array(model.weights, np.float32)

    def learn(self, words: set[str]) -> None:
        if len(self._known) > _REMEMBERED:
            self._known.clear()
            self.toxic.clear()
        new = list(words - self._known)
        self._known.update(new)
        for at in range(0, len(new), _BATCH):
            batch = new[at : at + _BATCH]
            pieces = [pieces_of(word) for word in batch]
            scores = self._landmarks.alike([piece for found in pieces for piece in found]) @ self._weights
            starts = np.cumsum([0] + [len(found) for found in pieces[:-1]])
            best = np.maximum.reduceat(scores, starts) - LEAST_SCORE
            self.toxic.update((batch[i], float(best[i])) for i in np.flatnonzero(best > 0))


def pieces_of(word: str) -> list[str]:
    """A word without marks; very long ones in overlapping pieces."""
    letters = word if word.isalnum() else _MARKS.sub("", word)
    if len(letters) <= _PIECE:
        return [letters]
    return [letters[at : at + _PIECE] for at in range(0, max(len(letters) - _PIECE // 2, 1), _PIECE // 2)]


@lru_cache(2)
def word_scores(model: Model) -> WordScores:
    """One table of scores for all tasks that a Python worker runs."""
    return WordScores(model)


def document_features(words: list[list[str]], scores: WordScores) -> list[float]:
    """The most toxic of a document's sentences, all of them together, and how much of the text they make up."""
    toxic = {word: scores.toxic[word] for word in scores.toxic.keys() & set().union(*words)}
    found = [sum(toxic[word] for word in toxic.keys() & sentence) for sentence in words] if toxic else []
    total, n = sum(found), sum(map(len, words))
    return [max(found, default=0.0), np.log(0.05 + total), np.log1p(n), 50 * total / (n + 20)]


def distinct_landmarks(candidates: list[str], n: int) -> list[str]:
    """The first ``n`` candidates that don't resemble one before them."""
    if not candidates:
        return []
    alike, near, taken = Landmarks(tuple(candidates)).alike(candidates), np.zeros(len(candidates)), []
    for i, word in enumerate(candidates):
        if len(taken) < n and near[i] < MOST_ALIKE**3:
            taken.append(word)
            near = np.maximum(near, alike[i])
    return taken


def fit_svm(x: np.ndarray, toxic: np.ndarray, ridge: float = 10.0, steps: int = 40) -> np.ndarray:
    """Weights of a support vector machine with squared hinge loss, both classes counting the same."""
    x, y = np.hstack([x, np.ones((len(x), 1), np.float32)]), np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, len(y) / (2 * toxic.sum()), len(y) / (2 * (~toxic).sum()))
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        short = 1 - y * (x @ weights)
        inside = short > 0
        part, pull = x[inside], cost[inside]
        slope = penalty @ weights - part.T @ (pull * y[inside] * short[inside])
        step = np.linalg.solve(penalty + (part * pull[:, None]).T @ part, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1]


def find_landmarks(known: DataFrame) -> tuple[str, ...]:
    """Beginnings of words that set toxic documents apart, and the most frequent ones of clean documents."""

    def count(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter()
        for rows in arrivals:
            for text, toxic in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                words = {_MARKS.sub("", word) for sentence in sentences(text) for word in sentence}
                held[toxic].update({word[:end] for word in words for end in range(min(4, len(word)), min(len(word), 12) + 1)})
        stems = [*(held[0].keys() | held[1].keys()) - {""}]
        counts = [pa.array([c[stem] for stem in stems], pa.int64()) for c in held]
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *counts], ["stem", "clean", "toxic"])

    stems = known.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    stems = settled(stems)
    documents = known.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (documents.clean + 1) / (documents.toxic + 1))
    telling = stems.where("toxic > 0").orderBy((F.col("toxic") * odds).desc(), F.length("stem").desc(), "stem").limit(10 * LANDMARKS)
    common = stems.orderBy(F.desc("clean"), "stem").limit(10 * LANDMARKS)
    toxic, clean = (distinct_landmarks([row.stem for row in rows.select("stem").collect()], LANDMARKS) for rows in (telling, common))
    return (*toxic, *(stem for stem in clean if stem not in toxic))


def train(known: DataFrame) -> Model | None:
    """Learns from ``known`` (text, toxic); None without both toxic and clean documents."""
    if known.select("toxic").distinct().count() < 2:
        return None
    landmarks = find_landmarks(known)

    def measure(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = Landmarks(landmarks)
        for rows in arrivals:
            for text, toxic in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                found = [[piece for word in words for piece in pieces_of(word)] for words in sentences(text)]
                picked = [found[i] for i in np.random.default_rng(len(text)).permutation(len(found))[:TRAINING_SENTENCES]]
                sums = np.zeros((len(picked), len(landmarks)), np.float32)
                places = [(i, word) for i, words in enumerate(picked) for word in words]
                for at in range(0, len(places), _BATCH):
                    of, words = zip(*places[at : at + _BATCH])
                    np.add.at(sums, list(of), compared.alike(list(words)))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in sums], pa.binary()), pa.array([toxic] * len(sums), pa.int32())], ["x", "toxic"])

    rows = known.mapInArrow(measure, "x binary, toxic int").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, len(landmarks))
    toxic = rows["toxic"].to_numpy() == 1
    if not 0 < toxic.sum() < len(toxic):
        return None
    model = Model(landmarks, tuple(fit_svm(x, toxic).tolist()))
    rows = known.mapInArrow(_featured(model), "toxic int, features array<double>").toArrow()
    features = np.array(rows["features"].to_pylist())
    return model._replace(document=tuple(fit_logistic(features, rows["toxic"].to_numpy() == 1, 1.0).tolist()))


def _featured(model: Model):
    """Replaces the first column, a text, by the document's features as the last one."""

    def measure(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = word_scores(model)
        for rows in arrivals:
            found = []
            for at in range(0, rows.num_rows, _TEXTS):
                texts = [sentences(text) for text in rows.column(0).slice(at, _TEXTS).to_pylist()]
                scores.learn(set().union(*chain.from_iterable(texts)))
                found += [document_features(text, scores) for text in texts]
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(found, pa.list_(pa.float64()))], [*rows.schema.names[1:], "features"])

    return measure


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the probability that it is toxic, from its text alone.

    Learns from ``labels`` (the id column and ``toxic``, 1 or 0), of which TRAINING_ROWS at most are
    picked by a hash of the id.  Null and empty texts are scored as texts without words.  Repeated
    rows are returned as often as they come.  Without both toxic and clean labels all scores are 0.
    """
    picked = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    picked = picked.orderBy(F.xxhash64("id"), "toxic").limit(TRAINING_ROWS)
    texts = docs.select(whole_text(text_col).alias("text"), F.col(id_col).alias("id"))
    model = train(settled(texts.join(F.broadcast(picked), "id").select("text", "toxic").repartition(TRAINING_PARTITIONS)))
    if model is None:
        return docs.select(id_col, F.lit(0.0).alias("score"))
    id_type = docs.schema[id_col].dataType.simpleString()
    *weights, base = model.document
    odds = sum((F.col("features")[k] * w for k, w in enumerate(weights)), F.lit(base))
    found = texts.mapInArrow(_featured(model), f"id {id_type}, features array<double>")
    return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-odds))).alias("score"))
