"""Byte-level BPE encoding and decoding.

Every distinct word is encoded once for a worker, by ranked merges over its bytes; a text's ids
are those of its words.  Decoding concatenates the pieces that the ids stand for, in Spark
expressions with a literal table of the pieces.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.segments import LONG_SEGMENT, REMEMBERED, parts
from tierflow.llm.tables import whole_text

#: How texts are split before merging; each match is encoded by itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes from which a word is merged with a heap instead of a list.
LONG_WORD = 300
_NONE = 1 << 31


def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the adjacent pair of the lowest rank is joined, the first of equals, until none is a token."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], _NONE) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) < _NONE:
        at = pairs.index(best)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], _NONE)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], _NONE)
    return [ranks[part] for part in parts]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """What :func:`merge` returns, in n log n steps for n bytes, as a long run without white space needs."""
    size = len(word)
    end = [*range(1, size + 1), size]  # where the part that starts here ends; 0 once it is joined to another
    before = list(range(-1, size))  # where the part before this one starts
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not middle or middle == size or end[middle] != stop:
            continue  # one of the two has been joined to another part since
        end[start], end[middle], before[stop] = stop, 0, start
        around = [(before[start], stop)] if start else []
        if stop < size:
            around.append((start, end[stop]))
        for first, last in around:
            if (rank := ranks.get(word[first:last])) is not None:
                heappush(pairs, (rank, first, last))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : end[start]]])
        start = end[start]
    return ids


class _Words(dict):
    """Ids of words as bytes, found when first asked for; the first and shorter ones are remembered."""

    def __init__(self, ranks_path: str):
        self._ranks = load_ranks(ranks_path)

    def __missing__(self, word: str) -> bytes:
        ids = array("i", merge(word.encode(), self._ranks)).tobytes()
        if len(self) < REMEMBERED and len(word) <= LONG_SEGMENT:
            self[word] = ids
        return ids


@cache
def _words(ranks_path: str) -> _Words:
    """One memory for all tasks that a Python worker runs."""
    return _Words(ranks_path)


def tokenize(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Adds ``ids`` (array of int) to ``docs``; a null or empty text has none.

    Every worker must see the file at ``ranks_path``.  Repeated rows are kept as they are.
    """

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, split = _words(ranks_path), regex.compile(SPLIT).findall
        for texts in batches:
            ids = [b"".join(words[word] for part in parts(text.as_py()) for word in split(part)) for text in texts]
            ends = np.cumsum([0, *(len(own) // 4 for own in ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.withColumn("ids", ids_of(whole_text(text_col)))


def _literal(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), use)[0]


def _joined(ids: Column, pieces: list[bytes]) -> Column:
    """The pieces that ``ids`` stand for, one after the other, as binary."""
    digits = _literal([piece.hex() for piece in pieces], "array<string>")
    return _with(digits, lambda known: F.unhex(F.array_join(F.transform(ids, lambda i: F.get(known, i)), "")))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``ids`` stand for."""
    return _joined(ids, _by_id(ranks))


def packed_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return _joined(ids, [i.to_bytes(4, "little") for i in range(len(_by_id(ranks)))])


def _by_id(ranks: dict[bytes, int]) -> list[bytes]:
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return pieces
