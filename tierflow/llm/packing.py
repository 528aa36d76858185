"""Packing tokenized documents into training sequences of one length.

All documents are taken as one long row of tokens, which is cut every ``length`` tokens, so
only the very last sequence needs padding.  Where a document lies in that row follows from two
prefix sums: one within each partition while it is tokenized, one over the partitions' totals.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.segments import encoder, ids_16, ids_32, vocabulary_size, without_space
from tierflow.llm.tables import settled, whole_text

_ROWS_OUT = 2_000


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, part, start, n_ids, ids): a document's token ids and its place within its partition.

    Fits tokenizers that drop white space.  Ids take two bytes each where the vocabulary allows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    short = max(vocabulary_size(tokenizer_path), end_id + 1) <= 1 << 16
    end = struct.pack("<H" if short else "<I", end_id)

    def encode(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        ids_of = encoder(tokenizer_path, without_space, ids_16 if short else ids_32)
        for rows in arrivals:
            ids = [[] for _ in range(rows.num_rows)]
            for i, found in ids_of.encode(rows.column(1).to_pylist()):
                ids[i].append(b"".join(found))
            ids = [b"".join(found) + end for found in ids]
            lengths = np.array([len(x) // len(end) for x in ids], np.int64)
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(lengths), pa.array(ids, pa.binary())],
                ["id", "part", "start", "n_ids", "ids"],
            )

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(encode, f"id {id_type}, part int, start long, n_ids long, ids binary")


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens without gaps.

    Returns a row for each piece: the document's id, ``start`` (its tokens before the piece),
    ``ids`` (the piece's token ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece starts in its sequence).  Each document
    ends with ``end_id``, so a null or empty text is the one token ``end_id``.  Repeated rows
    are packed each for itself; an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    placed = settled(tokenized(docs, tokenizer_path, end_id, id_col, text_col))
    totals = placed.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One short row for each partition of the input: small enough to send everywhere.
    offsets = F.broadcast(totals.select("part", before.alias("before")))

    def cut(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrivals:
            for at in range(0, rows.num_rows, _ROWS_OUT):
                yield _cut(rows.slice(at, _ROWS_OUT), length)

    return (
        placed.join(offsets, "part")
        .select("id", (F.col("before") + F.col("start")).alias("start"), "n_ids", "ids")
        .mapInArrow(cut, f"id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )


def _cut(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cuts documents at every multiple of ``length`` in the row of all tokens."""
    source, starts, pieces, totals, sequences, offsets = [], [], [], [], [], []
    for i, (first, n, ids) in enumerate(zip(*(rows.column(k).to_pylist() for k in (1, 2, 3)))):
        wide = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
        at = 0
        while at < n:
            sequence, offset = divmod(first + at, length)
            upto = min(n, at + length - offset)
            source.append(i)
            starts.append(at)
            pieces.append(wide[at:upto].tobytes())
            totals.append(n)
            sequences.append(sequence)
            offsets.append(offset)
            at = upto
    return pa.RecordBatch.from_arrays(
        [
            rows.column(0).take(pa.array(source, pa.int64())),
            pa.array(starts, pa.int64()),
            pa.array(pieces, pa.binary()),
            pa.array(totals, pa.int64()),
            pa.array(sequences, pa.int64()),
            pa.array(offsets, pa.int64()),
        ],
        ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
    )
