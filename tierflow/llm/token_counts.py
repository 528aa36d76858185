"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.segments import encoder, length, with_space
from tierflow.llm.tables import whole_text


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``.

    Only lengths leave the Arrow function.  Inside it, texts are encoded in batches of equal
    size, whatever their number, and longer texts are cut at safe boundaries.  A null or
    empty text counts 0 bytes and 0 tokens; repeated rows and null ids are kept as they are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths_of = encoder(tokenizer_path, with_space, length)
        for rows in arrivals:
            totals = [0] * rows.num_rows
            for i, lengths in lengths_of.encode(rows.column(2).to_pylist()):
                totals[i] += sum(lengths)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    texts = docs.select(
        F.col(id_col).alias("id"), F.octet_length(whole_text(text_col)).cast("long").alias("n_bytes"), whole_text(text_col).alias("text")
    )
    return texts.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
