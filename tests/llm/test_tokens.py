import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import byte_pairs, packing, segments, token_counts

# Made up to hold what tokenizers treat specially.
TEXTS = [
    None,
    "",
    "   ",
    "Hello world, it's fine.",
    "a  b\t\n c  d\x1ce　 f \x85 g",
    "ends in space  ",
    "<|endoftext|> x <|endoftext|>y  <|startoftext|>",
    "Éá ŒUVRE İstanbul ΑΣ 東京 12345 👍🏽!!",
    "word " * 700 + "x" * 500,
    "word " * 700 + "x" * 500,
]


@pytest.fixture
def docs(spark):
    rows = [(i, text, "n") for i, text in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_those_of_whole_texts(docs):
    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    for row in token_counts.count_tokens(docs, file("byte_bpe_50k.json")).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_long_texts_are_cut_only_at_safe_places():
    text = "some words \n\n here,  and more\t" * 50
    parts = list(segments.parts(text, 100))
    assert "".join(parts) == text and len(parts) > 5
    assert all(part[0].isspace() and not before[-1].isspace() for before, part in zip(parts, parts[1:]))


def test_pieces_hold_every_token_once_and_leave_no_gaps(docs):
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    pieces = packing.pack(docs.repartition(3), file("word_bpe_49k.json"), end_id=2, length=64).toPandas()
    for doc_id, own in pieces.dropna(subset="doc_id").groupby("doc_id"):
        expected = [*tokenizer.encode(TEXTS[int(doc_id)] or "", add_special_tokens=False).ids, 2]
        own = own.sort_values("start")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == expected
        assert set(own["doc_tokens"]) == {len(expected)}
    pieces["length"] = pieces["ids"].str.len() // 4
    pieces = pieces.sort_values(["sequence_id", "offset"])
    place = pieces["sequence_id"] * 64 + pieces["offset"]
    assert place.tolist() == (pieces["length"].cumsum() - pieces["length"]).tolist()
    assert (pieces["offset"] + pieces["length"]).max() <= 64


def test_an_empty_table_gives_no_pieces(docs):
    assert packing.pack(docs.where("false"), file("word_bpe_49k.json"), end_id=2).count() == 0


def test_byte_pairs_equal_the_librarys_and_decode_to_the_text(docs):
    path = file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.load_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.tokenize(docs.drop("ids"), path)
    packed = F.crc32(byte_pairs.packed_ids(F.col("ids"), ranks)).alias("crc")
    for row in encoded.select("doc_id", "ids", packed, F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded")).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert row.crc == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        assert row.decoded == hashlib.sha256(text.encode()).hexdigest()


def test_long_words_merge_as_short_ones_do():
    ranks = byte_pairs.load_ranks(file("byte_bpe_multi_50k.tiktoken"))
    for word in (b"x" * 299, b"antidisestablishmentarianism" * 10, "東京都".encode() * 20, b"ab"):
        assert byte_pairs.merge_long(word, ranks) == byte_pairs.merge(word, ranks)
