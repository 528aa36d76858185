"""Tokenizing by distinct segments.

A byte-pair tokenizer never joins characters across a place where white space follows other
text, so a text can be cut there, each distinct segment encoded once, and the results put
together again.  Natural text repeats its words, which makes this several times faster than
encoding whole texts, and it bounds the memory that one long text takes.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any

#: The characters with Unicode's White_Space property.
_WHITE = " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SEGMENT = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_BOUNDARY = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")

_SEPARATORS = "\x1c\x1d\x1e\x1f"  # str.split() cuts at these, too, though they are not White_Space

#: Characters that are encoded together, and the segments a worker remembers at most.
BATCH_CHARS = 2_000_000
REMEMBERED = 600_000
LONG_SEGMENT = 40


def with_space(text: str) -> list[str]:
    """Words with the white space before them."""
    return _SEGMENT.findall(text)


def without_space(text: str) -> list[str]:
    """Words alone, for tokenizers that drop white space."""
    return with_space(text) if any(c in text for c in _SEPARATORS) else text.split()


def parts(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """Cuts ``text`` into parts of about ``size`` characters, only at segment boundaries."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def batches(texts: Iterable[str], size: int = BATCH_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Groups of (index of the text, part of it) holding about ``size`` characters each."""
    batch, held = [], 0
    for i, text in enumerate(texts):
        for part in parts(text, size):
            batch.append((i, part))
            held += len(part)
            if held >= size:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch


class SegmentEncoder:
    """Applies a tokenizer file to texts; ``value`` says what to keep of each encoded segment.

    Fits tokenizers that put no space before a text and whose splitting pattern starts a new
    piece at white space, as the byte-level and the word-end kinds do.  Special strings inside
    texts become special tokens, as the tokenizers library does by default.

    The first segments seen are remembered, which takes in the frequent ones; the others are
    forgotten after their batch, so memory stays bounded.
    """

    def __init__(self, tokenizer_path: str, segments: Callable[[str], list[str]], value: Callable[[Any], Any]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._segments = segments
        self._value = value
        self._known: dict[str, Any] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, list[Any]]]:
        """(Index of the text, values of its next segments), one or more times for each text."""
        known = self._known
        for batch in batches(texts):
            segments = [self._segments(part) for _, part in batch]
            new = list(set().union(*segments).difference(known))
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            room = REMEMBERED - len(known)
            known.update(zip(new, map(self._value, encoded)))
            for (i, _), found in zip(batch, segments):
                yield i, list(map(known.__getitem__, found))
            for k, segment in enumerate(new):
                if k >= room or len(segment) > LONG_SEGMENT:
                    del known[segment]


def vocabulary_size(tokenizer_path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path).get_vocab_size()


def length(encoded: Any) -> int:
    return len(encoded)


def ids_16(encoded: Any) -> bytes:
    """Ids as little-endian unsigned 16-bit integers."""
    return struct.pack(f"<{len(encoded)}H", *encoded.ids)


def ids_32(encoded: Any) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(encoded)}I", *encoded.ids)


@cache
def encoder(tokenizer_path: str, segments: Callable[[str], list[str]], value: Callable[[Any], Any]) -> SegmentEncoder:
    """One encoder for all tasks that a Python worker runs, so that later ones find its segments."""
    return SegmentEncoder(tokenizer_path, segments, value)
