"""Byte-level BPE encoding of whole texts, with the ids of frequent words kept at hand.

The vocabulary's split pattern never lets a pre-token go on past white space that follows a
visible character. A text can therefore be cut there into stretches, each encoded by itself. Short
stretches repeat and come from a cache; the tokenizer's merges only run on new ones.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
# White space as the split pattern has it: Python's, without the separators U+001C to U+001F.
_STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_LONGEST_KEPT = 12
_MOST_KEPT = 700_000


def _byte_letters() -> str:
    """The printable letters that stand for the bytes 0 to 255 in the vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


class _Packed(dict):
    """Each id as a little-endian unsigned 32-bit integer."""

    def __missing__(self, token_id: int) -> bytes:
        packed = self[token_id] = struct.pack("<I", token_id)
        return packed


_PACKED = _Packed()


class _Kept(dict):
    """Ids by text; computes what is missing, keeps short texts and starts anew when full."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, text: str) -> bytes:
        ids = self._compute(text)
        if len(text) <= _LONGEST_KEPT:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[text] = ids
        return ids


class Encoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library, without special tokens."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(tokenizer_file).model
        self._letters = _byte_letters()
        self._pre_tokens = _Kept(self._merge)
        self._stretches = _Kept(self._split)

    def _merge(self, pre_token: str) -> bytes:
        letters, _ = codecs.charmap_decode(pre_token.encode(), "strict", self._letters)
        return b"".join([_PACKED[token.id] for token in self._model.tokenize(letters)])

    def _split(self, stretch: str) -> bytes:
        if stretch[stretch.startswith(" ") :].isalpha():
            return self._merge(stretch)
        return b"".join([self._pre_tokens[part] for part in _PRE_TOKEN.findall(stretch)])

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        flat = text.replace("\n", " ")
        if flat.isprintable() and "  " not in flat:  # single spaces and line ends are the only white space
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        else:
            parts = _STRETCH.findall(text)
        stretches, known = self._stretches, self._stretches.get
        return b"".join([known(part) or stretches[part] for part in parts])


@functools.cache
def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this Python process, so that later tasks find its cache filled."""
    return Encoder(tokenizer_file)


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``docs`` has the name, in capitals or not."""
    taken = {column.lower() for column in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of ``text``, one row at least.

    A slice bounds what a task holds in Python, however long the texts of a batch are.
    """
    for batch in batches:
        first = total = 0
        for row, length in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
            if row > first and total + length > size:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += length
        if first < batch.num_rows:
            yield batch.slice(first)
