"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The vocabulary (token bytes and merge ranks) is written out directly as a
sentencepiece BPE model: every byte becomes one printable character, a
token's score is its negated rank, and normalisation is switched off. Such
a model merges pairs in rank order, as byte-level BPE does. Texts are first
split by the vocabulary's pattern and each part is encoded on its own;
decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from marketlens.llm.batches import extend, extended, portions, utf8

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of texts whose ids a task remembers before it starts anew.
REMEMBERED = 150_000
#: Ids that are decoded at once; longer lists are decoded in pieces.
DECODED = 200_000


def read_ranks(data: bytes) -> list[bytes]:
    """Token bytes in rank order, from lines of a base64 token and its rank."""
    pairs = [line.split() for line in data.splitlines() if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> str:
    """One printable character for each byte: itself where it is printable Latin-1, else the next one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | bytes | float) -> bytes:
    """A protocol-buffer field: integers as varints, floats as 32 bits, bytes with their length."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of ``tokens``; the last id is for unknown characters."""
    shown = byte_characters()
    pieces = [_field(1, token.decode("latin-1").translate(dict(enumerate(shown))).encode()) + _field(2, -float(rank)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))  # type BPE, size, id of <unk>
    trainer += b"".join(_field(number, 2**64 - 1) for number in (41, 42, 43))  # no <s>, </s> or <pad>
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no dummy prefix, no changes to spaces
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class Runs:
    """Runs of numbers end to end in one array: run i is ``values[starts[i]:starts[i + 1]]``."""

    def __init__(self, runs: list, kind: type):
        self.starts = np.concatenate([[0], np.cumsum([len(run) for run in runs], dtype=np.int64)])
        self.values = np.fromiter(chain.from_iterable(runs), kind, self.starts[-1])

    def add(self, more: Runs) -> None:
        self.starts = np.concatenate([self.starts, more.starts[1:] + self.starts[-1]])
        self.values = np.concatenate([self.values, more.values])

    def pick(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs ``which`` end to end, and where each of them ends."""
        lengths = self.starts[which + 1] - self.starts[which]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[which] - (ends - lengths), lengths)
        return self.values[np.arange(len(shift)) + shift], ends


def _list_offsets(ends: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Offsets of rows that are made of ``lengths`` runs each, from the ends of all runs."""
    return np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])].astype(np.int32)


class ByteBPE:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.shown = dict(enumerate(byte_characters()))
        self.split = regex.compile(PATTERN).findall
        self._forget()

    @cached_property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))

    @cached_property
    def whole(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def spelled(self) -> Runs:
        return Runs(self.tokens, np.uint8)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = Runs([], np.int32)

    def _merge(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part; a part that is a token as a whole is that token."""
        data = [part.encode() for part in parts]
        ids = self.model.encode([x.decode("latin-1").translate(self.shown) for x in data], num_threads=1)
        return [[self.whole[x]] if x in self.whole else found for x, found in zip(data, ids)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text; parts met before are looked up, new ones merged all at once."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED or len(self.ids.values) > 8 * REMEMBERED:
            self._forget()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids.add(Runs(self._merge(new), np.int32))
        lengths = [len(parts) for parts in split]
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(lengths))
        ids, ends = self.ids.pick(which)
        return pa.ListArray.from_arrays(pa.array(_list_offsets(ends, lengths)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids, none for a null list."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        which = ids.flatten().to_numpy()
        ends = np.cumsum(np.diff(self.spelled.starts)[which])
        pieces = [self.spelled.pick(which[start : start + DECODED])[0] for start in range(0, len(which), DECODED)]
        data = np.concatenate([np.empty(0, np.uint8), *pieces])
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(_list_offsets(ends, lengths)), pa.py_buffer(data)])


@cache
def _codec(ranks: bytes) -> ByteBPE:
    return ByteBPE(read_ranks(ranks))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds ``ids``, the token ids of each whole text; a null or empty text has none.

    ``ranks`` is the content of a rank file: a line per token with its bytes in
    base64 and its rank. Text that looks like a special token is ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in portions(batches, text, 2_000_000):
            yield extend(batch, {ids: codec.encode([value.decode() for value in utf8(batch, text)])})

    return docs.mapInArrow(run, extended(docs.schema, {ids: ArrayType(IntegerType())}))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for; null ids decode to no bytes.

    An id outside the vocabulary is an error, as it stands for no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in portions(batches, ids, DECODED):
            yield extend(batch, {decoded: codec.decode(batch.column(ids))})

    return encoded.mapInArrow(run, extended(encoded.schema, {decoded: BinaryType()}))
