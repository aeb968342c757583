"""Drop lines that many documents share, by probing a minimal perfect hash.

Distinct lines are counted once, as 64-bit hashes. Those found in enough
documents go into a sharded minimal perfect hash (levels of bit arrays, after
Limasset et al., 2017), which gives each line a slot in two compact arrays:
its fingerprint, which turns away lines that were never indexed, and its
number of documents. Documents probe the arrays where they are, so neither
their text nor their lines are shuffled or joined, and a line that a third
of all documents share costs no more than any other.

The arrays reach the tasks in blocks of at most ``BLOCK_KEYS`` lines (about
60 MB); a larger index takes one pass over the documents per block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from marketlens.llm.batches import extend, extended, portions, utf8
from marketlens.session import materialize

SHARD_KEYS = 250_000
BLOCK_KEYS = 4_000_000
EMPTY = xxhash.xxh64_intdigest(b"")


def line_hashes(text: bytes) -> np.ndarray:
    """A hash per line; case of A-Z and white space at both ends do not count."""
    return np.array([xxhash.xxh64_intdigest(line.strip()) for line in text.lower().split(b"\n")], dtype=np.uint64)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key falls among the ``size`` bits of a level (a 64-bit finaliser, salted by level)."""
    mixed = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)


class PerfectHash:
    """A slot from 0 to n - 1 for each of n distinct keys; any other key gets some slot or -1."""

    def __init__(self, keys: np.ndarray):
        self.sizes, words = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = _positions(keys, len(self.sizes), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            keys = keys[~alone[at]]
        self.words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _positions(keys[left], level, size)
            word, bit = start + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            here = (self.words[word] >> bit & np.uint64(1)).astype(bool)
            below = self.words[word[here]] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            found[left[here]] = self.before[word[here]] + np.bitwise_count(below)
            left, start = left[~here], start + size // 64
        return found


class LineCounts:
    """Fingerprint and document count of each line in one shard, in the order of its perfect hash."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.hash = PerfectHash(keys)
        at = self.hash.slots(keys)
        self.fingerprints, self.counts = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint32)
        self.fingerprints[at], self.counts[at] = keys, np.minimum(counts, 2**32 - 1)

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """The number of documents that hold each line, 0 for lines outside this shard."""
        at = self.hash.slots(keys)
        known = at >= 0
        known[known] = self.fingerprints[at[known]] == keys[known]
        return np.where(known, self.counts[at], 0)


def _count_lines(text: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text):
            each = [np.unique(line_hashes(value)) for value in utf8(batch, text)]
            keys, n = np.unique(np.concatenate(each), return_counts=True)
            yield pa.RecordBatch.from_pydict({"line": keys.view(np.int64), "n": n})

    return count


def shared_lines(docs: DataFrame, min_docs: int, text: str = "text") -> DataFrame:
    """``line`` (hash) and ``n`` (documents) of every line but the empty one in at least ``min_docs`` documents."""
    counted = docs.select(text).mapInArrow(_count_lines(text), "line long, n long").groupBy("line").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_docs) & (F.col("line") != int(np.uint64(EMPTY).view(np.int64))))


def _index_shards(pairs: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its number and its pickled :class:`LineCounts`."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        counts = LineCounts(group["line"].to_numpy().view(np.uint64), group["n"].to_numpy())
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "counts": [pickle.dumps(counts)]})

    sharded = pairs.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInPandas(build, "shard int, counts binary")


def _drop_lines(text: str, shards: int, block, first: bool):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[int, LineCounts] = {shard: pickle.loads(counts) for shard, counts in block.value}
        for batch in portions(batches, text):
            texts = utf8(batch, text)
            hashes = [line_hashes(value) for value in texts]
            ends = np.cumsum([len(x) for x in hashes])
            every = np.concatenate(hashes)
            shard_of, found = every.view(np.int64) % shards, np.zeros(len(every), np.int64)
            for shard, counts in index.items():
                here = np.flatnonzero(shard_of == shard)
                found[here] = counts.documents(every[here])
            kept, dropped = [], []
            for value, gone in zip(texts, np.split(found > 0, ends[:-1])):
                dropped.append(int(gone.sum()))
                kept.append(b"\n".join([line for line, out in zip(value.split(b"\n"), gone) if not out]) if dropped[-1] else value)
            counted = {"n_lines": pa.array([len(x) for x in hashes], pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            if not first:
                counted = {"n_lines": batch.column("n_lines"), "n_dropped": pa.array(np.array(dropped, np.int64) + batch.column("n_dropped").to_numpy())}
            yield extend(batch, {text: pa.array(kept, pa.binary()).cast(pa.string())} | counted)

    return drop


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, text: str = "text") -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents hold.

    Adds ``n_lines`` (before) and ``n_dropped``. Lines end at ``\\n``; they are
    compared with white space stripped from both ends and A-Z in lower case.
    Empty lines always stay. A null or empty text is one empty line and comes
    back empty; a text that loses all its lines becomes empty. Repeated rows
    count as documents of their own. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    pairs = materialize(spark, shared_lines(docs, min_docs, text), "shared-lines")
    shards = -(-pairs.count() // SHARD_KEYS) or 1
    index = materialize(spark, _index_shards(pairs, shards), "line-index")
    schema = extended(docs.schema, {text: StringType(), "n_lines": LongType(), "n_dropped": LongType()})
    width = BLOCK_KEYS // SHARD_KEYS
    for start in range(0, shards, width):
        block = spark.sparkContext.broadcast([(row.shard, bytes(row.counts)) for row in index.where(F.col("shard").between(start, start + width - 1)).collect()])
        docs = docs.mapInArrow(_drop_lines(text, shards, block, start == 0), schema)
        if start + width < shards:
            docs = materialize(spark, docs, "fewer-lines")
    return docs
