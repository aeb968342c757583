"""Near-duplicate documents by SimHash fingerprints, linked with vantage-point trees.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. Documents link where their fingerprints differ in few bits, and
everything reachable over links is one group.

Links are found among distinct fingerprints only, so exact copies cost
nothing. A vantage-point tree splits a set by Hamming distance to one of its
members: near ones go left, far ones right. By the triangle inequality two
fingerprints within r bits can only be parted if the near one lies less than
r bits from the border, so just those are also looked up on the far side.
Distances are taken over each half of the bits in turn: of two fingerprints
that differ in r bits, one half differs in r / 2 at most, and the narrower
border prunes far better. The upper levels of each tree deal the
fingerprints out to shards; tasks grow the rest and compare all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlens.llm.batches import extend, extended, portions, utf8
from marketlens.llm.components import connected_components
from marketlens.session import materialize

#: Fingerprints that shape the shards (about), those aimed at in a shard, and those compared without a further split.
SAMPLE, SHARD, LEAF = 200_000, 20_000, 1_000
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))


def fingerprint(text: bytes, width: int) -> int:
    """The 64-bit majority over XXH64 hashes (seed 42) of all shingles of ``width`` words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    ones = sum(
        np.unpackbits(hashes[i : i + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, n, 50_000)
    )
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int, text: str = "text") -> DataFrame:
    """Adds ``fingerprint`` as a long with the fingerprint's 64 bits; white space separates words, A-Z count as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text):
            found = np.array([fingerprint(value, width) for value in utf8(batch, text)], np.uint64)
            yield extend(batch, {"fingerprint": pa.array(found.view(np.int64))})

    return docs.mapInArrow(run, extended(docs.schema, {"fingerprint": LongType()}))


def _split(prints: np.ndarray, half: np.uint64, border: int) -> tuple[np.uint64, int] | None:
    """A vantage point and its distance limit for the near side, with few fingerprints at the border; None if none parts them."""
    best = None
    for vantage in prints[:: max(1, len(prints) // 8)][:8] & half:
        far = np.bitwise_count((prints & half) ^ vantage)
        limit = int(np.median(far))
        near, edge = np.mean(far < limit), np.mean((far >= limit - border) & (far < limit + border))
        if 0.2 <= near <= 0.8 and edge < 0.8 and (best is None or edge < best[0]):
            best = edge, vantage, limit
    return best and best[1:]


def _sides(prints: np.ndarray, half: np.uint64, vantage: np.uint64, limit: int, border: int):
    """Masks: members of the near side, visitors that may have links on the near side, and on the far side."""
    far = np.bitwise_count((prints & half) ^ vantage).astype(np.int64)
    return far < limit, far < limit + border, far >= limit - border


class Groups:
    """Groups of the numbers below n, each under its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(self.root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def link_close(prints: np.ndarray, members: np.ndarray, visitors: np.ndarray, half: np.uint64, bits: int, groups: Groups) -> None:
    """Links all members within ``bits`` of each other or of a visitor, if they differ in ``bits // 2`` of the half at most.

    Members and visitors are positions in ``prints``; visitors aren't compared with each other.
    """
    border = bits // 2
    cut = _split(prints[members], half, border) if len(members) > LEAF else None
    if cut:
        near, _, guest_far = _sides(prints[members], half, *cut, border)
        _, to_near, to_far = _sides(prints[visitors], half, *cut, border)
        link_close(prints, members[near], visitors[to_near], half, bits, groups)
        link_close(prints, members[~near], np.concatenate([visitors[to_far], members[near & guest_far]]), half, bits, groups)
        return
    others = np.concatenate([members, visitors])
    for i in range(0, len(members), 500):
        for j in range(0, len(others), 4000):
            mine, theirs = members[i : i + 500], others[j : j + 4000]
            a, b = np.nonzero(np.bitwise_count(prints[mine][:, None] ^ prints[theirs]) <= bits)
            if (mine[a] != theirs[b]).any():
                groups.link(mine[a], theirs[b])


def _shard_tree(sample: np.ndarray, total: int, half: np.uint64, border: int) -> list:
    """Nested [vantage, limit, near, far] lists down to where about SHARD of ``total`` fingerprints remain."""
    cut = _split(sample, half, border) if total > SHARD and len(sample) > 8 else None
    if not cut:
        return []
    near = _sides(sample, half, *cut, border)[0]
    parts = [(x, total * len(x) // len(sample)) for x in (sample[near], sample[~near])]
    return [*cut, *(_shard_tree(x, n, half, border) for x, n in parts)]


def _deal(prints: np.ndarray, tree: list, half: np.uint64, border: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The members and visitors (as positions) of every shard, under the shard's path through the tree."""
    stack = [("", tree, np.arange(len(prints)), np.arange(0))]
    while stack:
        path, node, members, visitors = stack.pop()
        if not node:
            yield path, members, visitors
            continue
        vantage, limit, left, right = node
        near, _, guest_far = _sides(prints[members], half, vantage, limit, border)
        _, to_near, to_far = _sides(prints[visitors], half, vantage, limit, border)
        stack.append((path + "0", left, members[near], visitors[to_near]))
        stack.append((path + "1", right, members[~near], np.concatenate([visitors[to_far], members[near & guest_far]])))


def close_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` (smaller first) that connect every two rows of ``distinct`` within ``bits`` of each other.

    ``distinct`` has unique fingerprints and an ``id`` for each. A shard
    returns one link for each row that it connects, not every close pair.
    """
    total, border = distinct.count(), bits // 2
    spread = F.pmod(F.xxhash64("fingerprint"), F.lit(-(-total // SAMPLE) or 1)) == 0
    sample = distinct.where(spread).select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    trees = [_shard_tree(sample, total, half, border) for half in HALVES]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, ids = (batch.column(name).to_numpy() for name in ("fingerprint", "id"))
            for number, (half, tree) in enumerate(zip(HALVES, trees)):
                for path, members, visitors in _deal(prints.view(np.uint64), tree, half, border):
                    rows = np.concatenate([members, visitors])
                    shard = pa.array([f"{number}{path}"]).take(pa.array(np.zeros(len(rows), np.int32)))
                    yield pa.RecordBatch.from_pydict({"shard": shard, "fingerprint": prints[rows], "id": ids[rows], "member": np.arange(len(rows)) < len(members)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        groups, half = Groups(len(shard)), HALVES[int(shard["shard"].iloc[0][0])]
        member, ids = shard["member"].to_numpy(bool), shard["id"].to_numpy()
        link_close(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), np.flatnonzero(member), np.flatnonzero(~member), half, bits, groups)
        linked = groups.root != np.arange(len(shard))
        return pd.DataFrame({"a": ids[groups.root[linked]], "b": ids[linked]})

    dealt = distinct.select("fingerprint", "id").mapInArrow(deal, "shard string, fingerprint long, id long, member boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 4, bits: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Rows belong together where a chain of fingerprints, each within ``bits``
    of the next, leads from one to the other; the group is named by its
    smallest id. Null and empty texts have fingerprint 0 and link like any
    other. Texts with fewer words than ``width`` are one shingle. Repeated
    rows come back as often as they are given. Rows without an id get their
    group like all others; a group of nothing but such rows has no name.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    prints = materialize(spark, fingerprints(named, width).select("id", "fingerprint"), "fingerprints")
    distinct = materialize(spark, prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = connected_components(close_links(distinct.where("id is not null"), bits))
    groups = distinct.join(components, distinct["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, bits: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each group, unchanged.

    Rows that share an id are one document and stay or go together; rows
    without an id all stay.
    """
    groups = near_duplicate_groups(docs, width, bits, id, text)
    others = materialize(docs.sparkSession, groups.where(F.col(id) != F.col("component_id")).select(id), "near-duplicates")
    return docs.join(others, id, "left_anti").select(docs.columns)
