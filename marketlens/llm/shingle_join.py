"""Documents that share most of their word shingles, found exactly by splitting the universe of shingles.

Two sets of shingles with a high Jaccard similarity differ in few shingles,
at most h. If every shingle belongs to one of more than h segments, by its
hash, then such sets agree in the part of some segment. So sets of similar
size (a band) are cut into the same segments, and each part is hashed.

Most parts are found in no other set. A set with more than h such parts has no
partner and needs no further work. What the others need beyond their lone
parts is allocated by cost: they look up either shared parts, rarest first, or
parts with up to one shingle more or less, through the part's one-deletion
neighbourhood, which counts for two segments. That way they avoid the parts
that very many sets share. Small sets use neighbourhoods only.

Sets that meet in a part that one of them looks up form clusters. All members
of a cluster are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from marketlens.llm.batches import extend, extended, portions, utf8
from marketlens.llm.components import connected_components
from marketlens.llm.simhash import Groups
from marketlens.session import materialize

#: Sizes of a band grow by this factor; below SMALL shingles, sets only use one-deletion neighbourhoods.
GROWTH, SMALL = 1.6, 32
#: One segment in so many has one-deletion neighbourhoods to look up in bands of larger sets.
RESERVE = 4
#: Shingles compared with as many others by one task.
BLOCK = 1_000_000


class Bands:
    """Which sizes are compared with each other, and in how many segments, for a similarity in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.low = np.unique(np.ceil(GROWTH ** np.arange(64)).astype(np.int64))
        #: The largest partner of the largest set that has its smaller partner in the band.
        self.high = (np.append(self.low[1:], 2 * self.low[-1]) - 1) * 100 // percent
        self.small = self.low < SMALL
        most = self.distance(self.high, self.high)
        self.segments = np.where(self.small, most // 2 + 1, most + most // 16 + 3)

    def distance(self, a, b):
        """How many shingles two linked sets of these sizes differ in at most."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def of(self, size: np.ndarray, back: int) -> np.ndarray:
        """The last band whose sizes include ``size``, or one of those before; -1 if there is none or no partner can differ."""
        band = np.searchsorted(self.low, size, side="right") - 1 - back
        fits = (band >= 0) & (size <= self.high[band]) & (self.reach(size, band) > 0)
        return np.where(fits, band, -1)

    def reach(self, size, band):
        """How many shingles a set differs in from any linked set of the band at most."""
        return self.distance(size, np.minimum(size * 100 // self.percent, self.high[band]))

    @property
    def overlap(self) -> int:
        """How many bands a size can belong to."""
        return 2 + int(np.ceil(np.log(100 / self.percent) / np.log(GROWTH)))


def salt(band: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Tells equal parts of different segments apart."""
    return (band.astype(np.uint64) * np.uint64(2**40) + segment.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> np.ndarray:
    """The sorted distinct hashes of all stretches of ``width`` words; of the whole text, if it has fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    found = np.sort((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
    return found[np.append(True, found[1:] != found[:-1])]


def shingle_sets(docs: DataFrame, width: int, text: str = "text") -> DataFrame:
    """Adds ``n_shingles``, ``shingles`` (their hashes as bytes) and ``digest``, equal for equal sets; drops the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text):
            sets = [shingles(value, width) for value in utf8(batch, text)]
            packed = [each.tobytes() for each in sets]
            new = {"n_shingles": pa.array(map(len, sets), pa.int64()), "shingles": pa.array(packed, pa.binary()), "digest": pa.array(map(xxhash.xxh3_128_digest, packed), pa.binary())}
            yield extend(batch.drop_columns([text]), new)

    schema = extended(docs.drop(text).schema, {"n_shingles": LongType(), "shingles": BinaryType(), "digest": BinaryType()})
    return docs.mapInArrow(run, schema)


def part_hashes(sets: DataFrame, percent: int) -> DataFrame:
    """``key``, ``id`` and ``band`` for the part of each larger set in every segment of its bands that it has shingles in.

    A set can only have a partner in the band if others have ``least`` of its parts, too.
    """
    bands = Bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "shingles", 2_000_000):
            ids, size = (batch.column(name).to_numpy() for name in ("id", "n_shingles"))
            every = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            for back in range(bands.overlap):
                band = bands.of(size, back)
                band[bands.small[band]] = -1
                row = np.repeat(np.arange(len(size)), size)
                used = band[row] >= 0
                row, tokens = row[used], every[used]
                segment = tokens % bands.segments[band[row]].astype(np.uint64)
                place = row * 2**32 + segment.astype(np.int64)
                order = np.argsort(place)
                place = place[order]
                first = np.flatnonzero(np.diff(place, prepend=-1))
                if len(first):
                    owner = place[first] >> 32
                    keys = np.add.reduceat(tokens[order], first) + salt(band[owner], place[first] & (2**32 - 1))
                    least = np.bincount(owner, minlength=len(size)) - bands.reach(size, band)
                    yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "id": ids[owner], "band": band[owner].astype(np.int32), "least": least[owner].astype(np.int32)})

    return sets.select("id", "n_shingles", "shingles").mapInArrow(run, "key long, id long, band int, least int")


def allocate(tokens: np.ndarray, band: int, bands: Bands, shared: dict) -> Iterator[tuple[np.ndarray, bool, bool]]:
    """Keys under which a set can be found in a band, with whether it looks them up itself and whether they are whole parts.

    ``shared`` says how many sets have a part, for parts that others have too.
    """
    m, need = int(bands.segments[band]), int(bands.reach(len(tokens), band)) + 1
    segment = (tokens % np.uint64(m)).astype(np.int64)
    sums = np.zeros(m, np.uint64)
    np.add.at(sums, segment, tokens)
    keys, filled = sums + salt(np.full(m, band), np.arange(m)), np.bincount(segment, minlength=m)
    if bands.small[band]:
        yield keys, True, True
        yield keys[segment] - tokens, True, False
        return
    others = np.array([shared.get(key, 1) - 1 for key in keys.view(np.int64).tolist()])
    lone = (filled > 0) & (others == 0)
    need -= int(lone.sum())
    if need <= 0:
        return
    # Each option covers one more segment: a shared part as it is, or one more or less shingle in a part of the reserve.
    reserve = (np.arange(m) % RESERVE == 0) & (filled > 0)
    never = np.iinfo(np.int64).max
    cost = np.concatenate([np.where(lone, never, np.where(filled > 0, others, never // 2)), np.where(reserve, filled + np.where(lone, 0, others), never)])
    taken = np.zeros(2 * m, bool)
    taken[np.argsort(cost, kind="stable")[:need]] = True
    whole, near = taken[:m] | taken[m:], taken[m:]
    # A part of the reserve that is looked up with a deletion counts twice only if it is looked up as it is, too.
    for chosen in (True, False):
        yield keys[(whole == chosen) & (~lone | reserve)], chosen, True
        inside = reserve[segment] & (near[segment] == chosen)
        yield keys[segment[inside]] - tokens[inside], chosen, False


def lookups(sets: DataFrame, percent: int) -> DataFrame:
    """``key``, ``id``, ``band``, ``asks`` and ``whole`` for all parts that :func:`allocate` gives the sets with their ``shared`` parts."""
    bands = Bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "shingles", 2_000_000):
            for id, packed, shared in zip(*(batch.column(name).to_pylist() for name in ("id", "shingles", "shared"))):
                tokens, counts = np.frombuffer(packed, np.uint64), {each["key"]: each["n"] for each in shared or []}
                for back in range(bands.overlap):
                    band = int(bands.of(np.array([len(tokens)]), back)[0])
                    for keys, asks, whole in allocate(tokens, band, bands, counts) if band >= 0 else []:
                        n = len(keys)
                        yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "id": np.full(n, id), "band": np.full(n, band, np.int32), "asks": np.full(n, asks), "whole": np.full(n, whole)})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in run(batches):
            held.append(batch)
            rows += len(batch)
            if rows > 100_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return sets.select("id", "shingles", "shared").mapInArrow(joined, "key long, id long, band int, asks boolean, whole boolean")


def clusters(texts: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """``id`` and ``cluster`` of all sets that may be linked with another one, from ``id`` and ``text``, and ``id`` and ``n_shingles``.

    Clusters form within bands, so no chain of ever larger sets makes one; a set can be in a cluster of each of its bands.
    """
    spark, bands = texts.sparkSession, Bands(percent)
    counted = part_hashes(shingle_sets(texts, width), percent).withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    shared = materialize(spark, counted, "shared-parts")
    alive = materialize(spark, shared.groupBy("id", "band", "least").count().where("count >= least").select("id", "band"), "sets-with-shared-parts")
    small = sizes.where(F.col("n_shingles").between(1, int(bands.high[bands.small].max())))
    left = materialize(spark, small.select("id").unionAll(alive.select("id")).distinct(), "sets-to-look-up")
    parts = shared.join(alive, ["id", "band"]).groupBy("id").agg(F.collect_list(F.struct("key", "n")).alias("shared"))
    asked = materialize(spark, lookups(shingle_sets(texts.join(left, "id", "left_semi").join(parts, "id", "left"), width), percent), "lookups")
    met = asked.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z"), F.max("asks").alias("asks"), F.max("whole").alias("whole"))
    links = asked.join(met.where("a < z and asks and whole").select("key", "a"), "key").select(*[F.struct("band", F.col(name).alias("id")).alias(end) for name, end in (("a", "a"), ("id", "b"))])
    found = connected_components(links).select("node", F.col("component").alias("cluster"))
    return found.unionAll(found.select("cluster", "cluster").distinct()).select("node.id", "cluster")


def close_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set, the position of another one that it is linked with, maybe over others: the same for all of a group."""
    size = np.array([len(each) for each in sets])
    owner, (_, token) = np.repeat(np.arange(len(sets)), size), np.unique(np.concatenate(sets), return_inverse=True)
    order, count = np.argsort(token, kind="stable"), np.bincount(token)
    holders, first = owner[order], np.cumsum(count) - count
    groups, begin = Groups(len(sets)), np.cumsum(size) - size
    for a in range(len(sets)):
        mine = token[begin[a] : begin[a] + size[a]]
        mine = mine[count[mine] > 1]
        n = count[mine]
        both = np.bincount(holders[np.repeat(first[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        near = np.flatnonzero(100 * both >= percent * (size + size[a] - both))
        near = near[near > a]
        if len(near):
            groups.link(np.full(len(near), a), near)
    return groups.root


def linked_sets(texts: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets with a Jaccard similarity of ``percent`` or more.

    Small clusters are dealt out to tasks together, larger ones are cut into
    blocks, of which every two meet in a task of their own. Shingles are worked
    out where they are needed, as storing all of them takes more than the texts.
    """
    spark = texts.sparkSession
    found = materialize(spark, clusters(texts, sizes, width, percent), "clusters")
    members = materialize(spark, shingle_sets(texts.join(found, "id"), width), "clustered-sets")
    width = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    tasks = int((members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK) + 1
    alone = F.col("blocks") == 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(width, "cluster").select(
        "id", "shingles", F.when(~alone, F.col("cluster")).alias("cluster"),
        F.when(alone, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(0).alias("task"),
        block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        root = close_sets([np.frombuffer(each, np.uint64) for each in group["shingles"]], percent)
        ids, apart = group["id"].to_numpy(), root != np.arange(len(root))
        return pd.DataFrame({"a": ids[root[apart]], "b": ids[apart]})

    pairs = dealt.groupBy("cluster", "task", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.applyInPandas(link, "a long, b long")


def near_duplicate_sets(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked where their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    id that can be reached over links. White space separates words, and A-Z
    count as a-z. A text with fewer words is one shingle. Null and empty texts
    have none and are linked with nothing. Equal sets are linked and compared
    with others once. Repeated rows come back as often as they are given, and
    rows that share an id are one document. Rows without an id get the group of
    an equal text, if there is one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sets = materialize(spark, shingle_sets(texts, width).select("id", "n_shingles", "digest"), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    distinct = materialize(spark, filled.groupBy("digest").agg(F.min("id").alias("first")), "distinct-sets")
    copies = materialize(spark, filled.select("id", "digest").join(distinct, "digest").where("id != first").select("id"), "copies")
    unlike, sizes = (df.where("id is not null").join(copies, "id", "left_anti") for df in (texts, filled))
    groups = connected_components(linked_sets(unlike, sizes, width, percent))
    named = distinct.join(groups, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    return sets.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
