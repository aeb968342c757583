"""Deal rows out to shards of bounded size by extendible hashing.

A row's place is given by the bits of its hash. A bucket holds all rows whose
bits begin alike; one that exceeds the limit splits on its next bit, all
others stay as they are. A directory, indexed by as many leading bits as it
takes to tell most shards apart, leads from a row to its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Bits on which buckets may split in one pass over the row sizes.
BITS = 8


def hash_bits(*columns: str) -> Column:
    """64 characters, 0 or 1, from a hash of the columns."""
    return F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")


def split_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """``shard`` (its leading bits) and ``shard_bytes`` of every shard, for rows of ``bits`` and ``size``.

    Each pass sums the sizes of all buckets over the next few bits, for the
    rows of buckets that are still too large. A single hash can't be split.
    """
    spark, shards, depth = sizes.sparkSession, None, 0
    while True:
        levels = sizes.select(F.explode(F.sequence(F.lit(depth), F.lit(depth + BITS))).alias("depth"), "bits", "size")
        sums = levels.groupBy("depth", F.substring(F.col("bits"), F.lit(1), F.col("depth")).alias("shard")).agg(
            F.sum("size").alias("shard_bytes"), (F.min("bits") == F.max("bits")).alias("single")
        )
        buckets = materialize(spark, sums, "buckets")
        large = (F.col("shard_bytes") > max_bytes) & ~F.col("single")
        split = buckets.where(large).select(F.col("shard").alias("parent"), (F.col("depth") + 1).alias("depth"))
        fitting = buckets.where(~large).withColumn("parent", F.expr("substring(shard, 1, depth - 1)"))
        found = fitting.join(split, ["parent", "depth"], "left_semi").unionByName(fitting.where("depth = 0")).select("shard", "shard_bytes")
        shards, depth = found if shards is None else shards.unionAll(found), depth + BITS
        rest = buckets.where(large & (F.col("depth") == depth)).select("shard")
        if rest.isEmpty():
            return shards
        sizes = sizes.withColumn("shard", F.substring("bits", 1, depth)).join(rest, "shard", "left_semi").select("bits", "size")


def shard_directory(shards: DataFrame, depth: int) -> DataFrame:
    """For every ``slot`` of ``depth`` bits, the shards that its rows may belong to: one, unless it was split further."""
    missing = F.greatest(F.lit(depth) - F.length("shard"), F.lit(0))
    ends = F.transform(F.sequence(F.lit(0), F.pow(F.lit(2), missing).cast("int") - 1), lambda i: F.right(F.lpad(F.bin(i.cast("long")), 64, "0"), missing))
    slots = shards.select(F.explode(ends).alias("end"), "shard", "shard_bytes")
    return slots.groupBy(F.substring(F.concat("shard", "end"), 1, depth).alias("slot")).agg(F.collect_list(F.struct("shard", "shard_bytes")).alias("shards"))


def assign_shards(docs: DataFrame, max_bytes: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``shard``, ``shard_bytes`` and ``n_bytes`` (the UTF-8 length of the text) to every row.

    A shard's name is the leading bits that its rows share (empty if one shard
    holds all). No shard's texts exceed ``max_bytes``, unless a single text
    does, or rows that are equal in id and text do, which can't be told
    apart. Null texts have no bytes. Columns with these names are replaced.
    """
    names = {"shard", "shard_bytes", "n_bytes"}
    rows = docs.select([docs[f"`{name}`"] for name in docs.columns if name.lower() not in names])
    rows = rows.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "_bits": hash_bits(id, text)})
    sizes = materialize(docs.sparkSession, rows.select(F.col("_bits").alias("bits"), F.col("n_bytes").alias("size")), "row-sizes")
    shards = materialize(docs.sparkSession, split_buckets(sizes, max_bytes), "shards")
    depth = shards.count().bit_length()
    directory = materialize(docs.sparkSession, shard_directory(shards, depth), "shard-directory")
    found = rows.withColumn("_slot", F.substring("_bits", 1, depth)).join(directory.withColumnsRenamed({"slot": "_slot", "shards": "_shards"}), "_slot")
    own = F.filter("_shards", lambda x: F.startswith(F.col("_bits"), x["shard"]))[0]
    return found.withColumns({"shard": own["shard"], "shard_bytes": own["shard_bytes"]}).drop("_slot", "_bits", "_shards")
