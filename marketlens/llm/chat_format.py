"""Logged conversations, each once and in full, as text to train on.

Chat services log a conversation again after every turn, so what was logged
is often the beginning of a longer log. Every turn is hashed with its number;
the exclusive or over the turns so far identifies the conversation up to
there. A conversation that equals the beginning of a longer one is a snapshot
of it and goes; of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Turn numbers in a block: hashes run on and messages are joined within blocks first.
BLOCK = 256
START, END = "<|im_start|>", "<|im_end|>"


def _hashes(*columns: Column) -> list[Column]:
    """Two hashes of the columns that tell null from empty; together they make accidental equality as good as impossible."""
    known = [F.coalesce(part, F.lit(default)) for c in columns for part, default in ((c.isNull(), True), (c.cast("string"), ""))]
    return [F.xxhash64(*known).alias("h1"), F.xxhash64(F.lit("second"), *known).alias("h2")]


def _xor(*names: str) -> list[Column]:
    return [F.bit_xor(name).alias(name) for name in names]


def prefixes(turns: DataFrame) -> DataFrame:
    """``h1``, ``h2`` of each conversation up to each of its turns, from rows of ``conversation``, ``turn``, ``h1``, ``h2``.

    Hashes run within blocks of turns; what the earlier blocks add is worked
    out on one row per block, so a very long conversation is no single group.
    """
    each = turns.groupBy("conversation", "turn").agg(*_xor("h1", "h2")).withColumn("block", F.floor((F.col("turn") + 1) / BLOCK))
    earlier = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = each.groupBy("conversation", "block").agg(*_xor("h1", "h2"))
    before = blocks.select("conversation", "block", *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"before_{h}") for h in ("h1", "h2")))
    within = Window.partitionBy("conversation", "block").orderBy("turn")
    running = each.select("conversation", "block", "turn", *(F.bit_xor(h).over(within).alias(h) for h in ("h1", "h2")))
    return running.join(before, ["conversation", "block"]).select(
        "conversation", "turn", *(F.col(h).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in ("h1", "h2"))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conversation`` ids to keep, from rows of ``conversation``, ``turn``, ``h1``, ``h2``."""
    whole = turns.groupBy("conversation").agg(*_xor("h1", "h2"), F.max("turn").alias("last"))
    different = whole.groupBy("h1", "h2").agg(F.min("conversation").alias("conversation"), F.max("last").alias("last"))
    longer = prefixes(turns.join(different.select("conversation"), "conversation", "left_semi"))
    begun = longer.join(different.select("conversation", "last"), "conversation").where("turn < last").select("h1", "h2").distinct()
    return different.join(begun, ["h1", "h2"], "left_anti").select("conversation")


def render_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``id``, ``first_turn``, ``n_turns`` and ``text`` of every conversation that isn't the beginning of another.

    The text has each turn between start and end marks; marks inside a
    message lose their bars, so that no message can end its own turn. Turn
    numbers may have gaps or be times. Turns are compared with their numbers. Repeated rows count once; several
    messages with one number follow each other by role and text. A null turn
    number comes first, as turn -1; null roles are rendered as ``unknown`` and
    null messages as empty. Rows without a conversation id are left out.
    """
    rows = turns.where(F.col(id).isNotNull()).select(
        F.col(id).alias("conversation"), F.coalesce(F.col(turn).cast("long"), F.lit(-1)).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    hashed = rows.select("conversation", "turn", *_hashes(F.col("turn"), F.col("role"), F.col("text"))).distinct()
    kept = maximal_conversations(materialize(turns.sparkSession, hashed, "turn-hashes"))
    told = rows.join(kept, "conversation", "left_semi").distinct()
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    message = F.concat(F.lit(START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), plain, F.lit(END + "\n"))

    def joined(*order: str) -> Column:
        """The messages of a group, one after the other."""
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "message"))), lambda x: x["message"]), "").alias("message")

    blocks = told.withColumn("message", message).groupBy("conversation", F.floor((F.col("turn") + 1) / BLOCK).alias("block")).agg(
        F.min("turn").alias("first_turn"), F.count("*").alias("n_turns"), joined("turn", "role", "text")
    )
    whole = blocks.groupBy("conversation").agg(F.min("first_turn").alias("first_turn"), F.sum("n_turns").alias("n_turns"), joined("block").alias("text"))
    return whole.select(F.col("conversation").alias(id), "first_turn", "n_turns", "text")
