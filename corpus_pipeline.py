"""From raw documents to token ids, ready for training.

Toxic documents go first, then lines that many documents share, near
duplicates, and documents that hold benchmark items; what stays is encoded.
Every stage is written as Parquet and read again, so a lost executor costs
tasks of one stage only, and a stopped run leaves whole stages behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, decontamination, jobs, line_dedup, simhash, toxicity
from marketlens.session import new_run_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are toxic with a probability under 0.7, by a model of the labelled ones."""
    scored = toxicity.find_toxic_passages(docs, jobs.fit_toxicity(spark, sf_dir))
    return scored.where(F.col("score") < 0.7).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that ten or more of them hold; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs, min_docs=10)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints chain within 4 bits."""
    return simhash.drop_near_duplicates(docs, width=4, bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ``ids``; ``text`` is what these decode to, and ``exact`` says whether it was so before."""
    ranks = jobs.vocabulary()
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    encoded = byte_bpe.encode(docs.withColumn("text_digest", digest), ranks).drop("text")
    decoded = byte_bpe.decode(encoded, ranks)
    exact = F.sha2("decoded", 256) == F.col("text_digest")
    return decoded.select(
        *[F.col("decoded").cast("string").alias("text") if name == "text" else F.col(name) for name in docs.columns],
        "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each leaves its result in the shared folder."""
    docs, target = jobs.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), f"{target}/{number}-{name.replace(' ', '-')}")
    return docs
