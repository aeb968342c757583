"""Corpus jobs: each applies one operator to a table of the source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    line_dedup,
    sharding,
    shingle_join,
    simhash,
    topk,
    toxicity,
    url_filter,
)
from marketlens.session import materialize

RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the multilingual vocabulary, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many were dropped as shared by ten or more documents, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(table(spark, root, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document, a digest of their ids, and a digest of the bytes that they decode to."""
    ranks = vocabulary()
    encoded = byte_bpe.encode(table(spark, root, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document over 4-word shingles, and its group of fingerprints chained within 4 bits."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"), width=4, bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(id: str = "doc_id"):
    """Whether a document's label is kept back to test models: the third of ids whose CRC-32 leaves remainder 1."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 3 == 1


def fit_toxicity(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A toxicity model from at most 20,000 labelled documents that aren't held out, one of each group of near copies."""
    labels = toxicity.sample_labels(table(spark, root, "labels").select("doc_id", "toxic").where(~held_out()))
    labelled = table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return toxicity.fit(simhash.drop_near_duplicates(materialize(spark, labelled, "labelled-texts")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, with its toxic passages, and whether its label was kept from the model."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.find_toxic_passages(docs, fit_toxicity(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with up to a fifth of its words changed, and the passage that holds it."""
    return decontamination.find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


#: Which pages to take and to leave: verdict, host (with all hosts below it) and beginning of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each page, by the rule that fits its URL or else by its host's links."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product to every twentieth one, in exact integer arithmetic."""
    return topk.top_matches(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def training_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that isn't the beginning of another one, as marked-up text."""
    return chat_format.render_conversations(table(spark, root, "conversations"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text each."""
    return sharding.assign_shards(table(spark, root, "documents").select("doc_id", "text"), max_bytes=64 * 2**20).drop("text")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document by 5-word shingles, linked at a Jaccard similarity of 0.8."""
    return shingle_join.near_duplicate_sets(table(spark, root, "documents"), width=5, percent=80)
