"""Words grouped with their misspellings: every two words of a vocabulary that differ by one letter.

Comparing all words with each other would take the square of their number, and
all strings one edit away from a word are too many to look up. So letters are
first hashed to a few symbols. Words one edit apart have reduced words at most
one edit apart, and a reduced word has few neighbours: these are generated and
joined with the reduced vocabulary, and the words behind a match are compared
as they are. The more words there are, the more symbols tell them apart.

Of two neighbouring reduced words only the longer one, or the one with the
larger symbol, generates the other, so every pair of words is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import portions, utf8
from marketlens.session import materialize

LETTERS = "a-zA-ZÀ-ÿ"
#: Reduced words are hashed as polynomials in this number, modulo 2**64; it has an inverse there, as it is odd.
BASE = 0x9E3779B97F4A7C15
#: Different words that a task counts before it hands them on.
HELD = 500_000


def count_words(docs: DataFrame, min_length: int = 7, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``min_length`` letters or more; A-Z count as a-z."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in portions(batches, text):
            for value in utf8(batch, text):
                found.update(pattern.findall(value.lower().decode()))
            if len(found) > HELD:
                yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                found.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduce_letters(words: list[str], symbols: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, and their letters as numbers from 1 to ``symbols``, one row a word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = ((codes * np.uint64(BASE)) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    groups = [(length, np.flatnonzero(lengths == length)) for length in np.unique(lengths[lengths > 0])]
    return [(which, mixed[starts[which][:, None] + np.arange(length)]) for length, which in groups]


def neighbours(letters: np.ndarray, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The reduced words' own hashes, then those of all their neighbours that are shorter or smaller, as (rows, hashes)."""
    n, length = letters.shape
    powers = np.cumprod(np.full(length, BASE, np.uint64))
    sums = np.cumsum(letters * powers, axis=1)
    whole, inverse = sums[:, -1], np.uint64(pow(BASE, -1, 2**64))
    yield np.arange(n), whole
    for i in range(length):
        here = letters[:, i]
        # Of equal neighbouring symbols, it doesn't matter which one goes.
        last = np.flatnonzero(here != letters[:, i + 1]) if i + 1 < length else np.arange(n)
        yield last, sums[last, i] - here[last] * powers[i] + (whole - sums[:, i])[last] * inverse
        for other in range(1, symbols):
            larger = np.flatnonzero(here > other)
            yield larger, whole[larger] - (here[larger] - np.uint64(other)) * powers[i]


def reduced(words: DataFrame, symbols: int, around: bool) -> DataFrame:
    """``word`` and ``n`` under the hash ``key`` of its reduced word, or ``around`` it: under those of its neighbours too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for which, letters in reduce_letters(batch.column("word").to_pylist(), symbols):
                for number, (rows, keys) in enumerate(neighbours(letters, symbols)):
                    if number and not around:
                        break
                    if len(rows):
                        taken = batch.take(pa.array(which[rows]))
                        yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "own": np.full(len(rows), number == 0), "word": taken.column("word"), "n": taken.column("n")})

    return words.select("word", "n").mapInArrow(run, "key long, own boolean, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n``: every two different words that are one inserted, deleted or replaced letter apart, both ways round.

    ``words`` must be a written table with each word once.
    """
    total, shortest = words.agg(F.count("*"), F.min(F.char_length("word"))).first()
    # Words two letters longer than the shortest mostly get a reduced word of their own.
    symbols = max(2, int(np.ceil(total ** (1 / ((shortest or 0) + 2)))))
    around = reduced(words, symbols, True)
    known = reduced(words, symbols, False).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = around.join(known, "key").where((~F.col("own") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), turned)).alias("pair")).select("pair.*")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the way over ``form`` from word to word, for each word with a form."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = materialize(forms.sparkSession, reached, "roots")
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if reached.join(beyond, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, text: str = "text") -> DataFrame:
    """The words of all texts, each with the usual spelling that it seems to be a variant of.

    Words are unbroken stretches of Latin letters, with A-Z in lower case, of
    at least ``min_length`` letters and ``min_count`` occurrences (``n``).
    ``n_near`` counts the words one letter away; the most frequent of them, the
    first in alphabetical order among equals, is the ``form`` of the word if it
    is at least ``ratio`` times as frequent (``form_n``), else there is none.
    ``root`` is where the way from form to form ends: the word itself if it has
    no form. Null and empty texts have no words, repeated rows count each time,
    and a table without words gives an empty one.
    """
    words = materialize(docs.sparkSession, count_words(docs, min_length, text).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    found = materialize(docs.sparkSession, near.select("word", "n_near", usual.alias("usual")).select("word", "n_near", "usual.*"), "near-words")
    roots = follow(found.where("form is not null"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
