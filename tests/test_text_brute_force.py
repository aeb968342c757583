"""Review-text jobs against a plain-Python version of the same rules, over whole tables."""

from __future__ import annotations

import collections
import os
import string

import pandas as pd
import pytest

from marketlens.plans import text
from marketlens.streaming import jobs as streams

STOP = ["de", "a", "o", "que", "e", "do", "da", "não", "muito", "produto"]
_DELETE = str.maketrans("", "", string.punctuation)


def brute_tokens(message: str) -> list[str]:
    """Delete ASCII punctuation, split on white space, lower-case, drop stop words."""
    return [w.lower() for w in message.translate(_DELETE).split() if w.lower() not in STOP]


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _reviews(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "order_reviews.parquet"))


def _commented(reviews: pd.DataFrame) -> pd.DataFrame:
    msg = reviews["review_comment_message"]
    return reviews[msg.notna() & (msg != "No Comment")]


def test_review_tokens_match_brute_force(spark, root):
    expected = collections.Counter(
        (r.review_id, r.order_id, tuple(brute_tokens(r.review_comment_message)))
        for r in _commented(_reviews(root)).itertuples()
    )
    got = collections.Counter(
        (r["review_id"], r["order_id"], tuple(r["tokens"])) for r in text.review_tokens(spark, root, STOP).collect()
    )
    assert got == expected


def _expected_counts(root: str) -> collections.Counter:
    counts: collections.Counter = collections.Counter()
    for r in _commented(_reviews(root)).itertuples():
        if r.review_score in (5.0, 4.0, 1.0):
            for w in brute_tokens(r.review_comment_message):
                counts[(int(r.review_score), w)] += 1
    return counts


def test_word_counts_match_brute_force(spark, root):
    got = {(r["score"], r["word"]): r["occurrences"] for r in text.review_word_counts(spark, root, STOP).collect()}
    assert got == dict(_expected_counts(root))


def test_top_words_match_brute_force(spark, root):
    counts = _expected_counts(root)
    expected = []
    for score in (5, 4, 1):
        words = sorted(((-n, w) for (s, w), n in counts.items() if s == score))[:20]
        expected += [(score, rank, w, -n) for rank, (n, w) in enumerate(words, start=1)]
    got = [tuple(r) for r in text.top_words_of(spark, root, STOP).collect()]
    assert sorted(got) == sorted(expected)


def test_word_count_stream_matches_brute_force(spark, root, scratch):
    expected: collections.Counter = collections.Counter()
    for r in _commented(_reviews(root)).itertuples():
        expected.update(brute_tokens(r.review_comment_message))
    out = streams.stream_review_word_counts(spark, root, f"{scratch}/words", stop_words=STOP)
    assert {r["word"]: r["occurrences"] for r in out.collect()} == dict(expected)


def test_no_break_space_splits_words(spark):
    from marketlens.functions.text import tokens

    # Made-up review text with no-break, narrow no-break and em spaces.
    df = spark.createDataFrame([("bom\u00a0preço\u202fentrega\u2003rápida",)], "m string")
    assert df.select(tokens("m", [])).first()[0] == ["bom", "preço", "entrega", "rápida"]
