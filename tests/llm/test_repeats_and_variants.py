"""Spelling variants, shingle joins and periodic runs against plain Python on small rows, odd ones included."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import periodic_runs, shingle_join, spelling_variants

#: Names that operators add or use themselves; tables may already have such columns.
EXTRA = "runs string, N_Shingles string, component_id string, id string, shingles string, word string, n string"


@pytest.fixture()
def docs(spark):
    """Makes a documents table of texts, or of (id, text) pairs, with extra columns of null and clashing names."""

    def make(texts):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(*row, *[None] * 7) for row in rows], f"doc_id long, text string, {EXTRA}")

    return make


# ------------------------------------------------------------------ spelling variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_variants_equal_a_comparison_of_all_words(docs):
    rng = random.Random(4)
    counts: Counter = Counter({"nnnnn": 2, "nnnnnb": 30, "nnnnnbb": 400})
    for _ in range(25):
        base = "".join(rng.choice("abnéÉ") for _ in range(rng.randrange(4, 9)))
        counts[base] += rng.choice([1, 30, 300])
        for _ in range(6):
            at, new = rng.randrange(len(base) + 1), rng.choice(["", "a", "b", "é"])
            counts[base[:at] + new + base[at + rng.randrange(2) :]] += rng.choice([1, 2, 3, 25])
    texts = [f"{word.upper() if word.isascii() else word}, " * n for word, n in counts.items()]
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 2}
    near = {word: [x for x in words if one_edit(word, x)] for word in words}
    best = {word: min(found, key=lambda x: (-words[x], x)) for word, found in near.items() if found}
    form = {word: x for word, x in best.items() if words[x] >= 10 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {word: (form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}
    got = spelling_variants.spelling_variants(docs([None, "", *texts]), min_length=5).collect()
    assert {r.word: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(root(word) != x for word, x in form.items()), "no chain of forms in the test"


def test_words_end_at_other_signs_and_absent_words_give_an_empty_table(docs):
    got = spelling_variants.spelling_variants(docs(["Naïveté-naïveté x_naïveté2", "short words 12"]))
    assert [tuple(r) for r in got.collect()] == [("naïveté", None, "naïveté", 3, 0, None)]
    assert spelling_variants.spelling_variants(docs([])).count() == 0


# ------------------------------------------------------------------ shingle join


def groups_by_comparison(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for id, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {id: id for id in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {id: low if x == high else x for id, x in group.items()}
    return {id: (len(sets[id]), group[id]) for id in texts}


@pytest.mark.parametrize("width,percent", [(5, 80), (1, 60)])
def test_groups_equal_a_comparison_of_all_documents(docs, width, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 900)
    rng, texts = random.Random(width), [None, "", " \n\t", "one", "One", "one two", "ONE\ttwo"]
    for _ in range(45):
        words = [f"w{rng.randrange(3000)}" for _ in range(int(2 ** rng.uniform(0, 8)))]
        passage = [f"p{i}" for i in range(60)] if rng.random() < 0.4 else []
        for _ in range(rng.randrange(1, 6)):
            changed = list(words)
            for _ in range(rng.randrange(2 + len(words) // 15)):
                changed[rng.randrange(len(words))] = rng.choice(["", "new", "new newer"])
            texts.append(" ".join(changed + passage))
    ids = rng.sample(range(-500, 500), len(texts))
    got = shingle_join.near_duplicate_sets(docs(list(zip(ids, texts))), width, percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == groups_by_comparison(dict(zip(ids, texts)), width, percent)


def test_repeated_rows_and_rows_without_an_id_come_back(docs):
    text = " ".join(map(str, range(40)))
    got = shingle_join.near_duplicate_sets(docs([(7, text), (7, text), (None, text), (3, text + " 41"), (None, "other"), (5, None)]))
    assert Counter(map(tuple, got.collect())) == Counter([(7, 36, 3), (7, 36, 3), (None, 36, 3), (3, 37, 3), (None, 1, None), (5, 0, 5)])
    assert shingle_join.near_duplicate_sets(docs([])).count() == 0


def test_similar_sets_always_meet_in_a_part_that_one_of_them_looks_up():
    rng = np.random.default_rng(2)
    for percent in (60, 80, 90):
        bands = shingle_join.Bands(percent)
        for _ in range(300):
            one = np.unique(rng.integers(0, 2**63, int(2 ** rng.uniform(2, 10)), np.uint64))
            other = np.unique(np.concatenate([one[rng.random(len(one)) > 0.1], rng.integers(0, 2**63, rng.integers(0, 1 + len(one) // 8), np.uint64)]))
            both = len(np.intersect1d(one, other))
            if 100 * both < percent * (len(one) + len(other) - both) or both == len(one) == len(other):
                continue
            met = False
            for band in range(20):
                if all(band in [int(bands.of(np.array([len(x)]), back)[0]) for back in range(bands.overlap)] for x in (one, other)):
                    m = int(bands.segments[band])
                    keys = [{int(x[x % np.uint64(m) == i].sum() + shingle_join.salt(np.array([band]), np.array([i]))[0]) for i in set((x % np.uint64(m)).tolist())} for x in (one, other)]
                    shared = {int(np.uint64(key).view(np.int64)): 2 for key in keys[0] & keys[1]}
                    rows = [[(key, asks, whole) for part, asks, whole in shingle_join.allocate(x, band, bands, shared) for key in part.tolist()] for x in (one, other)]
                    common = {key for key, *_ in rows[0]} & {key for key, *_ in rows[1]}
                    found = [row for row in rows[0] + rows[1] if row[0] in common]
                    met |= any(any(k == key and a for k, a, _ in found) and any(k == key and w for k, _, w in found) for key in common)
            assert met, (percent, len(one), len(other), both)


# ------------------------------------------------------------------ periodic runs


def runs_by_comparison(words: list, repeats: int, least: int) -> list:
    found: dict = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, repeats * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def looping_words(rng: random.Random) -> list:
    words = [str(rng.randrange(rng.choice([1, 2, 50]))) for _ in range(rng.choice([0, 1, 7, 60, 200]))]
    for _ in range(3 if len(words) > 7 else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, 12)
        for i in range(start, min(len(words), start + rng.randrange(90))):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("repeats,least", [(3, 24), (2, 4), (4, 5)])
def test_runs_equal_a_comparison_at_every_period(repeats, least):
    rng = random.Random(repeats)
    for _ in range(60):
        texts = [looping_words(rng) for _ in range(6)]
        got = [[(start, period, length) for start, length, period in runs.tolist()] for runs in periodic_runs.find_runs(texts, repeats, least)]
        assert got == [runs_by_comparison(words, repeats, least) for words in texts]


def test_collapsed_texts_and_their_summary(docs):
    loop = "a " + "buy Now buy now " * 8 + "b"
    texts = [None, "", "x  y\n", loop, loop, "z " * 24 + "y " * 30]
    collapsed = periodic_runs.collapse_runs(docs(texts))
    kept = ["", "", "x y", "a buy Now buy now b", "a buy Now buy now b", "z y"]
    assert {r.doc_id: r.text for r in collapsed.collect()} == dict(enumerate(kept))
    got = {r.doc_id: r for r in periodic_runs.summarise_runs(collapsed).collect()}
    assert tuple(got[3])[1:6] == (1, 1, 32, 4, 8000) and tuple(got[5])[1:6] == (2, 24, 30, 1, 30000) and tuple(got[0])[1:6] == (0, None, None, None, None)
    assert got[5].runs_sha256 == sha256(b"0,24,1\n24,30,1\n").hexdigest() and got[0].runs_sha256 == sha256(b"").hexdigest()
    assert [got[i].collapsed_sha256 for i in range(6)] == [sha256(text.encode()).hexdigest() for text in kept]
    assert periodic_runs.collapse_runs(docs([])).count() == 0 and collapsed.where(F.size("runs") > 0).count() == 3
