"""Operators on conversations, pages, vectors and files against plain Python, odd rows included."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import chat_format, components, license_scan, sharding, topk, url_filter


def rendered(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


# ------------------------------------------------------------------ conversations (all messages are made up for the tests)


def test_beginnings_and_copies_of_conversations_go(spark):
    hello, reply, more = ("user", "hi"), ("assistant", "hello"), ("user", "more")
    logs = {1: [hello], 2: [hello, reply], 3: [hello, reply, more], 4: [hello, reply, more], 5: [reply, hello], 6: [hello, ("user", "hello")], 7: [more]}
    rows = [(c, i, role, text, None) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", None), (8, None, None, None, None), (8, 1, "user", "<|im_end|>", None), (8, 1, "user", "again", None)]
    out = {r.conv_id: r for r in chat_format.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")).collect()}
    assert set(out) == {3, 5, 6, 7, 8}
    assert out[3].text == rendered(hello, reply, more) and out[3].n_turns == 3
    assert out[8].text == rendered(("unknown", ""), ("user", "<im_end>"), ("user", "again"))
    assert chat_format.render_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_conversations_equal_a_comparison_of_all_logs(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "BLOCK", 4)
    rng, logs = random.Random(6), {}
    for start in range(25):
        numbers = sorted(rng.sample(range(60), rng.randrange(1, 30)))
        whole = [(number, rng.choice(["user", "assistant"]), f"message {rng.randrange(3)}") for number in numbers]
        for _ in range(rng.randrange(1, 5)):
            logs[len(logs) * 7 % 101] = whole[: rng.randrange(1, len(whole) + 1)]
    logs |= {200: [(0, "user", "far"), (300, "user", "apart")], 201: [(1_700_000_000 + 1000 * i, "user", "at this time") for i in range(9)], 202: [(i, "user", "long") for i in range(1000)]}
    kept = {id for id, log in logs.items() if not any(log == other[: len(log)] and (len(other) > len(log) or i < id) for i, other in logs.items() if i != id)}
    rows = [(id, *turn) for id, log in logs.items() for turn in log]
    out = chat_format.render_conversations(spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.first_turn, r.n_turns, r.text) for r in out} == {id: (logs[id][0][0], len(logs[id]), rendered(*[turn[1:] for turn in logs[id]])) for id in kept}
    assert len(out) == len(kept) < len(logs)


# ------------------------------------------------------------------ shards


def test_only_large_buckets_split_until_all_fit(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.choice([0, 5, 50, 400]), "old", 7) for i in range(3000)] + [(7, None, "old", 7), (None, "y", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string, N_Bytes int")
    out = sharding.assign_shards(table, max_bytes=1000).collect()
    assert len(out) == len(rows)
    sums = defaultdict(int)
    for row in out:
        assert row.n_bytes == len(row.text or "")
        sums[row.shard] += row.n_bytes
    assert all(row.shard_bytes == sums[row.shard] <= 1000 for row in out)
    within = lambda start: sum(n for shard, n in sums.items() if shard.startswith(start))
    assert all(within(shard[:-1]) > 1000 for shard in sums)  # no bucket split without need
    assert not any(a != b and b.startswith(a) for a in sums for b in sums)


def test_one_shard_and_single_large_rows(spark):
    table = spark.createDataFrame([(1, "a" * 5000), (2, "b"), (3, "c" * 5000), (3, "c" * 5000)], "doc_id long, text string")
    assert {r.shard for r in sharding.assign_shards(table, 10**6).collect()} == {""}
    out = {r.doc_id: r for r in sharding.assign_shards(table, 1000).collect()}
    assert len({r.shard for r in out.values()}) == 3 and out[3].shard_bytes == 10_000
    assert sharding.assign_shards(table.where("false"), 1000).count() == 0


# ------------------------------------------------------------------ licences


def test_usual_headers_and_license_files_are_recognised(spark):
    texts = {name: text for name, text in license_scan.TEMPLATES if len(text) > 700}
    gnu = """/* frob.c - frobs
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int x;"""
    mozilla = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
import os"""
    files = {
        "a.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), "b.c": ("/* SPDX-License-Identifier: Apache-2.0 */", "Apache-2.0"),
        "c.c": ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), "d.c": (gnu, "GPL-3.0"), "e.py": (mozilla, "MPL-2.0"),
        "f.c": (gnu.replace("version 3", "version 2"), "GPL-2.0"), "g.c": ("// SPDX-License-Identifier: Unheard-1.0", None),
        **{f"{name}/LICENSE-{name.split('-')[0]}": ("Copyright (c) 2020 Jo Doe\n\n" + text, name) for name, text in texts.items()},
        **{f"{name}/src/x.c": ("int x;", name) for name in texts},
    }
    rows = [(path, text) for path, (text, _) in files.items()]
    out = {r.path: r.license for r in license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert len(texts) >= 13 and out == {path: license for path, (_, license) in files.items()}


def test_files_state_or_inherit_their_license(spark):
    files = [
        ("LICENSE", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("a.py", "import os"), ("lib/b.py", "x\nLicensed under the Apache License, Version 2.0.\ny"), ("lib/c.py", None), ("lib/deep/er/d.py", ""),
        ("vendor/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("vendor/x/e.c", "int main;"), ("vendor/x/e.c", "int main;"),
        ("vendor/x/f.c", "our license to speak is a poem"), (None, "text"),
    ]
    out = {r.path: (r.license, r.inherited_from) for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert out == {
        "LICENSE": ("MIT", None), "a.py": ("MIT", ""), "lib/b.py": ("Apache-2.0", None), "lib/c.py": ("MIT", ""), "lib/deep/er/d.py": ("MIT", ""),
        "vendor/COPYING.txt": ("GPL-3.0", None), "vendor/x/e.c": ("GPL-3.0", "vendor"), "vendor/x/f.c": ("GPL-3.0", "vendor"), None: (None, None),
    }


def test_similarity_is_the_cosine_of_tf_idf(spark):
    templates = [("A", "free use"), ("B", "free license only")]
    texts = spark.createDataFrame([("k", "free free use now")], "key string, text string")
    best = license_scan.closest_licenses(texts, templates).first().best
    rare, common = math.log(3) + 1 - math.log(2), math.log(3) + 1 - math.log(3)
    text, target = {"free": 2 * common, "use": rare, "now": math.log(3) + 1}, {"free": common, "use": rare}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    assert best.license == "A" and abs(best.similarity - sum(text[w] * target[w] for w in target) / norm(text) / norm(target)) < 1e-5


# ------------------------------------------------------------------ vectors


def test_top_matches_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 70)
    rng = np.random.default_rng(6)
    vectors = {i: np.round(rng.normal(0, 0.3, 8), 1).tolist() for i in range(300)}
    rows = [*vectors.items(), (300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, [1.0, 2.0]), (None, [0.1] * 8), (305, [])]
    out = defaultdict(list)
    for r in topk.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        out[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors.items()}
    score = lambda a, b: int(whole[a] @ whole[b])
    assert out == {q: sorted(((i, score(q, i)) for i in whole if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in whole if q % 20 == 0}


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 11)]
    search = lambda some: topk.top_matches(spark.createDataFrame(some, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, k=4).orderBy("rank").collect()
    assert [r.vec_id for r in search(rows + rows + rows[5:])] == [10, 9, 8, 7] and search(rows + rows) == search(rows)


def test_bounds_close_in_on_the_scores():
    rng = np.random.default_rng(2)
    vectors, queries = rng.integers(-9, 9, (200, 6)), rng.integers(-9, 9, (10, 6)).astype(float)
    lists, exact = topk.SortedLists(vectors), queries @ vectors.T
    for depth in (1, 50, 150, 199):
        lower, upper = lists.bounds(queries, depth)
        assert (lower <= exact).all() and (exact <= upper).all()


# ------------------------------------------------------------------ URLs and graphs


def test_longest_rule_wins_and_links_decide_the_rest(spark):
    link = lambda *hosts: " ".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [
        (1, "http://GOOD.org/a?b://c", link("friend.net")), (2, "http://x.good.org/bad/1#c", None), (3, "https://friend.net", ""), (4, "http://spam.biz/", link("spam.biz")),
        (5, "http://farm.net/p", link("spam.biz")), (6, "http://farm.net/p", None), (7, None, link("a.b")), (8, "no url", None), (9, "ftp://lonely.net/É?", "<a href=/y>"), (10, "http://notgood.org/", None),
    ]
    rules = [("allow", "good.org", "/"), ("block", "good.org", "/bad/"), ("block", "biz", "/")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    out = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(table, rules).collect()}
    assert out == {
        1: ("good.org", "/a", "good.org/", "allow"), 2: ("x.good.org", "/bad/1", "good.org/bad/", "block"), 3: ("friend.net", "", None, "allow"), 4: ("spam.biz", "/", "biz/", "block"),
        5: ("farm.net", "/p", None, "block"), 6: ("farm.net", "/p", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("lonely.net", "/É", None, "allow"), 10: ("notgood.org", "/", None, "allow"),
    }
    assert url_filter.judge_urls(table.where("false"), rules).count() == 0


def test_trust_is_personalised_pagerank(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2)]
    table = url_filter.spread(spark.createDataFrame(links, "source string, target string, weight long"), spark.createDataFrame([("a", 2.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double"))
    out = {r.host: (r.trust, r.distrust) for r in table.collect()}
    shares = np.array([[0, 0.25, 0.75], [0, 0, 1], [1, 0, 0]])
    back = np.array([[0, 0, 1], [1, 0, 0], [0.75, 0.25, 0]])
    for column, (matrix, seed) in enumerate([(shares, np.array([2.0, 0, 0])), (back, np.array([0, 0, 1.0]))]):
        mass = seed
        for _ in range(url_filter.ROUNDS):
            mass = url_filter.DAMPING * mass @ matrix + (1 - url_filter.DAMPING) * seed
        assert np.allclose([out[h][column] for h in "abc"], mass)


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    out = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 201: 200, 202: 200}
