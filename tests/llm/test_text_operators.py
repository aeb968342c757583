"""Text operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from marketlens.llm.jobs import vocabulary

#: Names that operators add themselves; tables may already have such columns.
EXTRA = "N_Lines string, n_dropped string, ids string, decoded string, fingerprint string, component_id string, score string, passages string, edits string, line string, n string"


@pytest.fixture()
def docs(spark):
    """Makes a documents table of texts, or of (id, text) pairs, with extra columns of null and clashing names."""

    def make(texts):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(*row, *[None] * 11) for row in rows], f"doc_id long, text string, {EXTRA}")

    return make


def prose(seed: int, n: int, words: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


# ------------------------------------------------------------------ shared lines


def test_lines_of_enough_documents_go_everywhere(docs):
    texts = ["Buy now \nkeep a", "\tbuy NOW\n\nkeep b\nbuy now", "buy now", "buy nöw\nkeep a", None, "", "buy now", "\n"]
    out = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs(texts), min_docs=4).collect()}
    assert [out[i].text for i in range(8)] == ["keep a", "\nkeep b", "", "buy nöw\nkeep a", "", "", "", "\n"]
    assert [(out[i].n_lines, out[i].n_dropped) for i in range(8)] == [(2, 1), (4, 2), (1, 1), (2, 0), (1, 0), (1, 0), (1, 1), (2, 0)]


def test_a_line_counts_once_per_document_and_empty_tables_stay_empty(docs):
    assert line_dedup.drop_shared_lines(docs(["a\na\na", "a"]), min_docs=3).where("n_dropped > 0").count() == 0
    assert line_dedup.drop_shared_lines(docs([])).count() == 0


def test_index_of_several_blocks_gives_the_same_result(docs, monkeypatch):
    rng = random.Random(5)
    texts = ["\n".join(f"line {rng.randrange(300)}" for _ in range(30)) for _ in range(60)]
    one = sorted(line_dedup.drop_shared_lines(docs(texts), 5).select("doc_id", "text", "n_lines", "n_dropped").collect())
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 40)
    monkeypatch.setattr(line_dedup, "BLOCK_KEYS", 80)
    assert sorted(line_dedup.drop_shared_lines(docs(texts), 5).select("doc_id", "text", "n_lines", "n_dropped").collect()) == one
    counts = Counter(line for text in texts for line in set(text.split("\n")))
    assert {r.doc_id: r.text for r in one} == {i: "\n".join(x for x in text.split("\n") if counts[x] < 5) for i, text in enumerate(texts)}


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64)
    table = line_dedup.LineCounts(keys, np.arange(1, 5001))
    assert sorted(table.hash.slots(keys)) == list(range(5000))
    assert (table.documents(keys) == np.arange(1, 5001)).all() and not table.documents(keys + np.uint64(1)).any()


# ------------------------------------------------------------------ byte-level BPE


@pytest.fixture(scope="module")
def ranks():
    return vocabulary()


def test_encoding_equals_tiktoken_and_decodes_to_the_text(docs, ranks):
    pairs = [line.split() for line in ranks.splitlines()]
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
    texts = ["It's  a <|endoftext|> test!\r\n\t x", "été ñandú 中文字 🙂🙃 \u00ad\u0000\u2581▁", "a" * 3000, " " * 500 + "x", None, "", "12345 6789,--==", "word " * 2000]
    texts += ["".join(chr(random.Random(i).choice([32, 10, 97, 233, 0x4E2D, 0x1F600, 0x301])) for _ in range(60)) for i in range(20)]
    out = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs(texts), ranks), ranks).collect()}
    for i, text in enumerate(texts):
        assert out[i].ids == known.encode_ordinary(text or "")
        assert bytes(out[i].decoded) == (text or "").encode()


def test_every_token_of_the_vocabulary_encodes_to_what_it_stands_for(ranks):
    codec = byte_bpe.ByteBPE(byte_bpe.read_ranks(ranks))
    texts = [token.decode() for token in codec.whole if not re.search(rb"[\x80-\xff]", token)]
    assert codec.decode(codec.encode(texts)).to_pylist() == [text.encode() for text in texts]


def test_long_lists_are_decoded_in_pieces(ranks, monkeypatch):
    codec = byte_bpe.ByteBPE(byte_bpe.read_ranks(ranks))
    texts = ["", prose(1, 900), "é", prose(2, 50), "", prose(3, 2000)]
    ids = codec.encode(texts)
    monkeypatch.setattr(byte_bpe, "DECODED", 70)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    parts = byte_bpe.portions([pa.RecordBatch.from_pydict({"ids": ids})], "ids", byte_bpe.DECODED)
    assert [text for part in parts for text in codec.decode(part.column("ids")).to_pylist()] == [text.encode() for text in texts]


# ------------------------------------------------------------------ near duplicates


def slow_fingerprint(text: str | None, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_search_over_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 60)
    monkeypatch.setattr(simhash, "LEAF", 10)
    texts = [None, "", " \t\n", "One", "one", "two words", "É é", "é é"]
    for i in range(150):
        text = prose(i, 120)
        texts += [text, text.upper(), " ".join(text.split()[:-1])] if i % 3 == 0 else [text]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs(texts)).collect()}
    prints = [slow_fingerprint(text, 4) for text in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_close_fingerprints_are_linked_across_every_split(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 3000, np.uint64)
    flipped = base.copy()
    for _ in range(4):
        flipped ^= np.uint64(1) << rng.integers(0, 64, 3000, np.uint64)
    prints = np.concatenate([base, flipped])
    groups = simhash.Groups(6000)
    for half in simhash.HALVES:
        simhash.link_close(prints, np.arange(6000), np.arange(0), half, 4, groups)
    assert (groups.root[3000:] == groups.root[:3000]).all()


def test_one_document_of_each_group_stays(docs):
    text = prose(1, 80)
    rows = [(5, text), (3, text), (9, prose(2, 80)), (9, prose(2, 80)), (None, text), (None, "alone"), (12, None)]
    kept = simhash.drop_near_duplicates(docs(rows))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(3, text), (9, rows[2][1]), (9, rows[2][1]), (0, text), (0, "alone"), (12, "")])
    assert kept.columns == docs([]).columns and simhash.drop_near_duplicates(docs([])).count() == 0


# ------------------------------------------------------------------ benchmark items


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at : at + (kind > 0)] = [] if kind == 1 else ["changed"]
    return " ".join(words)


def test_items_are_found_despite_edits_and_clean_texts_are_not(spark, docs):
    rng = random.Random(8)
    items = [prose(1000 + i, rng.randint(12, 70), 4000) for i in range(100)]
    benchmark = spark.createDataFrame([*enumerate(items), (100, None), (101, ""), (102, "the"), (None, items[0])], "item_id long, text string")
    texts = [f"{prose(i, 60)} {edited(item, len(item.split()) // 7, rng).upper()}, {prose(i + 1, 60)}" for i, item in enumerate(items)]
    texts += [items[0], f"{items[1]}\n{items[2]} {items[2]}", None, "", *(prose(5000 + i, 300, 4000) for i in range(40))]
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(docs(texts), benchmark).collect()}
    assert sum((i, i) in found for i in range(100)) >= 95
    assert {key for key in found if key[0] >= 100} == {(100, 0), (101, 1), (101, 2)}
    assert found[100, 0].edits == 0 and found[100, 0].passage == items[0]


def test_distance_is_the_edit_distance_to_the_best_stretch():
    text = np.array([1, 2, 3, 4, 6, 7, 8, 19, 9, 10, 0, 0, 0, 0, 0, 0, 0])
    edits, starts = decontamination.closest_stretches(text, np.arange(1, 11), np.array([0, 1]), slack=0, edits=3)
    assert edits.tolist() == [2, 3] and starts.tolist() == [0, 1]
    edits, starts = decontamination.closest_stretches(np.concatenate([[0, 7, 7], text]), np.arange(1, 11), np.array([0]), slack=5, edits=3)
    assert edits.tolist() == [2] and starts.tolist() == [3]


@pytest.mark.parametrize("length", [5, 12, 50, 200, 400])
def test_items_of_every_length_are_found_at_the_edit_limit(length):
    rng = random.Random(length)
    items = [prose(7000 + i, length, 4000) for i in range(100)]
    texts = [f"{prose(i, 60)} {edited(item, length // 5, rng)} {prose(i + 1, 60)}" for i, item in enumerate(items)]
    found = {(row, item) for row, item, *_ in decontamination.Benchmark([*enumerate(items)], 0.2, 5).find(texts)}
    assert sum((i, i) in found for i in range(100)) >= 95


def test_contaminated_documents_go(spark, docs):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id int, text string")
    rows = [(1, "say one two three four five six"), (2, "one two"), (None, "x"), (3, None)]
    assert sorted(r.doc_id or 0 for r in decontamination.drop_contaminated(docs(rows), benchmark).collect()) == [0, 2, 3]
    assert decontamination.drop_contaminated(docs(rows), benchmark.where("false")).count() == 4


# ------------------------------------------------------------------ toxicity


def slow_segments(scores: list[float]) -> list[tuple[int, int]]:
    """Maximal segments by their definition: the best one, then those of what lies on either side."""
    best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 1e-9:
        return []
    first, end = -best[2], -best[2] - best[1]
    right = [(a + end, b + end) for a, b in slow_segments(scores[end:])]
    return slow_segments(scores[:first]) + [(first, end - 1)] + right


def test_scan_finds_all_maximal_segments():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, 1.25, 2.5, 3.125]) for _ in range(rng.randint(0, 14))]
        hits = [(i, x) for i, x in enumerate(scores) if x > 0]
        assert [x[:2] for x in toxicity.maximal_segments(hits, 1.0)] == slow_segments(scores)


def test_toxic_texts_are_told_apart_on_unseen_rows(spark, docs):
    # Invented words stand for insults; inflected forms share their beginnings.
    rng = random.Random(2)
    insult = lambda: rng.choice(["grobna", "zilvok"]) + rng.choice(["", "en", "ist", "ak"])
    texts, labels = [], []
    for i in range(300):
        words = prose(i, 100, 900).split()
        labels.append(i % 5 == 0)
        for _ in range(6 * labels[-1]):
            words.insert(rng.randrange(len(words)), insult())
        texts.append(" ".join(words))
    table = docs(texts).join(spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(999, None)], "doc_id long, toxic int"), "doc_id")
    model = toxicity.fit(table.where("doc_id < 200"))
    out = {r.doc_id: r for r in toxicity.find_toxic_passages(table.where("doc_id >= 200"), model).collect()}
    assert all((out[i].score >= 0.7) == labels[i] for i in range(200, 300))
    start, end = out[200].passages[0].start, out[200].passages[0].end
    assert re.match("grobna|zilvok", texts[200][start:end])
    odd = toxicity.find_toxic_passages(docs([None, "", "!?", "İ grobna zilvok"]), model).orderBy("doc_id").collect()
    assert [len(r.passages) > 0 for r in odd] == [False, False, False, True] and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.find_toxic_passages(docs([]), model).count() == 0


def test_labels_of_one_kind_give_a_model_that_rejects_nothing(docs):
    model = toxicity.fit(docs(["a b", "c"]).withColumn("toxic", F.lit(0)))
    assert toxicity.find_toxic_passages(docs(["a b"]), model).first().score < 0.7


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary(os.environ["TOKENIZER_DIR"]) == vocabulary()
