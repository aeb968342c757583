"""Find benchmark items inside documents, even where some of their words changed.

An item is compared with the words at every place of a document. To avoid comparing all pairs, windows and items are embedded by
CGK random walks (Chakraborty, Goldenberg and Koucky, 2016): a walk reads
the current word again or moves on, as a random function of step and word
tells it, so that two sequences with few edits give outputs that agree at
most steps. Locality-sensitive hashing then samples a few steps of each
output; items and windows that agree on all of them are candidates, and many
walks make it unlikely to miss one. Candidates are settled by their exact
edit distance.

The longer a walk, the rarer it agrees. Long items are therefore cut into
pieces: where an item has no more than a given share of its words edited, one
of its pieces has no more than that share either, so it's enough to notice
one. Walks are added until they find nearly all edited copies of the pieces.

Before any walk, windows are set aside that hold too many words which occur
in no item at all: each such word is an edit, so these can't qualify. Nor
need a window begin with such a word, as the next one does no worse.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import portions
from marketlens.session import materialize

WORD = re.compile(r"\w+")
#: Steps sampled from each walk, the words that a piece has at least if its item is cut, and the items that tasks hold at a time.
SAMPLED, PIECE, BLOCK = 3, 16, 20_000
#: Share of copies at the edit limit that the walks have to find, and the copies that this is tried on.
RECALL, TRIALS = 0.99, 1_000
ODD = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Pieces of similar length, hashed by as many walks as it takes to find ``RECALL`` of their copies at the edit limit."""

    def __init__(self, owners: list[tuple[int, int]], words: list[np.ndarray], max_edits: float, codes: np.ndarray):
        self.owners, self.words, self.codes = np.array(owners), words, codes
        self.shortest = min(map(len, words))
        self.edits = np.array([int(max_edits * len(x)) for x in words])
        rng = np.random.default_rng(len(words) + 1000 * self.shortest)
        steps = max(4, self.shortest)
        agreeing = max(1, min(SAMPLED, self.shortest - int(self.edits.max())))
        width = max(map(len, words)) + steps
        padded = np.zeros((len(words), width), np.int64)
        for row, piece in zip(padded, words):
            row[: len(piece)] = piece
        coded, starts = codes[padded.ravel()], np.arange(len(words)) * width
        chosen, copies, places = self._copies(rng, steps)
        missed, self.walks, self.tables = np.ones(len(chosen), bool), [], []
        while missed.mean() > 1 - RECALL:
            # The first walk looks at steps that no piece ends before, so that exact copies are never missed.
            sampled = np.sort(rng.choice(steps, agreeing, replace=False)) if self.walks else np.arange(self.shortest)[:: max(1, self.shortest // SAMPLED)]
            walk = rng.integers(0, 2**63, steps, np.uint64) * np.uint64(2) + np.uint64(1), sampled
            keys = self._keys(coded, starts, walk)
            missed &= (self._keys(copies, places.ravel(), walk).reshape(places.shape) != keys[chosen][:, None]).all(axis=1)
            order = np.argsort(keys)
            self.walks.append(walk)
            self.tables.append((keys[order], order))

    def _copies(self, rng: np.random.Generator, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces drawn at random, the coded words of a copy of each with as many edits as permitted, and the places where it may be noticed."""
        chosen, most = rng.integers(0, len(self.words), TRIALS), int(self.edits.max())
        width = max(map(len, self.words)) + 2 * most + steps
        copies = rng.integers(0, len(self.codes), (TRIALS, width))
        for row, piece in zip(copies, chosen):
            words = self.words[piece].tolist()
            for at, kind in zip(rng.random(self.edits[piece]), rng.integers(0, 3, self.edits[piece])):
                at = int(at * len(words))
                words[at : at + (kind > 0)] = [] if kind == 1 else [0]
            row[: len(words)] = words
        return chosen, self.codes[copies.ravel()], np.arange(TRIALS)[:, None] * width + np.arange(most + 1)

    @staticmethod
    def _keys(coded: np.ndarray, starts: np.ndarray, walk: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """A hash of the words (random codes) that the walk from each start reads at its sampled steps."""
        factors, sampled = walk
        at, keys, wanted = starts.copy(), np.zeros(len(starts), np.uint64), set(sampled.tolist())
        for step in range(sampled[-1] + 1):
            code = coded[at]
            if step in wanted:
                keys = (keys ^ code) * ODD
                keys ^= keys >> np.uint64(29)
            at += (code * factors[step] >> np.uint64(63)).astype(np.int64)
        return keys

    def candidates(self, text: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Pairs of an item and the place in ``text`` where it would begin, for all pieces that agree with the text on some walk.

        ``known`` counts the words before each place that occur in items.
        """
        inside = known[self.shortest :] - known[: -self.shortest]
        starts = np.flatnonzero((inside >= self.shortest - self.edits.max()) & (text[: len(inside)] > 0))
        pairs, coded = [np.zeros((0, 2), np.int64)], self.codes[text]
        for walk, (table, order) in zip(self.walks, self.tables):
            keys = self._keys(coded, starts, walk)
            first = np.searchsorted(table, keys)
            met = np.flatnonzero(table[np.minimum(first, len(table) - 1)] == keys)
            first, last = first[met], np.searchsorted(table, keys[met], "right")
            while (some := first < last).any():
                item, offset = self.owners[order[first[some]]].T
                pairs.append(np.column_stack([item, starts[met[some]] - offset]))
                first = first + some
        return np.unique(np.concatenate(pairs), axis=0)


def closest_stretches(text: np.ndarray, item: np.ndarray, places: np.ndarray, slack: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Least edits (words inserted, deleted or replaced) from ``item`` to a stretch of ``text``, and where that begins.

    For each of ``places``, stretches that begin there or up to ``slack``
    words on are compared, if their first word occurs in items. Of equally
    close ones the first counts. Distances above ``edits`` may come out too high.
    """
    one = 1 << 32  # an edit; the digits below hold the beginning
    reach = np.arange(slack + len(item) + edits + 1)
    stretch = text[np.minimum(places[:, None] + reach[:-1], len(text) - 1)]
    # All but ``edits`` words of the item must occur, in any order, in a stretch of its length and ``edits`` more.
    shared = np.cumsum(np.isin(stretch, item, kind="table"), axis=1)
    most = np.maximum(shared[:, len(item) + edits - 1], (shared[:, len(item) + edits :] - shared[:, : -len(item) - edits]).max(axis=1, initial=0))
    if not (hopeful := most >= len(item) - edits).all():
        far, starts = np.full(len(places), len(text)), places.copy()
        if hopeful.any():
            far[hopeful], starts[hopeful] = closest_stretches(text, item, places[hopeful], slack, edits)
        return far, starts
    cost = np.full((len(places), len(reach)), one * len(text))
    cost[:, : slack + 1] = np.where(stretch[:, : slack + 1] > 0, reach[: slack + 1], one * len(text))
    for word in item:
        replaced = np.minimum(cost[:, :-1] + one * (stretch != word), cost[:, 1:] + one)
        cost = np.minimum.accumulate(np.column_stack([cost[:, 0] + one, replaced]) - one * reach, axis=1) + one * reach
    best = cost.min(axis=1)
    return best // one, places + best % one


class Benchmark:
    """A block of items, ready to be searched for in texts."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, min_words: int):
        self.vocabulary: dict[str, int] = {}
        self.numbers, self.words, self.max_edits = [], [], max_edits
        for number, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) >= min_words:
                self.numbers.append(number)
                self.words.append(np.array([self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words]))
        self.longest = max(map(len, self.words), default=0)

    @cached_property
    def classes(self) -> list[Pieces]:
        codes = np.random.default_rng(7).integers(1, 2**63, len(self.vocabulary) + 1, np.uint64)
        groups = defaultdict(lambda: ([], []))
        for item, words in enumerate(self.words):
            offset = 0
            for piece in np.array_split(words, max(1, len(words) // PIECE)):
                owners, pieces = groups[int(np.log(len(piece)) / np.log(1.5))]
                owners.append((item, offset))
                pieces.append(piece)
                offset += len(piece)
        return [Pieces(*group, self.max_edits, codes) for group in groups.values()]

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """The text's position, item, edits, and first and last word of the best match of each item found in each text."""
        gap = np.zeros(3 * self.longest + 3, np.int64)
        words = [np.array([self.vocabulary.get(x, 0) for x in WORD.findall(text.lower())], np.int64) for text in texts]
        text = np.concatenate([gap, *(part for x in words for part in (x, gap))])
        begins = np.cumsum([len(gap)] + [len(x) + len(gap) for x in words])
        known = np.concatenate([[0], np.cumsum(text > 0)])
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *(pieces.candidates(text, known) for pieces in self.classes)])
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        for rows in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else []:
            item = int(rows[0, 0])
            limit = int(self.max_edits * len(self.words[item]))
            # Edits before a piece, and a walk that begins inside it, shift the item's beginning; near places are looked at together.
            near = np.unique(rows[:, 1] // (limit + 1)) * (limit + 1)
            edits, starts = closest_stretches(text, self.words[item], np.maximum(near - 2 * limit, 0), 5 * limit, limit)
            best: dict[int, tuple[int, int]] = {}
            for n, start in zip(edits[edits <= limit].tolist(), starts[edits <= limit].tolist()):
                row = int(np.searchsorted(begins, start, "right")) - 1
                best[row] = min(best.get(row, (n, start)), (n, start))
            for row, (n, start) in best.items():
                yield row, self.numbers[item], n, start - int(begins[row]), len(self.words[item])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 5, id: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """``id``, ``item``, ``edits``, ``item_words`` and ``passage`` for every item in every document that holds it.

    An item is found where a passage differs from it by at most ``max_edits``
    of its words. Case and everything but letters and digits don't count. Each
    document reports an item once, at its closest passage. Items of fewer than
    ``min_words`` words (null and empty ones too) are too common to tell
    anything and are never found; clean, empty and null documents give no rows.
    Of passages at the edit limit, about ``RECALL`` are found at any length; exact
    copies always are. ``max_edits`` is half of the words at most.

    Items reach the tasks in blocks of ``BLOCK``, each with a pass over the
    documents of its own, so tasks hold one block at a time.
    """
    if not 0 <= max_edits <= 0.5:
        raise ValueError(f"max_edits must be between 0 and 0.5, not {max_edits}")
    spark = docs.sparkSession
    rows = benchmark.select(F.col(item).cast("long").alias("item"), F.col("text").alias("text")).where("item is not null").distinct()
    schema = f"`{id}` long, `{item}` long, edits int, item_words int, passage string"

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(Benchmark(block, max_edits, min_words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, text):
                texts = [value or "" for value in batch.column(text).to_pylist()]
                ids = batch.column(id).to_pylist()
                found = []
                for row, number, edits, start, length in shared.value.find(texts):
                    spans = [match.span() for match in WORD.finditer(texts[row])][start : start + length]
                    found.append((ids[row], number, edits, length, texts[row][spans[0][0] : spans[-1][1]] if spans else ""))
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()
                names = id, item, "edits", "item_words", "passage"
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(list(zip(*found)) or [[]] * 5, kinds)], list(names))

        return docs.select(id, text).mapInArrow(run, schema)

    found, block = None, []
    for row in rows.toLocalIterator():
        block.append((row.item, row.text))
        if len(block) == BLOCK:
            found, block = search(block) if found is None else found.unionAll(search(block)), []
    return search(block) if found is None else found.unionAll(search(block)) if block else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; documents without an id stay."""
    found = find_benchmark_items(docs, benchmark, max_edits, min_words, id, text)
    return docs.join(materialize(docs.sparkSession, found.select(id).distinct(), "contaminated"), id, "left_anti").select(docs.columns)
