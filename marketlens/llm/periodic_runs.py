"""Stretches of words that repeat with a fixed period, found through a grammar of the text.

Texts that loop ("buy now buy now buy now ...") are found by recompression:
blocks of one symbol and pairs of neighbouring symbols are replaced in turn by
new symbols, until no symbol is left twice. Equal stretches of words are then
parsed alike but for their ends, so the grammar tells how far two places agree
by climbing over equal symbols and descending where they end, in about log(n)
steps whatever the length.

A run with period q repeats each of its words q later. Places on a grid that
no run can slip through are compared with the place q further on; where the
next words agree, the grammar extends the match in both directions. The grids
of all periods hold about n log(n) places for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marketlens.llm.batches import extend, extended, portions, utf8

#: Places compared at a time.
CHUNK = 1_000_000
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


class Level:
    """One sequence of symbols and how the next, shorter one groups them."""

    def __init__(self, symbols: np.ndarray, opens: np.ndarray, blocks: bool):
        self.symbols, self.opens = symbols, opens
        self.up = np.cumsum(opens, dtype=np.int32) - 1
        self.down = np.flatnonzero(opens).astype(np.int32)
        ends = np.append(self.down[1:], len(symbols))
        #: Equal symbols from here to the end of the block.
        self.left = ends[self.up] - np.arange(len(symbols)) if blocks else None

    def skip(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Symbols known to agree where those at x and y do."""
        return np.minimum(self.left[x], self.left[y]) if self.left is not None else 1


class Grammar:
    """Tells how far two places of a sequence agree. The sequence must begin and end with symbols that occur once."""

    def __init__(self, symbols: np.ndarray):
        self.levels, blocks = [], True
        while True:
            found, symbols = np.unique(symbols, return_inverse=True)
            if len(found) == len(symbols):
                self.top = symbols
                return
            opens = np.ones(len(symbols), bool)
            if blocks:
                opens[1:] = symbols[1:] != symbols[:-1]
                start = np.flatnonzero(opens)
                shorter = symbols[start] * (len(symbols) + 1) + np.diff(start, append=len(symbols))
            else:
                first = np.random.default_rng(len(self.levels)).random(len(found)) < 0.5
                opens[1:] = ~(first[symbols[:-1]] & ~first[symbols[1:]])
                start = np.flatnonzero(opens)
                second = np.where(np.diff(start, append=len(symbols)) == 2, symbols[np.minimum(start + 1, len(symbols) - 1)] + 1, 0)
                shorter = symbols[start] * (len(symbols) + 1) + second
            self.levels.append(Level(symbols.astype(np.int32), opens, blocks))
            symbols, blocks = shorter, not blocks

    def agree(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from each x on equal those from its y on (x and y differ)."""
        begin, x, y = x, x.copy(), y.copy()
        height = np.full(len(x), len(self.levels))
        live = np.arange(len(x))
        for number, level in enumerate(self.levels):
            inside = live
            while len(inside := inside[~(level.opens[x[inside]] & level.opens[y[inside]])]):
                same = level.symbols[x[inside]] == level.symbols[y[inside]]
                height[inside[~same]] = number
                inside = inside[same]
                self._forward(level, inside, x, y)
            live = live[height[live] > number]
            x[live], y[live] = level.up[x[live]], level.up[y[live]]
        for number in range(len(self.levels) - 1, -1, -1):
            level, inside = self.levels[number], np.flatnonzero(height > number)
            x[inside], y[inside] = level.down[x[inside]], level.down[y[inside]]
            while len(inside := inside[level.symbols[x[inside]] == level.symbols[y[inside]]]):
                self._forward(level, inside, x, y)
        return x - begin

    @staticmethod
    def _forward(level: Level, which: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        step = level.skip(x[which], y[which])
        x[which] += step
        y[which] += step


def grid(n: int, repeats: int, least: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run in n words holds ``width`` words from one of its period's places on, and again a period later."""
    period = np.arange(1, n // repeats + 1)
    spacing = np.maximum(least - period, (repeats - 1) * period) - width + 1
    count = (n - period - width) // spacing + 1
    full = np.cumsum(count) // CHUNK
    for part in np.split(np.arange(len(period)), np.flatnonzero(np.diff(full)) + 1) if n >= least else []:
        before = np.repeat(np.cumsum(count[part]) - count[part], count[part])
        each = np.repeat(part, count[part])
        yield (np.arange(len(each)) - before) * spacing[each], period[each]


def candidates(code: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the grid and their periods where the next words agree with those a period later."""
    width, found = min(3, least * (repeats - 1) // repeats), [np.zeros((2, 0), np.int64)]
    for place, period in grid(len(code), repeats, least, width):
        for i in range(width):
            same = code[place + i] == code[place + period + i]
            place, period = place[same], period[same]
        found.append(np.stack([place, period]))
    return tuple(np.concatenate(found, axis=1))


def find_runs(texts: list[list], repeats: int = 3, least: int = 24) -> list[np.ndarray]:
    """Per text, given as a list of words, the start, length and smallest period of each run, by start and period."""
    known = {word: i for i, word in enumerate(set(chain.from_iterable(texts)))}
    codes = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in texts]
    likely = [candidates(code, repeats, least) for code in codes]
    # Texts with candidates stand in one sequence, each after a symbol of its own.
    starts, parts, end = np.zeros(len(texts), np.int64), [], 0
    for i, code in enumerate(codes):
        starts[i] = end + 1
        if len(likely[i][0]):
            parts += [[len(known) + i], code]
            end += len(code) + 1
    if not parts:
        return [np.zeros((0, 3), np.int64)] * len(texts)
    whole = np.concatenate([*parts, [len(known) + len(texts)]])
    place = np.concatenate([start + each[0] for start, each in zip(starts, likely)])
    period = np.concatenate([each[1] for each in likely])
    after = Grammar(whole).agree(place, place + period)
    before = Grammar(whole[::-1]).agree(len(whole) - place, len(whole) - place - period)
    start, length = place - before, before + after + period
    long = length >= np.maximum(least, repeats * period)
    # A run also repeats with every multiple of its period: the smallest one counts.
    runs = np.unique(np.stack([start[long], length[long], period[long]], axis=1), axis=0)
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], [*starts, end + 1])
    return [runs[a:b] - [start, 0, 0] for start, a, b in zip(starts, cuts, cuts[1:])]


def collapse_runs(docs: DataFrame, repeats: int = 3, least: int = 24, text: str = "text") -> DataFrame:
    """Adds ``runs`` and replaces ``text`` by its words without the repetitions, joined by spaces.

    White space separates words, which are compared as they are. A run is a
    stretch of ``least`` words or more that holds its smallest period
    ``repeats`` times or more and can't be extended; ``runs`` gives the number
    of its first word, its length and its period. Of each run the first period
    stays, unless another run drops it. A null or empty text has no runs and
    comes back empty. Repeated rows are worked out one by one. Memory grows
    with the longest text, by some 150 bytes a word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text, 2_000_000):
            texts = [value.split() for value in utf8(batch, text)]
            found, kept = find_runs(texts, repeats, least), []
            for words, runs in zip(texts, found):
                stays = np.ones(len(words), bool)
                for start, length, period in runs.tolist():
                    stays[start + period : start + length] = False
                kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]))
            rows = [[dict(zip(("start", "length", "period"), each)) for each in runs.tolist()] for runs in found]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield extend(batch, {text: pa.array(kept, pa.binary()).cast(pa.string()), "runs": pa.array(rows, kind)})

    return docs.mapInArrow(run, extended(docs.schema, {text: StringType(), "runs": RUNS}))


def summarise_runs(collapsed: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text, how many ``runs`` it has, the one with the most repetitions, and digests of all runs and of what stays."""
    top = F.array_max(F.transform("runs", lambda run: F.struct((run.length / run.period).alias("times"), (-run.start).alias("start"), (-run.period).alias("period"), run.length.alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return collapsed.withColumn("top", top).select(
        id, F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col(text).cast("binary"), 256).alias("collapsed_sha256"),
    )
