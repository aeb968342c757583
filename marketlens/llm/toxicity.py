"""Toxic passages by maximal scoring segments, and a calibrated score per document.

Words are weighed by the log-odds of their stems in toxic and other texts,
smoothed with a Dirichlet prior that follows the language as a whole (Monroe
et al., 2008); only stems that are toxic beyond chance keep a weight, all
other words cost a little. In one pass over a text, the Ruzzo-Tompa scan finds
every maximal passage of positive total. A passage's total is judged by the
extreme-value law for such maxima (Karlin and Altschul, 1990), so that a long
text needs more than a short one, and the evidence of all significant
passages is mapped to a probability on the labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from marketlens.llm.batches import extend, extended, portions
from marketlens.session import materialize

WORD = re.compile(r"\w+")
LONGEST_STEM = 8
#: Words whose weights a task remembers before it starts anew.
REMEMBERED = 200_000
PASSAGES = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("evidence", DoubleType())]))


@dataclass
class ToxicityModel:
    """``weights``: log-odds of toxic stems. ``cost``: what any other word takes off a passage.

    ``scale`` and ``offset`` are the parameters lambda and log K of the
    extreme-value law; ``slope`` and ``base`` map evidence to log-odds.
    """

    weights: dict[str, float]
    cost: float
    scale: float
    offset: float
    slope: float = 1.0
    base: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def word_weights(self, words: list[str]) -> Iterator[float]:
        """The weight of each word's most toxic stem, 0 if it has none."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = max(self.weights.get(stem, 0.0) for stem in stems(word))
        return map(self.known.get, words)

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """Start and end (in characters) of every significant passage with its evidence, the negative log of its expected count."""
        words = WORD.findall(text.lower())
        hits = [(i, weight) for i, weight in enumerate(self.word_weights(words)) if weight]
        if not hits:
            return []
        chance = self.offset + math.log(len(words))
        found = [(first, last, self.scale * total - chance) for first, last, total in maximal_segments(hits, self.cost)]
        spans = [match.span() for match in WORD.finditer(text)]
        if len(spans) != len(words):  # lower-casing a few letters changes where words end
            spans = [match.span() for match in WORD.finditer(text.lower())]
        return [(spans[first][0], spans[last][1], evidence) for first, last, evidence in found if evidence > 0]

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.slope * math.log1p(evidence) + self.base))))


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as first and last position and total.

    ``hits`` are the positions with a positive score, in order; every other
    position scores ``-cost``. Linear in the number of hits: each segment
    remembers the nearest earlier one that starts from a lower running total.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest lower start
    total, next_position = 0.0, 0
    for position, score in hits:
        total -= cost * (position - next_position)
        first, before, total, next_position = position, total, total + score, position + 1
        lower = len(kept) - 1
        while lower >= 0:
            if kept[lower][2] >= before:
                lower = kept[lower][4]
            elif kept[lower][3] >= total:
                break
            else:
                first, _, before, _, lower_still = kept[lower]
                del kept[lower:]
                lower = lower_still
        kept.append((first, position, before, total, lower))
    return [(first, last, after - before) for first, last, before, after, _ in kept]


def stems(word: str) -> list[str]:
    """The word and its beginnings of 3 letters or more, so that inflected and compound forms share what they start with."""
    return [word[:n] for n in range(3, min(len(word), LONGEST_STEM + 1))] + [word]


def _count_stems(text: str, label: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text):
            counts = Counter(), Counter()
            for value, toxic in zip(batch.column(text).to_pylist(), batch.column(label).to_pylist()):
                counts[toxic == 1].update({stem for word in set(WORD.findall((value or "").lower())) for stem in stems(word)})
            other, toxic = counts
            found = list(toxic | other)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(found, pa.string()), "toxic": pa.array([toxic[x] for x in found], pa.int64()), "other": pa.array([other[x] for x in found], pa.int64())})

    return count


def stem_weights(labelled: DataFrame, text: str, label: str, min_texts: int, min_z: float, purity: float) -> dict[str, tuple[float, float]]:
    """Log-odds of the stems that are toxic beyond chance, and how likely each is in other texts.

    A stem counts once per text. The prior weighs as much as the toxic texts.
    Log-odds must reach ``purity`` of what a stem gets that is in toxic texts only.
    A longer stem is kept only where it is more toxic than the shorter ones.
    """
    counts = labelled.select(text, label).mapInArrow(_count_stems(text, label), "stem string, toxic long, other long")
    counts = materialize(labelled.sparkSession, counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "stem-counts")
    toxic, other = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0))).first()
    if not toxic or not other:
        return {}
    highest = math.log((2 * toxic + other) / toxic) + math.log((toxic + other) / (2 * toxic))
    expected = (F.col("toxic") + F.col("other")) * F.lit(toxic / (toxic + other))
    a, b = F.col("toxic") + expected, F.col("other") + expected
    odds = F.log(a / (2 * toxic - a)) - F.log(b / (toxic + other - b))
    found = counts.where(F.col("toxic") >= min_texts).select("stem", odds.alias("odds"), (b / (toxic + other)).alias("chance"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
    kept: dict[str, tuple[float, float]] = {}
    for row in found.where((F.col("z") >= min_z) & (F.col("odds") >= purity * highest)).orderBy(F.length("stem"), "stem").collect():
        if all(row.odds > kept[stem][0] + 0.5 for stem in stems(row.stem) if stem in kept):
            kept[row.stem] = row.odds, row.chance
    return kept


def _decay(scores: np.ndarray, chances: np.ndarray, cost: float) -> float:
    """The positive lambda at which ``exp(lambda * score)`` has mean 1 over ordinary text."""
    mean = lambda x: float(chances @ np.exp(x * scores) + (1 - chances.sum()) * math.exp(-cost * x))
    low, high = 0.0, 1.0
    while mean(high) < 1:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve through labelled evidence (Platt, 1999), by Newton's method with a small ridge."""
    x = np.column_stack([np.log1p(evidence), np.ones(len(evidence))])
    yes = toxic.sum()
    goal = np.where(toxic, (yes + 1) / (yes + 2), 1 / (len(toxic) - yes + 2))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), x.T @ (goal - p) - 0.01 * at)
        at = at + np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", cost: float = 0.05, min_texts: int = 3, min_z: float = 3.0, purity: float = 0.8) -> ToxicityModel:
    """A model from texts labelled 1 (toxic) or 0; rows without a label are left out.

    Give it a bounded sample of rows, as :func:`sample_labels` draws: it keeps
    the toxic stems, and the evidence and label of every row, in memory. Leave
    out copies: what a copied text says by chance would seem to be a pattern.
    Where no stem tells the labels apart, no text has passages.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    found = stem_weights(labelled, text, label, min_texts, min_z, purity)
    if not found:
        return ToxicityModel({}, cost, 1.0, 0.0, 0.0, -1.0)
    weights = {stem: odds for stem, (odds, _) in found.items()}
    scores, likely = np.array(list(found.values())).T
    cost = max(cost, 2 * float(likely @ scores))  # passages of ordinary text must lose on average
    scale = _decay(scores, likely, cost)
    model = ToxicityModel(weights, cost, scale, math.log(float(likely @ np.exp(scale * scores))))
    known = find_toxic_passages(labelled.select(text, label), model, text).select(label, "evidence").toPandas()
    model.slope, model.base = _calibrate(known["evidence"].to_numpy(), known[label].to_numpy() == 1)
    return model


def sample_labels(labels: DataFrame, rows: int = 20_000, id: str = "doc_id") -> DataFrame:
    """At most ``rows`` labels, spread evenly by a hash of their ids."""
    return labels.orderBy(F.xxhash64(id), id).limit(rows)


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``passages`` (start, end, evidence), their total ``evidence`` and ``score``, the probability that a text is toxic.

    A null or empty text has no passages and the score of any clean text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in portions(batches, text):
            found = [model.passages(value or "") for value in batch.column(text).to_pylist()]
            evidence = [sum(x[2] for x in passages) for passages in found]
            spans = [[{"start": a, "end": b, "evidence": c} for a, b, c in passages] for passages in found]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
            yield extend(batch, {"passages": pa.array(spans, kind), "evidence": pa.array(evidence, pa.float64()), "score": pa.array([model.score(x) for x in evidence])})
        model.known.clear()  # the worker may go on to other work

    return docs.mapInArrow(run, extended(docs.schema, {"passages": PASSAGES, "evidence": DoubleType(), "score": DoubleType()}))
