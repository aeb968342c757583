"""Exact top-k search by inner product, with Fagin's no-random-access method.

For each dimension, the candidates are a list sorted by their value. A query
reads the lists from the end that suits the sign of its own component, all
to the same depth. What it has read of a candidate gives a lower bound of
its score; the values still to come in each list are no better than the last
one read, which gives an upper bound. Once k candidates have lower bounds
that no other candidate can reach, reading stops, and only the candidates
still in question are scored in full.

All queries of a block read together: the part of the lists above a depth is
a matrix with zeros for what is unread, so the bounds of all queries and
candidates come from matrix products. Each round halves what is unread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, of candidates or queries, and queries that read their lists together.
BLOCK, TOGETHER = 4_096, 512


class SortedLists:
    """A block of candidates as one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        order = np.argsort(self.vectors, axis=0, kind="stable")
        self.rank = np.empty_like(order)
        np.put_along_axis(self.rank, order, np.arange(len(vectors))[:, None], axis=0)
        self.sorted = np.take_along_axis(self.vectors, order, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after reading every list to ``depth``."""
        n = len(self.vectors)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        top, bottom = self.rank >= n - depth, self.rank < depth
        read = up @ (self.vectors * top).T + down @ (self.vectors * bottom).T
        unread_up, unread_down = (~top).T.astype(np.float64), (~bottom).T.astype(np.float64)
        best = (up * self.sorted[n - depth]) @ unread_up + (down * self.sorted[depth - 1]) @ unread_down
        worst = (up * self.sorted[0]) @ unread_up + (down * self.sorted[-1]) @ unread_down
        return read + worst, read + best

    def contenders(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, all candidates that may be among its k best, those tied with the k-th included."""
        n = len(self.vectors)
        found, open_, unread = [np.arange(n)] * len(queries), np.arange(len(queries)), n // 2
        while unread and k < n and len(open_):
            lower, upper = self.bounds(queries[open_], n - unread)
            possible = upper >= np.partition(lower, n - k, axis=1)[:, [n - k]]
            for query, row in zip(open_, possible):
                found[query] = np.flatnonzero(row)
            open_, unread = open_[possible.sum(axis=1) > 4 * k], unread // 2
        return found


def _search(k: int, scale: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        whole = lambda frame: np.floor(scale * np.stack(frame["vector"].to_numpy()).astype(np.float64))
        lists, ids, wanted, parts = SortedLists(whole(candidates)), candidates["id"].to_numpy(), whole(queries), []
        for start in range(0, len(wanted), TOGETHER):
            some = wanted[start : start + TOGETHER]
            for query, own, rows in zip(some, queries["id"].to_numpy()[start:], lists.contenders(some, k + 1)):
                rows = rows[ids[rows] != own]
                scores = lists.vectors[rows] @ query
                best = np.lexsort((ids[rows], -scores))[:k]
                parts.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows][best], "score": scores[best].astype(np.int64)}))
        return pd.concat(parts)

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best other rows for each row that ``is_query`` picks.

    Components count as ``floor(scale * x)``; the score is their inner product,
    and of equal scores the smaller id comes first. A query with fewer than k
    other rows gets all of them. Rows without an id, and vectors that are null
    or hold null or non-finite components, take no part. Repeated rows (of equal
    id and vector) count once. Only vectors of equal
    length are compared. Every block of queries meets every block of
    candidates, and returns k rows a query.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & usable).select(F.col(id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.groupBy("id", "vector").agg(F.max("asks").alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = (max(1, -(-n // BLOCK)) for n in (total, asking))
    length, place = F.size("vector").alias("length"), F.xxhash64("id")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    candidates = rows.select("id", "vector", length, F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(groups, "group"))
    queries = rows.where("asks").select("id", "vector", length, F.pmod(place, F.lit(groups)).cast("int").alias("group"), every(blocks, "block"))
    keys = "length", "block", "group"
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search(k, scale), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
