"""Which places lie inside which outlines, without testing every place against every outline.

An outline covers cells of a square grid. Inside it, a cell is its whether or
not there are places in it; only cells that its border runs through need a
test, against the few edges beside them. Places are joined with cells, so the
work grows with places and not with places times outlines.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Side of a cell in degrees.
CELL = 0.5
EDGE = "struct<x1: double, y1: double, x2: double, y2: double>"


def polygon_edges(wkb: bytes) -> np.ndarray:
    """Rows of x1, y1, x2, y2 for all edges, holes included, of a polygon or multipolygon in well-known binary."""
    edges = []

    def read(kind: str, at: int, order: str) -> tuple[int, int]:
        return struct.unpack_from(order + kind, wkb, at)[0], at + struct.calcsize("=" + kind)

    def shape(at: int) -> int:
        order = "<" if wkb[at] else ">"
        kind, at = read("I", at + 1, order)
        if kind not in (3, 6):
            raise ValueError(f"geometry type {kind} is no polygon")
        parts, at = read("I", at, order)
        for _ in range(parts):
            if kind == 6:
                at = shape(at)
                continue
            points, at = read("I", at, order)
            ring = np.frombuffer(wkb, f"{order}f8", 2 * points, at).reshape(-1, 2).astype(float)
            edges.append(np.hstack([ring[:-1], ring[1:]]))
            at += 16 * points
        return at

    shape(0)
    return np.concatenate(edges) if edges else np.zeros((0, 4))


def cover(edges: np.ndarray, cell: float) -> Iterator[tuple[int, int, np.ndarray | None]]:
    """The cells of an outline as column, row and the edges to test against; None where the whole cell lies inside."""
    x, y = np.sort(edges[:, [0, 2]]), np.sort(edges[:, [1, 3]])
    columns = range(int(np.floor(x.min() / cell)), int(np.floor(x.max() / cell)) + 1) if len(edges) else []
    for row in range(int(np.floor(y.min() / cell)), int(np.floor(y.max() / cell)) + 1) if len(edges) else []:
        level = (y[:, 0] <= (row + 1) * cell) & (y[:, 1] >= row * cell)
        for column in columns:
            beside = level & (x[:, 1] >= column * cell)
            if (beside & (x[:, 0] <= (column + 1) * cell)).any():
                yield column, row, edges[beside]
                continue
            middle = (row + 0.5) * cell
            if np.sum((edges[beside, 1] > middle) != (edges[beside, 3] > middle)) % 2:
                yield column, row, None


def outline_cells(boundaries: DataFrame, cell: float = CELL) -> DataFrame:
    """``state``, ``column``, ``row`` and ``edges`` of all cells that the outlines touch or cover; ``edges`` is null inside."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for state, geometry in zip(batch["sigla"], batch["geometry"]):
                for column, row, edges in cover(polygon_edges(bytes(geometry)), cell):
                    near = None if edges is None else [dict(zip(("x1", "y1", "x2", "y2"), edge)) for edge in edges.tolist()]
                    found.append((state, column, row, near))
            yield pd.DataFrame(found, columns=["state", "column", "row", "edges"])

    return boundaries.select("sigla", "geometry").mapInPandas(run, f"state string, column long, row long, edges array<{EDGE}>")


def inside(x: Column, y: Column, edges: Column) -> Column:
    """Whether a point lies on one of the edges, or a line to its right crosses an odd number of them."""
    def on(e: Column) -> Column:
        straight = (e.x2 - e.x1) * (y - e.y1) == (e.y2 - e.y1) * (x - e.x1)
        return straight & x.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2)) & y.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2))

    def crossed(e: Column) -> Column:
        return ((e.y1 > y) != (e.y2 > y)) & (x < (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1) + e.x1)

    return F.exists(edges, on) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def places_by_outline(boundaries: DataFrame, customers: DataFrame, sellers: DataFrame, centres: DataFrame) -> DataFrame:
    """Customers and sellers inside each outline, and how many of them state another state.

    ``centres`` has ``lat`` and ``lng`` per ``zip``. An outline's border belongs
    to it, its holes don't. Where outlines overlap, a place counts in each. One
    row without a state counts those who lie in no outline or have no location.
    Customers and sellers are counted per zip prefix and stated state first, so
    a prefix with very many of them is one row in the joins.
    """
    people = customers.select(F.col("customer_zip_code_prefix").alias("zip"), F.col("customer_state").alias("stated"), F.lit(1).alias("customer"), F.lit(0).alias("seller"))
    shops = sellers.select(F.col("seller_zip_code_prefix").alias("zip"), F.col("seller_state").alias("stated"), F.lit(0).alias("customer"), F.lit(1).alias("seller"))
    counted = people.unionAll(shops).groupBy("zip", "stated").agg(F.sum("customer").alias("customers"), F.sum("seller").alias("sellers"))
    located = counted.join(centres, "zip", "left").withColumns({"column": F.floor(F.col("lng") / CELL), "row": F.floor(F.col("lat") / CELL)})
    hit = F.when(F.col("edges").isNull() | inside(F.col("lng"), F.col("lat"), F.col("edges")), F.col("state"))
    tested = located.join(outline_cells(boundaries), ["column", "row"], "left").select("zip", "stated", "customers", "sellers", hit.alias("state"))
    found = tested.groupBy("zip", "stated", "customers", "sellers").agg(F.collect_set("state").alias("states")).withColumn("state", F.explode_outer("states"))
    misplaced = F.when(~F.col("stated").eqNullSafe(F.col("state")), F.col("customers") + F.col("sellers")).otherwise(0)
    sums = found.groupBy("state").agg(F.sum("customers").alias("customers"), F.sum("sellers").alias("sellers"), F.sum(misplaced).alias("misplaced"))
    outlines = boundaries.select(F.col("sigla").alias("state"), "geometry")
    nowhere = outlines.sparkSession.range(1).select(F.lit(None).cast("string").alias("state"), F.lit(None).cast("binary").alias("geometry"))
    every = outlines.unionAll(nowhere).alias("o").join(sums.alias("s"), F.col("o.state").eqNullSafe(F.col("s.state")), "left")
    count = [F.coalesce(name, F.lit(0)).alias(name) for name in ("customers", "sellers")]
    return every.select("o.state", "geometry", *count, F.when(F.col("o.state").isNotNull(), F.coalesce("misplaced", F.lit(0))).alias("misplaced"))
