"""Markers for a zoomable map: points grouped by their distance in pixels.

On every zoom level, some of the points become markers such that no two are
closer than a radius and every point has one closer than that. The map is cut
into cells so small that two points of a cell are always within the radius, so
a cell needs one marker at most. Every third cell in both directions can choose
its marker at the same time, without regard to the others; nine such rounds,
each over a ninth of the points, serve all cells of all levels. A cell chooses
by an aggregate, so it doesn't matter how many points it holds.

What a cell chooses depends on cells nearby only. Where the map is large enough
for its points to spread over many tiles, each tile therefore gets a margin of
the points around it and works out all its rounds and zoom levels by itself;
the points are moved once. Lower levels, where many points crowd into few
cells, have few markers, and each round looks these up for all points.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Width of the world at zoom 0 in pixels, and the latitude where the square map ends.
WORLD, EDGE = 256, 85.0511
CELL = ["zoom", "column", "row"]
#: Cells along the side of a tile, and cells around it that can bear on its markers: two for each of nine rounds.
TILE, MARGIN = 64, 18
#: Points in a tile from which on its zoom level counts as crowded.
CROWD = 200_000
#: Tells cells of neighbouring columns apart in one number.
WIDE = 1 << 32


def on_map(points: DataFrame) -> DataFrame:
    """The points with ``x`` and ``y`` in pixels at zoom 0."""
    lat = F.radians(F.greatest(F.least("lat", F.lit(EDGE)), F.lit(-EDGE)))
    return points.withColumns({"x": (F.col("lng") + 180) / 360 * WORLD, "y": (1 - F.asinh(F.tan(lat)) / math.pi) / 2 * WORLD})


def zoomed(points: DataFrame, radius: float, max_zoom: int) -> DataFrame:
    """The points of :func:`on_map` on each zoom level from 0, with their pixels and cell there."""
    scale, side = F.pow(F.lit(2.0), "zoom"), 0.7 * radius
    placed = points.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))).withColumns({c: F.col(c) * scale for c in "xy"})
    return placed.withColumns({"column": F.floor(F.col("x") / side), "row": F.floor(F.col("y") / side)})


def turn() -> Column:
    """The round in which a cell chooses its marker."""
    return F.pmod("column", F.lit(3)) * 3 + F.pmod("row", F.lit(3))


def with_nearest(placed: DataFrame, markers: DataFrame, number: int | None = None) -> DataFrame:
    """Adds ``nearest``: squared distance, ``lat`` and ``lng`` of the nearest marker up to two cells away; null if there is none.

    With ``number``, only for points whose cells choose in that round.
    """
    steps = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    spread = markers.withColumn("right", steps).withColumn("down", steps)
    spread = spread.withColumns({"column": F.col("column") + F.col("right"), "row": F.col("row") + F.col("down")})
    if number is not None:
        placed, spread = placed.where(turn() == number), spread.where(turn() == number)
    around = spread.groupBy(*CELL).agg(F.collect_list(F.struct("x", "y", "lat", "lng")).alias("markers"))

    def distance(m: Column) -> Column:
        return F.struct((F.pow(F.col("x") - m.x, 2) + F.pow(F.col("y") - m.y, 2)).alias("square"), m.lat.alias("lat"), m.lng.alias("lng"))

    return placed.join(around, CELL, "left").withColumn("nearest", F.array_min(F.transform("markers", distance))).drop("markers")


def crowded_clusters(points: DataFrame, radius: float, max_zoom: int) -> DataFrame:
    """The clusters of zoom levels 0 to ``max_zoom``, by rounds over all points."""
    spark, placed = points.sparkSession, zoomed(points, radius, max_zoom)
    rounds: list[DataFrame] = []
    for number in range(9):
        left = placed.where(turn() == number)
        if rounds:
            left = with_nearest(placed, reduce(DataFrame.unionAll, rounds), number).where(F.col("nearest").isNull() | (F.col("nearest.square") >= radius**2))
        chosen = left.groupBy(*CELL).agg(F.min(F.struct((-F.col("w")).alias("less"), "lat", "lng", "x", "y")).alias("m"))
        rounds.append(materialize(spark, chosen.select(*CELL, "m.lat", "m.lng", "m.x", "m.y"), "markers"))
    counted = with_nearest(placed, reduce(DataFrame.unionAll, rounds))
    return counted.groupBy("zoom", "nearest.lat", "nearest.lng").agg(F.sum("w").alias("points"))


def clusters_of_tile(points: pd.DataFrame, zoom: int, radius: float) -> pd.DataFrame:
    """Markers of one zoom level with the weight of the tile's ``own`` points nearest to them.

    ``points`` are those of the tile and its margin, the heaviest first.
    """
    x, y = points["x"].to_numpy() * 2.0**zoom, points["y"].to_numpy() * 2.0**zoom
    column, row = (np.floor(v / (0.7 * radius)).astype(np.int64) for v in (x, y))
    cells, cell = np.unique(column * WIDE + row, return_inverse=True)
    around = np.full((len(cells), 25), len(cells), np.int32)
    for k in range(25):
        wanted = cells + (k // 5 - 2) * WIDE + k % 5 - 2
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        around[:, k] = np.where(cells[at] == wanted, at, len(cells))
    marker, mx, my = np.full(len(cells) + 1, -1), np.full(len(cells) + 1, np.inf), np.full(len(cells) + 1, np.inf)

    def squares(some: np.ndarray) -> np.ndarray:
        near = around[cell[some]]
        return (mx[near] - x[some, None]) ** 2 + (my[near] - y[some, None]) ** 2

    number = column % 3 * 3 + row % 3
    turns = [np.flatnonzero(number == n) for n in range(9)]
    for some in turns:
        left = some[squares(some).min(axis=1) >= radius**2]
        chosen, first = np.unique(cell[left], return_index=True)
        marker[chosen], mx[chosen], my[chosen] = left[first], x[left[first]], y[left[first]]
    own, weight, total = points["own"].to_numpy(), points["w"].to_numpy(), np.zeros(len(points), np.int64)
    for some in (turn[own[turn]] for turn in turns):
        nearest = around[cell[some], squares(some).argmin(axis=1)]
        np.add.at(total, marker[nearest], weight[some])
    found = np.flatnonzero(total)
    return points.iloc[found][["lat", "lng"]].assign(zoom=np.int32(zoom), points=total[found])


def tile_clusters(points: DataFrame, radius: float, min_zoom: int, max_zoom: int) -> DataFrame:
    """The clusters of zoom levels ``min_zoom`` to ``max_zoom``, by tiles of the lowest of these."""

    def tile(c: str, margin: int = 0) -> Column:
        return F.floor((F.floor(F.col(c) * 2.0**min_zoom / (0.7 * radius)) + margin) / TILE)

    copies = points
    for name, c in (("across", "x"), ("down", "y")):
        copies = copies.withColumn(name, F.explode(F.sequence(tile(c, -MARGIN), tile(c, MARGIN))))
    copies = copies.withColumn("own", (F.col("across") == tile("x")) & (F.col("down") == tile("y")))

    def clusters(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(["w", "lat", "lng"], ascending=[False, True, True], ignore_index=True)
        found = [clusters_of_tile(ordered, zoom, radius) for zoom in range(min_zoom, max_zoom + 1)]
        return pd.concat(found)[["zoom", "lat", "lng", "points"]]

    parts = copies.groupBy("across", "down").applyInPandas(clusters, "zoom int, lat double, lng double, points long")
    return parts.groupBy("zoom", "lat", "lng").agg(F.sum("points").alias("points"))


def clusters_by_distance(points: DataFrame, radius: float = 80, max_zoom: int = 18, crowd: int = CROWD) -> DataFrame:
    """``zoom``, ``lat``, ``lng`` and ``points`` of all markers, from rows of distinct ``lat``, ``lng`` with their weight ``w``.

    A marker stands at the heaviest point that its cell has left to cover; it
    counts the weights of all points that are nearer to it than to another one.
    Zoom levels up to the last that has over ``crowd`` points in a tile are
    worked out by rounds over all points, the others by tiles.
    """
    points = materialize(points.sparkSession, on_map(points), "map_points")
    tiles = zoomed(points, radius, max_zoom).groupBy("zoom", F.floor(F.col("column") / TILE), F.floor(F.col("row") / TILE)).count()
    last = tiles.where(F.col("count") > crowd).agg(F.max("zoom")).first()[0]
    low = -1 if last is None else last
    parts = [crowded_clusters(points, radius, low)] if low >= 0 else []
    if low < max_zoom:
        parts.append(tile_clusters(points, radius, low + 1, max_zoom))
    return reduce(DataFrame.unionAll, parts).select("zoom", "lat", "lng", "points")
