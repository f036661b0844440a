"""Means over the nearest rows by coordinates, exact, without comparing every row with every other.

Coordinates are rounded to a grid, so rows of one place share their neighbours.
Only the rows of smallest key at a place can be among anyone's nearest, and a
place keeps no others.  So the search works on places, and a city with a third
of all rows costs no more than its area.  Places are sorted into square cells,
and each looks for its nearest in its own and the eight cells around it.  Where
these hold too few within a cell's width, larger cells follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.session import new_output_dir, write_table

#: Width of the first cells, and how much wider each next size is, in weighted grid steps.
FIRST_WIDTH, GROWTH = 16, 4


def nearest_of_places(places: DataFrame, rows: DataFrame, k: int, folder: str) -> DataFrame:
    """(x, y, nearest): the ``k`` nearest rows (all if fewer) of each place by distance, then key.

    ``places`` has distinct whole (x, y), and ``rows`` has x, y, key and value.
    """
    rank = Window.partitionBy("x", "y").orderBy("key")
    rows = write_table(rows.withColumn("_n", F.row_number().over(rank)).where(F.col("_n") <= k).drop("_n"), os.path.join(folder, "rows"))
    extent = rows.select("x", "y").union(places.select("x", "y")).agg(
        F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()[0] or 0
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    found, width = [], FIRST_WIDTH
    while True:
        cell = lambda c: F.floor(F.col(c) / width)
        asking = places.withColumn("_to", F.explode(around)).select(
            "x", "y", (cell("x") + F.col("_to.i")).alias("cx"), (cell("y") + F.col("_to.j")).alias("cy"))
        near = rows.select(F.col("x").alias("_x"), F.col("y").alias("_y"), "key", "value", cell("x").alias("cx"), cell("y").alias("cy"))
        pairs = asking.join(near, ["cx", "cy"]).withColumn("distance", F.expr("(x - _x) * (x - _x) + (y - _y) * (y - _y)"))
        best = Window.partitionBy("x", "y").orderBy("distance", "key")
        pairs = pairs.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k)
        lists = pairs.groupBy("x", "y").agg(F.sort_array(F.collect_list(F.struct("distance", "key", "value"))).alias("nearest"))
        level = write_table(places.join(lists, ["x", "y"], "left"), os.path.join(folder, f"width-{width}"))
        if width > extent:
            return _union([*found, level])
        # All rows within a cell's width stand in the nine cells, so such a list is complete.
        complete = (F.size("nearest") == k) & (F.element_at("nearest", -1)["distance"] <= width * width)
        complete = F.coalesce(complete, F.lit(False))
        found.append(level.where(complete))
        places = level.where(~complete).select("x", "y")
        if places.isEmpty():
            return _union(found)
        width *= GROWTH


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def nearby_mean(df: DataFrame, neighbours: DataFrame, key: str, value: str, x: str, y: str, k: int = 10, steps: float = 100.0,
                weights: tuple[int, int] = (1, 1), name: str = "nearby", output_dir: str | None = None) -> DataFrame:
    """Add the mean ``value`` of the ``k`` rows of ``neighbours`` nearest to each row, all if fewer, and never the row itself.

    Coordinates are rounded to ``1 / steps`` and counted in these.  Nearest is the
    smallest squared distance, each difference first multiplied by its whole
    weight, ties by the smaller key.  Keys are unique.  A row without neighbours, or
    without coordinates, gets null.
    """
    folder = output_dir or new_output_dir(df.sparkSession, "nearby")
    grid = lambda c, weight: F.round(F.col(c) * steps).cast("long") * weight
    placed = df.withColumn("_px", grid(x, weights[0])).withColumn("_py", grid(y, weights[1]))
    rows = neighbours.select(grid(x, weights[0]).alias("x"), grid(y, weights[1]).alias("y"), F.col(key).alias("key"),
                             F.col(value).alias("value")).where("x is not null and y is not null")
    places = write_table(placed.select(F.col("_px").alias("x"), F.col("_py").alias("y")).dropna().distinct(), os.path.join(folder, "places"))
    lists = nearest_of_places(places, rows, k + 1, folder).withColumnsRenamed({"x": "_px", "y": "_py", "nearest": "_nearest"})
    others = F.slice(F.filter("_nearest", lambda r: r["key"] != F.col(key)), 1, k)
    total = F.aggregate(others, F.lit(0.0), lambda s, r: s + r["value"])
    mean = F.when(F.size(others) > 0, total / F.size(others))
    return placed.join(lists, ["_px", "_py"], "left").withColumn(name, mean).drop("_px", "_py", "_nearest")
