"""Joining points that lie close together in every dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.joins import bounded_broadcast
from cellar.operators.persist import checkpointed

# Cell widths in tolerances, from coarse to fine.  Each divides the one before, so
# a fine cell lies in one coarse cell.
WIDTHS = (16, 8, 4)

# The points of a cell with more than this go on to the next grid.
MOST_POINTS = 256

# Crowded cells up to this number are sent to every task, eight bytes each.
MOST_CROWDED = 2_000_000


def _number(x: float) -> str:
    return f"double('{x!r}')"


def near_pairs(
    points: DataFrame, tolerance: Sequence[float], widths: Sequence[int] = WIDTHS, most_points: int = MOST_POINTS
) -> DataFrame:
    """``(id, other)`` for all ordered pairs of different ids in ``points(id, x)``
    whose arrays ``x`` differ by at most ``tolerance[j]`` in every position ``j``.
    Each pair occurs once in each direction.

    Every point reaches from its place to one tolerance above it, and is copied into
    the cells that it touches so.  Two near points overlap, and are compared where
    their overlap begins: in a single cell.  In a coarse grid few points cross an
    edge, so few copies are made, but cells can be crowded.  Crowded cells are
    divided by the next, finer grid instead.
    """
    near = " and ".join(["a.id < b.id", *(f"abs(a.x[{j}] - b.x[{j}]) <= {_number(t)}" for j, t in enumerate(tolerance))])
    found, crowded, before = [], None, None
    for width in widths:
        placed = points.select("id", "x", F.lit(0).cast("long").alias("cell"), F.lit(0).cast("long").alias("parent"))
        begin = "0L"
        for j, t in enumerate(tolerance):
            size = _number(width * t if t > 0 else 1.0)
            low, high = f"floor(x[{j}] / {size})", f"floor((x[{j}] + {_number(t * (1 + 1e-9))}) / {size})"
            placed = placed.withColumn("at", F.explode(F.expr(f"array_distinct(array({low}, {high}))")))
            if crowded is not None:
                inside = before // width if t > 0 else 1
                placed = placed.withColumn("parent", F.expr(f"xxhash64(parent, floor(at / {inside}))"))
            placed = placed.withColumn("cell", F.expr("xxhash64(cell, at)")).drop("at")
            begin = f"xxhash64({begin}, floor(greatest(a.x[{j}], b.x[{j}]) / {size}))"
        if crowded is not None:
            placed = placed.join(crowded.withColumnRenamed("cell", "parent"), "parent", "left_semi")
        placed = placed.select("id", "x", "cell")
        crowded = None
        if width != widths[-1]:
            crowded = checkpointed(placed.groupBy("cell").count().where(F.col("count") > most_points).select("cell"))
            crowded = None if crowded.isEmpty() else bounded_broadcast(crowded, MOST_CROWDED)
        here = placed if crowded is None else placed.join(crowded, "cell", "left_anti")
        # Spark does not foresee the copies, so it must not pick a broadcast itself.
        both = here.alias("a").hint("merge").join(here.alias("b"), F.expr(f"a.cell = b.cell and {near} and a.cell = {begin}"))
        found.append(both.select(F.col("a.id").alias("id"), F.col("b.id").alias("other")))
        if crowded is None:
            break
        before = width
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    directions = F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other")))
    return pairs.select(F.inline(directions))
