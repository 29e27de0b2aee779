"""Grid-based single-linkage clustering that avoids a pairwise join of the points.

Grid cells are small enough that all points in a cell are neighbours, which reduces the problem to
finding cell pairs that contain at least one pair of neighbours. Most are resolved by comparing one
sample point from each cell, or by the distance between their bounding boxes. The rest are
subdivided and retested, in the worst case until each box is a single point. Dense cells cost no
more than sparse ones, and the result is exact.
"""

import math
from collections.abc import Iterable
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import AXES
from meterflow.operators.components import label_components
from meterflow.operators.frames import sum_columns
from meterflow.sources.folders import ScratchFolder

# Subdivisions per axis at each refinement level. Must be a power of two, so that rounding never
# assigns a point to a child cell outside its parent.
_REFINEMENT = 8


def proximity_clusters(points: DataFrame, reach: float) -> DataFrame:
    """Cluster points (`member`, `position`) by linking those within distance `reach`.

    Returns `member`, `component` (the minimum member in the cluster) and `size`.
    """
    scratch = ScratchFolder(points.sparkSession, "proximity")
    points = scratch.save(points)
    grid = _Grid(points, reach)

    pairs = scratch.save(grid.settle(grid.nearby_cells()))
    edges = _linked_roots(pairs)
    for level in count(1):
        unresolved = pairs.filter(~F.col("linked")).join(
            edges, ["root_a", "root_b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        pairs = scratch.save(grid.settle(grid.refine(unresolved, level)))
        edges = edges.unionByName(_linked_roots(pairs).distinct())

    return label_components(points.select("member", grid.cell(0).alias("node")), edges)


class _Grid:
    """Hierarchical grid that builds cell pairs (`a`, `b`) with bounding boxes and root cells."""

    def __init__(self, points: DataFrame, reach: float) -> None:
        self._points = points
        self._reach = reach
        self._edge = 0.999 * reach / math.sqrt(len(AXES))

    def cell(self, level: int) -> Column:
        """Return the cell that contains `position` at the given refinement level."""
        scaled = (
            F.col("position")[axis] / self._edge * float(_REFINEMENT**level)
            for axis in AXES
        )
        return F.struct(
            *(F.floor(value).alias(axis) for axis, value in zip(AXES, scaled))
        )

    def nearby_cells(self) -> DataFrame:
        """Return the unique pairs of non-empty top-level cells at most two cells apart per axis."""
        offsets = [
            offset
            for offset in product(range(-2, 3), repeat=len(AXES))
            if offset > (0, 0, 0)
        ]
        offset = F.explode(
            F.expr("array(" + ", ".join(f"array{offset}" for offset in offsets) + ")")
        )
        shifted = [
            (F.col("a")[axis] + F.col("step")[i]).alias(axis)
            for i, axis in enumerate(AXES)
        ]
        boxes = self._boxes(self.cell(0))
        return (
            boxes.toDF("a", "box_a")
            .withColumn("step", offset)
            .withColumn("b", F.struct(*shifted))
            .hint("merge")
            .join(boxes.toDF("b", "box_b"), "b")
            .withColumns({"root_a": F.col("a"), "root_b": F.col("b")})
        )

    def refine(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand each pair into the child-cell pairs whose bounding boxes are within `reach`."""
        child_cells = self._boxes(self.cell(level - 1), self.cell(level))
        for side in ("a", "b"):
            pairs = (
                pairs.drop(f"box_{side}")
                .withColumnRenamed(side, "whole")
                .join(child_cells.toDF("whole", side, f"box_{side}"), "whole")
                .drop("whole")
                .filter(self._boxes_in_reach())
            )
        return pairs

    def settle(self, pairs: DataFrame) -> DataFrame:
        """Prune pairs by bounding-box distance; set `linked` where samples are within `reach`."""
        deltas = (
            F.col("box_a.sample")[axis] - F.col("box_b.sample")[axis] for axis in AXES
        )
        return pairs.filter(self._boxes_in_reach()).select(
            "root_a",
            "root_b",
            "a",
            "b",
            "box_a",
            "box_b",
            self._in_reach(deltas).alias("linked"),
        )

    def _boxes(self, *cells: Column) -> DataFrame:
        bounding_box = F.struct(
            F.min("position").alias("sample"),
            *(F.min(F.col("position")[axis]).alias(f"min_{axis}") for axis in AXES),
            *(F.max(F.col("position")[axis]).alias(f"max_{axis}") for axis in AXES),
        )
        return self._points.groupBy(*cells).agg(bounding_box)

    def _boxes_in_reach(self) -> Column:
        a, b = F.col("box_a"), F.col("box_b")
        bounds = ((f"min_{axis}", f"max_{axis}") for axis in AXES)
        gaps = (
            F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0))
            for low, high in bounds
        )
        return self._in_reach(gaps)

    def _in_reach(self, deltas: Iterable[Column]) -> Column:
        return sum_columns(delta * delta for delta in deltas) <= self._reach**2


def _linked_roots(pairs: DataFrame) -> DataFrame:
    return pairs.filter("linked").select("root_a", "root_b")
