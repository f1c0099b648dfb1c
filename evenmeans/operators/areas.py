"""Find connected 2D areas that account for a large share of a group's cost."""

from collections.abc import Iterable
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.joins import SummaryJoin
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.folders import checkpoint

# Ensures a cell exactly at the threshold counts as hot despite floating-point rounding.
ROUNDING_TOLERANCE = 1e-12

Cell = tuple[int, int]


def underserved_areas(
    points: DataFrame, centers: CentersLike, cells_per_unit: float, min_share: float
) -> DataFrame:
    """One row per label and connected area of hot cells, for points with two coordinates.

    A grid cell is hot for a label if the label's cost there is positive and at least `min_share` of
    its total. Hot cells that share an edge or a corner belong to one area. The columns are `grp`,
    the area's least cell `cell_x` and `cell_y`, `n_cells`, its points' number `n` and mean position
    `x` and `y`, and their `cost_share`.

    Points are reduced to cells before any shuffle. A label has at most 1 / `min_share` hot cells,
    however many points it has, so one task can connect them.
    """
    centers = as_centers(centers)
    if centers.shape[1] != 2 or cells_per_unit <= 0 or not 1e-6 <= min_share <= 1:
        raise ValueError(
            "areas need two coordinates, a positive grid and a share from 1e-6 to 1"
        )
    axes = {"x": F.col("features")[0], "y": F.col("features")[1]}
    cell_keys = [
        F.floor(value * cells_per_unit).alias(f"cell_{name}")
        for name, value in axes.items()
    ]
    sums = [
        F.sum(value).alias(name) for name, value in (axes | {"cost": "cost"}).items()
    ]
    assigned = assign_nearest(points, centers)
    cells = checkpoint(
        assigned.groupBy("grp", *cell_keys).agg(F.count("*").alias("n"), *sums)
    )
    group_totals = checkpoint(
        cells.groupBy("grp").agg(F.count("*").alias("n"), F.sum("cost").alias("total"))
    )
    shares = SummaryJoin(group_totals, "grp").join(cells, group_totals.drop("n"))
    shares = shares.withColumn("share", F.try_divide("cost", "total"))
    hot_cells = shares.where(F.col("share") >= min_share * (1 - ROUNDING_TOLERANCE))
    return (
        hot_cells.groupBy("grp")
        .applyInPandas(_label_areas, hot_cells.schema)
        .groupBy("grp", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n").alias("n"),
            *((F.sum(name) / F.sum("n")).alias(name) for name in axes),
            F.sum("share").alias("cost_share"),
        )
    )


def _label_areas(hot: pd.DataFrame) -> pd.DataFrame:
    cells = list(zip(hot["cell_x"], hot["cell_y"]))
    cell_x, cell_y = zip(*map(_find_connected_components(cells).get, cells))
    return hot.assign(cell_x=cell_x, cell_y=cell_y)


def _find_connected_components(cells: Iterable[Cell]) -> dict[Cell, Cell]:
    """Map each cell to the smallest cell in its 8-connected component."""
    unvisited, root_by_cell = set(cells), {}
    for root in sorted(unvisited):
        stack = [root]
        while stack:
            x, y = cell = stack.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                root_by_cell[cell] = root
                stack += product((x - 1, x, x + 1), (y - 1, y, y + 1))
    return root_by_cell
