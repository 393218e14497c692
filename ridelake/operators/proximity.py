"""Exact geospatial neighbour search and clustering that stay efficient in dense areas.

Points are indexed in a hierarchical cubic grid. A *site* is a cell at the finest level, about a tenth of a millimetre
wide, and each level above doubles the width. Both operators adapt the level to the local density, so even a town
that contains a third of all points never requires an all-pairs comparison.

Inputs have the columns ``id`` (unique), ``latitude`` and ``longitude``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ridelake.functions.geo import (
    AXES,
    great_circle_distance_km,
    chord_distance_km,
    arc_to_chord_km,
    norm,
    position,
)
from ridelake.operators.components import with_component
from ridelake.operators.keyed import top_n_per_key, null_safe_join
from ridelake.sources.workspace import checkpoint

_SITE_KM = 1e-7
# Ratio of a cube's diagonal to its width, rounded up to allow for floating-point error.
_CELL_DIAGONAL_FACTOR = 1.7321
# Cells with at most _FEW_PLACES points are split directly into sites; denser cells descend _LEVELS_PER_STEP levels.
_FEW_PLACES = 16
_LEVELS_PER_STEP = 2


def find_nearest_neighbours(
    points_df: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``radius_km``, breaking ties by lowest id.

    Returns ``id``, ``rank``, ``neighbour_id`` and ``distance_km``. The search runs once per site and fetches
    ``k + 1`` points, because a point does not count as its own neighbour.
    """
    indexed_df, top_level = _assign_to_grid(points_df, radius_km)
    indexed_df = checkpoint(indexed_df)
    eligible_df = top_n_per_key(indexed_df, ["site"], ["id"], k + 1)
    point_cells_df = eligible_df.withColumn(
        "level", explode(sequence(lit(0), lit(top_level)))
    ).withColumn("cell", _grid_cell(col("level")))
    candidates_df = point_cells_df.selectExpr(
        "cell", "id AS neighbour_id", "position AS neighbour_position"
    )

    def select_nearest(pairs_df: DataFrame, key: str, n: int) -> DataFrame:
        distances_df = pairs_df.withColumn(
            "distance_km",
            great_circle_distance_km(col("position"), col("neighbour_position")),
        )
        return top_n_per_key(distances_df, [key], ["distance_km", "neighbour_id"], n)

    site_neighbours_df = select_nearest(
        _find_candidate_cells(point_cells_df, k + 1, top_level).join(
            candidates_df, "cell"
        ),
        "site",
        k + 1,
    )
    pairs_df = null_safe_join(
        indexed_df,
        site_neighbours_df.select("site", "neighbour_id", "neighbour_position"),
        ["site"],
    )
    neighbours_df = select_nearest(pairs_df.filter("id <> neighbour_id"), "id", k)
    return neighbours_df.filter(col("distance_km") <= radius_km).select(
        "id", "rank", "neighbour_id", "distance_km"
    )


def _find_candidate_cells(
    point_cells_df: DataFrame, k: int, top_level: int
) -> DataFrame:
    """Return the cells that may contain each site's ``k`` nearest points.

    The search radius is bounded by the diagonal of the smallest enclosing cell with at least ``k`` points.
    """
    dense_cells_df = point_cells_df.groupBy("cell").count().filter(col("count") >= k)
    sites_df = (
        null_safe_join(
            point_cells_df.filter("rank = 1"), dense_cells_df, ["cell"], "left"
        )
        .groupBy("site", "position")
        .agg(
            F.min(
                when(col("count").isNotNull(), col("level")).otherwise(top_level)
            ).alias("full_level")
        )
    )
    search_radius = (
        least(
            ceil(F.pow(lit(2), "full_level") * _CELL_DIAGONAL_FACTOR), lit(2**top_level)
        )
        + 2
    )
    level = least(col("full_level") + 1, lit(top_level))
    for axis in AXES:
        site_index = col("site")[axis]
        sites_df = sites_df.withColumn(
            axis,
            explode(
                sequence(
                    _coarsen_index(site_index - search_radius, level),
                    _coarsen_index(site_index + search_radius, level),
                )
            ),
        )
    return sites_df.select(
        "site", "position", struct(level.alias("level"), *AXES).alias("cell")
    )


def cluster_by_distance(points_df: DataFrame, radius_km: float) -> DataFrame:
    """Assign each ``id`` a ``group_id``: the lowest id reachable in hops of at most ``radius_km``.

    Top-level cells are small enough that all points within a cell are linked. Clustering therefore reduces to
    finding nearby cells with at least one linked pair of points and computing their connected components.
    """
    max_chord_km = arc_to_chord_km(radius_km)
    indexed_df, top_level = _assign_to_grid(
        points_df, max_chord_km / _CELL_DIAGONAL_FACTOR
    )
    indexed_df = checkpoint(indexed_df.withColumn("cell", _grid_cell(lit(top_level))))
    boxes_df = _compute_bounding_boxes(indexed_df, "cell")
    cells_df = boxes_df.select("cell", col("box.first.id").alias("cell_id"))
    edges_df = _find_linked_cells(
        _find_candidate_box_pairs(boxes_df), indexed_df, top_level, max_chord_km
    )
    components_df = with_component(cells_df, edges_df, "cell_id", "group_id")
    return null_safe_join(indexed_df, components_df, ["cell"]).select("id", "group_id")


def _find_candidate_box_pairs(boxes_df: DataFrame) -> DataFrame:
    """Return pairs of top-level cells at most two cells apart, identified by their lowest ids ``a`` and ``b``."""
    expanded_df = boxes_df
    for axis in AXES:
        cell_index = col("cell")[axis]
        expanded_df = expanded_df.withColumn(
            axis, explode(sequence(cell_index - 2, cell_index + 2))
        )
    expanded_df = expanded_df.select(
        struct("cell.level", *AXES).alias("cell"), col("box").alias("box_a")
    )
    return (
        expanded_df.filter("cell > box_a.cell")
        .join(boxes_df.withColumnRenamed("box", "box_b"), "cell")
        .selectExpr("box_a.first.id AS a", "box_b.first.id AS b", "box_a", "box_b")
    )


def _find_linked_cells(
    pairs_df: DataFrame, indexed_df: DataFrame, level: int, max_chord_km: float
) -> DataFrame:
    """Return the top-level cell pairs ``(a, b)`` linked by two points at most ``max_chord_km`` apart.

    A pair of bounding boxes is accepted if their first points are within range, and pruned if the gap between
    the boxes is too wide. Only unresolved pairs are subdivided and checked again.
    """
    box_a, box_b = col("box_a"), col("box_b")
    gaps = (
        greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            lit(0.0),
        )
        for axis in AXES
    )
    may_link = norm(*gaps) <= max_chord_km
    is_linked = (
        chord_distance_km(box_a["first"]["position"], box_b["first"]["position"])
        <= max_chord_km
    )
    edges_df = pairs_df.select("a", "b").limit(0)
    while True:
        pairs_df = checkpoint(pairs_df.filter(may_link))
        new_edges_df = pairs_df.filter(is_linked).select("a", "b").distinct()
        edges_df = edges_df.union(new_edges_df)
        unresolved_df = pairs_df.filter(~is_linked).join(
            new_edges_df, ["a", "b"], "left_anti"
        )
        if level == 0 or unresolved_df.isEmpty():
            return edges_df
        level = max(level - _LEVELS_PER_STEP, 0)
        indexed_df, pairs_df = _subdivide_boxes(unresolved_df, indexed_df, level)


def _subdivide_boxes(
    pairs_df: DataFrame, indexed_df: DataFrame, level: int
) -> tuple[DataFrame, DataFrame]:
    """Reindex the points in the boxes of ``pairs_df`` at the finer ``level`` and pair up the child boxes."""
    parents_df = (
        pairs_df.select(inline(array("box_a", "box_b")))
        .select("cell", "places")
        .distinct()
    )
    next_level = when(col("places") <= _FEW_PLACES, 0).otherwise(level)
    indexed_df = checkpoint(
        null_safe_join(indexed_df, parents_df, ["cell"]).select(
            "id",
            "position",
            "site",
            col("cell").alias("parent"),
            _grid_cell(next_level).alias("cell"),
        )
    )
    child_boxes_df = _compute_bounding_boxes(indexed_df, "parent", "cell").drop("cell")
    for side in ("box_a", "box_b"):
        by_parent_df = pairs_df.withColumn("parent", col(side)["cell"]).drop(side)
        pairs_df = by_parent_df.join(
            child_boxes_df.withColumnRenamed("box", side), "parent"
        ).drop("parent")
    return indexed_df, pairs_df


def _compute_bounding_boxes(indexed_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each cell into a ``box`` struct with its point count, first point by id and bounds."""
    low, high = (
        struct(*(agg_func(col("position")[axis]).alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    first_point = F.min(struct("id", "position"))
    box = struct(
        "cell",
        count("*").alias("places"),
        first_point.alias("first"),
        low.alias("low"),
        high.alias("high"),
    )
    return indexed_df.groupBy(*keys).agg(box.alias("box"))


def _assign_to_grid(points_df: DataFrame, top_width_km: float) -> tuple[DataFrame, int]:
    """Return the points with ``position`` and ``site``, and the level at which cells are ``top_width_km`` wide."""
    top_level = max(math.ceil(math.log2(top_width_km / _SITE_KM)), 0)
    site_width_km = top_width_km / 2**top_level
    site = struct(
        *(floor(col("position")[axis] / site_width_km).alias(axis) for axis in AXES)
    )
    return (
        points_df.select("id", position().alias("position")).withColumn("site", site),
        top_level,
    )


def _grid_cell(level: Column) -> Column:
    return struct(
        level.alias("level"),
        *(_coarsen_index(col("site")[axis], level).alias(axis) for axis in AXES),
    )


def _coarsen_index(index: Column, level: Column) -> Column:
    return call_function("shiftright", index, level)
