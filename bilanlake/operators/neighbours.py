"""Exact k-nearest-neighbour search within groups of any size, for low-dimensional points.

Each group is recursively split along its highest-variance axis into cells of bounded size, as in a
k-d tree. Each point searches its own cell first to bound its search radius, then searches only the
cells within that radius. Duplicate points cannot be split, so only ``count + 1`` per position are
searched; the remaining duplicates use those as their neighbours at distance zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from bilanlake.operators.joins import join_lookup
from bilanlake.operators.reports import union_by_name
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.scratch import materialize

register_pickle_by_value(__name__)

CELL_SIZE = 2048
_QUERIES_PER_BLOCK = 64

# Split points in standard deviations from the cell mean, approximating the quartiles.
_CUT_OFFSETS = (-0.8, 0.0, 0.8)


@dataclass(frozen=True)
class _TreeLevel:
    """One tree level: the cells to split, with their ``axis`` and ``cuts``, and the cell count."""

    splits: DataFrame
    size: int

    def join(self, points: DataFrame) -> DataFrame:
        cuts = self.splits.drop("count")
        cell_counts = self.splits.select("cell", "count")
        return join_lookup(
            points,
            cuts,
            cell_counts,
            lookup_rows=self.size,
            spread_by=["key"],
            how="left",
        )


def nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return up to ``count`` nearest neighbours of each point in its group, excluding itself.

    ``points`` has a unique string ``key``, a string ``group`` and a ``position`` array. The result
    has ``key``, ``group``, ``neighbour``, the Euclidean ``distance`` and a 1-based ``rank``.
    """
    if cell_size <= count:
        raise ValueError("A cell must have room for a point and its neighbours")
    points = materialize(points.select("key", "group", "position"), "points")
    if points.groupBy("group").count().where(col("count") > cell_size).isEmpty():
        candidates = _search_neighbours(_assign_root_cells(points), [], count)
    else:
        duplicate_rank = row_number().over(
            Window.partitionBy("group", "position").orderBy("key")
        )
        search_points = (
            points.withColumn("copy", duplicate_rank)
            .where(col("copy") <= count + 1)
            .drop("copy")
        )
        indexed_points, levels = _partition_into_cells(
            _assign_root_cells(search_points), dimensions, cell_size
        )
        candidates = union_by_name(
            [
                _search_neighbours(indexed_points, levels, count),
                _neighbours_for_duplicates(points, indexed_points, count),
            ]
        )
    rank = row_number().over(Window.partitionBy("key").orderBy("distance", "neighbour"))
    return candidates.withColumn("rank", rank).where(col("rank") <= count)


def _root_cell() -> Column:
    return F.hex("group")


def _child_index(offset: Column | float = 0.0) -> Column:
    """Return the child cell index of a point shifted by ``offset``; null if the cell is a leaf."""
    coordinate = get("position", col("axis")) + offset
    return array_size(F.filter("cuts", lambda cut: cut < coordinate))


def _assign_root_cells(points: DataFrame) -> DataFrame:
    """Assign each point its root ``cell`` and an unbounded search radius (``reach``)."""
    return points.withColumns({"cell": _root_cell(), "reach": lit(np.inf)})


def _partition_into_cells(
    indexed_points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[_TreeLevel]]:
    """Split cells until none exceeds ``cell_size``.

    The bounding-box diagonal of an oversized cell bounds the search radius of its points.
    """
    levels = []
    while True:
        indexed_points = materialize(indexed_points, "cells")
        splits = materialize(
            _split_oversized_cells(indexed_points, dimensions, cell_size), "splits"
        )
        level = _TreeLevel(splits, splits.count())
        if not level.size:
            return indexed_points, levels
        levels.append(level)
        updates = {
            "cell": concat_ws("/", "cell", _child_index()),
            "reach": least("reach", "diagonal"),
        }
        indexed_points = (
            level.join(indexed_points)
            .withColumns(updates)
            .select(indexed_points.columns)
        )


def _split_oversized_cells(
    indexed_points: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    axis_stats = [
        expr(f"""struct(stddev_pop(position[{axis}]) AS spread, {axis} AS axis,
                avg(position[{axis}]) AS mean,
                min(position[{axis}]) AS low, max(position[{axis}]) AS high)""")
        for axis in range(dimensions)
    ]
    cells = indexed_points.groupBy("cell").agg(
        F.count("*").alias("count"), array(*axis_stats).alias("axes")
    )
    split_axis = array_max("axes")
    cuts = [split_axis.mean + split_axis.spread * offset for offset in _CUT_OFFSETS]
    # A cut outside [low, high) separates nothing. Fall back to low, which always shrinks the cell.
    valid_cuts = [
        when((cut >= split_axis.low) & (cut < split_axis.high), cut).otherwise(
            split_axis.low
        )
        for cut in cuts
    ]
    return cells.where(col("count") > cell_size).select(
        "cell",
        "count",
        split_axis.axis.alias("axis"),
        array(*valid_cuts).alias("cuts"),
        expr(
            "sqrt(aggregate(axes, 0D, (total, a) -> total + pow(a.high - a.low, 2))) AS diagonal"
        ),
    )


def _search_neighbours(
    indexed_points: DataFrame, levels: list[_TreeLevel], count: int
) -> DataFrame:
    """Find candidate neighbours in each point's own cell, plus any closer ones in nearby cells."""
    columns = (
        "key string, group string, position array<double>, cell string, reach double"
    )
    schema = f"{columns}, neighbours array<string>, distances array<double>"

    def search(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        return _nearest_in_cell(queries, cell_points, count)

    def search_own_cell(cell_points: pd.DataFrame) -> pd.DataFrame:
        return search(cell_points.assign(reach=np.inf), cell_points).assign(
            reach=cell_points.reach
        )

    def search_nearby_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Buffer each cell's points, which sort first, then stream its queries batch by batch."""
        current_cell, point_batches = None, []
        for batch in batches:
            for (cell, is_query), rows in batch.groupby(
                ["cell", "visiting"], sort=False
            ):
                if cell != current_cell:
                    current_cell, point_batches = cell, []
                if not is_query:
                    point_batches.append(rows)
                elif point_batches:
                    yield search(
                        rows.drop(columns="visiting"), pd.concat(point_batches)
                    )

    candidates = indexed_points.groupBy("cell").applyInPandas(search_own_cell, schema)
    if levels:
        own_cell_candidates = materialize(candidates, "neighbours")
        radius = coalesce(get("distances", count - 1), "reach")
        routed_queries = _route_to_nearby_cells(
            own_cell_candidates.withColumn("reach", radius), levels
        )
        reference_points = indexed_points.select(
            *routed_queries.columns, lit(False).alias("visiting")
        )
        by_cell = reference_points.union(
            routed_queries.withColumn("visiting", lit(True))
        ).repartition("cell")
        nearby_candidates = by_cell.sortWithinPartitions(
            "cell", "visiting"
        ).mapInPandas(search_nearby_cells, schema)
        candidates = own_cell_candidates.unionByName(nearby_candidates)
    pairs = inline(arrays_zip("neighbours", "distances")).alias("neighbour", "distance")
    return candidates.select("key", "group", pairs)


def _route_to_nearby_cells(points: DataFrame, levels: list[_TreeLevel]) -> DataFrame:
    """Traverse the tree and replicate each point to every other cell within its search radius."""
    radius = col("reach")
    queries = points.where(radius > 0).select(
        "key",
        "group",
        "position",
        _root_cell().alias("cell"),
        radius,
        col("cell").alias("home"),
    )
    for level in levels:
        children = explode_outer(sequence(_child_index(-radius), _child_index(radius)))
        exploded = level.join(queries).withColumn("child", children)
        child_queries = exploded.withColumn("cell", concat_ws("/", "cell", "child"))
        queries = child_queries.select(queries.columns)
    return queries.where("cell != home").drop("home")


def _nearest_in_cell(
    queries: pd.DataFrame, cell_points: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Add each query's nearest neighbours in one cell, within its radius and excluding itself."""
    if queries.empty or cell_points.empty:
        return pd.DataFrame()
    keys = cell_points.key.to_numpy()
    coords_by_axis = np.stack(cell_points.position, axis=1)
    positions = np.stack(queries.position)
    radii = queries.reach.to_numpy()
    num_candidates = min(count + 1, len(keys))
    nearest_indices = np.empty((len(queries), num_candidates), dtype=int)
    distances = np.empty((len(queries), num_candidates))
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        sq_distances = sum(
            (query_coords[:, None] - coords) ** 2
            for query_coords, coords in zip(positions[block].T, coords_by_axis)
        )
        nearest_indices[block] = np.argpartition(sq_distances, num_candidates - 1)[
            :, :num_candidates
        ]
        distances[block] = np.sqrt(
            np.take_along_axis(sq_distances, nearest_indices[block], axis=1)
        )
    order = np.argsort(distances)
    neighbours = keys[np.take_along_axis(nearest_indices, order, axis=1)]
    distances = np.take_along_axis(distances, order, axis=1)
    is_valid = (neighbours != queries.key.to_numpy()[:, None]) & (
        distances <= radii[:, None]
    )
    return queries.assign(
        neighbours=[row[mask] for row, mask in zip(neighbours, is_valid)],
        distances=[row[mask] for row, mask in zip(distances, is_valid)],
    )


def _neighbours_for_duplicates(
    points: DataFrame, indexed_points: DataFrame, count: int
) -> DataFrame:
    """Return zero-distance neighbours for the duplicate points excluded from the search."""
    position_key = ["group", "position"]
    keys_by_position = indexed_points.groupBy(position_key).agg(
        collect_list("key").alias("twins")
    )
    capped_positions = materialize(
        keys_by_position.where(F.size("twins") > count), "twins"
    )
    position_counts = points.groupBy(position_key).count()
    duplicates = join_lookup(
        points,
        capped_positions,
        position_counts,
        lookup_rows=capped_positions.count(),
        spread_by=["key"],
    )
    return duplicates.where("NOT array_contains(twins, key)").select(
        "key", "group", explode("twins").alias("neighbour"), lit(0.0).alias("distance")
    )
