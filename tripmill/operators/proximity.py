"""Cluster rows by proximity on two timestamp columns, without materializing pairs.

The two timestamps are bucketed into a grid of square cells as wide as the tolerance. All rows in a
cell are linked, so only the cells need to be connected, however many rows they contain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import floor_to_multiple
from tripmill.functions.times import MICROS_PER_SECOND
from tripmill.operators.components import connected_components
from tripmill.operators.joins import join_salted
from tripmill.storage.workspace import checkpoint

# Four of a cell's eight neighbours; the other four are covered by symmetry.
_DIRECTIONS = ((0, 1), (1, -1), (1, 0), (1, 1))

_WINDOWS_PER_BLOCK = 480


def find_proximity_clusters(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str, seconds: int
) -> DataFrame:
    """Return the rows in clusters of two or more, with ``cluster_start`` and ``cluster_size``.

    Two rows of a group are linked if their ``x_col`` and ``y_col`` timestamps are each at most
    ``seconds`` apart. A cluster is a connected component, and starts at its minimum ``x_col``.
    No window partition holds more rows than a group has in two seconds of ``x_col``.
    """
    tolerance = seconds * MICROS_PER_SECOND
    x, y = F.unix_micros(x_col), F.unix_micros(y_col)
    cell = _cell(
        F.struct(*keys),
        floor_to_multiple(x, tolerance),
        floor_to_multiple(y, tolerance),
    )
    points = checkpoint(
        _drop_isolated_rows(df, keys, x, tolerance).withColumn("node", cell)
    )
    roots = connected_components(_build_cell_edges(points, x, y, tolerance))
    cells = checkpoint(
        points.groupBy("node")
        .agg(F.min(x_col).alias("start"), F.count("*").alias("size"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    clusters = cells.groupBy("root").agg(
        F.count("*").alias("cells"),
        F.min("start").alias("cluster_start"),
        F.sum("size").alias("cluster_size"),
    )
    labels = join_salted(
        cells, clusters.filter(F.col("cluster_size") > 1), "root", "cells"
    )
    members = join_salted(points, checkpoint(labels), "node", "size")
    return members.select(*df.columns, "cluster_start", "cluster_size")


def _cell(group_key: Column, x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"), group_key.alias("group"))


def _drop_isolated_rows(
    df: DataFrame, keys: Sequence[str], x: Column, tolerance: int
) -> DataFrame:
    """Drop rows with no neighbour within tolerance along x. Rows near a block boundary are kept.

    Only the first and last row of each second can be isolated. Interior rows stay in one-second
    blocks, so a dense time range is never sorted in a single task.
    """
    block = F.col("_block")
    block_length = tolerance * _WINDOWS_PER_BLOCK
    second_window = Window.partitionBy(block, *keys).orderBy(x)
    is_interior = (
        F.lag(x).over(second_window).isNotNull()
        & F.lead(x).over(second_window).isNotNull()
    )
    block_window = Window.partitionBy(block, *keys, "_between").orderBy(x)
    prev_x = F.coalesce(F.lag(x).over(block_window), block)
    next_x = F.coalesce(F.lead(x).over(block_window), block + block_length)
    coarse_block = F.when(F.col("_between"), block).otherwise(
        floor_to_multiple(x, block_length)
    )
    return (
        df.withColumn("_block", floor_to_multiple(x, MICROS_PER_SECOND))
        .withColumn("_between", is_interior)
        .withColumn("_block", coarse_block)
        .withColumn("_gap", F.least(x - prev_x, next_x - x))
        .filter(F.col("_gap") <= tolerance)
        .select(*df.columns)
    )


def _build_cell_edges(
    points: DataFrame, x: Column, y: Column, tolerance: int
) -> DataFrame:
    """Return (node, other) edges between adjacent cells that contain a linked pair of rows.

    Each row's offset from its cell's corner is measured in the direction from the near cell to the
    far one. A far row is within tolerance of a near row if and only if its offset is no greater on
    either axis. A sweep along x finds such pairs: first within one-second strips, then across them.
    """
    cell = F.col("node")
    null_long = F.lit(None).cast("long")

    def sweep_columns(along_x: Column, along_y: Column, is_near: bool) -> list[Column]:
        near_y, far_y = (along_y, null_long) if is_near else (null_long, along_y)
        return [along_x.alias("along_x"), near_y.alias("near_y"), far_y.alias("far_y")]

    def build_edge(dx: int, dy: int, is_near: bool) -> Column:
        step = tolerance if is_near else -tolerance
        neighbour = _cell(cell["group"], cell["x"] + dx * step, cell["y"] + dy * step)
        near, far = (cell, neighbour) if is_near else (neighbour, cell)
        coords = sweep_columns((x - cell["x"]) * dx, (y - cell["y"]) * dy, is_near)
        return F.struct(near.alias("node"), far.alias("other"), *coords)

    def is_linked(within: str) -> Column:
        sweep_window = Window.partitionBy(within, "node", "other").orderBy("along_x")
        return F.min("far_y").over(sweep_window) <= F.col("near_y")

    candidates = [
        build_edge(dx, dy, is_near)
        for dx, dy in _DIRECTIONS
        for is_near in (True, False)
    ]
    offset = floor_to_multiple(x - cell["x"], MICROS_PER_SECOND)
    # For the cross-strip sweep, reduce a strip to a near row at its start and a far row at its end.
    representatives = F.array(
        F.struct(sweep_columns(F.min("along_x"), F.max("near_y"), is_near=True)),
        F.struct(sweep_columns(F.max("along_x"), F.min("far_y"), is_near=False)),
    )
    return (
        points.select(offset.alias("offset"), F.inline(F.array(candidates)))
        .withColumn("strip", F.col("node.x") + F.col("offset"))
        .withColumn("linked", is_linked(within="strip"))
        .groupBy("strip", "node", "other")
        .agg(F.bool_or("linked").alias("linked"), representatives.alias("stand_ins"))
        .select("node", "other", "linked", F.inline("stand_ins"))
        .withColumn("linked", F.col("linked") | is_linked(within="node.x"))
        .filter("linked")
        .select("node", "other")
    )
