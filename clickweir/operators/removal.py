"""Removal effect of each node of a Markov chain on the probability that a walk ends in success.

A walk reaches a node with probability ``visits from the start / visits from the node itself``, and
then succeeds with that node's own success probability. The product of the two is the probability
lost by removing the node, so the chain does not have to be solved again for every removal.

All of these expected visit counts are entries of the fundamental matrix ``(I - Q)^-1``. It is
computed by block Gauss-Jordan elimination over square tiles, with one pass per pivot tile and one
task per tile. The method is exact, and the number of passes is independent of the cycle lengths.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.operators.skew import SaltedJoin
from clickweir.operators.walks import with_transition_probability
from clickweir.storage import materialize

# Approximate number of rows and columns per tile.
TILE_NODES = 500

# The first two offsets of every tile are reserved. In tile 0 they are the start and success states.
_START, _SUCCESS = 0, 1
_TILE_SCHEMA = "i bigint, j bigint, cells array<bigint>, values array<double>"


def compute_removal_probabilities(transitions: DataFrame) -> DataFrame:
    """Return the success probability with (``chance``) and without (``chance_without``) each node.

    ``transitions`` has the columns ``node``, ``target``, ``success`` and ``cnt``. A null node marks
    the start of a walk, and a null target marks its end.
    """
    transitions = materialize(transitions)
    nodes = transitions.select("node").dropna().distinct()
    tiles_per_side = nodes.count() // TILE_NODES + 1
    offset = F.row_number().over(Window.partitionBy("tile").orderBy("node")) + _SUCCESS
    tiled_nodes = nodes.withColumn(
        "tile", F.pmod(F.xxhash64("node"), F.lit(tiles_per_side))
    )
    tiled_nodes = materialize(tiled_nodes.withColumn("offset", offset))
    tile_size = (tiled_nodes.select(F.max("offset")).first()[0] or _SUCCESS) + 1
    node_indices = tiled_nodes.selectExpr(
        "node", f"tile * {tile_size} + offset as place"
    )

    matrix = _build_negated_transition_tiles(transitions, node_indices, tile_size)
    for pivot in range(tiles_per_side):
        matrix = materialize(_eliminate_pivot(matrix, pivot, tiles_per_side, tile_size))
    visits = matrix.selectExpr(
        "i", "j", "posexplode(values) as (cell, visits)"
    ).selectExpr(
        f"i * {tile_size} + cell div {tile_size} as origin",
        f"j * {tile_size} + cell % {tile_size} as place",
        "visits",
    )
    node_stats = materialize(
        visits.filter(f"origin in ({_START}, place) or place = {_SUCCESS}")
        .groupBy(F.expr(f"if(place = {_SUCCESS}, origin, place) as owner"))
        .agg(
            F.expr(f"sum(visits) filter (where place = {_SUCCESS}) as succeeds"),
            F.expr(f"sum(visits) filter (where origin = {_START}) as from_start"),
            F.expr("sum(visits) filter (where origin = place) as from_itself"),
        )
    )
    success_prob = (
        node_stats.filter(f"owner = {_START}").select(F.sum("succeeds")).first()[0]
        or 0.0
    )
    lost_prob = "nvl(from_start / from_itself * succeeds, 0)"
    return (
        node_indices.join(node_stats, F.expr("place = owner"))
        .withColumn("chance", F.lit(success_prob))
        .selectExpr(
            "node",
            "chance",
            f"greatest(round(chance - {lost_prob}, 14), 0) as chance_without",
        )
    )


def _build_negated_transition_tiles(
    transitions: DataFrame, node_indices: DataFrame, tile_size: int
) -> DataFrame:
    """Build sparse tiles of the negated transition matrix, including every diagonal tile."""
    for index_col, join_key in (("origin", "node"), ("place", "target")):
        transitions = SaltedJoin(transitions, [join_key]).join(
            node_indices.toDF(join_key, index_col), "left"
        )
    indexed_transitions = transitions.selectExpr(
        f"nvl(origin, {_START}) as node",
        f"if(success, {_SUCCESS}, place) as target",
        "cnt",
    )
    return (
        with_transition_probability(materialize(indexed_transitions))
        .select("node", "target", "chance")
        .dropna()
        .union(node_indices.selectExpr("place", "place", "0D"))
        .groupBy(
            F.expr(f"node div {tile_size} as i"), F.expr(f"target div {tile_size} as j")
        )
        .agg(
            F.expr(
                f"collect_list((node % {tile_size} * {tile_size} + target % {tile_size}, -chance)) as steps"
            )
        )
        .selectExpr("i", "j", "steps.col1 as cells", "steps.col2 as values")
    )


def _eliminate_pivot(
    matrix: DataFrame, pivot: int, tiles_per_side: int, tile_size: int
) -> DataFrame:
    """Run one pass of in-place inversion, updating each tile from the pivot row and column.

    Tiles with non-null ``cells`` are still the sparse input, without the identity matrix added.
    All-zero tiles are omitted.
    """

    def update_tile(key: tuple, table: pa.Table) -> pa.Table:
        i, j = (index.as_py() for index in key)
        tiles = dict.fromkeys(
            [(i, j), (i, pivot), (pivot, j)], np.zeros((tile_size, tile_size))
        )
        for row, column, cells, values in zip(
            *table.select(["i", "j", "cells", "values"])
        ):
            tile = values.values.to_numpy()
            if cells.is_valid:
                identity = np.eye(tile_size).ravel() * (row == column)
                tile = (
                    np.bincount(cells.values.to_numpy(), tile, tile_size**2) + identity
                )
            tiles[row.as_py(), column.as_py()] = tile.reshape(tile_size, tile_size)
        tile = np.linalg.inv(tiles.get((pivot, pivot), np.eye(tile_size)))
        if j != pivot:
            tile = tile @ tiles[pivot, j]
        if i != pivot:
            tile = (j != pivot) * tiles[i, j] - tiles[i, pivot] @ tile
        null_cells = pa.nulls(1, pa.list_(pa.int64()))
        result = pa.table(
            {"i": [i], "j": [j], "cells": null_cells, "values": [tile.ravel()]}
        )
        return result[: int(tile.any())]

    for index in ("i", "j"):
        destinations = f"if({index} = {pivot}, sequence(0L, {tiles_per_side - 1}L), array({index}))"
        matrix = matrix.withColumn(f"to_{index}", F.explode(F.expr(destinations)))
    return matrix.groupBy("to_i", "to_j").applyInArrow(update_tile, _TILE_SCHEMA)
