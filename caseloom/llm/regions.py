"""Similarity self-join that recursively partitions regions of any size.

Each row is one member of one ``region``: a ``doc_id`` with its ``shingles``, the ``weight`` of the documents with that
shingle set, and the region's total ``load``. Pairs that share any of their ``tags`` are handled in another region, so
they are skipped in this one.

A region that fits in one task is joined locally. A larger one is partitioned into the Voronoi cells of sampled pivots,
which become the next level's regions. If the cells overlap so heavily that they save no work, the region is
partitioned into tiles instead: pairs of blocks of bounded size.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.functions.sql import union_all
from caseloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    enumerate_runs,
    flatten_lists,
)
from caseloom.llm.columns import DOC_ID
from caseloom.llm.components import local_connected_components
from caseloom.llm.joins import stored
from caseloom.llm.voronoi import (
    MAX_WORK_SHARE,
    assign_cells,
    compare,
    find_similar_pairs,
    intersection_sizes,
)

# A member's load is its shingle count plus a fixed cost for its row of the pairwise matrix. This limits a task to
# about 500 members or two million shingles, and twice that for a tile.
MEMBER_BASE_LOAD = 4096
TASK_LOAD = 1 << 21

N_PIVOTS = 16

MEMBER_COLUMNS = ["region", DOC_ID, "weight", "shingles", "tags"]
LINK_SUMMARY_SCHEMA = f"{DOC_ID} long, reaches long, n_links long"


def _local_similarity_join(members: pa.Table, percent: int) -> pa.Table:
    """Return each linked member's lowest reachable id and total neighbor weight, without emitting the pairs."""
    ids, weights, sets, tags = (
        column.combine_chunks()
        for column in members.sort_by(DOC_ID).select(MEMBER_COLUMNS[1:])
    )
    ids, row_indices = ids.to_numpy(), np.arange(len(ids))
    adjacency = find_similar_pairs(
        sets,
        (intersection_sizes(tags, row_indices) == 0) & (ids[:, None] != ids),
        percent,
    )
    component_ids = ids[local_connected_components(len(ids), *np.nonzero(adjacency))]
    return pa.table(
        {
            DOC_ID: ids,
            "reaches": component_ids,
            "n_links": adjacency @ weights.to_numpy(),
        }
    ).filter(adjacency.any(axis=1))


def _assign_block_to_cells(
    members: pa.Table, pivots: pa.Table, percent: int, count_links: bool
) -> pa.Table:
    """Add each member's ``home`` and ``cells``, and flag as ``idle`` a group whose internal pairs can be skipped.

    With ``count_links``, the idle members are those with the pivots' most common tag. Otherwise they are those linked
    to the largest connected component of pivots, whose lowest id becomes their ``anchor``.
    """
    pivots = pivots.sort_by(DOC_ID)
    n_pivots = len(pivots)
    pivot_ids = pivots[DOC_ID].to_numpy()
    sets = pa.concat_arrays([*pivots["shingles"].chunks, *members["shingles"].chunks])
    distances, is_linked = compare(sets, np.arange(n_pivots), percent)
    home_cells, cell_mask = assign_cells(distances[n_pivots:], percent)
    components = local_connected_components(n_pivots, *np.nonzero(is_linked[:n_pivots]))
    largest_component = np.bincount(components).argmax()
    if count_links:
        pivot_tags, tag_counts = np.unique(
            flatten_lists(pivots["tags"].combine_chunks())[0], return_counts=True
        )
        member_tags, offsets = flatten_lists(members["tags"].combine_chunks())
        most_common_tag = pivot_tags[np.argsort(tag_counts, kind="stable")[-1:]]
        tagged_indices = enumerate_runs(np.diff(offsets))[0][
            np.isin(member_tags, most_common_tag)
        ]
        is_idle = np.isin(np.arange(len(members)), tagged_indices)
    else:
        is_idle = is_linked[n_pivots:, components == largest_component].any(axis=1)
    new_columns = {
        "home": home_cells,
        "cells": to_list_array(
            np.nonzero(cell_mask)[1].copy(), sizes_to_offsets(cell_mask.sum(axis=1))
        ),
        "idle": is_idle,
        "anchor": pa.array(
            np.full(len(members), pivot_ids[largest_component]),
            mask=~is_idle | count_links,
        ),
    }
    return pa.table(dict(zip(members.column_names, members.columns)) | new_columns)


def _member_load() -> Column:
    return F.size("shingles") + F.lit(MEMBER_BASE_LOAD).cast("long")


def _replicate_to_blocks(df: DataFrame, task_load: int) -> DataFrame:
    return df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.ceil(F.col("load") / task_load) - 1))
    )


def _partition_by_pivots(
    members: DataFrame, level: int, percent: int, count_links: bool, task_load: int
) -> DataFrame:
    """Sample each region's pivots, assign members to cells block by block, and flag whether the region ``splits``."""
    sample_window = Window.partitionBy("region").orderBy(
        F.xxhash64(DOC_ID, F.lit(level)), "shingles"
    )
    pivots_df = (
        members.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= N_PIVOTS)
        .drop("draw")
    )
    blocks_df = members.withColumn(
        "block", F.pmod(F.xxhash64(DOC_ID), F.ceil(F.col("load") / task_load))
    )
    pivots_df = _replicate_to_blocks(stored(pivots_df), task_load)
    cogrouped = blocks_df.groupBy("region", "block").cogroup(
        pivots_df.groupBy("region", "block")
    )
    schema = f"{blocks_df.schema.toNullable().toDDL()}, home long, cells array<long>, idle boolean, anchor long"
    assigned_df = stored(
        cogrouped.applyInArrow(
            lambda rows, pivots: _assign_block_to_cells(
                rows, pivots, percent, count_links
            ),
            schema,
        )
    )

    is_home_cell = F.col("cell") == F.col("home")
    cell_members_df = assigned_df.withColumn("own_load", _member_load()).withColumn(
        "cell", F.explode("cells")
    )
    cell_stats_df = cell_members_df.groupBy("region", "load", "cell").agg(
        F.count("*").cast("double").alias("n_members"),
        F.count_if(is_home_cell).cast("double").alias("n_at_home"),
        F.sum("own_load").alias("cell_load"),
        F.sum(
            F.when(is_home_cell & ~F.col("idle"), F.col("own_load")).otherwise(0)
        ).alias("busy_load"),
    )
    region_stats_df = cell_stats_df.groupBy("region", "load").agg(
        F.expr(
            f"sum(n_members * n_members) <= {MAX_WORK_SHARE} * pow(sum(n_at_home), 2) AS splits"
        ),
        F.map_from_entries(F.collect_list(F.struct("cell", "cell_load"))).alias(
            "cell_loads"
        ),
        F.sum("busy_load").alias("busy_load"),
    )
    return assigned_df.join(
        stored(_replicate_to_blocks(region_stats_df, task_load)),
        ["region", "load", "block"],
    )


def _into_cells(assigned_df: DataFrame) -> DataFrame:
    cell = F.col("cell")
    child_region = F.xxhash64("region", "cell")
    tags = F.when(cell == F.col("home"), F.col("tags")).otherwise(
        F.array_append("tags", child_region)
    )
    updated_columns = {
        "region": child_region,
        "tags": tags,
        "load": F.col("cell_loads")[cell],
    }
    return (
        assigned_df.withColumn("cell", F.explode("cells"))
        .withColumns(updated_columns)
        .select(*MEMBER_COLUMNS, "load")
    )


def _into_tiles(assigned_df: DataFrame, task_load: int) -> DataFrame:
    """Pair each block of non-idle members with itself and every other block. Pairs of idle blocks are skipped."""
    n_busy_blocks, n_idle_blocks = (
        F.ceil(load / task_load)
        for load in (F.col("busy_load"), F.col("load") - F.col("busy_load"))
    )
    is_idle = F.col("idle")
    block = F.col("block")
    other_block = F.col("other")
    assigned_block = F.when(
        is_idle, n_busy_blocks + F.pmod(F.xxhash64(DOC_ID), n_idle_blocks)
    ).otherwise(F.pmod(F.xxhash64(DOC_ID), n_busy_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_idle, n_busy_blocks).otherwise(n_busy_blocks + n_idle_blocks) - 1,
    )
    tile_id = F.xxhash64(
        "region", F.least(block, other_block), F.greatest(block, other_block)
    )
    tags = F.when(block == other_block, F.col("tags")).otherwise(
        F.array_append("tags", F.xxhash64(tile_id, block))
    )
    tiled_df = (
        assigned_df.filter(n_busy_blocks > 0)
        .withColumn("block", assigned_block)
        .withColumn("other", F.explode(paired_blocks))
    )
    return tiled_df.withColumns({"region": tile_id, "tags": tags}).select(
        *MEMBER_COLUMNS
    )


def join_regions(
    members: DataFrame, percent: int, count_links: bool, task_load: int
) -> DataFrame:
    """Self-join the materialized ``members`` into rows of ``doc_id``, an id it ``reaches`` and a partial ``n_links``.

    These edges preserve the similarity graph's connected components. Counts are complete only with ``count_links``.
    """
    task_dfs, anchor_edge_dfs = [], []
    for level in count():
        task_dfs.append(
            members.filter(F.col("load") <= task_load).select(*MEMBER_COLUMNS)
        )
        oversized_df = members.filter(F.col("load") > task_load)
        if oversized_df.isEmpty():
            break
        assigned_df = _partition_by_pivots(
            oversized_df, level, percent, count_links, task_load
        )
        anchor_edge_dfs.append(
            assigned_df.filter("anchor IS NOT NULL").selectExpr(
                DOC_ID, "anchor AS reaches", "0L AS n_links"
            )
        )
        task_dfs.append(_into_tiles(assigned_df.filter("NOT splits"), task_load))
        members = stored(_into_cells(assigned_df.filter("splits")))
    local_join = partial(_local_similarity_join, percent=percent)
    return union_all(
        [
            union_all(task_dfs)
            .groupBy("region")
            .applyInArrow(lambda rows: local_join(rows), LINK_SUMMARY_SCHEMA),
            *anchor_edge_dfs,
        ]
    )
