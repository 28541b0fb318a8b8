"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Regions are recursively partitioned into Voronoi cells around pivots (see ``regions`` and ``voronoi``). Pivots can only
separate sets that are near one of them: unrelated texts are at distance 1 from every pivot, and so fall in every
window. The initial regions therefore come from signature blocking. The leader of each signature from
``shingles.part_signatures`` is the lowest id that has it, and a set is assigned to the region of each of its leaders.
Similar sets always share a signature, so no link is lost.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.arrays import map_table_chunks, map_column_chunks
from caseloom.llm.columns import DOC_ID, TEXT, unique_column_name
from caseloom.llm.components import connected_components
from caseloom.llm.joins import (
    prefiltered_left_join,
    prefiltered_inner_join,
    salted_join,
    stored,
    with_group_totals,
)
from caseloom.llm.regions import MEMBER_BASE_LOAD, TASK_LOAD, join_regions
from caseloom.llm.shingles import (
    LEVEL_MASK,
    PARTS_PER_SPARE,
    part_signatures,
    set_fingerprints,
    shingle_sets,
)


def _group_identical_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row with the lowest id (``set_id``) and the row count (``weight``) of its shingle set.

    Only rows with that lowest id keep their signatures.
    """

    def compute_sketches(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch[TEXT], width)
        sizes = sets.value_lengths().cast(pa.int64())
        columns = [
            batch[DOC_ID],
            sizes,
            set_fingerprints(sets),
            part_signatures(sets, percent),
        ]
        return pa.record_batch(
            columns, [DOC_ID, "n_shingles", "fingerprint", "signatures"]
        )

    schema = (
        f"{DOC_ID} long, n_shingles long, fingerprint binary, signatures array<long>"
    )
    sketches = stored(map_table_chunks(docs, compute_sketches, schema))
    aggregations = {
        "set_id": (F.min, DOC_ID),
        "weight": (F.sum, F.isnotnull(DOC_ID).cast("long")),
    }
    return with_group_totals(
        sketches, ["fingerprint"], DOC_ID, aggregations
    ).selectExpr(
        DOC_ID,
        "n_shingles",
        f"if(n_shingles > 0 AND {DOC_ID} IS NOT NULL, set_id, NULL) AS set_id",
        "weight",
        f"if({DOC_ID} = set_id, signatures, NULL) AS signatures",
    )


def _prefix_filter_signatures(sets: DataFrame) -> DataFrame:
    """Return each set's shared signatures with their ``leader``, prefix-filtered to drop the most frequent ones.

    Similar sets have more signatures in common than either drops, so both keep the rarest of them. A document that
    only shares boilerplate or a passage with others is left with none.
    """
    signatures = sets.select(
        DOC_ID, "weight", "n_shingles", F.explode("signatures").alias("signature")
    )
    shared = signatures.groupBy("signature").agg(
        F.min(DOC_ID).alias("leader"), F.count("*").alias("frequency")
    )
    shared = stored(shared.filter("frequency > 1"))
    # Both sides come straight from a shuffle, so adaptive query execution can split skewed signatures across tasks.
    joined = prefiltered_inner_join(signatures, shared, ["signature"]).withColumn(
        "level", F.expr(f"int(signature & {LEVEL_MASK})")
    )
    rank = F.dense_rank().over(
        Window.partitionBy(DOC_ID, "level").orderBy(F.desc("frequency"), "signature")
    )
    return (
        joined.repartition(DOC_ID)
        .withColumn("rank", rank)
        .filter(f"rank > shiftleft(1L, level) div {PARTS_PER_SPARE}")
    )


def _assign_candidate_regions(sets: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``weight`` and ``regions``, a sorted array of (leader, load), for each candidate set."""
    candidates = (
        _prefix_filter_signatures(sets)
        .groupBy(DOC_ID)
        .agg(
            F.max("weight").alias("weight"),
            (F.max("n_shingles") + MEMBER_BASE_LOAD).alias("own_load"),
            F.min("leader").alias("first"),
            F.collect_set("leader").alias("leader"),
        )
    )
    memberships = stored(candidates.withColumn("leader", F.explode("leader")))
    aggregations = {"n_members": (F.sum, F.lit(1)), "load": (F.sum, "own_load")}
    aggregations |= {"lowest": (F.min, "first"), "highest": (F.max, "first")}
    # A region is redundant if all its members share the same earlier region.
    required = with_group_totals(memberships, ["leader"], DOC_ID, aggregations)
    required = required.filter(
        "n_members > 1 AND (lowest < highest OR lowest = leader)"
    )
    regions = F.sort_array(F.collect_list(F.struct("leader", "load")))
    return required.groupBy(DOC_ID, "weight").agg(regions.alias("regions"))


def _build_region_members(
    docs: DataFrame, candidate_regions: DataFrame, width: int
) -> DataFrame:
    """Return one row per set and region.

    Each row is tagged with the set's earlier regions, so a pair is compared only in the first region it shares.
    """
    shingles = map_column_chunks(
        F.col(TEXT), partial(shingle_sets, width=width), "array<long>"
    )
    members = (
        prefiltered_inner_join(docs, candidate_regions, [DOC_ID])
        .distinct()
        .withColumn("shingles", shingles)
    )
    exploded = members.selectExpr("*", "posexplode(regions) AS (n_earlier, seat)")
    tags = "slice(regions.leader, 1, n_earlier) AS tags"
    return exploded.selectExpr(
        "seat.leader AS region", DOC_ID, "weight", "shingles", tags, "seat.load"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Cluster documents by linking those whose ``width``-word shingles have at least ``percent`` Jaccard similarity.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected component) and
    ``n_links``. ASCII case is ignored. Identical sets are deduplicated before the join, and pairs are never shuffled.
    Counting the links in a large group of near duplicates takes time proportional to their number. Without
    ``count_links`` the clusters are the same, ``n_links`` is omitted, and sets that link to a group's pivots are not
    compared any further.

    A text shorter than ``width`` words is one shingle. A text that is null or has no words has no links. A row with a
    null id has no links and a null ``component_id``. Duplicate rows are linked to each other. Different texts with the
    same id share their links. Other columns are ignored, and empty input gives empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity is a percentage above 0."
        )
    docs = docs.select(F.col(DOC_ID).cast("long"), TEXT)
    sets = stored(_group_identical_sets(docs, width, percent))
    members = stored(
        _build_region_members(docs, stored(_assign_candidate_regions(sets)), width)
    )
    join_results = stored(join_regions(members, percent, count_links, task_load))

    roots = connected_components(join_results.select(DOC_ID, "reaches"))
    roots = roots.selectExpr("node AS set_id", "root", "0L AS n_links")
    set_results = (
        join_results.select(DOC_ID, "reaches", "n_links")
        .toDF(*roots.columns)
        .union(roots)
        .groupBy("set_id")
    )
    set_results = set_results.agg(
        F.min("root").alias("root"), F.sum("n_links").alias("n_links")
    )
    link_count_exprs = (
        ["if(set_id IS NULL, 0, weight - 1 + zeroifnull(n_links)) AS n_links"]
        if count_links
        else []
    )
    return salted_join(sets, set_results, ["set_id"], DOC_ID, "left").selectExpr(
        DOC_ID,
        "n_shingles",
        f"least(root, set_id, {DOC_ID}) AS component_id",
        *link_count_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep all rows with the lowest id in each near-duplicate cluster, with their columns unchanged."""
    clusters = cluster_near_duplicates(docs, width, percent, count_links=False)
    flag_col = unique_column_name(docs, "_dropped")
    doc_id = F.col(DOC_ID).cast(docs.schema[DOC_ID].dataType)
    duplicates = clusters.filter(F.col("component_id") < F.col(DOC_ID)).select(
        doc_id, F.lit(True).alias(flag_col)
    )
    return (
        prefiltered_left_join(docs, stored(duplicates.distinct()), [DOC_ID])
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )
