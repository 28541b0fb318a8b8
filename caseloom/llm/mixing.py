"""Mix sources to target weights using pivotal sampling (dependent rounding), with DataFrame operations only.

A source's target gives each of its documents an expected number of copies. For example, 1.4 means one guaranteed copy
and another with probability 0.4. A document's *mass* is that probability times its word count. Each pivotal step
randomly transfers mass between two documents, preserving their expected masses and their sum, so that one reaches
probability 0 or 1. The other advances to the next pairing in a tree reduction with a few dozen documents per node.
Regardless of source size, the only deviation from the target comes from the single document left at the root, which
is rounded to the nearest whole number of copies.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.sql import quote, union_all
from caseloom.llm.columns import (
    DOC_ID,
    let,
    text_or_empty,
    unique_column_name,
    split_words,
)
from caseloom.llm.joins import stored
from caseloom.operators.lookup import lookup_join
from caseloom.operators.ranking import with_positions

SOURCE = "source"

FAN_IN = 64


def _source_key() -> Column:
    """Return a non-null string join key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(SOURCE)), F.lit("1")).alias("key")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and word count (``size``).

    ``n_rows`` is the number of rows with the same ID, source and text.
    """
    word_count = F.size(split_words(text_or_empty())).cast("long")
    grouped_docs = docs.groupBy(
        DOC_ID, SOURCE, _identity().alias("identity"), word_count.alias("size")
    )
    return stored(grouped_docs.agg(F.count("*").alias("n_rows")))


def _identity() -> Column:
    return F.struct(DOC_ID, F.xxhash64(_source_key(), text_or_empty()).alias("content"))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to sources sorted by code point, with nulls last."""
    sources = sizes.select(SOURCE, _source_key(), F.lit(0).alias("all")).distinct()
    weight_index = (F.col("position") % len(weight_cycle)).cast("int")
    weight = F.lit([float(weight) for weight in weight_cycle])[weight_index]
    return with_positions(sources, ["all"], "key").select(
        SOURCE, weight.alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate a budget of ``share`` times the total word count across sources by weight.

    Each source is capped at ``max_epochs`` times its size. Any excess is iteratively redistributed to uncapped sources.
    """
    source_totals = sizes.groupBy(_source_key()).agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.count("*").alias("n_docs"),
    )
    weights = (
        weights.groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    sources = stored(source_totals.join(weights, "key", "left").fillna(0, "weight"))
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= max_words
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Decimal sums are order-independent, so reruns produce bit-identical results.
            F.sum(F.when(~is_capped, weight.cast("decimal(28, 14)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "key",
                "source_size",
                "n_docs",
                F.least(max_words, weight * scale).alias("target"),
            )
        scale = max(
            scale,
            (share * total_words - max_epochs * capped_words) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _pivotal_step(height: int, state: Column, newcomer: Column) -> Column:
    """Transfer mass between the pending document and ``newcomer``, finalizing whichever reaches probability 0 or 1."""
    pending = state["open"]
    pending_headroom, new_headroom = (
        unit["size"] * unit["n_rows"] - unit["mass"] for unit in (pending, newcomer)
    )
    gain = F.least(pending_headroom, newcomer["mass"])
    loss = F.least(pending["mass"], new_headroom)
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(newcomer["draw"], F.lit(height)), 11
    ) / float(1 << 53)

    def transfer_mass(is_gain: Column) -> Column:
        mass_delta = F.when(is_gain, gain).otherwise(-loss)
        first = pending.withField("mass", pending["mass"] + mass_delta)
        second = newcomer.withField("mass", newcomer["mass"] - mass_delta)
        is_first_final = F.when(is_gain, pending_headroom < newcomer["mass"]).otherwise(
            pending["mass"] < new_headroom
        )
        return F.struct(
            F.when(is_first_final, second).otherwise(first).alias("open"),
            F.concat(
                state["settled"],
                F.array(F.when(is_first_final, first).otherwise(second)),
            ).alias("settled"),
        )

    return let(uniform_draw * (gain + loss) < loss, transfer_mass)


def _tree_pivotal_sample(units: DataFrame, n_levels: int) -> DataFrame:
    """Run pivotal sampling as a tree reduction per ``plan``, starting each ``unit`` at its leaf ``node``."""
    finalized_dfs = []
    for height in range(n_levels):
        nodes = units.groupBy("plan", "node").agg(
            F.sort_array(F.collect_list("unit")).alias("units")
        )
        initial_state = F.struct(
            F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("settled")
        )
        remaining_units = F.slice("units", 2, F.size("units"))
        final_state = F.aggregate(
            remaining_units, initial_state, partial(_pivotal_step, height)
        )
        nodes = stored(nodes.select("plan", "node", final_state.alias("outcome")))
        finalized_dfs.append(
            nodes.select("plan", F.explode("outcome.settled").alias("unit"))
        )
        units = nodes.selectExpr(
            "plan", f"node div {FAN_IN} AS node", "outcome.open AS unit"
        )
    return union_all([*finalized_dfs, units.drop("node")])


def plan_mixture(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to each row returned by ``compute_document_sizes``.

    ``weights`` has a ``weight`` for each ``source``. The mixture targets ``share`` times the corpus word count, with
    at most ``max_epochs`` copies of any document. Each source ends up within half a document of its target. The
    result is deterministic for a given seed and input, regardless of row order or partitioning.

    A null source is treated as a regular source. Sources without a positive weight and documents without words get
    zero copies. Duplicate rows are rounded together as one document of their combined size. Empty input produces an
    empty result.
    """
    targets = compute_source_targets(sizes, weights, share, max_epochs)
    (max_docs,) = targets.agg(F.max("n_docs")).first()
    n_levels = 1
    while FAN_IN**n_levels < (max_docs or 0):
        n_levels += 1

    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    n_words = F.col("size") * F.col("n_rows")
    draw = F.xxhash64(F.lit(seed), "identity")
    units = lookup_join(sizes.select("*", _source_key()), targets, ["key"]).select(
        F.struct(SOURCE, "source_size", "target").alias("plan"),
        F.pmod(draw, F.ceil(F.col("n_docs") / FAN_IN)).alias("node"),
        F.struct(
            draw.alias("draw"),
            "identity",
            "size",
            "n_rows",
            (epochs % 1 * n_words).alias("mass"),
        ).alias("unit"),
    )
    rounded_units = _tree_pivotal_sample(units, n_levels).select("plan.*", "unit.*")
    copies = F.when(
        n_words > 0, F.floor(epochs) + (2 * F.col("mass") > n_words).cast("long")
    ).otherwise(0)
    return rounded_units.select(
        f"identity.{DOC_ID}",
        SOURCE,
        "identity",
        "size",
        "n_rows",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mixture_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to its ``copies`` from ``plan_mixture``, leaving all columns unchanged."""
    join_key = unique_column_name(docs, "_identity")
    copies_col = unique_column_name(docs, "_copies")
    copy_counts = plan.filter("copies > 0").select(
        F.col("identity").alias(join_key), F.col("copies").alias(copies_col)
    )
    joined = docs.withColumn(join_key, _identity()).join(
        copy_counts.hint("merge"), join_key
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).select(*map(quote, docs.columns))
