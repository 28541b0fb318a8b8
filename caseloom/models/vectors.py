"""Feature vectors for MLlib. All encodings are derived from the training set only."""

from collections.abc import Collection, Iterable
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.naming import category_columns, numeric_columns
from caseloom.functions.sql import array_of, assign, literal, quote
from caseloom.functions.text import category_to_string
from caseloom.models.trees import Split
from caseloom.operators.reshaping import melt
from caseloom.workspace import MAX_CONCURRENT_JOBS, checkpoint

# Trees only compare values, so missing values use a sentinel below all others. As in scoring, they exceed no threshold.
MAX_FEATURE_VALUE = 1e300
MISSING_SENTINEL = -3 * MAX_FEATURE_VALUE

# Exceeding this total cardinality raises an error; category values are never merged to fit.
MAX_CATEGORY_VALUES = 50_000

# The size of the statistics that each task returns depends only on the model, so small tasks are mostly overhead.
MIN_ROWS_PER_TASK = 20_000

# Vectors are about 10x the size of the source Parquet, so its input splits would produce oversized partitions.
MAX_ROWS_PER_TASK = 100_000


def to_feature_vector(values: Iterable[str], metadata: dict | None = None) -> Column:
    """Build the ``features`` vector column. Uses a constant if ``values`` is empty, since MLlib requires a feature."""
    array_expr = f"CAST({array_of(list(values) or ['0'])} AS ARRAY<DOUBLE>)"
    return array_to_vector(F.expr(array_expr)).alias("features", metadata=metadata)


def max_tasks_for_rows(n_rows: int) -> int:
    """Return the maximum useful number of tasks for training on ``n_rows`` rows."""
    return max(n_rows // MIN_ROWS_PER_TASK, 1)


def max_concurrent_fits(df: DataFrame, n_fits: int) -> int:
    """Return how many fits to run concurrently on a materialized DataFrame, targeting two tasks per core.

    Each running fit caches its own copy of the data, so higher concurrency would only cause cache eviction.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = ceil(df.count() / MAX_ROWS_PER_TASK)
    return max(min(n_fits, MAX_CONCURRENT_JOBS, ceil(2 * n_cores / max(n_tasks, 1))), 1)


def materialize_vectors(
    vectors_df: DataFrame, n_rows: int, at_once: int = 1
) -> DataFrame:
    """Checkpoint the training vectors to shared storage. MLlib caches its own compact representation of them.

    A fit runs hundreds of stages. With caching instead of a checkpoint, each stage would carry every feature expression
    in its lineage, and serializing them would block the scheduler for all concurrent fits.

    Every task shuffles statistics for every tree node, so the cores are divided among the ``at_once`` concurrent fits
    instead of each fit using all of them.
    """
    cores_per_fit = ceil(
        vectors_df.sparkSession.sparkContext.defaultParallelism / at_once
    )
    n_partitions = max(
        min(max_tasks_for_rows(n_rows), cores_per_fit), ceil(n_rows / MAX_ROWS_PER_TASK)
    )
    if n_partitions == 1:
        return checkpoint(vectors_df.coalesce(1))
    # MLlib's seeded sampling depends on row order, which is nondeterministic after a shuffle unless sorted.
    indexed_df = vectors_df.withColumn("_row", F.monotonically_increasing_id())
    return checkpoint(
        indexed_df.repartition(n_partitions, "_row")
        .sortWithinPartitions("_row")
        .drop("_row")
    )


def category_values(
    training: DataFrame, features: Collection[str], min_count: int = 1
) -> dict[str, list[str]]:
    """Return the sorted values that occur in at least ``min_count`` rows for each categorical feature."""
    values = {name: [] for name in category_columns(training) if name in features}
    if values:
        strings_df = assign(
            training,
            {name: category_to_string(training.schema[name]) for name in values},
        )
        counts_df = (
            melt(strings_df, list(values), "string")
            .dropna()
            .groupBy("slot", "value")
            .count()
        )
        rows = counts_df.filter(f"count >= {min_count}").take(MAX_CATEGORY_VALUES + 1)
        if len(rows) > MAX_CATEGORY_VALUES:
            raise ValueError(
                f"The categories have over {MAX_CATEGORY_VALUES} values; leave out the many-valued ones."
            )
        values_by_slot = list(values.values())
        for slot, value, _ in sorted(rows):
            values_by_slot[slot].append(value)
    return values


def _numeric_feature_exprs(
    training: DataFrame, features: Collection[str]
) -> dict[str, str]:
    lower, upper, sentinel = map(
        literal, (-MAX_FEATURE_VALUE, MAX_FEATURE_VALUE, MISSING_SENTINEL)
    )
    template = f"CASE WHEN {{x}} >= {lower} AND NOT isnan({{x}}) THEN least({{x}}, {upper}) ELSE {sentinel} END"
    return {
        name: template.format(x=f"double({quote(name)})")
        for name in numeric_columns(training)
        if name in features
    }


def indicator_vector(
    training: DataFrame, features: Collection[str], min_leaf: int
) -> tuple[Column, list[Split]]:
    """Return a vector of numeric and one-hot encoded categorical features, and the split that each slot represents.

    Categorical splits are therefore one-vs-rest. Values in fewer than ``min_leaf`` rows can never be split on, so they
    are not encoded.
    """
    slots = {
        Split(name): expr
        for name, expr in _numeric_feature_exprs(training, features).items()
    }
    for name, values in category_values(training, features, min_leaf).items():
        string_expr = category_to_string(training.schema[name])
        slots |= {
            Split(name, category=value): f"double({string_expr} <=> {literal(value)})"
            for value in values
        }
    return to_feature_vector(slots.values()), list(slots)


def nominal_vector(
    training: DataFrame, features: Collection[str]
) -> tuple[Column, int]:
    """Return a vector of index-encoded categorical and numeric features, and the maximum category cardinality.

    Categorical features are marked as nominal so that MLlib splits them on subsets of values. Each training value,
    including null, has its own index. Unseen values map to null's index, or to the first value's if there are no nulls.
    """
    values = category_values(training, features)
    null_flags = training.selectExpr(
        "count(*)", *(f"bool_or({quote(name)} IS NULL)" for name in values)
    ).first()[1:]
    index_exprs, cardinalities = [], []
    for (name, categories), has_nulls in zip(values.items(), null_flags):
        non_default_values = categories if has_nulls else categories[1:]
        lookup = f"CAST({array_of(map(literal, non_default_values))} AS ARRAY<STRING>)"
        if non_default_values:
            index_exprs.append(
                f"double(zeroifnull(array_position({lookup}, {category_to_string(training.schema[name])})))"
            )
            cardinalities.append(len(non_default_values) + 1)
    slots = [*index_exprs, *_numeric_feature_exprs(training, features).values()]
    nominal_attrs = [
        {"idx": slot, "num_vals": cardinality}
        for slot, cardinality in enumerate(cardinalities)
    ]
    attributes = {
        "num_attrs": len(slots) or 1,
        "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
    }
    return to_feature_vector(slots, {"ml_attr": attributes}), max(
        cardinalities, default=0
    )
