"""Joins and group aggregations that avoid shuffling document text and handle heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.columns import unique_column_name
from caseloom.workspace import materialize

# Maximum Bloom filter size in 64-bit words, regardless of the size of the data.
SIEVE_WORDS = 1 << 19

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files to free local disk."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def salt_column(df: DataFrame, salt_by: str) -> Column:
    """Return a salt that hashes ``salt_by`` into as many buckets as there are shuffle partitions."""
    return F.pmod(
        F.xxhash64(salt_by),
        F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may have a match in ``table`` and rows that have none.

    As the table outgrows the filter, false positives increase, which costs time but never loses a match.
    """
    slot_col = unique_column_name(df, "_slot")
    bits_col = unique_column_name(df, "_bits")
    key_hash = F.xxhash64(*keys)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bloom_filter = table.groupBy(word_index.alias(slot_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col(slot_col), "left")
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(slot_col, bits_col), probed.filter(
        ~might_match
    ).drop(slot_col, bits_col)


def prefiltered_inner_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join a wide ``df`` to a materialized ``table``, shuffling only the rows that pass its Bloom filter."""
    return split_by_bloom_filter(df, table, keys)[0].join(
        table.hint("merge"), list(keys)
    )


def prefiltered_left_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a wide ``df`` to a materialized ``table``, shuffling only the rows that pass its Bloom filter."""
    candidates, unmatched = split_by_bloom_filter(df, table, keys)
    return unmatched.unionByName(
        candidates.join(table.hint("merge"), list(keys), "left"),
        allowMissingColumns=True,
    )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Join ``df`` on salted keys to a ``table`` with few rows per key, replicating them only for the salts in use."""
    salt_col = unique_column_name(df, "_salt")
    salted = df.withColumn(salt_col, salt_column(df, salt_by))
    replicated = salted.select(*keys, salt_col).distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Callable, Column | str]],
) -> DataFrame:
    """Add group aggregates to every row, like a window function, but salted to spread each group across tasks.

    ``aggregations`` maps each output column to an aggregate function that can merge its own partial results
    (``F.sum``, ``F.min``, ``F.max``) and its input. Keys must not be null.
    """
    salt_col = unique_column_name(df, "_salt")
    salted = df.withColumn(salt_col, salt_column(df, salt_by))
    partials = salted.groupBy(*keys, salt_col).agg(
        *(agg(col).alias(name) for name, (agg, col) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: agg(name).over(window) for name, (agg, _) in aggregations.items()}
    )
    return salted.join(totals.hint("merge"), [*keys, salt_col]).drop(salt_col)
