"""Skew-resistant lookup joins that check a table's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.naming import CASE_ID, text_columns
from caseloom.functions.sql import literal, select_columns, quote

MAX_BROADCAST_BYTES = 32 << 20

# Size of a field in a broadcast hash table, excluding string data, rounded up.
BYTES_PER_FIELD = 24


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size in bytes of a DataFrame with numeric and string columns."""
    string_size_terms = "".join(
        f" + zeroifnull(octet_length({quote(name)}))" for name in text_columns(df)
    )
    return df.selectExpr(
        f"coalesce(sum({BYTES_PER_FIELD * len(df.columns)}{string_size_terms}), 0)"
    ).first()[0]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup_df`` with unique keys, broadcasting it if it is small enough."""
    if estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return salted_lookup_join(df, lookup_df, join_keys)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join on salted keys to mitigate skew, replicating each lookup row only for the salts its key uses."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.selectExpr("*", f"pmod(xxhash64(*), {n_salts}) AS _salt")
    salted_keys = [*join_keys, "_salt"]
    salted_lookup_df = (
        select_columns(salted_df, salted_keys)
        .distinct()
        .join(lookup_df.hint("merge"), list(join_keys))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), salted_keys, "left").drop(
        "_salt"
    )


def prefilter_by_cases(
    dfs: Sequence[DataFrame],
    cases_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> list[DataFrame]:
    """Cheaply filter out rows that would not match a later join with ``cases_df``, a batch with one row per case.

    The case ID range is pushed down to the scans, and the IDs are broadcast for a semi join if they fit the limit.
    Otherwise, unmatched cases within the range remain: removing them would shuffle each case's rows to a single task.
    """
    n_cases, min_id, max_id = cases_df.selectExpr(
        "count(*)", f"min({CASE_ID})", f"max({CASE_ID})"
    ).first()
    in_range_dfs = [
        df.filter(f"{CASE_ID} BETWEEN {literal(min_id)} AND {literal(max_id)}")
        for df in dfs
    ]
    if n_cases * BYTES_PER_FIELD > max_broadcast_bytes:
        return in_range_dfs
    case_ids_df = F.broadcast(cases_df.select(CASE_ID))
    return [df.join(case_ids_df, CASE_ID, "left_semi") for df in in_range_dfs]
