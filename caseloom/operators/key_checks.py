"""Key integrity checks for side tables against the base table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, index_columns
from caseloom.functions.sql import create_local_df, aggregate_by, union_all

# The largest keys that fit in unsigned 32-bit and 16-bit columns.
MAX_NARROW_CASE_ID = 2**32 - 1
MAX_NARROW_INDEX = 2**16 - 1


def _normalize_keys(df: DataFrame, table_id: int) -> DataFrame:
    """Project keys to a common schema for all depths: the last index is ``minor``, the preceding one ``major``."""
    index_cols = index_columns(df)
    *_, major, minor = "0", "0", *index_cols
    range_checks = [f"{CASE_ID} BETWEEN 0 AND {MAX_NARROW_CASE_ID}"]
    range_checks += [
        f"{index_col} BETWEEN 0 AND {MAX_NARROW_INDEX}" for index_col in index_cols
    ]
    return df.selectExpr(
        f"{table_id} AS number",
        CASE_ID,
        f"bigint({major}) AS major",
        f"shiftright(bigint({minor}), 6) AS minor_run",
        f"shiftleft(1L, int({minor} & 63)) AS minor_bit",
        f"NOT ({' AND '.join(range_checks)}) AS is_wide",
    )


def check_keys(base_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate keys, orphan rows, missing cases, maximum rows per case and out-of-range keys for each table.

    Distinct keys are counted with bitmaps, one per block of 64 indexes, which reduces the shuffle while still
    spreading a skewed case across all tasks. Each case is reduced to one row before the join with the base table.
    """
    per_block_df = aggregate_by(
        union_all(
            _normalize_keys(df, table_id) for table_id, df in enumerate(tables.values())
        ),
        ["number", CASE_ID, "major", "minor_run"],
        {
            "n": "count(*)",
            "n_keys": "bit_count(bit_or(minor_bit))",
            "n_wide": "count_if(is_wide)",
        },
    )
    per_case_df = aggregate_by(
        per_block_df,
        ["number", CASE_ID],
        {name: f"sum({name})" for name in ("n", "n_keys", "n_wide")},
    )
    count_exprs = {
        "n_rows": "sum(n)",
        "n_cases": "count(*)",
        "n_repeats": "sum(n - n_keys)",
        "n_unknown_rows": "sum(if(known, 0, n))",
        "n_known_cases": "count(known)",
        "max_case_rows": "max(n)",
        "n_wide_keys": "sum(n_wide)",
    }
    base_keys_df = base_df.selectExpr(CASE_ID, "true AS known")
    per_table_df = aggregate_by(
        per_case_df.join(base_keys_df, CASE_ID, "left"), ["number"], count_exprs
    )
    metadata_rows = [
        (table_id, name, len(index_columns(df)))
        for table_id, (name, df) in enumerate(tables.items())
    ]
    metadata_df = create_local_df(
        base_df.sparkSession, metadata_rows, "number int, table_name string, depth int"
    )
    report_df = metadata_df.join(per_table_df, "number", "left").fillna(0)
    missing_expr = f"{base_df.count()} - n_known_cases AS n_missing_cases"
    return report_df.selectExpr(
        "table_name",
        "depth",
        *(missing_expr if name == "n_known_cases" else name for name in count_exprs),
    )
