"""Incremental per-case aggregates that can be updated without rescanning historical rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID
from caseloom.functions.sql import quote
from caseloom.operators.aggregation import FIRST_LAST_FUNCTIONS
from caseloom.operators.profiles import Aggregate


def with_merge_state(
    aggregates: Sequence[Aggregate], index_cols: Sequence[str]
) -> list[Aggregate]:
    """Return the aggregates followed by the auxiliary aggregates that must be stored for later merges."""
    state_aggs = []
    for agg in aggregates:
        if agg.statistic in ("mean", "var", "std"):
            state_aggs += [
                Aggregate(statistic, agg.column, agg.of_dates)
                for statistic in ("count", "mean")
            ]
        elif agg.statistic in FIRST_LAST_FUNCTIONS:
            state_aggs += [
                Aggregate(agg.statistic, index_col) for index_col in index_cols
            ]
    return list(dict.fromkeys([*aggregates, *state_aggs]))


def _merged(aggregate: Aggregate, index_cols: Sequence[str]) -> str:
    """Build the expression that merges an aggregate's ``old`` and ``new`` values. ``old`` is null for a new case."""

    def old_and_new_refs(name: str) -> tuple[str, str]:
        return f"old.{quote(name)}", f"new.{quote(name)}"

    old, new = old_and_new_refs(aggregate.name)
    n_old, n_new = (
        f"double(zeroifnull({count}))"
        for count in old_and_new_refs(f"count_{aggregate.column}")
    )
    match aggregate.statistic:
        case "max" | "raw":
            return f"greatest({old}, {new})"
        case "min":
            return f"least({old}, {new})"
        case "count" | "sum":
            return f"zeroifnull({old}) + {new}"
        case "first" | "last" as statistic:
            key_old, key_new = (
                f"array({', '.join(refs)})"
                for refs in zip(
                    *(old_and_new_refs(f"{statistic}_{x}") for x in index_cols)
                )
            )
            comparison = "<" if statistic == "first" else ">"
            return f"if(old.{CASE_ID} IS NULL OR {key_new} {comparison} {key_old}, {new}, {old})"
        case "mean":
            return f"coalesce({old} + ({new} - {old}) * try_divide({n_new}, {n_old} + {n_new}), {old}, {new})"
        case "var" | "std" as statistic:
            power = 1 if statistic == "var" else 2
            mean_old, mean_new = old_and_new_refs(f"mean_{aggregate.column}")
            sum_squares = (
                f"zeroifnull(pow({old}, {power}) * ({n_old} - 1)) + zeroifnull(pow({new}, {power}) * ({n_new} - 1))"
                f" + zeroifnull(pow({mean_new} - {mean_old}, 2) * {n_old} * {n_new} / ({n_old} + {n_new}))"
            )
            return f"CASE WHEN {n_old} + {n_new} > 1 THEN pow(({sum_squares}) / ({n_old} + {n_new} - 1), 1 / {power}) END"
    raise ValueError(f"{aggregate.name} cannot be updated without the earlier rows.")


def merge_aggregates(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    aggregates: Sequence[Aggregate],
    index_cols: Sequence[str],
) -> DataFrame:
    """Return merged aggregates for the cases in ``incoming_df``; ``is_new`` flags those not in ``existing_df``.

    Both inputs must have one row per case and a column for each of ``aggregates``, including the merge state.
    """
    old_df, new_df = (
        df.selectExpr(CASE_ID, f"struct(*) AS {alias}")
        for df, alias in ((existing_df, "old"), (incoming_df, "new"))
    )
    merge_exprs = (
        f"{_merged(agg, index_cols)} AS {quote(agg.name)}" for agg in aggregates
    )
    return new_df.join(old_df, CASE_ID, "left").selectExpr(
        CASE_ID, *merge_exprs, f"old.{CASE_ID} IS NULL AS is_new"
    )
