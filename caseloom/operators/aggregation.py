"""Aggregation of history tables to one row per case.

All statistics except exact medians and modes have a bounded aggregation buffer and share one scan and one shuffle.
Partial aggregation emits one row per case from each task, so even a skewed key with a third of all rows costs no more
than its share of the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, index_columns
from caseloom.functions.sql import select_columns, quote, aggregate_by
from caseloom.operators.order_statistics import exact_medians, modes
from caseloom.operators.profiles import (
    ARITHMETIC_STATISTICS,
    Aggregate,
    AggregationProfile,
)

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000

# Merging partial variances of identical values leaves a floating-point error, so var and std round it to 0.
AGGREGATE_TEMPLATES = {
    "raw": "max({x})",
    "max": "max({x})",
    "min": "min({x})",
    "count": "count({x})",
    "mean": "avg({x})",
    "sum": "coalesce(sum({x}), 0)",
    "var": "if(sqrt(var_samp({x})) < 1e-15 * abs(max({x})), 0D, var_samp({x}))",
    "std": "if(stddev_samp({x}) < 1e-15 * abs(max({x})), 0D, stddev_samp({x}))",
    "approx_median": f"approx_percentile(double({{x}}), 0.5, {MEDIAN_ACCURACY})",
}
FIRST_LAST_FUNCTIONS = {"first": "min", "last": "max"}
SEPARATE_PASS_AGGREGATES = {"median": exact_medians, "mode": modes}


def _operand(aggregate: Aggregate) -> str:
    column = quote(aggregate.column)
    return (
        f"unix_date({column})"
        if aggregate.of_dates and aggregate.statistic in ARITHMETIC_STATISTICS
        else column
    )


def _build_aggregate_exprs(
    aggregates: Sequence[Aggregate], order_cols: Sequence[str]
) -> dict[str, str]:
    exprs = {}
    for aggregate in aggregates:
        if aggregate.statistic in AGGREGATE_TEMPLATES:
            exprs[aggregate.name] = AGGREGATE_TEMPLATES[aggregate.statistic].format(
                x=_operand(aggregate)
            )
            continue
        if not order_cols:
            raise ValueError(
                f"{aggregate.name} needs index columns that order a case's rows."
            )
        # Pack all columns of the first or last row into one struct, so Spark evaluates it once and preserves nulls.
        value_cols = [
            agg.column for agg in aggregates if agg.statistic == aggregate.statistic
        ]
        struct_fields = ", ".join(map(quote, dict.fromkeys([*order_cols, *value_cols])))
        exprs[f"_{aggregate.statistic}"] = (
            f"{FIRST_LAST_FUNCTIONS[aggregate.statistic]}(struct({struct_fields}))"
        )
    return exprs


def _compute_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Aggregate],
    order_cols: Sequence[str],
) -> DataFrame:
    output_exprs = (
        (
            f"_{agg.statistic}.{quote(agg.column)} AS {quote(agg.name)}"
            if agg.statistic in FIRST_LAST_FUNCTIONS
            else quote(agg.name)
        )
        for agg in aggregates
    )
    return aggregate_by(
        df, keys, _build_aggregate_exprs(aggregates, order_cols)
    ).selectExpr(*keys, *output_exprs)


def aggregate_cases(
    df: DataFrame, aggregates: AggregationProfile | Sequence[Aggregate]
) -> DataFrame:
    """Aggregate a cleaned history table to one row per case, using a profile or an explicit list of aggregates.

    Rows are weighted equally at any table depth. ``first`` and ``last`` use the index columns, never file order.
    """
    if isinstance(aggregates, AggregationProfile):
        aggregates = aggregates.aggregates(df.schema)
    single_pass_aggs = [
        agg for agg in aggregates if agg.statistic not in SEPARATE_PASS_AGGREGATES
    ]
    results = (
        [_compute_aggregates(df, [CASE_ID], single_pass_aggs, index_columns(df))]
        if single_pass_aggs
        else []
    )
    for statistic, aggregate_fn in SEPARATE_PASS_AGGREGATES.items():
        operands = [
            f"{_operand(agg)} AS {quote(agg.name)}"
            for agg in aggregates
            if agg.statistic == statistic
        ]
        if operands:
            results.append(aggregate_fn(df.selectExpr(CASE_ID, *operands)))
    if not results:
        return df.select(CASE_ID).distinct()
    joined_df, *other_dfs = results
    for other_df in other_dfs:
        joined_df = joined_df.join(other_df.hint("merge"), CASE_ID)
    return (
        select_columns(joined_df, [CASE_ID, *(agg.name for agg in aggregates)])
        if other_dfs
        else joined_df
    )


def with_table_aggregates(df: DataFrame, profile: AggregationProfile) -> DataFrame:
    """Add a profile's global aggregates to each row of a per-case table, ordering by ``case_id`` for first and last.

    The single row of aggregates is attached as a scalar subquery to avoid shuffling the table.
    """
    totals_df = _compute_aggregates(
        df, [], profile.aggregates(df.schema), [CASE_ID]
    ).selectExpr("struct(*)")
    return df.select("*", totals_df.scalar().alias("_totals")).selectExpr(
        *map(quote, df.columns), "_totals.*"
    )
