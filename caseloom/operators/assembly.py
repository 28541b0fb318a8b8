"""Feature assembly: join the base table and its side tables into one row per case.

Each history table is aggregated to one row per case before the join, which avoids skewed join keys. The aggregated
tables are already partitioned by ``case_id`` and the sort-merge joins reuse that partitioning, so assembly needs one
shuffle per source and no broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from caseloom.functions.dates import CALENDAR_FIELDS, days_since_decision
from caseloom.functions.naming import (
    CASE_ID,
    DECISION_DATE,
    ColumnKind,
    columns_of_type,
    index_columns,
    kind_of,
)
from caseloom.functions.sql import quote
from caseloom.operators.aggregation import aggregate_cases
from caseloom.operators.profiles import AggregationProfile

ColumnPredicate = Callable[[str], bool]


@dataclass(frozen=True)
class SideTable:
    """The features from one source, ready to join to the base table.

    ``rows`` contains ``case_id`` and one struct, which downstream joins copy as a block instead of field by field.
    ``features`` maps each output column name to a SQL expression over that struct and the case's decision date.
    """

    rows: DataFrame
    features: dict[str, str]


def every_feature(name: str) -> bool:
    """Accept every feature. This is the default column predicate."""
    return True


def resolve_name_collisions(
    names: Sequence[str], used_names: set[str], table_index: int
) -> dict[str, str]:
    """Map columns to unique output names, appending ``table_index`` on collision. Updates ``used_names`` in place."""
    aliases = {
        name: f"{name}_{table_index}" if name in used_names else name for name in names
    }
    output_names = set(aliases.values())
    if len(output_names) < len(names) or output_names & used_names:
        raise ValueError(
            f"Columns of side table {table_index} clash even with its number appended: {list(names)}."
        )
    used_names |= output_names
    return aliases


def resolve_feature_names(
    base_columns: Sequence[str],
    tables: Sequence[DataFrame],
    profile: AggregationProfile,
) -> list[dict[str, str]]:
    """Map each side table's columns or aggregates to output names, in join order, without reading any data."""
    used_names = {*base_columns, *CALENDAR_FIELDS}
    aliases_by_table = []
    for table_index, df in enumerate(tables):
        names = (
            [agg.name for agg in profile.aggregates(df.schema)]
            if index_columns(df)
            else df.columns
        )
        aliases_by_table.append(
            resolve_name_collisions(
                [name for name in names if name != CASE_ID], used_names, table_index
            )
        )
    return aliases_by_table


def build_side_tables(
    base_columns: Sequence[str],
    tables: Sequence[DataFrame],
    profile: AggregationProfile,
    is_selected: ColumnPredicate = every_feature,
) -> list[SideTable]:
    """Build the selected features from cleaned side tables, which must be given in join order.

    Name collisions are resolved before filtering, so feature names do not depend on the selection. Tables with no
    selected features are not read.
    """
    side_tables = []
    for table_index, (df, all_aliases) in enumerate(
        zip(tables, resolve_feature_names(base_columns, tables, profile))
    ):
        aliases = {
            name: alias for name, alias in all_aliases.items() if is_selected(alias)
        }
        if not aliases:
            continue
        date_features = {name for name in aliases if kind_of(name) is ColumnKind.DATE}
        if index_columns(df):
            aggregates = [
                agg for agg in profile.aggregates(df.schema) if agg.name in aliases
            ]
            date_features = {agg.name for agg in aggregates if agg.is_point_in_time}
            df = aggregate_cases(df, aggregates)
        side_tables.append(
            _pack_side_table(df, f"_side{table_index}", aliases, date_features)
        )
    return side_tables


def _pack_side_table(
    df: DataFrame, struct_col: str, aliases: Mapping[str, str], date_features: set[str]
) -> SideTable:
    date_type_cols = columns_of_type(df, DateType)
    features = {}
    for name, alias in aliases.items():
        expr = f"{struct_col}.{quote(name)}"
        if name in date_features:
            expr = days_since_decision(
                f"unix_date({expr})" if name in date_type_cols else expr
            )
        features[alias] = expr
    return SideTable(
        df.selectExpr(
            CASE_ID, f"struct({', '.join(map(quote, aliases))}) AS {struct_col}"
        ),
        features,
    )


def assemble_features(
    base_df: DataFrame,
    tables: Sequence[DataFrame],
    profile: AggregationProfile,
    is_selected: ColumnPredicate = every_feature,
) -> DataFrame:
    """Return one row per case in ``base_df``, with ``case_id`` and the selected base, calendar and side table columns.

    Dates and date averages are converted to days since the decision date.
    """
    return join_side_tables(
        base_df,
        build_side_tables(base_df.columns, tables, profile, is_selected),
        is_selected,
    )


def join_side_tables(
    base_df: DataFrame,
    side_tables: Sequence[SideTable],
    is_selected: ColumnPredicate = every_feature,
) -> DataFrame:
    """Left join pre-aggregated side tables to ``base_df``. This is the join step of ``assemble_features``."""
    base_exprs = {
        name: quote(name)
        for name in base_df.columns
        if name not in (CASE_ID, DECISION_DATE)
    } | CALENDAR_FIELDS
    features = {name: expr for name, expr in base_exprs.items() if is_selected(name)}
    joined_df = base_df
    for side_table in side_tables:
        joined_df = joined_df.join(side_table.rows.hint("merge"), CASE_ID, "left")
        features |= side_table.features
    return joined_df.selectExpr(
        CASE_ID, *(f"{expr} AS {quote(name)}" for name, expr in features.items())
    )
