"""Input tables shared by multiple jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from caseloom.functions.dates import CALENDAR_FIELDS
from caseloom.functions.naming import CASE_ID, text_columns
from caseloom.functions.sql import assign, select_columns
from caseloom.functions.text import percent_range
from caseloom.models.recipes import Recipe
from caseloom.operators.assembly import (
    ColumnPredicate,
    assemble_features,
    every_feature,
    resolve_feature_names,
)
from caseloom.operators.casting import cast_columns_by_name
from caseloom.operators.column_filters import FILTER_PRESETS, ColumnFilter
from caseloom.operators.column_stats import ColumnStats, collect_stored_column_stats
from caseloom.operators.folds import with_folds
from caseloom.operators.narrowing import TypeRule, downcast_columns
from caseloom.operators.profiles import PROFILES, STANDARD_PROFILE
from caseloom.sources.store import CaseStore
from caseloom.workspace import materialize

RISK_BAND = "riskassesment_302t"

# The scoring and experiment matrices exclude last-value aggregates and the contact records.
SCORING_RECIPE = Recipe("max_mean_var", without=("applprev_2",))
SCORING_FILTER = FILTER_PRESETS["scoring"].protecting("day")

WIDE_RECIPE = Recipe("wide")


def assemble_feature_table(
    store: CaseStore,
    wanted: ColumnPredicate = every_feature,
    profile: str = STANDARD_PROFILE,
    without: Collection[str] = (),
) -> DataFrame:
    """Compute the requested features for every case, using all side tables except those in ``without``."""
    base_df, *side_dfs = store.tables([store.base_name, *store.sides_without(without)])
    return assemble_features(base_df, side_dfs, PROFILES[profile], wanted)


def feature_table(
    store: CaseStore, wanted: ColumnPredicate = every_feature
) -> DataFrame:
    """Read the requested standard features from ``store.features_path`` if it is set; otherwise compute them."""
    if not store.features_path:
        return assemble_feature_table(store, wanted)
    features_df = store.spark.read.parquet(store.features_path)
    return select_columns(
        features_df,
        [name for name in features_df.columns if name == CASE_ID or wanted(name)],
    )


def materialize_features(
    store: CaseStore, wanted: ColumnPredicate = every_feature
) -> DataFrame:
    """Return a materialized ``feature_table``, for jobs that read it more than once."""
    features_df = feature_table(store, wanted)
    return features_df if store.features_path else materialize(features_df)


def profile_columns(store: CaseStore, profile: str = STANDARD_PROFILE) -> set[str]:
    """Return the names of all source, calendar and aggregate columns produced by an aggregation profile."""
    base_df, *side_dfs = store.tables([store.base_name, *store.side_names])
    names_by_table = resolve_feature_names(base_df.columns, side_dfs, PROFILES[profile])
    return {*base_df.columns, *CALENDAR_FIELDS}.union(
        *(names.values() for names in names_by_table)
    )


def build_static_table(
    store: CaseStore, wanted: ColumnPredicate = every_feature
) -> DataFrame:
    """Build the requested features for every case from the depth-0 tables only."""
    return assemble_feature_table(
        store, wanted, without=set(store.side_names) - set(store.static_names)
    )


def load_category_tables(store: CaseStore) -> dict[str, DataFrame]:
    """Load the categorical columns of each side table part as strings, skipping parts that have none."""
    typed_dfs = {
        part.name: cast_columns_by_name(part.rows)
        for part in store.parts(*store.side_names)
    }
    return {
        name: select_columns(df, text_columns(df))
        for name, df in typed_dfs.items()
        if text_columns(df)
    }


def filter_and_downcast_columns(
    stored_df: DataFrame, column_filter: ColumnFilter, type_rule: TypeRule | None = None
) -> tuple[DataFrame, list[ColumnStats]]:
    """Filter a stored table's columns, downcast them if a rule is given, and return them with their statistics."""
    retained_stats = column_filter.kept(collect_stored_column_stats(stored_df))
    filtered_df = select_columns(
        stored_df, [column.column_name for column in retained_stats]
    )
    return (
        downcast_columns(filtered_df, retained_stats, type_rule)
        if type_rule
        else filtered_df
    ), retained_stats


def apply_column_filter(stored_df: DataFrame, column_filter: ColumnFilter) -> DataFrame:
    """Select the columns of a stored table that pass a filter, computing only the statistics the filter needs."""
    checked_columns = (
        stored_df.columns if column_filter.limits_nulls else text_columns(stored_df)
    )
    stats = (
        collect_stored_column_stats(
            select_columns(stored_df, checked_columns), ranges=False
        )
        if checked_columns
        else []
    )
    dropped_columns = set(checked_columns) - {
        column.column_name for column in column_filter.kept(stats)
    }
    return select_columns(
        stored_df, [name for name in stored_df.columns if name not in dropped_columns]
    )


def build_training_table(
    store: CaseStore,
    column_filter: ColumnFilter = FILTER_PRESETS["training"],
    wanted: ColumnPredicate = every_feature,
) -> DataFrame:
    """Materialize the features, apply a column filter and assign each case a ``fold``."""
    return with_folds(
        apply_column_filter(materialize_features(store, wanted), column_filter)
    )


def with_risk_band(df: DataFrame) -> DataFrame:
    """Add the width and midpoint of the bureau risk band if its column is present (matched case-insensitively)."""
    risk_band_column = next(
        (name for name in df.columns if name.lower() == RISK_BAND), None
    )
    return assign(df, percent_range(risk_band_column)) if risk_band_column else df


def build_recipe_table(
    store: CaseStore, recipe: Recipe, wanted: ColumnPredicate = every_feature
) -> DataFrame:
    """Build the requested features for a recipe, leaving null categorical values unfilled."""
    if (recipe.profile, recipe.without) == (STANDARD_PROFILE, ()):
        return feature_table(store, wanted)
    return assemble_feature_table(store, wanted, recipe.profile, recipe.without)
