"""Jobs that assemble per-case feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import CALENDAR_FIELDS
from caseloom.functions.naming import CASE_ID, WEEK
from caseloom.functions.sql import assign, select_columns, create_local_df
from caseloom.functions.text import percent_range
from caseloom.models.recipes import STANDARD_RECIPE, Recipe
from caseloom.operators.aggregation import with_table_aggregates
from caseloom.operators.catalog import require_features
from caseloom.operators.profiles import PROFILES, STANDARD_PROFILE
from caseloom.operators.reshaping import FEATURE_VALUES
from caseloom.plans.inputs import (
    RISK_BAND,
    WIDE_RECIPE,
    assemble_feature_table,
    build_recipe_table,
    build_static_table,
    with_risk_band,
)
from caseloom.plans.outputs import write_and_melt
from caseloom.sources.catalogs import load_catalog
from caseloom.sources.store import CaseStore

BUREAU_SUMMARY = "static_cb_0"

# A small feature catalog covering key application attributes and the applicant's repayment history.
SCREENING_CATALOG = (
    "month_decision",
    "dateofbirth_337d",
    "credamount_770a",
    "credtype_322l",
    "mean_annuity_853a",
    "mean_creationdate_885d",
    "last_status_219l",
    "max_dpdmax_139p",
    "max_num_group1_4",
    "mean_pmts_dpd_1073p",
    "last_pmts_overdue_1140a",
)


def build_wide_feature_table(store: CaseStore) -> DataFrame:
    """Build the wide profile's feature table, excluding calendar fields that leak the decision date."""
    return build_recipe_table(
        store, WIDE_RECIPE, lambda name: name not in ("month", "year", "day")
    )


def build_catalog_table(
    store: CaseStore, names: Sequence[str], recipe: Recipe = STANDARD_RECIPE
) -> DataFrame:
    """Build a table with only ``case_id`` and the named features. Raise an error if any feature is unavailable."""
    # The risk band's width and midpoint features are prefixed with the name of their source column.
    risk_band_columns = {
        name[: len(RISK_BAND)] for name in names if name.lower().startswith(RISK_BAND)
    }
    features_df = with_risk_band(
        build_recipe_table(store, recipe, risk_band_columns.union(names).__contains__)
    )
    require_features(features_df, names)
    return select_columns(features_df, dict.fromkeys([CASE_ID, *names]))


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: str = STANDARD_PROFILE,
) -> DataFrame:
    """Write the training and scoring table as ``features`` and return it in long format.

    The written table has one row per case: calendar fields, static columns and the profile's aggregates of every
    history table. All dates are converted to day offsets from the decision date.
    """
    return write_and_melt(
        assemble_feature_table(CaseStore(spark, data_dir), profile=profile),
        output_dir,
        "features",
    )


def assemble_wide_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the widest feature table as ``wide_features`` and return it in long format.

    Includes max, min, last, first, mean and count aggregates.
    """
    return write_and_melt(
        build_wide_feature_table(CaseStore(spark, data_dir)),
        output_dir,
        "wide_features",
    )


def assemble_static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lightweight feature table from depth-0 sources only."""
    return build_static_table(CaseStore(spark, data_dir))


def select_catalog_features(
    spark: SparkSession, data_dir: str, catalog: Sequence[str] = SCREENING_CATALOG
) -> DataFrame:
    """Select a catalog's features in catalog order, without scanning other tables or columns."""
    return build_catalog_table(CaseStore(spark, data_dir), catalog)


def select_by_catalog(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str,
    catalog: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Select a saved catalog's features in catalog order and write them as ``{catalog}_features``.

    Returns the values in long format, with each feature's catalog ``position`` and ``is_category`` flag.
    """
    saved_catalog, recipe = load_catalog(spark, catalog_dir, catalog)
    features_df = build_catalog_table(
        CaseStore(spark, data_dir), saved_catalog.features, recipe
    )
    rows = [
        (name, position, name in saved_catalog.categories)
        for position, name in enumerate(saved_catalog.features)
    ]
    metadata_df = F.broadcast(
        create_local_df(
            spark, rows, "column_name string, position int, is_category boolean"
        )
    )
    long_df = write_and_melt(features_df, output_dir, f"{catalog}_features").join(
        metadata_df, "column_name"
    )
    return select_columns(long_df, [CASE_ID, *metadata_df.columns, *FEATURE_VALUES])


def decision_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, day and weekday (Monday is 1) of each decision."""
    calendar_df = assign(CaseStore(spark, data_dir).base(), CALENDAR_FIELDS)
    return select_columns(
        calendar_df,
        [CASE_ID, "month", WEEK, "year", "month_decision", "day", "weekday_decision"],
    )


def parse_percent_range(
    spark: SparkSession,
    data_dir: str,
    table: str = BUREAU_SUMMARY,
    column: str = RISK_BAND,
) -> DataFrame:
    """Parse the credit bureau's risk band, such as ``5% - 8%``, into its width and midpoint."""
    return assign(
        select_columns(CaseStore(spark, data_dir).table(table), [CASE_ID, column]),
        percent_range(column),
    )


def attach_global_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = BUREAU_SUMMARY,
) -> DataFrame:
    """Add global aggregates to a per-case table for comparison, write the result and return it in long format."""
    enriched_df = with_table_aggregates(
        CaseStore(spark, data_dir).table(table), PROFILES["wide"]
    )
    boolean_columns = (
        ["boolean_value"] if "boolean" in dict(enriched_df.dtypes).values() else []
    )
    value_columns = ["number_value", "text_value", *boolean_columns, "date_value"]
    return write_and_melt(enriched_df, output_dir, f"{table}_extended", value_columns)
