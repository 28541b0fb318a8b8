"""Column profiling jobs for the source tables and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.naming import numeric_columns
from caseloom.functions.sql import literal, select_columns, create_local_df, union_all
from caseloom.operators.column_filters import (
    KEY_AND_LABEL_COLUMNS,
    MAX_CATEGORIES,
    FILTER_PRESETS,
)
from caseloom.operators.column_stats import (
    DistinctCountMode,
    collect_column_stats,
    describe_tables,
    estimate_distinct,
    count_nulls,
)
from caseloom.operators.correlation import correlations
from caseloom.plans.inputs import (
    load_category_tables,
    feature_table,
    materialize_features,
)
from caseloom.sources.store import CaseStore


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the finite range and the null, non-finite and exact distinct counts of each numeric source column."""
    source_dfs = CaseStore(spark, data_dir).every_part()
    numeric_dfs = {
        name: select_columns(df, numeric_columns(df)) for name, df in source_dfs.items()
    }
    return describe_tables(numeric_dfs, DistinctCountMode.ALL).selectExpr(
        "table_name",
        "column_name",
        "n_null",
        "n_non_finite",
        "min_value",
        "max_value",
        "n_distinct",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's distinct count, as a cheap check for constant and high-cardinality columns."""
    source_dfs = CaseStore(spark, data_dir).every_part()
    return union_all(
        estimate_distinct(source_dfs[name]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name in source_dfs
    )


def text_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values, including null, per categorical source column; flag constant and high-cardinality ones."""
    stats_df = describe_tables(
        load_category_tables(CaseStore(spark, data_dir)), DistinctCountMode.ALL
    )
    return stats_df.selectExpr(
        "table_name", "column_name", "n_distinct + int(n_null > 0) AS n_values"
    ).selectExpr(
        "*",
        f"CASE WHEN n_values = 1 THEN 'constant' WHEN n_values > {MAX_CATEGORIES} THEN 'too_many' ELSE 'keep' END"
        " AS verdict",
    )


def feature_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's null rate and, for numeric features, how many share the same null count."""
    return count_nulls(feature_table(CaseStore(spark, data_dir))).selectExpr(
        "column_name",
        "n_null",
        "null_rate",
        "if(is_numeric, int(count_if(is_numeric) OVER (PARTITION BY n_null)), NULL) AS n_same_nulls",
    )


def compare_column_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each column filter preset keeps each feature, or its reason for dropping it."""
    stats = collect_column_stats(materialize_features(CaseStore(spark, data_dir)))
    decisions = (
        (name, x.column_name, preset.verdict(x))
        for name, preset in FILTER_PRESETS.items()
        for x in stats
    )
    return create_local_df(
        spark, decisions, "preset string, column_name string, verdict string"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features, using the cases where both values are non-null."""
    features_df = feature_table(CaseStore(spark, data_dir))
    return correlations(
        features_df, [sorted(set(numeric_columns(features_df)) - KEY_AND_LABEL_COLUMNS)]
    )
