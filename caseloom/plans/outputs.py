"""Helpers for writing the wide tables that jobs produce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseloom.functions.naming import CASE_ID, TARGET
from caseloom.models.recipes import Recipe
from caseloom.operators.catalog import Catalog
from caseloom.operators.column_stats import describe_tables
from caseloom.operators.reshaping import FEATURE_VALUES, to_long_format
from caseloom.sources.catalogs import save_catalog
from caseloom.sources.parquet import write_table
from caseloom.workspace import resolve_output_folder


def write_and_melt(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    value_columns: Sequence[str] = FEATURE_VALUES,
) -> DataFrame:
    """Write a wide table (one row per case) and return it in long format (one row per case and column)."""
    return to_long_format(
        write_table(df, resolve_output_folder(df.sparkSession, output_dir), name),
        value_columns,
    )


def write_model_matrix(
    matrix_df: DataFrame, output_dir: str | None, name: str, recipe: Recipe
) -> DataFrame:
    """Write a model matrix and its catalog under ``name``, and return column statistics for the written table."""
    output_dir = resolve_output_folder(matrix_df.sparkSession, output_dir)
    written_df = write_table(matrix_df, output_dir, name)
    save_catalog(
        matrix_df.sparkSession,
        output_dir,
        name,
        Catalog.of(written_df, without=(CASE_ID, TARGET)),
        recipe,
    )
    return describe_tables({name: written_df}).selectExpr(
        "column_name",
        "data_type IN ('string', 'boolean') AS is_category",
        "n_rows",
        "n_rows - n_null AS n_filled",
        "min_value",
        "max_value",
    )
