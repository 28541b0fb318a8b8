"""Categorical encoding and missing-value imputation jobs, for models that require them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.naming import (
    CASE_ID,
    WEEK,
    category_columns,
    numeric_columns,
    text_columns,
)
from caseloom.functions.sql import assign, select_columns, quote
from caseloom.operators.column_stats import describe_tables
from caseloom.operators.encoding import (
    dictionary,
    encode,
    fold_dictionaries,
    label_dictionaries,
    spell_missing,
)
from caseloom.operators.folds import FOLD, with_folds
from caseloom.operators.imputation import fill_with_mean, fill_with_zero
from caseloom.operators.reshaping import to_long_format
from caseloom.plans.inputs import (
    load_category_tables,
    build_static_table,
    materialize_features,
)
from caseloom.sources.parquet import write_table
from caseloom.sources.store import CaseStore
from caseloom.workspace import checkpoint, resolve_output_folder


def _load_static_columns(
    store: CaseStore,
    column_selector: Callable[[DataFrame], list[str]],
    also: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return all cases with the typed depth-0 columns chosen by ``column_selector``, along with the column names."""
    columns = [
        name
        for df in store.tables(store.static_names)
        for name in column_selector(df)
        if name != CASE_ID
    ]
    return build_static_table(store, {*columns, *also}.__contains__), columns


def _load_static_numeric_columns(store: CaseStore) -> tuple[DataFrame, list[str]]:
    df, columns = _load_static_columns(store, numeric_columns)
    return assign(df, {name: f"double({quote(name)})" for name in columns}), columns


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode static categorical columns with consecutive codes in lexicographic order; nulls become -1."""
    df, columns = _load_static_columns(CaseStore(spark, data_dir), text_columns)
    df = checkpoint(df)
    return encode(df, columns, checkpoint(dictionary(df, columns)))


def fold_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each fold's static categories with a dictionary fitted on its training folds; unseen values become -1."""
    store = CaseStore(spark, data_dir)
    df, columns = _load_static_columns(store, text_columns, also=[WEEK])
    df = checkpoint(
        select_columns(with_folds(df, store.base()), [CASE_ID, FOLD, *columns])
    )
    return encode(df, columns, checkpoint(fold_dictionaries(df, columns)))


def encoder_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each categorical source column's label dictionary with row counts, always including a null entry."""
    return label_dictionaries(load_category_tables(CaseStore(spark, data_dir)))


def missing_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast static categorical and boolean columns to strings with a null placeholder, for models that take strings."""
    return spell_missing(
        _load_static_columns(CaseStore(spark, data_dir), category_columns)[0]
    )


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and non-finite static numeric values with zero, counting them per case in ``n_imputed``."""
    return fill_with_zero(
        *_load_static_numeric_columns(CaseStore(spark, data_dir)), count_as="n_imputed"
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and non-finite static numeric values with the column mean."""
    df, columns = _load_static_numeric_columns(CaseStore(spark, data_dir))
    return fill_with_mean(checkpoint(df), columns)


def dense_matrix(store: CaseStore, output_dir: str) -> DataFrame:
    """Return the label-encoded, zero-imputed feature table, and write the label mapping to ``dictionary``."""
    features_df = materialize_features(store)
    categorical_columns = category_columns(features_df)
    imputed_df = spell_missing(
        fill_with_zero(
            features_df,
            [name for name in numeric_columns(features_df) if name != CASE_ID],
        )
    )
    return encode(
        imputed_df,
        categorical_columns,
        write_table(
            dictionary(imputed_df, categorical_columns), output_dir, "dictionary"
        ),
    )


def dense_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the all-numeric ``dense_matrix`` required by linear and neural models, and return it in long format.

    Also writes its ``dictionary`` and ``dense_ranges``, which holds the min and max of every column.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    matrix_df = write_table(
        dense_matrix(CaseStore(spark, data_dir), output_dir), output_dir, "dense_matrix"
    )
    ranges_df = select_columns(
        describe_tables({"dense_matrix": matrix_df}),
        ["column_name", "min_value", "max_value"],
    )
    write_table(ranges_df, output_dir, "dense_ranges")
    return to_long_format(matrix_df, ["number_value"])
