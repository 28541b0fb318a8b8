"""DuckDB reference queries for the encoding jobs."""

from caseloom.plans.inputs_sql import (
    FEATURES_CTE,
    FOLDS_CTE,
    STATIC_FEATURES_CTE,
    STATIC_TABLES,
    columns,
    expand_template,
    file_cells_sql,
)

_TEXT_COLUMNS = [
    name for table in STATIC_TABLES for name in columns(table, "masked texts")
]
_NUMERIC_COLUMNS = [
    name
    for table in STATIC_TABLES
    for name in columns(table, "numbers doubles integers")
]

CATEGORY_CODES = f"""
    WITH {STATIC_FEATURES_CTE}
    SELECT case_id, {expand_template("if(# IS NULL, -1, dense_rank() OVER (ORDER BY # NULLS LAST) - 1)::INT AS #", _TEXT_COLUMNS)}
    FROM static_features"""

_FOLD_CODE = """(SELECT if(bool_or(other.# = own.#), count(DISTINCT other.#) FILTER (other.# < own.#), -1)::INT
                 FROM (SELECT DISTINCT fold, # FROM cases) AS other WHERE other.fold <> own.fold) AS #"""

FOLD_CATEGORY_CODES = f"""
    WITH RECURSIVE {STATIC_FEATURES_CTE}, {FOLDS_CTE},
    cases AS MATERIALIZED (SELECT static_features.*, fold FROM static_features JOIN folds USING (case_id))
    SELECT case_id, fold, {expand_template(_FOLD_CODE, _TEXT_COLUMNS)} FROM cases AS own"""

LABEL_DICTIONARIES = f"""
    WITH texts AS (FROM {file_cells_sql(typed_by_name=True)} WHERE type = 'VARCHAR')
    SELECT table_name, column_name, category,
           (rank() OVER (PARTITION BY table_name, column_name ORDER BY category) - 1)::INT AS code,
           sum(n)::BIGINT AS n_rows
    FROM (SELECT table_name, column_name, coalesce(value, 'None') AS category, 1 AS n
          FROM texts WHERE case_id IS NOT NULL
          UNION ALL SELECT DISTINCT table_name, column_name, 'None', 0 FROM texts)
    GROUP BY table_name, column_name, category"""

NULL_FILLED_CATEGORIES = f"""
    WITH {STATIC_FEATURES_CTE}
    SELECT case_id, {expand_template("coalesce(#, 'None') AS #", _TEXT_COLUMNS)},
           coalesce(['False', 'True'][isbidproduct_1095l::INT + 1], 'None') AS isbidproduct_1095l
    FROM static_features"""

ZERO_FILLED = f"""
    WITH {STATIC_FEATURES_CTE}
    SELECT case_id, {expand_template("coalesce(#::DOUBLE, 0) AS #", _NUMERIC_COLUMNS)},
           {expand_template("(static_features.# IS NULL)::INT", _NUMERIC_COLUMNS, " + ")} AS n_imputed
    FROM static_features"""

MEAN_FILLED = f"""
    WITH {STATIC_FEATURES_CTE}
    SELECT case_id, {expand_template("coalesce(#::DOUBLE, avg(#) OVER (), 0) AS #", _NUMERIC_COLUMNS)} FROM static_features"""

DENSE_MATRIX_CELLS = f"""
    WITH {FEATURES_CTE}
    SELECT case_id, column_name,
           CASE WHEN is_numeric THEN coalesce(number_value, 0) ELSE dense_rank() OVER (
               PARTITION BY column_name ORDER BY coalesce(text_value, ['False', 'True'][boolean_value::INT + 1], 'None')
           ) - 1 END AS number_value
    FROM feature_cells WHERE column_name <> 'case_id'"""
