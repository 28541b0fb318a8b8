"""DuckDB reference queries for the matrix jobs. Greedy correlation pruning is reimplemented in pandas by the tests."""

from caseloom.plans.inputs_sql import BAND_CELLS, FEATURE_STATS_CTE, file_cells_sql

FLOAT32_MAX = "3.4028234663852886e38"

SCORING_CELLS_CTE = f"""{FEATURE_STATS_CTE},
    scoring_columns AS (
        SELECT column_name FROM feature_stats
        WHERE column_name IN ('case_id', 'month', 'week_num', 'target', 'year', 'day')
           OR (NOT regexp_matches(column_name, '^last_|_decision$|_147m$|_509l$|_52l$|_8$')
               AND 20 * n_null <= 19 * n_rows AND (type <> 'VARCHAR' OR n_values BETWEEN 2 AND 200))),
    scoring_cells AS (
        FROM feature_cells SEMI JOIN scoring_columns USING (column_name)
        UNION ALL FROM {BAND_CELLS} WHERE 'riskassesment_302t' IN (FROM scoring_columns))"""


def _matrix_column_stats_sql(cells_table: str) -> str:
    return f"""
    SELECT column_name, NOT is_numeric AS is_category, n_rows, n_filled,
           CASE WHEN rounded THEN low::FLOAT::DOUBLE ELSE low END AS min_value,
           CASE WHEN rounded THEN high::FLOAT::DOUBLE ELSE high END AS max_value
    FROM (SELECT column_name, is_numeric, count(*) AS n_rows, count(value) AS n_filled, min(number_value) AS low,
                 max(number_value) AS high, bool_and(type = 'DOUBLE' AND abs(number_value) < {FLOAT32_MAX}) AS rounded
          FROM {cells_table} GROUP BY ALL)"""


TRAINING_MATRIX_COLUMNS = f"""
    WITH {FEATURE_STATS_CTE},
    training_cells AS (
        FROM feature_cells
        SEMI JOIN (FROM feature_stats WHERE n_filled > 0 AND (type <> 'VARCHAR' OR n_values BETWEEN 2 AND 200))
        USING (column_name))
    {_matrix_column_stats_sql("training_cells")}"""

SCORING_MATRIX_COLUMNS = (
    f"WITH {SCORING_CELLS_CTE} {_matrix_column_stats_sql('scoring_cells')}"
)

SIGNED_TYPES = f"""
    SELECT table_name, column_name, min_value, max_value,
           CASE WHEN type = 'DOUBLE' THEN CASE WHEN greatest(-min_value, max_value) < 65504 THEN 'float16'
                                               WHEN greatest(-min_value, max_value) < {FLOAT32_MAX} THEN 'float32'
                                               ELSE 'float64' END
                WHEN min_value > -128 AND max_value < 127 THEN 'int8'
                WHEN min_value > -32768 AND max_value < 32767 THEN 'int16'
                WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int32'
                ELSE 'int64' END AS narrow_type
    FROM (SELECT table_name, column_name, type, min(number_value) FILTER (NOT isnan(number_value)) AS min_value,
                 max(number_value) FILTER (NOT isnan(number_value)) AS max_value
          FROM {file_cells_sql(typed_by_name=True)} WHERE is_numeric GROUP BY ALL)"""

UNSIGNED_TYPES = f"""
    WITH {FEATURE_STATS_CTE}
    SELECT column_name, min_value, max_value,
           CASE WHEN n_filled = 0 THEN 'unchanged'
                WHEN type = 'DOUBLE' THEN if(greatest(-min_value, max_value) < {FLOAT32_MAX}, 'float32', 'float64')
                WHEN min_value >= 0 THEN CASE WHEN max_value < 256 THEN 'uint8' WHEN max_value < 65536 THEN 'uint16'
                                              WHEN max_value < 4294967296 THEN 'uint32' ELSE 'uint64' END
                WHEN min_value >= -128 AND max_value < 128 THEN 'int8'
                WHEN min_value >= -32768 AND max_value < 32768 THEN 'int16'
                WHEN min_value >= -2147483648 AND max_value < 2147483648 THEN 'int32'
                ELSE 'int64' END AS narrow_type
    FROM feature_stats WHERE is_numeric"""
