"""DuckDB reference queries for the profiling jobs."""

from caseloom.plans.inputs_sql import FEATURE_STATS_CTE, FEATURES_CTE, file_cells_sql

SOURCE_RANGES = f"""
    SELECT table_name, column_name, count(case_id) - count(value) AS n_null, count(value) - count(x) AS n_non_finite,
           min(x) AS min_value, max(x) AS max_value,
           count(DISTINCT (x, CASE WHEN type = 'BIGINT' THEN value END)) FILTER (x IS NOT NULL) AS n_distinct
    FROM (SELECT *, CASE WHEN isfinite(number_value) THEN number_value END AS x FROM {file_cells_sql(typed_by_name=False)})
    WHERE is_numeric GROUP BY ALL"""

SOURCE_DISTINCT_COUNTS = f"""
    SELECT table_name, column_name, count(usable) AS n_filled, count(DISTINCT usable) AS n_distinct
    FROM (SELECT *, CASE WHEN number_value = 0 THEN '0'
                         WHEN coalesce(isfinite(number_value), true) THEN value END AS usable
          FROM {file_cells_sql(typed_by_name=False)})
    GROUP BY ALL"""

CATEGORY_CARDINALITIES = f"""
    SELECT *, CASE WHEN n_values = 1 THEN 'constant' WHEN n_values > 200 THEN 'too_many' ELSE 'keep' END AS verdict
    FROM (SELECT table_name, column_name, count(DISTINCT [value]) FILTER (case_id IS NOT NULL) AS n_values
          FROM {file_cells_sql(typed_by_name=True)} WHERE type = 'VARCHAR' GROUP BY ALL)"""

FEATURE_NULL_RATES = f"""
    WITH {FEATURE_STATS_CTE}
    SELECT column_name, n_null, n_null / n_rows AS null_rate,
           CASE WHEN is_numeric THEN count(*) OVER (PARTITION BY is_numeric, n_null) END::INT AS n_same_nulls
    FROM feature_stats"""

FILTER_DECISIONS = f"""
    WITH {FEATURE_STATS_CTE}
    SELECT preset, column_name,
           CASE WHEN column_name IN ('case_id', 'week_num', 'target') THEN 'keep'
                WHEN preset = 'scoring' AND column_name IN ('year', 'month') THEN 'keep'
                WHEN CASE preset WHEN 'training' THEN n_filled = 0 WHEN 'scoring' THEN 20 * n_null > 19 * n_rows
                                 ELSE 10 * n_null > 7 * n_rows END THEN 'sparse'
                WHEN type = 'VARCHAR' AND n_values > 200 THEN 'too_many'
                WHEN type = 'VARCHAR' AND n_values = 1 AND preset <> 'export' THEN 'constant'
                ELSE 'keep' END AS verdict
    FROM (SELECT *, unnest(['export', 'strict', 'scoring', 'training']) AS preset FROM feature_stats)"""

FEATURE_CORRELATIONS = f"""
    WITH {FEATURES_CTE},
    numbers AS (SELECT case_id, column_name, number_value AS x FROM feature_cells
                WHERE is_numeric AND column_name NOT IN ('case_id', 'week_num', 'target'))
    SELECT column_a, column_b, n_both, CASE WHEN abs(r) <= 1e-8 THEN 0 WHEN isfinite(r) THEN r END AS correlation
    FROM (SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_both, corr(a.x, b.x) AS r
          FROM numbers AS a JOIN numbers AS b ON a.case_id = b.case_id AND a.column_name < b.column_name
          GROUP BY ALL)"""
