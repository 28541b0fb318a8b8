"""DuckDB reference queries for the feature jobs."""

from caseloom.plans.inputs_sql import (
    FEATURES_CTE,
    RISK_BANDS,
    STATIC_FEATURES_CTE,
    WIDE,
    WIDE_FEATURES_CTE,
    aggregates,
    cells,
    cleaned_table_sql,
)

FEATURE_CELLS = f"""
    WITH {FEATURES_CTE}
    SELECT case_id, column_name, number_value, text_value, boolean_value FROM feature_cells
    WHERE column_name <> 'case_id'"""

WIDE_FEATURE_CELLS = f"""
    WITH {WIDE_FEATURES_CTE}
    SELECT case_id, column_name, number_value, text_value, boolean_value FROM feature_cells
    WHERE column_name NOT IN ('case_id', 'month', 'year', 'day')"""

STATIC_FEATURES = f"WITH {STATIC_FEATURES_CTE} FROM static_features"

SCREENING_FEATURES = f"""
    WITH {FEATURES_CTE}
    SELECT case_id, month_decision, dateofbirth_337d, credamount_770a, credtype_322l, mean_annuity_853a,
           mean_creationdate_885d, last_status_219l, max_dpdmax_139p, max_num_group1_4, mean_pmts_dpd_1073p,
           last_pmts_overdue_1140a
    FROM features"""

DECISION_CALENDAR = f"""
    SELECT case_id, month, week_num, year(date_decision)::INT AS year, month(date_decision)::INT AS month_decision,
           day(date_decision)::INT AS day, isodow(date_decision)::INT AS weekday_decision
    FROM {cleaned_table_sql("case_base")}"""

PARSED_RISK_BANDS = RISK_BANDS

_GLOBAL_AGGREGATES = ", ".join(
    f"{name} := {expression}"
    for name, _, expression in aggregates("static_cb_0", **WIDE)
)

EXTENDED_BUREAU_CELLS = f"""
    WITH bureau AS {cleaned_table_sql("static_cb_0")},
    extended AS (
        SELECT * EXCLUDE (totals), totals.*
        FROM (SELECT *, (SELECT struct_pack({_GLOBAL_AGGREGATES}) FROM bureau) AS totals FROM bureau))
    SELECT case_id, column_name, number_value, text_value, date_value FROM {cells("extended")}
    WHERE column_name <> 'case_id'"""
