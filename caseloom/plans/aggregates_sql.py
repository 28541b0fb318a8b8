"""DuckDB reference queries for the aggregation jobs."""

from caseloom.plans.inputs_sql import (
    STANDARD,
    WIDE,
    cells,
    columns,
    expand_template,
    aggregate_per_case_sql,
)

PAYMENT_HISTORY = aggregate_per_case_sql("credit_bureau_a_2", **STANDARD)

WIDE_APPLICATION_CELLS = f"""
    SELECT case_id, column_name, number_value, text_value, boolean_value, date_value
    FROM {cells(f"({aggregate_per_case_sql('applprev_1', **WIDE)})")} WHERE column_name <> 'case_id'"""

CONTRACT_MAX_MEAN_VAR = aggregate_per_case_sql(
    "credit_bureau_a_1", numbers="max mean var", dates="max mean", rest="max"
)

PERSON_MAX_LAST_MEAN = aggregate_per_case_sql(
    "person_1", numbers="max last mean", dates="max last mean", rest="max last"
)

CONTACT_MAXIMA = aggregate_per_case_sql("applprev_2", rest="max")

DEPOSIT_RAW_MEAN_VAR = aggregate_per_case_sql(
    "deposit_1", numbers="raw mean var", dates="raw mean", rest="raw"
)

CONTRACT_FULL_SUMMARY = aggregate_per_case_sql(
    "credit_bureau_a_1",
    numbers="raw last mean var count median max",
    dates="raw last mean max",
    masked="raw",
    indexes="raw last count max",
    rest="raw last max",
)

APPLICATION_MEANS = aggregate_per_case_sql(
    "applprev_1", masked="last first", texts="", flags="", rest="mean"
)

TAX_RANGES = aggregate_per_case_sql("tax_registry_a_1", masked="", rest="mean max min")

PAYMENT_TOTALS = aggregate_per_case_sql(
    "credit_bureau_a_2", numbers="count sum std", doubles="count sum std"
)

PAYMENT_MEDIANS = aggregate_per_case_sql("credit_bureau_a_2", numbers="median")


def _modes(table: str) -> str:
    mode_template = f"""(SELECT # FROM {table} WHERE case_id = cases.case_id AND # IS NOT NULL
                GROUP BY # ORDER BY count(*) DESC, # LIMIT 1) AS mode_#"""
    return f"SELECT *, {expand_template(mode_template, columns(table, 'masked'))} FROM (SELECT DISTINCT case_id FROM {table}) AS cases"


PAYMENT_MODES = _modes("credit_bureau_a_2")

APPLICATION_RANGES_AND_MODES = f"""
    FROM ({aggregate_per_case_sql("applprev_1", numbers="max min mean var", dates="max min mean var", rest="max min")})
    JOIN ({_modes("applprev_1")}) USING (case_id)"""

CONTRACT_DATE_VARIANCES = aggregate_per_case_sql("credit_bureau_a_1", dates="var")
