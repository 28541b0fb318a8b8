"""DuckDB reference queries for the streaming jobs' output after all files have been processed."""

from caseloom.plans.aggregates_sql import PAYMENT_HISTORY
from caseloom.plans.inputs_sql import (
    VALID_DATE,
    VOTES_CTE,
    cells,
    cleaned_table_sql,
    columns,
    expand_template,
)

CURRENT_PAYMENT_HISTORY = PAYMENT_HISTORY

_DATES = columns("applprev_1", "dates")

UNIQUE_TYPED_APPLICATIONS = f"""
    SELECT DISTINCT * REPLACE ({expand_template(f"{VALID_DATE} AS #", _DATES)}),
           {expand_template(f"(# IS NOT NULL AND {VALID_DATE} IS NULL)::INT", _DATES, " + ")} AS n_invalid_dates
    FROM applprev_1"""

CASE_SCORES = (
    f"WITH {VOTES_CTE} SELECT case_id, week_num, vote AS probability FROM votes"
)

WEEKLY_NULL_RATES = f"""
    SELECT *, n_null / n_rows AS null_rate, 20 * n_null > 19 * n_rows AS sparse
    FROM (SELECT week_num, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null
          FROM {cells(cleaned_table_sql("static_cb_0"))} JOIN case_base USING (case_id)
          WHERE column_name <> 'case_id' GROUP BY ALL)"""
