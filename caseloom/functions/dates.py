"""Date parsing, calendar fields and day offsets."""

from caseloom.functions.naming import DECISION_DATE

CALENDAR_FIELDS = {
    "month_decision": f"month({DECISION_DATE})",
    "weekday_decision": f"weekday({DECISION_DATE}) + 1",
    "year": f"year({DECISION_DATE})",
    "day": f"day({DECISION_DATE})",
}


def parse_date_strict(expr: str) -> str:
    """Parse ``expr`` as a date if it is exactly in yyyy-MM-dd format, otherwise return null.

    A plain cast would also accept ``2022-03``, ``2021-7-4``, surrounding whitespace and a trailing time.
    """
    return rf"CASE WHEN {expr} RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z' THEN try_cast({expr} AS DATE) END"


def days_since_decision(epoch_days: str) -> str:
    """Return the days since the decision date, truncated toward zero and negative for earlier dates."""
    return f"CAST({epoch_days} - unix_date({DECISION_DATE}) AS INT)"
