"""Numeric expressions for non-finite values, probabilities and losses."""

from collections.abc import Iterable

from caseloom.functions.sql import array_of, literal


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability with the logistic function."""
    return f"1 / (1 + exp(-({log_odds})))"


def row_mean(expressions: Iterable[str]) -> str:
    """Return the row-wise mean of the non-null values, summed in the given order, or null if there are none."""
    non_null = f"array_compact(CAST({array_of(expressions)} AS ARRAY<DOUBLE>))"
    return f"try_divide(aggregate({non_null}, 0D, (total, number) -> total + number), size({non_null}))"


def smoothed_log_loss(log_odds: str, label: str, smoothing: float) -> str:
    """Return the log loss with label smoothing toward 0.5, in a numerically stable form that cannot overflow."""
    if not 0 <= smoothing < 1:
        raise ValueError(f"Smoothing must lie in [0, 1), not {smoothing}.")
    smoothed_label = (
        f"({label} * {literal(1.0 - smoothing)} + {literal(smoothing / 2)})"
    )
    return f"greatest({log_odds}, 0D) - {log_odds} * {smoothed_label} + log1p(exp(-abs({log_odds})))"
