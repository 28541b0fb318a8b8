"""Feature selection rules for dropping sparse, constant and high-cardinality columns."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from caseloom.functions.naming import CASE_ID, TARGET, WEEK
from caseloom.operators.column_stats import ColumnStats

MAX_CATEGORIES = 200
KEY_AND_LABEL_COLUMNS = frozenset({CASE_ID, WEEK, TARGET})


@dataclass(frozen=True)
class ColumnFilter:
    """Thresholds for null percentage and, for string columns, cardinality. A column exactly at a threshold is kept."""

    max_null_percent: int = 100
    drop_empty: bool = False
    drop_constant_text: bool = False
    max_categories: int = MAX_CATEGORIES
    protected: frozenset[str] = KEY_AND_LABEL_COLUMNS

    @property
    def limits_nulls(self) -> bool:
        """Whether columns can be dropped based on their null count. If not, only string columns can be dropped."""
        return self.max_null_percent < 100 or self.drop_empty

    def protecting(self, *names: str) -> "ColumnFilter":
        """Return a copy of this filter with additional protected columns, which are never dropped."""
        return replace(self, protected=self.protected.union(names))

    def verdict(self, stats: ColumnStats) -> str:
        """Classify a column as ``sparse``, ``too_many``, ``constant`` or ``keep``, in that order of precedence."""
        if stats.column_name in self.protected:
            return "keep"
        if stats.n_null * 100 > self.max_null_percent * stats.n_rows or (
            self.drop_empty and not stats.n_filled
        ):
            return "sparse"
        if stats.data_type == "string":
            if stats.n_values > self.max_categories:
                return "too_many"
            if self.drop_constant_text and stats.n_values == 1:
                return "constant"
        return "keep"

    def kept(self, column_stats: Iterable[ColumnStats]) -> list[ColumnStats]:
        """Return the statistics of the columns that pass the filter, preserving input order."""
        return [stats for stats in column_stats if self.verdict(stats) == "keep"]


# Presets for the CSV export, its stricter variant, the scoring matrix and the training matrix.
FILTER_PRESETS = {
    "export": ColumnFilter(max_null_percent=70),
    "strict": ColumnFilter(max_null_percent=70, drop_constant_text=True),
    "scoring": ColumnFilter(max_null_percent=95, drop_constant_text=True).protecting(
        "year", "month"
    ),
    "training": ColumnFilter(drop_empty=True, drop_constant_text=True),
}

HIGH_CARDINALITY_FILTER = ColumnFilter()
