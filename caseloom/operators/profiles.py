"""Aggregation profiles: the statistics to compute for each column kind when aggregating to one row per case."""

from dataclasses import dataclass

from pyspark.sql.types import DateType, NumericType, StructType

from caseloom.functions.naming import ColumnKind, kind_of

ORDER_STATISTICS = frozenset({"raw", "max", "min", "last", "first", "count", "mode"})
ARITHMETIC_STATISTICS = frozenset(
    {"mean", "var", "std", "sum", "median", "approx_median"}
)
MAGNITUDE_STATISTICS = frozenset({"count", "var", "std", "sum"})


@dataclass(frozen=True)
class Aggregate:
    """A statistic applied to a column. ``raw`` computes the maximum and keeps the original column name."""

    statistic: str
    column: str
    of_dates: bool = False

    def __post_init__(self):
        if self.statistic not in ORDER_STATISTICS | ARITHMETIC_STATISTICS:
            raise ValueError(f"Unknown statistic {self.statistic!r}.")

    @property
    def name(self) -> str:
        """The output column name."""
        return (
            self.column
            if self.statistic == "raw"
            else f"{self.statistic.removeprefix('approx_')}_{self.column}"
        )

    @property
    def is_point_in_time(self) -> bool:
        """Whether the result is a date, or a mean or median of dates in days since 1970-01-01."""
        return self.of_dates and self.statistic not in MAGNITUDE_STATISTICS


@dataclass(frozen=True)
class AggregationProfile:
    """Space-separated statistics for each column kind, in output order."""

    numbers: str = ""
    dates: str = ""
    masked: str = ""
    other: str = ""
    indexes: str = ""

    def aggregates(self, schema: StructType) -> list[Aggregate]:
        """Return the aggregates for a typed table's schema, ordered by column kind, statistic and column position.

        Arithmetic statistics skip string and boolean columns.
        """
        statistics_by_kind = {
            ColumnKind.NUMBER: self.numbers,
            ColumnKind.DATE: self.dates,
            ColumnKind.MASKED: self.masked,
            ColumnKind.OTHER: self.other,
            ColumnKind.INDEX: self.indexes,
        }
        return [
            Aggregate(statistic, field.name, kind is ColumnKind.DATE)
            for kind, statistics in statistics_by_kind.items()
            for statistic in statistics.split()
            for field in schema
            if kind_of(field.name) is kind
            and (
                statistic not in ARITHMETIC_STATISTICS
                or isinstance(field.dataType, (NumericType, DateType))
            )
        ]


# Named profiles. Arguments are the statistics for numbers, dates, masked categories, other columns and indexes.
PROFILES = {
    "max_last_mean_var": AggregationProfile(
        "max last mean var", "max last mean", "max last", "max last", "max last"
    ),
    "max_last_mean": AggregationProfile(
        "max last mean", "max last mean", "max last", "max last", "max last"
    ),
    "max_mean_var": AggregationProfile("max mean var", "max mean", "max", "max", "max"),
    "max_only": AggregationProfile("max", "max", "max", "max", "max"),
    "mean_only": AggregationProfile("mean", "mean", "last first", "mean", "mean"),
    "mean_max_min": AggregationProfile(
        "mean max min", "mean max min", "", "mean max min", "mean max min"
    ),
    "range_mode": AggregationProfile(
        "max min mean var", "max min mean var", "max min mode", "max min", "max min"
    ),
    "raw_mean_var": AggregationProfile("raw mean var", "raw mean", "raw", "raw", "raw"),
    "raw_full": AggregationProfile(
        numbers="raw last mean var count median max",
        dates="raw last mean max",
        masked="raw",
        other="raw last max",
        indexes="raw last count max",
    ),
    "wide": AggregationProfile(
        numbers="max min last first mean",
        dates="max min last first mean",
        masked="max min last first count",
        other="max min last first",
        indexes="max min last first",
    ),
}

STANDARD_PROFILE = "max_last_mean_var"
