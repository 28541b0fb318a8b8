"""Jobs that aggregate a history table to one row per case.

Output columns are named ``STATISTIC_COLUMN``. Rows are not deduplicated, invalid dates and non-finite numbers are
treated as null, and date means are expressed in days since 1970-01-01.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from caseloom.functions.naming import CASE_ID, columns_of_type, index_columns
from caseloom.functions.sql import select_columns
from caseloom.operators.aggregation import aggregate_cases
from caseloom.operators.casting import cast_and_clean_columns
from caseloom.operators.incremental import merge_aggregates, with_merge_state
from caseloom.operators.lookup import prefilter_by_cases
from caseloom.operators.profiles import PROFILES, STANDARD_PROFILE, AggregationProfile
from caseloom.plans.outputs import write_and_melt
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.parts import find_parts, union_parts
from caseloom.sources.store import CaseStore
from caseloom.workspace import checkpoint

APPLICATIONS = "applprev_1"
CONTACTS = "applprev_2"
CONTRACTS = "credit_bureau_a_1"
DEPOSITS = "deposit_1"
PAYMENTS = "credit_bureau_a_2"
PERSONS = "person_1"
TAXES = "tax_registry_a_1"

ARREARS = ("pmts_overdue_1140a", "pmts_overdue_1152a")


def aggregate_table(
    spark: SparkSession, data_dir: str, table: str, profile: str = STANDARD_PROFILE
) -> DataFrame:
    """Aggregate a history table per case using the named aggregation profile."""
    return aggregate_cases(CaseStore(spark, data_dir).table(table), PROFILES[profile])


def aggregate_files(
    spark: SparkSession, pattern: str, profile: str = STANDARD_PROFILE
) -> DataFrame:
    """Union and aggregate all files matching a pattern. A case's rows may span multiple files."""
    return aggregate_cases(
        cast_and_clean_columns(union_parts(find_parts(spark, pattern))),
        PROFILES[profile],
    )


def agg_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, last, mean and variance of each case's monthly payment records."""
    return aggregate_table(spark, data_dir, PAYMENTS)


def agg_wide_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-case max, min, last, first, mean and count of previous applications; return them in long format."""
    aggregates_df = aggregate_table(spark, data_dir, APPLICATIONS, "wide")
    value_columns = ("number_value", "text_value", "boolean_value", "date_value")
    return write_and_melt(
        aggregates_df, output_dir, "application_aggregates", value_columns
    )


def agg_max_mean_var_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, mean and variance of each case's contracts with other lenders, as used in the scoring matrix."""
    return aggregate_table(spark, data_dir, CONTRACTS, "max_mean_var")


def agg_max_last_mean_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, last and mean over each case's applicant and related persons."""
    return aggregate_table(spark, data_dir, PERSONS, "max_last_mean")


def agg_max_only_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-case max of each column in the contact and card records."""
    return aggregate_table(spark, data_dir, CONTACTS, "max_only")


def agg_raw_mean_var_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance and max of each case's deposits. The max keeps the source column name."""
    return aggregate_table(spark, data_dir, DEPOSITS, "raw_mean_var")


def agg_raw_full_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full set of aggregates for each case's contracts, including counts and exact medians."""
    return aggregate_table(spark, data_dir, CONTRACTS, "raw_full")


def agg_mean_only_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric and date means, plus the first and last reasons, of each case's previous applications."""
    return aggregate_table(spark, data_dir, APPLICATIONS, "mean_only")


def agg_mean_max_min_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, max and min of each case's tax deductions."""
    return aggregate_table(spark, data_dir, TAXES, "mean_max_min")


def agg_range_mode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, min, mean and variance of each case's previous applications, and the mode of their reasons."""
    return aggregate_table(spark, data_dir, APPLICATIONS, "range_mode")


def agg_sum_std_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and standard deviation of each case's days past due, arrears and collateral."""
    payments_df = CaseStore(spark, data_dir).table(PAYMENTS)
    measures_df = select_columns(
        payments_df, [CASE_ID, *columns_of_type(payments_df, DoubleType)]
    )
    return aggregate_cases(
        measures_df, AggregationProfile(numbers="count sum std", other="count sum std")
    )


def agg_median_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each case's days past due and arrears, regardless of history length."""
    return aggregate_cases(
        CaseStore(spark, data_dir).table(PAYMENTS), AggregationProfile(numbers="median")
    )


def approx_median_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and approximate median of arrears in a single pass, using a quantile sketch per case."""
    arrears_df = select_columns(
        CaseStore(spark, data_dir).table(PAYMENTS), [CASE_ID, *ARREARS]
    )
    return aggregate_cases(
        arrears_df, AggregationProfile(numbers="count approx_median")
    )


def agg_mode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of the collateral type and client role in each case's payment records."""
    return aggregate_cases(
        CaseStore(spark, data_dir).table(PAYMENTS), AggregationProfile(masked="mode")
    )


def agg_date_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of each case's contract start and end dates, in days squared."""
    return aggregate_cases(
        CaseStore(spark, data_dir).table(CONTRACTS), AggregationProfile(dates="var")
    )


def refresh_aggregates(
    batch_df: DataFrame, table_dir: str, delivery: str, profile: str = STANDARD_PROFILE
) -> DataFrame:
    """Incrementally merge a batch of history rows into the per-case aggregates in ``table_dir`` and return them.

    Only cases in the batch are upserted, and earlier history rows are not rescanned. The refresh is idempotent for a
    given ``delivery`` (the batch ID). ``merge_action`` is ``kept`` for cases not updated since the initial load, and
    ``inserted`` or ``updated`` otherwise.
    """
    batch_df, table = cast_and_clean_columns(batch_df), KeyedTable(
        batch_df.sparkSession, table_dir
    )
    features = PROFILES[profile].aggregates(batch_df.schema)
    indexes = index_columns(batch_df)
    aggregates_with_state = with_merge_state(features, indexes)
    if table.is_empty():
        table.upsert(
            aggregate_cases(batch_df, aggregates_with_state).selectExpr(
                "*", "'kept' AS merge_action"
            ),
            delivery,
        )
    elif not table.holds(delivery):
        batch_aggregates_df = checkpoint(
            aggregate_cases(batch_df, aggregates_with_state)
        )
        (existing_df,) = prefilter_by_cases([table.read()], batch_aggregates_df)
        merged_df = merge_aggregates(
            existing_df, batch_aggregates_df, aggregates_with_state, indexes
        )
        action_expr = "if(is_new, 'inserted', 'updated') AS merge_action"
        table.upsert(merged_df.selectExpr("* EXCEPT (is_new)", action_expr), delivery)
    return select_columns(
        table.read(), [CASE_ID, *(feature.name for feature in features), "merge_action"]
    )


def refresh_from_files(
    spark: SparkSession,
    pattern: str,
    table_dir: str,
    delivery: str,
    profile: str = STANDARD_PROFILE,
) -> DataFrame:
    """Incrementally merge history rows from the files matching a pattern into the stored per-case aggregates."""
    return refresh_aggregates(
        union_parts(find_parts(spark, pattern)), table_dir, delivery, profile
    )
