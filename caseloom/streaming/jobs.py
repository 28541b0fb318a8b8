"""Streaming jobs. Results are independent of arrival order, batch boundaries and restarts; late data is not dropped."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.functions.naming import CASE_ID, TARGET, WEEK, index_columns
from caseloom.functions.sql import select_columns, aggregate_by
from caseloom.operators.aggregation import aggregate_cases
from caseloom.operators.casting import (
    cast_and_clean_columns,
    invalid_dates_expr,
    cast_columns_by_name,
)
from caseloom.operators.column_stats import count_nulls
from caseloom.operators.lookup import prefilter_by_cases
from caseloom.operators.profiles import PROFILES, STANDARD_PROFILE
from caseloom.plans.aggregates import APPLICATIONS, PAYMENTS
from caseloom.plans.ensembles import VOTING_GROUP, Ensemble, make_batch_scorer
from caseloom.plans.features import BUREAU_SUMMARY
from caseloom.plans.inputs import SCORING_FILTER
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.store import CaseStore
from caseloom.streaming.runner import (
    append_batches,
    append_rows,
    read_table_stream,
    deduplicate_stream,
    upsert_batches,
)
from caseloom.workspace import resolve_output_folder


def stream_payment_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PAYMENTS,
) -> DataFrame:
    """Update each case's max, last, mean and variance as files arrive. The state holds one row per case."""
    aggregates_df = aggregate_cases(
        cast_and_clean_columns(read_table_stream(CaseStore(spark, data_dir), table)),
        PROFILES[STANDARD_PROFILE],
    )
    return upsert_batches(
        aggregates_df,
        KeyedTable(
            spark, f"{resolve_output_folder(spark, output_dir)}/{table}_aggregates"
        ),
    )


def stream_typed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = APPLICATIONS,
) -> DataFrame:
    """Deduplicate and cast incoming rows, and append them to a table with a per-row ``n_invalid_dates`` count."""
    stream_df = read_table_stream(CaseStore(spark, data_dir), table)
    deduplicated_df = deduplicate_stream(
        stream_df, [CASE_ID, *index_columns(stream_df)]
    )
    typed_df = cast_columns_by_name(
        deduplicated_df.selectExpr(
            "*", f"size({invalid_dates_expr(stream_df)}) AS n_invalid_dates"
        )
    )
    return append_rows(
        typed_df, f"{resolve_output_folder(spark, output_dir)}/{table}_typed"
    )


def stream_score_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = VOTING_GROUP,
    models_path: str | None = None,
) -> DataFrame:
    """Score incoming cases with a saved model group and append the results to ``case_scores``.

    The history tables are aggregated once per run, for only the features the models need. Each micro-batch is joined
    to these materialized aggregates.
    """
    store = CaseStore(spark, data_dir)
    score_batch = make_batch_scorer(
        store, Ensemble.load(store, [group], models_path).required()
    )
    unlabeled_df = cast_and_clean_columns(
        read_table_stream(store, store.base_name)
    ).drop(TARGET)
    return append_batches(
        unlabeled_df,
        f"{resolve_output_folder(spark, output_dir)}/case_scores",
        score_batch,
    )


def stream_weekly_null_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = BUREAU_SUMMARY,
) -> DataFrame:
    """Monitor each column's null rate per decision week, to detect when a source stops supplying data.

    A column is flagged ``sparse`` if the scoring matrix's filter would drop it. Each micro-batch's counts are added to
    the stored totals, which are the job's only state.
    """
    store = CaseStore(spark, data_dir)
    keys = [WEEK, "column_name"]
    rates_table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/{table}_null_rates", keys
    )

    def compute_updated_rates(batch_df: DataFrame) -> DataFrame:
        (weeks_df,) = prefilter_by_cases(
            [select_columns(store.base(), [CASE_ID, WEEK])], batch_df
        )
        counts_df = count_nulls(
            batch_df.join(weeks_df, CASE_ID).drop(CASE_ID), by=[WEEK]
        )
        if not rates_table.is_empty():
            counts_df = counts_df.unionByName(
                rates_table.read(), allowMissingColumns=True
            )
        return aggregate_by(
            counts_df, keys, {"n_rows": "sum(n_rows)", "n_null": "sum(n_null)"}
        ).selectExpr(
            "*",
            "n_null / n_rows AS null_rate",
            f"n_null * 100 > n_rows * {SCORING_FILTER.max_null_percent} AS sparse",
        )

    return upsert_batches(
        cast_and_clean_columns(read_table_stream(store, table)),
        rates_table,
        compute_updated_rates,
    )
