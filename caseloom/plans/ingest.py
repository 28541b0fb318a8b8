"""Jobs that read, cast, validate, merge and export the source tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.naming import CASE_ID, INDEXES, ColumnKind, kind_of
from caseloom.functions.sql import array_of, literal, quote, create_local_df, union_all
from caseloom.operators.casting import (
    cast_and_clean_columns,
    invalid_dates_expr,
    cast_columns_by_name,
    cast_by_name,
    downcast_keys,
)
from caseloom.operators.key_checks import check_keys
from caseloom.operators.stacking import first_row_per_case, union_by_name
from caseloom.sources import files
from caseloom.sources.csv import count_text_lines, read_csv, write_csv
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.parquet import write_table
from caseloom.sources.store import CaseStore
from caseloom.workspace import run_concurrently, resolve_output_folder


def type_by_name_suffix(
    spark: SparkSession, data_dir: str, table: str = "person_1"
) -> DataFrame:
    """Read a table and cast each column based on the last letter of its name."""
    return cast_columns_by_name(CaseStore(spark, data_dir).stored(table))


def type_with_narrow_keys(
    spark: SparkSession, data_dir: str, table: str = "credit_bureau_a_2"
) -> DataFrame:
    """Cast columns by name suffix and downcast index columns to 32 bits, which mainly benefits the largest tables."""
    return downcast_keys(type_by_name_suffix(spark, data_dir, table))


def ingest_case_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a typed copy of every source table under ``typed``, and report each column's type and cast failures.

    ``n_invalid`` counts the values that became null when cast. The counts are observed during the write, so each table
    is scanned only once.
    """
    source_dfs = CaseStore(spark, data_dir).every_part()
    typed_dir = f"{resolve_output_folder(spark, output_dir)}/typed"

    def ingest_table(table: str) -> list[tuple]:
        source_df = source_dfs[table]
        observation = Observation()
        non_null_counts_expr = array_of(
            f"array(count({quote(field.name)}), count({cast_by_name(field)}))"
            for field in source_df.schema
        )
        observed_df = source_df.observe(
            observation,
            F.expr("count(*) AS n_rows"),
            F.expr(f"{non_null_counts_expr} AS filled"),
        )
        typed_df = write_table(cast_columns_by_name(observed_df), typed_dir, table)
        metrics = observation.get
        return [
            (
                table,
                name,
                data_type,
                metrics["n_rows"],
                metrics["n_rows"] - non_null_after,
                non_null_before - non_null_after,
            )
            for (name, data_type), (non_null_before, non_null_after) in zip(
                typed_df.dtypes, metrics["filled"]
            )
        ]

    return create_local_df(
        spark,
        (
            row
            for report in run_concurrently(spark, ingest_table, source_dfs)
            for row in report
        ),
        "table_name string, column_name string, data_type string, n_rows bigint, n_null bigint, n_invalid bigint",
    )


def quarantine_invalid_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with invalid dates so that a strict load does not fail, and return one row per invalid value.

    For each table with date columns, invalid rows are written unchanged to ``quarantine``, and valid rows are cast and
    written to ``passed``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    source_dfs = CaseStore(spark, data_dir).every_part()

    def quarantine_invalid_rows(table: str) -> DataFrame:
        source_df = source_dfs[table]
        errors_expr = invalid_dates_expr(source_df)
        write_table(
            cast_columns_by_name(source_df.filter(f"size({errors_expr}) = 0")),
            f"{output_dir}/passed",
            table,
        )
        quarantined_df = write_table(
            source_df.filter(f"size({errors_expr}) > 0"),
            f"{output_dir}/quarantine",
            table,
        )
        index_expr = INDEXES[0] if INDEXES[0] in source_df.columns else "NULL"
        return quarantined_df.selectExpr(
            f"{literal(table)} AS table_name",
            CASE_ID,
            f"bigint({index_expr}) AS {INDEXES[0]}",
            f"inline({errors_expr})",
        )

    tables_with_dates = [
        table
        for table, source_df in source_dfs.items()
        if ColumnKind.DATE in map(kind_of, source_df.columns)
    ]
    return union_all(
        run_concurrently(spark, quarantine_invalid_rows, tables_with_dates)
    )


def check_depth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys of every side table before it is joined."""
    store = CaseStore(spark, data_dir)
    return check_keys(
        store.base(), {part.name: part.rows for part in store.parts(*store.side_names)}
    )


def stack_static_files(
    spark: SparkSession, data_dir: str, table: str = "static_0"
) -> DataFrame:
    """Union a table's files by name, casting to common types and recording each row's file in ``source_table``."""
    parts = CaseStore(spark, data_dir).parts(table)
    return union_by_name(
        [
            part.rows.selectExpr("*", f"{literal(part.name)} AS source_table")
            for part in parts
        ]
    )


def upsert_static_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "static_0",
) -> DataFrame:
    """Upsert a depth-0 table's files into a target table in order, so that corrections replace earlier rows.

    ``merge_action`` is ``kept`` for rows from the first file, and ``inserted`` or ``replaced`` otherwise. Each file is
    merged once: a rerun processes only new files, and fails if an already merged file has changed.
    """
    target_table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/merged/{table}"
    )
    for part in CaseStore(spark, data_dir).parts(table):
        batch_df = cast_and_clean_columns(part.rows)
        action_expr = "'kept'"
        if not target_table.is_empty():
            batch_df = batch_df.join(
                target_table.read().selectExpr(CASE_ID, "true AS _stored"),
                CASE_ID,
                "left",
            )
            action_expr = "if(_stored, 'replaced', 'inserted')"
        batch_id = f"{part.name}@{files.version(spark, part.path)}"
        target_table.upsert(
            batch_df.selectExpr("*", f"{action_expr} AS merge_action").drop("_stored"),
            batch_id,
        )
    target_table.compact()
    return target_table.read()


def one_row_per_case(
    spark: SparkSession, data_dir: str, table: str = "credit_bureau_a_2"
) -> DataFrame:
    """Deduplicate a history table by case, keeping each case's entire first row unchanged."""
    return first_row_per_case(CaseStore(spark, data_dir).stored(table))


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "tax_registry_a_1",
) -> DataFrame:
    """Export a typed table to CSV and read it back with its schema. The round trip is lossless."""
    path = write_csv(
        CaseStore(spark, data_dir).table(table),
        f"{resolve_output_folder(spark, output_dir)}/typed",
        table,
    )
    return read_csv(spark, path)


def csv_line_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "tax_registry_a_1",
) -> DataFrame:
    """Export a table to CSV and count its records and text lines; multiline records would break a line-based loader."""
    path = write_csv(
        CaseStore(spark, data_dir).stored(table),
        f"{resolve_output_folder(spark, output_dir)}/raw",
        table,
    )
    return count_text_lines(spark, path).selectExpr(
        f"bigint({read_csv(spark, path).count()}) AS n_records", "n_lines"
    )
