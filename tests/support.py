"""Helpers for comparing Spark results with expected rows and with DuckDB."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _ordered(table: pa.Table, column_names: list[str]) -> pa.Table:
    sort_keys = sorted(
        column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    return table.select(column_names).sort_by(
        [(name, "ascending") for name in sort_keys]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order. Floats use a tolerance; null and NaN are distinct."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    column_names = actual.column_names
    for name, actual_col, expected_col in zip(
        column_names,
        _ordered(actual, column_names).columns,
        _ordered(expected, column_names).columns,
    ):
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values of {name} differ"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB on ``data_dir``."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute AUC by comparing the scores of every positive (default) and negative (non-default) pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1).mean() / 2
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def running_ahead(work: Callable, items: Iterable) -> Iterator[Callable]:
    """Submit ``work`` for each item to a thread pool and yield a function that blocks for an item's result.

    On tiny tables, single-threaded query planning dominates runtime, so running jobs concurrently speeds up the suite.
    """
    pool = ThreadPoolExecutor(4)
    futures = {item: pool.submit(work, item) for item in items}
    try:
        yield lambda item: (
            work(item) if futures[item].cancel() else futures[item].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)
