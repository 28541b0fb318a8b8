"""Tests for training data partitioning and fit concurrency limits."""

from caseloom.models import vectors
from caseloom.models.vectors import materialize_vectors


def collect_ids_by_partition(df) -> list[list[int]]:
    return df.rdd.map(lambda row: row.id).glom().collect()


def test_concurrent_fits_share_cores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "MIN_ROWS_PER_TASK", 10)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100 * n_cores, 1, 4 * n_cores)
    assert materialize_vectors(df, 100 * n_cores).rdd.getNumPartitions() == n_cores
    assert (
        n_cores
        <= 5 * materialize_vectors(df, 100 * n_cores, at_once=5).rdd.getNumPartitions()
        < n_cores + 5
    )


def test_large_partition_is_split_evenly_in_deterministic_order(spark):
    n_rows = 250_000
    partitions = collect_ids_by_partition(
        materialize_vectors(spark.range(0, n_rows, 1, 1), n_rows, at_once=1000)
    )
    assert max(map(len, partitions)) <= 100_000
    assert partitions == [sorted(ids) for ids in partitions]
    assert sorted(x for ids in partitions for x in ids) == list(range(n_rows))


def test_concurrency_is_limited_when_fits_saturate_cluster(spark):
    cluster_row_capacity = (
        spark.sparkContext.defaultParallelism * vectors.MAX_ROWS_PER_TASK
    )
    row_counts = [cluster_row_capacity, 2 * cluster_row_capacity]
    assert [
        vectors.max_concurrent_fits(spark.range(n_rows), 15) for n_rows in row_counts
    ] == [2, 1]
    assert vectors.max_concurrent_fits(spark.range(0), 2) == 2
