"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so tasks process rows in chunks of about this size.
CHUNK_BYTES = 2 << 20


def chunks[T: (pa.Array, pa.RecordBatch)](
    batch: T, max_rows: int = 4096
) -> Iterator[T]:
    """Split a batch into chunks of at most ``CHUNK_BYTES`` and ``max_rows``. An oversized row gets its own chunk."""
    if len(batch) > 1 and (batch.nbytes > CHUNK_BYTES or len(batch) > max_rows):
        yield from chunks(batch.slice(0, len(batch) // 2), max_rows)
        yield from chunks(batch.slice(len(batch) // 2), max_rows)
    elif len(batch):
        yield batch


def map_column_chunks(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_rows: int = 4096,
) -> Column:
    """Apply ``func`` to a column in chunks using an Arrow UDF. It must return one value per input value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunks(batch, max_rows))

    return F.arrow_udf(process_batches, return_type)(column)


def map_table_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to a DataFrame in chunks. It may return any number of rows."""
    return df.mapInArrow(
        lambda batches: (func(chunk) for batch in batches for chunk in chunks(batch)),
        schema,
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``factory(*args)`` and caches it across tasks in each Python worker.

    The arguments are broadcast, so their size must scale with a vocabulary or model, not the data volume.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the sizes of consecutive runs."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective hash of 64-bit integers in which each input bit affects all output bits."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)
