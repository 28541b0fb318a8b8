"""Shared storage for intermediate results, so that completed work survives executor loss."""

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from caseloom.sources import files
from caseloom.sources.parquet import write_table

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 12

_setup_lock = threading.Lock()


def _get_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="caseloom-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir()
            or _get_temp_folder(spark)
        )
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    log.info("No output folder given; writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Create a folder on shared storage that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so that later scans read only the columns they need."""
    return write_table(df, create_scratch_folder(df.sparkSession), "rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame to avoid recomputation and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
