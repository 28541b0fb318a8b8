"""File listing and small metadata file I/O, using the Hadoop FileSystem API to support object stores."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def version(spark: SparkSession, pattern: str) -> str:
    """Hash the paths, sizes and modification times of all files under a glob pattern, without opening them."""
    files_df = spark.read.load(
        glob_paths(spark, pattern), "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    ).first()[0]


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path for ``location``, or ``None`` if it is not on a locally mounted file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None
