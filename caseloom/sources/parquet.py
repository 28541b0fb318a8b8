"""Parquet table writer."""

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` in ``folder`` and return a DataFrame that reads it back.

    Overwrites any existing table with that name; nothing else in the folder is modified.
    """
    if not name or name.startswith(".") or "/" in name:
        raise ValueError(f"{name!r} is not a plain table name.")
    path = f"{folder}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
