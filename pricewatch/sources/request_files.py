"""Read saved-search files from request folders into a ``request_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_request_dir(spark: SparkSession, folder: str, market: str) -> DataFrame:
    """(path, market, text): every ``*.json`` file directly in ``folder``, whole.

    ``wholetext=True`` reads each file as one row.  Spark's file listing skips
    names starting with ``_`` or ``.``; subfolders are not searched.
    """
    df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return df.select(F.col("_metadata.file_path").alias("path"), F.lit(market).alias("market"),
                     F.col("value").alias("text"))
