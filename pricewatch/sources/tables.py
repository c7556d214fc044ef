"""Read the input tables with declared column types.

A table set is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Reading with a declared schema avoids schema
inference over the whole dataset and fixes the column types the operators
expect, whatever the files say.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricewatch.schemas import TABLES
from pricewatch.session import fresh_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the table set at ``root``."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    For tables that several steps need: they are computed once, and later steps
    reread files that outlive a lost executor.
    """
    path = fresh_dir(df.sparkSession, name)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessors for the tables of one table set."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def table_stream(spark: SparkSession, path: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files.

    A file source watches a folder; a table stored as a single file is read
    through its folder with a filter on its name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
