"""Read captured search answers with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.schemas import RESPONSES


def scan_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured answers (market, run_id, request, status, body, fetched_at).

    ``fmt`` is ``parquet`` or ``json`` (JSON lines); either way the declared
    schema is used, so no inference pass runs over the answers.
    """
    reader = spark.read.schema(RESPONSES)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)
