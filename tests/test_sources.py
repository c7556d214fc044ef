"""Readers and writers: answers with a declared schema, the history store, key search."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pricewatch.functions.json import find_json_key
from pricewatch.sources.responses import scan_responses


def test_scan_responses_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        f.write('{"market": "market_a", "run_id": 3, "request": "{}", "status": 200, '
                '"body": "{\\"items\\": []}", "fetched_at": "2026-09-01T06:00:00Z", "extra": 1}\n')
    rows = scan_responses(spark, folder, fmt="json").collect()
    assert [(r.market, r.run_id, r.status, r.body, r.fetched_at) for r in rows] == [
        ("market_a", 3, 200, '{"items": []}', dt.datetime(2026, 9, 1, 6, 0))]


def test_find_json_key_any_name(spark):
    df = spark.createDataFrame([('{"a": {"url": "x"}, "url": "top"}',), ('[{"b": {"url": [1, 2.50]}}]',),
                                ('{"c": 1}',), ('{"url": 1',)], "t string")
    got = [tuple(r.k) if r.k else None for r in df.select(find_json_key(F.col("t"), "url").alias("k")).collect()]
    assert got == [('"top"', True), ("[1,2.50]", False), (None, None), (None, None)]
