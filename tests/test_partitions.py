"""Partitioned tables hold few files, however many tasks write them (all inputs made up)."""

from collections import Counter
from pathlib import Path

from pricewatch.operators.extract import explode_goods
from pricewatch.operators.snapshot import priced_hits


def _files(path):
    return Counter(f.parent.name for f in Path(path).rglob("*.parquet") if f.is_file())


def test_price_filter_does_not_repeat_the_extraction(spark):
    answers = spark.createDataFrame([("m", 1, "q", "items", None, '{"items": []}')],
                                    "market string, run_id int, request string, layout string, product_url_template string, body string")
    hits = explode_goods(answers)

    def reads(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("variant_get")

    assert 0 < reads(priced_hits(hits)) <= reads(hits)
