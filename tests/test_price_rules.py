"""Change and alert decisions on hand-built histories, one good per case."""

import pytest
from pricewatch.operators.changes import price_changes

# (case, stored prices oldest first, seen price, change?, alert?)
CASES = [
    ("new", [], 500, True, True),
    ("only_zeros", [0], 500, True, True),
    ("unchanged", [1000], 1000, False, False),
    ("unpriced_now", [1000], 0, False, False),
    ("small_fall", [1000], 951, True, False),
    ("fall_5", [1000], 950, True, True),
    ("rise_5", [1000], 1050, True, True),
    ("float_5", [1540], 1463, True, False),
    ("small_fall_below_avg", [2000, 1000], 990, True, True),
    ("small_rise_below_avg", [2000, 1000], 1010, True, True),
    ("unchanged_below_avg", [2000, 1000], 1000, False, False),
    ("exactly_95", [1040, 960], 950, True, False),
    ("avg_truncated", [105, 96], 95, True, False),
]


def _frames(spark):
    history, hits = [], []
    for case, stored, seen, _, _ in CASES:
        for i, p in enumerate(stored):
            history.append((case, "m", f"t-{case}", p, f"u/{case}", f"2026080{i + 1}", "10:00"))
        hits.append(("m", 5, "c1", case, f"t-{case}", seen, f"u/{case}"))
    h = spark.createDataFrame(history, "good_id string, market string, title string, price_from int, "
                                       "url string, load_date string, load_time string")
    o = spark.createDataFrame(hits, "market string, run_id int, chat_id string, good_id string, "
                                    "title string, price_from int, url string")
    return h, o


def test_float_percentage_is_kept_unrounded(spark):
    h, o = _frames(spark)
    row = price_changes(o, h).filter("good_id = 'float_5'").first()
    assert row.price_diff_perc == pytest.approx(4.999999999999999) and row.price_diff_perc < 5


def test_latest_price_ties_go_to_lower_price(spark):
    h = spark.createDataFrame([("g", "m", "t", 100, "u", "20260801", "10:00"),
                               ("g", "m", "t", 90, "u", "20260801", "10:00")],
                              "good_id string, market string, title string, price_from int, url string, "
                              "load_date string, load_time string")
    o = spark.createDataFrame([("m", 2, "c", "g", "t", 90, "u")],
                              "market string, run_id int, chat_id string, good_id string, title string, "
                              "price_from int, url string")
    assert price_changes(o, h).count() == 0


def test_two_urls_give_two_changes_and_markets_are_separate(spark):
    h = spark.createDataFrame([("g", "m", "t", 100, "u1", "20260801", "10:00"),
                               ("g", "m", "t", 100, "u2", "20260802", "10:00"),
                               ("g", "n", "t", 50, "u1", "20260802", "10:00")],
                              "good_id string, market string, title string, price_from int, url string, "
                              "load_date string, load_time string")
    o = spark.createDataFrame([("m", 2, "c", "g", None, 80, "u1"), ("n", 2, "c", "g", "t", 50, "u1")],
                              "market string, run_id int, chat_id string, good_id string, title string, "
                              "price_from int, url string")
    rows = price_changes(o, h).collect()
    assert sorted((r.market, r.price_from, r.price_to, r.title) for r in rows) == [
        ("m", 100, 80, "t"), ("m", 100, 80, "t")]
