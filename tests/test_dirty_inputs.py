"""Dirty saved searches and answers, and reruns with nothing left; all inputs are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from pricewatch.functions import json as J, json_text
from pricewatch.operators import extract, subscriptions
from pricewatch.operators.replay import price_volatility
from pricewatch.operators.runs import chosen_runs
from pricewatch.plans.replay import backfill_history
from pricewatch.schemas import MARKETS, OBSERVATIONS, RESPONSES

GOOD = ['{"a": 1}', ' \n[1, 2]\t', '"x"', "12", "null", "true", '{"a": "]"}']
BAD = ["", " ", '{"a": 1} junk}', "[1] ]", '{"a": 1}{"b": 2}', "1 2", "1, 2", "[1], [2", "{", '{"a": 1', "<html>", '"x" "y"']


def test_only_whole_documents_parse(spark):
    df = spark.createDataFrame([(t,) for t in GOOD + BAD], "t string")
    got = {r.t: r.v for r in df.select("t", F.to_json(J.parse_document(F.col("t"))).alias("v")).collect()}
    assert {t: json.loads(got[t]) for t in GOOD} == {t: json.loads(t) for t in GOOD}
    assert {t for t in BAD if got[t] is not None} == set()


def test_whole_numbers(spark):
    whole = ["100", "100.0", "1e2", '" 100 "', '"1.00e2"']
    other = ['"+5"', '"0100"', '"5."', '".5e1"', '"100\\u0000"', "99.9999999999999999999", "5e-1", '"99.9999999999999999999"', "1.5", "true", '""']
    df = spark.createDataFrame([(t,) for t in whole + other], "t string")
    got = {r.t: r.n for r in df.select("t", J.whole_number_or(J.parse_document(F.col("t"))).alias("n")).collect()}
    assert got == {**dict.fromkeys(whole, 100), **dict.fromkeys(other, 0)}


def test_numbers_with_exponents_are_read_exactly(spark):
    ids = {"1e-30": "", "12345678901234567e0": "12345678901234567", "1.5e1": "15", "1.5e0": "", "0e-5": "0", "-12e2": "-1200", "1e400": "", "9e999999999": "",
           '"1e-30"': "", '"12345678901234567e0"': "12345678901234567", '"100e-2"': "1", '"1e99999999999999999999"': ""}
    prices = {"10000000000000000000001e-20": 0, "10000000000000000000000e-20": 100, "1e2": 100, '"10000000000000000000001e-20"': 0}
    body = '{"data": {"products": [%s]}}'
    goods = ['{"id": %s, "name": "5, 1e5, \\" 2e5", "salePriceU": 700}' % i for i in ids]
    items = ['{"priceFrom": %s, "goods": {"goodsId": "1", "title": "t", "webUrl": "u"}}' % p for p in prices]
    markets = spark.createDataFrame([("a", "items", "A", "s", None, "UTC"), ("b", "products", "B", "s", "/{id}", "UTC")], MARKETS)
    rows = [("b", i, "r", 200, body % g, None) for i, g in enumerate(goods)] + [("a", i, "r", 200, '{"items": [%s]}' % g, None) for i, g in enumerate(items)]
    got = {(r.market, r.run_id): r for r in extract.extract_goods(spark.createDataFrame(rows, RESPONSES), markets).collect()}
    assert [got["b", i].good_id for i in range(len(ids))] == list(ids.values())
    assert {got["b", i].title for i in range(len(ids))} == {got["b", 0].title} and '5, 1e5, " 2e5' in got["b", 0].title
    assert [got["a", i].price_from for i in range(len(prices))] == list(prices.values())


REQUESTS = ['\n\t{"b": 1, "a": 2}\r\n', '{"b": 1}{"a": 2}', '{"\U0001f600": 1, "": 2}', '{"a": 1.50}', "https://shop.example/?a=1", '{"x": [', '{"k": "\\ud83d"}']


def test_canonical_paths_agree(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(REQUESTS)], "i int, request string")
    expected = {i: json_text.canonical_request(t) for i, t in enumerate(REQUESTS)}
    assert expected[0] == '{"a":2,"b":1}' and expected[1] == REQUESTS[1] and expected[2].index("") < expected[2].index("\U0001f600")
    assert {r.i: r.c for r in df.select("i", J.canonical_request(F.col("request")).alias("c")).collect()} == expected
    assert {r.i: r.request for r in J.with_canonical_request(df).collect()} == expected


def test_keys_are_searched_depth_first():
    found = json_text.find_key(json_text.loads('{"x": {"y": {"chatId": "deep"}, "chatId": "late"}}'), "chatId")
    assert found == ("deep", False)
    assert json_text.find_key(json_text.loads('{"a": [[{"k": 1}], {"k": 2}]}'), "k")[0] == "1"


def test_half_a_character_does_not_stop_other_files(spark):
    texts = ['{"isActive": true, "chatId": "1", "body": {"q": "\\ud83d"}}', '{"isActive": true, "chatId": "\\ud83d", "url": "u"}',
             '{"isActive": true, "chatId": "1", "url": "\\ude00"}', '{"isActive": true, "chatId": "1", "url": "u"}']
    files = spark.createDataFrame([(str(i), "m", t) for i, t in enumerate(texts)], "path string, market string, text string")
    rows = {r.path: (r.chat_id, r.request) for r in subscriptions.parse_subscriptions(subscriptions.validate_requests(files)).collect()}
    assert rows == {"0": ("1", '{"q":"\\ud83d"}'), "1": ("\\ud83d", "u"), "2": ("1", "\\ude00"), "3": ("1", "u")}


def test_rebuild_empties_a_market_without_prices(spark, tmp_path):
    def seen(price):
        row = ("m", 1, "c", "g", "t", price, "u", "20260901", "10:00", None)
        other = ("n", 1, "c", "g", "t", 7, "u", "20260901", "10:00", None)
        return spark.createDataFrame([row, other], OBSERVATIONS)

    path = f"{tmp_path}/store"
    assert {r.market for r in backfill_history(seen(5), path).collect()} == {"m", "n"}
    assert {r.market for r in backfill_history(seen(0).where("market = 'm'"), path).collect()} == {"n"}


def test_one_run_for_all_markets(spark):
    runs = spark.createDataFrame([("a", 7), ("a", 9), ("b", 8)], "market string, run_id int")
    assert chosen_runs(runs, 5) == {"a": 5, "b": 5} and chosen_runs(runs) == {"a": 9, "b": 8}


def test_a_good_that_never_fell_has_no_largest_fall(spark):
    log = spark.createDataFrame([("m", "g", None, 100), ("m", "g", 100, 150)], "market string, good_id string, price_from int, price_to int")
    row = price_volatility(log).first()
    assert row.max_fall_pct is None and row.max_rise_pct == 50


ITEM, EMPTY = '{"items": [{}]}', '{"items": []}'


@pytest.mark.parametrize("answers, expected", [
    ([(1, 200, ITEM), (2, 404, ""), (3, 200, "<p>"), (5, 200, EMPTY)], (3, 2, 5, "empty_list")),
    ([(1, 404, ""), (2, 404, ""), (2, 200, ITEM), (3, 404, ""), (4, 404, "")], None),
    ([(1, 404, ""), (2, 404, ""), (3, 503, ""), (3, 200, "{}")], (3, 1, 3, "no_list")),
])
def test_stale_searches(spark, answers, expected):
    from datetime import datetime
    rows = [("m", run, '{"q": 1}', status, body, datetime(2026, 9, 1, run, i)) for i, (run, status, body) in enumerate(answers)]
    markets = spark.createDataFrame([("m", "items", "M", "s", None, "UTC")], MARKETS)
    subs = spark.createDataFrame([("m", "7", '{"q":1}'), ("m", "8", "never asked")], "market string, chat_id string, request string")
    found = extract.stale_searches(spark.createDataFrame(rows, RESPONSES), markets, subs).collect()
    assert [tuple(r)[3:] for r in found] == ([expected] if expected else [])
