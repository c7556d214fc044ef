"""Saved-search validation and canonical requests, on files made up for the test."""

import pytest
from pyspark.sql import functions as F

from pricewatch.functions import json_text
from pricewatch.functions.json import canonical_request
from pricewatch.operators import subscriptions as U

MARKETS = [("market_a", "items", "A", "s", None, "UTC")]
CASES = {
    "/r/A/cut.json": ('{"chatId": "1", "isActive": tr', "malformed"),
    "/r/A/trailing.json": ('{"chatId": "1", "isActive": true, "url": "u"} extra', "malformed"),
    "/r/A/inactive.json": ('{"chatId": "1", "isActive": false, "url": "u"}', "inactive"),
    "/r/A/no_flag.json": ('{"chatId": "1", "url": "u"}', "inactive"),
    "/r/A/flag_text.json": ('{"chatId": "1", "isActive": "true", "url": "u"}', "inactive"),
    "/r/A/array.json": ('[{"chatId": "1", "isActive": true}]', "inactive"),
    "/r/A/no_chat.json": ('{"isActive": true, "url": "u"}', "no_chat"),
    "/r/A/chat_number.json": ('{"chatId": 12, "isActive": true, "url": "u"}', "no_chat"),
    "/r/A/no_request.json": ('{"chatId": "1", "isActive": true}', "no_request"),
    "/r/A/url_number.json": ('{"chatId": "1", "isActive": true, "url": 5}', "no_request"),
    "/r/A/both.json": ('{"isActive": true, "meta": {"chatId": "7"}, "url": "u",\r\n "body": {"b": 1, "a": [1, 2.50]}}', "active"),
    "/r/A/body_null.json": ('{"chatId": "-100", "isActive": true, "body": null, "url": "u"}', "active"),
    "/r/A/_hidden.json": ('{"chatId": "2", "isActive": true, "url": "u2"}', "active"),
}
SKIPPED = {"/r/A/upper.JSON": "{}", "/r/A/old.json.bak": "{}", "/r/A/sub/x.json": "{}", "/r/B/x.json": "{}"}


def _inputs(spark):
    files = [(p, "market_a", t) for p, (t, _) in CASES.items()] + [(p, "market_a", t) for p, t in SKIPPED.items()]
    rf = spark.createDataFrame(files, "path string, market string, text string")
    m = spark.createDataFrame(MARKETS, "market string, layout string, request_dir string, store_name string, "
                                       "product_url_template string, time_zone string")
    return rf, m


def test_statuses(spark):
    rf, m = _inputs(spark)
    got = {r.path: r.status for r in U.validate_requests(U.scan_request_files(rf, m)).collect()}
    assert got == {p: s for p, (_, s) in CASES.items()}


def test_subscriptions(spark):
    rf, m = _inputs(spark)
    parsed = {r.path: (r.chat_id, r.request) for r in
              U.parse_subscriptions(U.validate_requests(U.scan_request_files(rf, m))).collect()}
    assert parsed["/r/A/both.json"] == ("7", '{"a":[1,2.50],"b":1}')
    assert parsed["/r/A/body_null.json"] == ("-100", "null")
    counts = {(r.market, r.status): r.files for r in U.request_status_counts(rf, m).collect()}
    assert counts[("market_a", "skipped")] == len(SKIPPED)


def test_find_json_key_prefers_top_level(spark):
    text = '{"a": {"chatId": "nested"}, "chatId": "top", "chatId": "last"}'
    value = json_text.loads(text)
    assert json_text.find_key(value, "chatId") == ("last", True)
    value = json_text.loads('{"a": [{"b": {"chatId": 1}}], "c": {"chatId": 2}}')
    chat, at_top = json_text.find_key(value, "chatId")
    assert (json_text.canonical(chat), at_top) == ("1", False)


@pytest.mark.parametrize("a,b", [
    ('{"b": 1, "a": {"y": [1, 2], "x": "é"}}', '{ "a":{"x":"\\u00e9","y":[1,2]},"b":1 }'),
    ('{"a": 1.50, "b": 1e2}', '{"b":1e2,"a":1.50}'),
    ('{"a": "tab\\tq\\"\\u001f"}', '{"a":"tab\\u0009q\\u0022\\u001F"}'),
])
def test_canonical_law(spark, a, b):
    df = spark.createDataFrame([(a,), (b,)], "r string").select(canonical_request(F.col("r")).alias("c"))
    got = [r.c for r in df.collect()]
    assert got[0] == got[1] == json_text.canonical_request(a)


def test_canonical_keeps_urls_and_numbers(spark):
    rows = ["https://shop.example/s?q=1", '{"n": 1.10, "z": -0}', '[{"b":1,"a":2}]']
    df = spark.createDataFrame([(r,) for r in rows], "r string").select(canonical_request(F.col("r")).alias("c"))
    assert [r.c for r in df.collect()] == ["https://shop.example/s?q=1", '{"n":1.10,"z":-0}', '[{"a":2,"b":1}]']
