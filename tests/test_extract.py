"""Typed reads of answer fields, on answers built here (all values made up)."""

import datetime as dt

import pytest

from pricewatch.operators.extract import extract_goods, response_errors

MARKETS = [("market_a", "items", "A", "a_store", None, "UTC"),
           ("market_b", "products", "B", "b_store", "https://shop.example/p/{id}", "UTC")]
TS = dt.datetime(2026, 9, 1, 6, 0)


def _responses(spark, rows):
    return spark.createDataFrame(
        [(m, 1, "req", status, body, TS) for m, status, body in rows],
        "market string, run_id int, request string, status int, body string, fetched_at timestamp")


def _markets(spark):
    return spark.createDataFrame(MARKETS, "market string, layout string, request_dir string, "
                                          "store_name string, product_url_template string, time_zone string")


@pytest.mark.parametrize("value,price,text", [
    ("100", 100, ""), ("100.0", 100, ""), ("1e2", 100, ""), ('"100"', 100, "100"),
    ('" 100 "', 100, " 100 "), ('"abc"', 0, "abc"), ("99.5", 0, ""), ("3000000000", 0, ""),
    ("true", 0, ""), ("null", 0, ""), ("{}", 0, ""), ("-7", -7, ""),
])
def test_item_field_typing(spark, value, price, text):
    body = ('{"items": [{"priceFrom": %s, "goods": {"goodsId": %s, "title": %s, "webUrl": "u"}}]}'
            % (value, value, value))
    rows = extract_goods(_responses(spark, [("market_a", 200, body)]), _markets(spark)).collect()
    assert [(r.price_from, r.good_id, r.title, r.url) for r in rows] == [(price, text, text, "u")]


def test_missing_fields_default(spark):
    rows = extract_goods(_responses(spark, [("market_a", 200, '{"items": [{}]}')]), _markets(spark)).collect()
    assert [(r.good_id, r.title, r.price_from, r.url) for r in rows] == [("", "", 0, "")]


def test_repeated_keys_take_the_last(spark):
    body = '{"items": [{"priceFrom": 5, "priceFrom": 7, "goods": {"goodsId": "a", "goodsId": "b"}}]}'
    rows = extract_goods(_responses(spark, [("market_a", 200, body)]), _markets(spark)).collect()
    assert [(r.good_id, r.price_from) for r in rows] == [("b", 7)]


def test_products_layout(spark):
    body = ('{"data": {"products": [{"id": 43, "brand": "Acme", "name": "desk", "salePriceU": 129999},'
            ' {"id": "44", "name": "lamp", "salePriceU": 99}, {"id": 1.5, "brand": "X", "name": "Y",'
            ' "salePriceU": -150}, null]}}')
    rows = extract_goods(_responses(spark, [("market_b", 200, body)]), _markets(spark)).collect()
    got = sorted((r.good_id, r.title, r.price_from, r.url) for r in rows)
    assert got == sorted([
        ("43", "Acme desk", 1299, "https://shop.example/p/43"),
        ("44", " lamp", 0, "https://shop.example/p/44"),
        ("", "X Y", -1, "https://shop.example/p/"),
        ("", " ", 0, "https://shop.example/p/"),
    ])


def test_answers_without_goods(spark):
    bodies = [("market_a", 200, '{"items": {}}'), ("market_a", 200, "{}"), ("market_a", 200, '{"items": '),
              ("market_a", 500, '{"items": [{"priceFrom": 1}]}'), ("market_a", 200, ""),
              ("market_a", 200, '{"items": []}'), ("market_b", 200, '{"data": {}}'),
              ("market_a", 200, '{"items": [{"priceFrom": 1}]} trailing'),
              ("market_b", 200, '{"data": {"products": [{"id": 1}]}}\n<html>')]
    df = _responses(spark, bodies)
    assert extract_goods(df, _markets(spark)).count() == 0
    reasons = sorted(r.reason for r in response_errors(df, _markets(spark)).collect())
    assert reasons == sorted(["no_list", "no_list", "bad_json", "http_status", "bad_json",
                              "empty_list", "no_list", "bad_json", "bad_json"])


def test_blank_padded_body_parses(spark):
    df = _responses(spark, [("market_a", 200, ' \n{"items": [{"priceFrom": 2}]}\r\n ')])
    assert [r.price_from for r in extract_goods(df, _markets(spark)).collect()] == [2]


def test_null_element_gives_one_default_hit(spark):
    rows = extract_goods(_responses(spark, [("market_a", 200, '{"items": [null]}')]), _markets(spark)).collect()
    assert [(r.good_id, r.price_from) for r in rows] == [("", 0)]


def test_unknown_layout_fails_with_market_name(spark):
    df = _responses(spark, [("market_z", 200, "{}")])
    with pytest.raises(Exception, match="market_z"):
        extract_goods(df, _markets(spark)).collect()


def test_market_names_ignore_case(spark):
    df = _responses(spark, [("MARKET_A", 200, '{"items": [{"priceFrom": 3}]}')])
    assert [r.price_from for r in extract_goods(df, _markets(spark)).collect()] == [3]


def test_custom_layout(spark):
    from pricewatch.functions import json as J
    from pricewatch.functions.goods import product_url
    from pricewatch.operators.extract import Layout

    def to_good(e, template):
        sku = J.string_or(J.get(e, "$.sku"))
        return {"good_id": sku, "title": J.string_or(J.get(e, "$.label")),
                "price_from": J.whole_number_or(J.get(e, "$.cost")), "url": product_url(template, sku)}

    markets = spark.createDataFrame(
        MARKETS + [("market_c", "offers", "C", "c_store", "https://c.example/{id}", "UTC")],
        "market string, layout string, request_dir string, store_name string, "
        "product_url_template string, time_zone string")
    df = _responses(spark, [("market_c", 200, '{"offers": [{"sku": "x1", "label": "Lamp", "cost": "12"}]}'),
                            ("market_a", 200, '{"items": [{"priceFrom": 3}]}')])
    rows = extract_goods(df, markets, custom={"offers": Layout("$.offers", to_good)}).collect()
    assert sorted((r.market, r.good_id, r.title, r.price_from, r.url) for r in rows) == [
        ("market_a", "", "", 3, ""), ("market_c", "x1", "Lamp", 12, "https://c.example/x1")]


def test_document_parse_rejects_text_after_value(spark):
    from pyspark.sql import functions as F

    from pricewatch.functions.json import parse_document
    cases = {'{"a": 1}': True, ' [1, 2]\n': True, '"x"': True, "-1.5e3": True, "true": True,
             '{"a": 1} x': False, "[1] 2": False, '"x" y': False, "12 x": False, "nul": False,
             "": False, "{": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", parse_document(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == cases
