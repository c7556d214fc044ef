"""Choosing one captured answer per market, run and search (answers made up)."""

import datetime as dt

from pricewatch.operators.responses import canonical_requests, ingest_responses, rejected_responses
from pricewatch.operators.snapshot import attach_subscribers


def _t(minute):
    return dt.datetime(2026, 9, 1, 6, minute)


def _responses(spark, rows):
    return spark.createDataFrame(rows, "market string, run_id int, request string, status int, "
                                       "body string, fetched_at timestamp")


def test_latest_capture_then_lowest_body(spark):
    rows = [("m", 1, '{"a": 1, "b": 2}', 200, "B", _t(5)),
            ("m", 1, '{"b":2,"a":1}', 200, "A", _t(5)),      # same search, other spacing and order
            ("m", 1, '{"a": 1, "b": 2}', 200, "Z", _t(1)),
            ("m", 1, '{"a": 1, "b": 2}', 503, "busy", _t(9)),  # errors never win
            ("m", 2, '{"a": 1, "b": 2}', 200, "late", _t(59)),
            ("m", 1, "https://shop.example/s?q=1", 200, "U", _t(3))]
    df = _responses(spark, rows)
    got = sorted((r.run_id, r.request, r.body, r.fetched_at) for r in ingest_responses(df).collect())
    assert got == sorted([(1, '{"a":1,"b":2}', "A", _t(5)), (1, "https://shop.example/s?q=1", "U", _t(3)),
                          (2, '{"a":1,"b":2}', "late", _t(59))])
    assert [r.status for r in rejected_responses(df).collect()] == [503]
    assert canonical_requests(df).select("canonical").distinct().count() == 2


def test_attach_subscribers_pairs_every_chat(spark):
    answers = ingest_responses(_responses(spark, [("m", 1, '{"q": 1}', 200, "x", _t(1)),
                                                  ("m", 1, '{"q": 2}', 200, "y", _t(1))]))
    subs = spark.createDataFrame([("m", "c1", '{"q":1}'), ("m", "c2", '{"q":1}'), ("m", "c3", '{"q":3}')],
                                 "market string, chat_id string, request string")
    got = sorted((r.request, r.chat_id) for r in attach_subscribers(answers, subs).collect())
    assert got == [('{"q":1}', "c1"), ('{"q":1}', "c2")]
