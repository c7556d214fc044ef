"""Streaming snapshot across a restart, with re-captured answers (all inputs made up)."""

import datetime as dt
import os
import tempfile

from pricewatch.operators import responses as R
from pricewatch.operators import snapshot as N
from pricewatch.operators import subscriptions as U
from pricewatch.schemas import RESPONSES
from pricewatch.sources.tables import table_stream
from pricewatch.streaming.snapshot import StreamingSnapshot

MARKETS = [("market_a", "items", "A", "s", None, "UTC")]
FILES = [("/r/A/1.json", "market_a", '{"chatId": "1", "isActive": true, "body": {"q": 1, "p": 2}}'),
         ("/r/A/2.json", "market_a", '{"chatId": "2", "isActive": true, "body": {"p": 2, "q": 1}}')]


def _answer(run, minute, goods, request='{"q": 1, "p": 2}'):
    body = '{"items": [%s]}' % ", ".join(
        '{"priceFrom": %d, "goods": {"goodsId": "%s", "title": "t", "webUrl": "u"}}' % (p, g) for g, p in goods)
    return ("market_a", run, request, 200, body, dt.datetime(2026, 9, 1, 6, minute))


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, RESPONSES).toPandas().to_parquet(
        os.path.join(folder, name), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_restart_and_superseded_answers(spark):
    markets = spark.createDataFrame(MARKETS, "market string, layout string, request_dir string, "
                                             "store_name string, product_url_template string, time_zone string")
    files = spark.createDataFrame(FILES, "path string, market string, text string")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    first = [_answer(1, 10, [("g1", 100), ("g2", 0)])]
    second = [_answer(2, 20, [("g1", 90)], request='{"p":2,"q":1}')]
    _write(spark, first, inbox, "a1.parquet")
    _write(spark, second, inbox, "a2.parquet")
    job = StreamingSnapshot(spark, os.path.join(scratch, "state"), lambda: (markets, files))
    job.run_available(table_stream(spark, inbox, RESPONSES, max_files_per_trigger=1))
    assert job.rows().filter("run_id = 1 and good_id = 'g1'").count() == 2

    # after a stop: a retry of run 1 (later capture) and a stale capture that must not win
    retry = [_answer(1, 30, [("g3", 70)])]
    stale = [_answer(1, 5, [("g9", 10)]), ("market_a", 1, '{"q": 1, "p": 2}', 503, "busy",
                                           dt.datetime(2026, 9, 1, 7, 0))]
    _write(spark, retry, inbox, "a3.parquet")
    _write(spark, stale, inbox, "a4.parquet")
    restarted = StreamingSnapshot(spark, os.path.join(scratch, "state"), lambda: (markets, files))
    restarted.run_available(table_stream(spark, inbox, RESPONSES, max_files_per_trigger=1))

    got = sorted((r.run_id, r.chat_id, r.good_id, r.price_from) for r in restarted.rows().collect())
    assert got == [(1, "1", "g3", 70), (1, "2", "g3", 70), (2, "1", "g1", 90), (2, "2", "g1", 90)]

    everything = spark.createDataFrame(first + second + retry + stale, RESPONSES)
    subs = U.load_subscriptions(files, markets)[0]
    batch = N.priced_hits(N.flatten_goods(R.ingest_responses(everything), subs, markets))
    assert sorted(batch.collect()) == sorted(restarted.rows().collect())


def test_one_late_answer_rewrites_one_bucket(spark):
    markets = spark.createDataFrame(MARKETS, "market string, layout string, request_dir string, store_name string, product_url_template string, time_zone string")
    files = spark.createDataFrame([(f"/r/A/{i}.json", "market_a", '{"chatId": "%d", "isActive": true, "url": "/%d"}' % (i, i)) for i in range(30)],
                                  "path string, market string, text string")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = StreamingSnapshot(spark, scratch, lambda: (markets, files), buckets=8)

    def stored():
        return {os.path.join(d, f) for d, _, names in os.walk(job.snapshot) for f in names if f.endswith(".parquet")}

    job._batch(spark.createDataFrame([_answer(1, 10, [("g", 100)], f"/{i}") for i in range(30)], RESPONSES), 0)
    before = stored()
    job._batch(spark.createDataFrame([_answer(1, 50, [("g", 70)], "/3")], RESPONSES), 1)
    assert len({os.path.dirname(f) for f in before}) == 8 and len({os.path.dirname(f) for f in before - stored()}) == 1
    assert sorted(r.price_from for r in job.rows().collect()) == [70] + [100] * 29


def test_filter_on_very_many_runs(spark):
    from pricewatch.operators.runs import in_runs
    runs = spark.range(20_000).selectExpr("if(id % 2 = 0, 'a', 'b') as market", "cast(id as int) as run_id")
    assert in_runs(runs, [("a", i) for i in range(10_000)]).count() == 5_000
