"""Salted joins give the plain join's rows, with and without hot keys."""

from pyspark.sql import functions as F

from pricewatch.operators.skew import hot_keys, salted_join


def _sides(spark):
    # one key holds most rows of the large side; another key has no partner
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string"))).alias("k"),
        F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k5", 4), ("other", 5)], "k string, w int")
    return big, small


def test_hot_keys_found(spark):
    big, _ = _sides(spark)
    hot = {r.k: r._salts for r in hot_keys(big, ["k"], rows_per_task=1000).collect()}
    assert hot == {"hot": 4}


def test_salted_equals_plain(spark):
    big, small = _sides(spark)
    for how in ("inner", "left"):
        plain = big.join(small, ["k"], how)
        salted = salted_join(big, small, ["k"], how, rows_per_task=1000)
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
        assert salted.count() == plain.count()


def test_hot_key_rows_spread_over_salts(spark):
    big, small = _sides(spark)
    joined = salted_join(big, small.filter("k = 'hot'"), ["k"], "inner", rows_per_task=1000)
    assert joined.count() == 2 * big.filter("k = 'hot'").count()


def test_jobs_with_forced_salting_match_sql(spark):
    from pricewatch import jobs
    from pricewatch.operators import changes, offers, replay
    from pricewatch.operators.skew import ROWS_PER_TASK_CONF
    from tests.compare import check_against_sql
    from tests.conftest import tables_dir

    where = tables_dir("sf0.001")
    spark.conf.set(ROWS_PER_TASK_CONF, "3")
    try:
        for job, sql in [(jobs.price_changes, changes.PRICE_CHANGES_SQL),
                         (jobs.cross_market_offers, offers.CROSS_MARKET_OFFERS_SQL),
                         (jobs.replay_alerts, replay.REPLAY_ALERTS_SQL),
                         (jobs.late_observations, replay.LATE_OBSERVATIONS_SQL)]:
            assert check_against_sql(job(spark, where), where, sql) is None
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)


def test_popular_searches_are_split_by_the_size_of_their_result(spark):
    from pricewatch.operators.skew import ROWS_PER_TASK_CONF
    from pricewatch.operators.snapshot import attach_subscribers, flatten_goods
    from pricewatch.schemas import MARKETS, RESPONSES

    # made-up answers: one search of many chats, one of a single chat
    body = '{"items": [%s]}' % ", ".join('{"priceFrom": %d, "goods": {"goodsId": "g%d"}}' % (i, i) for i in range(5))
    answers = spark.createDataFrame([("a", run, q, 200, body, None) for run in (1, 2) for q in ("hot", "own")], RESPONSES)
    subs = spark.createDataFrame([("a", "hot", str(c)) for c in range(400)] + [("a", "own", "1")], "market string, request string, chat_id string")
    markets = spark.createDataFrame([("a", "items", "A", "s", None, "UTC")], MARKETS)
    plain = flatten_goods(answers, subs, markets), attach_subscribers(answers, subs)
    assert plain[0].count() == 2 * 5 * 401 and plain[1].count() == 2 * 401
    spark.conf.set(ROWS_PER_TASK_CONF, "50")
    try:
        split = flatten_goods(answers, subs, markets), attach_subscribers(answers, subs)
        for a, b in zip(plain, split):
            assert "_salt" in b._jdf.queryExecution().toString() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)
