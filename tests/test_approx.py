"""Approximate jobs against exact (brute-force) answers."""

from pyspark.sql import functions as F

from pricewatch import jobs
from pricewatch.operators.replay import replay_runs
from pricewatch.sources.tables import Tables
from tests.conftest import tables_dir


def _priced(spark, where):
    return Tables(spark, where).observations.filter("price_from is not null and price_from != 0")


def test_distinct_goods_within_five_percent(spark):
    where = tables_dir("odd")
    exact = _priced(spark, where).groupBy("market", "run_id").agg(F.countDistinct("good_id").alias("n"))
    est = jobs.approx_distinct_goods(spark, where).join(exact, ["market", "run_id"], "full")
    assert est.filter(F.col("n").isNull() | F.col("goods_est").isNull()).count() == 0
    assert est.filter(F.abs(F.col("goods_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_chat_reach_within_bounds(spark):
    where = tables_dir("odd")
    exact = _priced(spark, where).groupBy("market", "good_id").agg(F.countDistinct("chat_id").alias("n"))
    est = jobs.approx_chat_reach(spark, where).join(exact, ["market", "good_id"], "full")
    assert est.filter(F.col("n").isNull() | F.col("chats_est").isNull()).count() == 0
    bound = F.greatest(F.lit(1.0), 0.05 * F.col("n"))
    assert est.filter(F.abs(F.col("chats_est") - F.col("n")) > bound).count() == 0


def test_move_quantiles_rank(spark):
    where = tables_dir("odd")
    log = replay_runs(Tables(spark, where).observations).filter("price_from is not null")
    moves = log.select("market", ((F.lit(100.0) / F.col("price_from"))
                                  * (F.col("price_from") - F.col("price_to"))).alias("m")).collect()
    by_market = {}
    for r in moves:
        by_market.setdefault(r.market, []).append(r.m)
    rows = jobs.approx_move_quantiles(spark, where).collect()
    assert sorted({(r.market, r.q) for r in rows}) == sorted(
        (m, q) for m in by_market for q in (0.1, 0.25, 0.5, 0.75, 0.9))
    for r in rows:
        values = by_market[r.market]
        below = sum(v < r.value for v in values) / len(values)
        upto = sum(v <= r.value for v in values) / len(values)
        assert r.value in values
        assert below - 0.01 <= r.q <= upto + 0.01
