"""The polling plan against the plain step-by-step choice."""

import random
from collections import defaultdict

import pytest

from pricewatch import jobs
from pricewatch.operators import polling
from pricewatch.operators.subscriptions import load_subscriptions
from pricewatch.sources.tables import Tables
from tests.conftest import tables_dir

SCHEMA = "market string, good_id string, run_id int, search bigint"


def step_by_step(rows, share):
    """{market: [gain, ...]} of always taking the search that adds most readings."""
    markets = defaultdict(lambda: defaultdict(set))
    for market, good, run, search in rows:
        markets[market][search].add((good, run))
    gains = {}
    for market, searches in markets.items():
        missing = set().union(*searches.values())
        wanted, held, gains[market] = share * len(missing), 0, []
        while held < wanted:
            best = min(searches, key=lambda s: (-len(searches[s] & missing), s))
            gains[market].append(len(searches[best] & missing))
            held += gains[market][-1]
            missing -= searches[best]
    return gains


def chosen_and_held(spark, rows, share):
    df = spark.createDataFrame(rows, SCHEMA)
    totals = df.select("market", "good_id", "run_id").distinct().groupBy("market").count().withColumnRenamed("count", "total")
    return polling.first_to_hold(polling.greedy_gains(df, share), totals, share).collect()


@pytest.mark.parametrize("seed,share", [(1, 0.95), (2, 0.6), (3, 1.0)])
def test_as_few_searches_as_step_by_step(spark, seed, share):
    rng = random.Random(seed)
    rows = {(m, str(int(rng.paretovariate(0.5)) % 200), rng.randrange(3), s) for m in ("a", "b") for s in range(25) for _ in range(rng.randrange(1, 40))}
    got = chosen_and_held(spark, sorted(rows), share)
    for market, gains in step_by_step(rows, share).items():
        chosen = {r.search for r in got if r.market == market}
        held = {r[1:3] for r in rows if r[0] == market and r[3] in chosen}
        assert len(chosen) == len(gains)
        assert len(held) >= share * len({r[1:3] for r in rows if r[0] == market})


def test_plan_over_captured_answers(spark):
    where = tables_dir("odd")
    t = Tables(spark, where)
    searches = load_subscriptions(t.request_files, t.markets)[0].select("market", "request").distinct().orderBy("request").collect()
    ids = spark.createDataFrame([(r.market, r.request, i) for i, r in enumerate(searches)], "market string, request string, search bigint")
    rows = [tuple(r) for r in polling.search_readings(t.responses, t.markets, ids).select("market", "good_id", "run_id", "search").collect()]
    plan = jobs.polling_plan(spark, where).collect()
    seen = defaultdict(set)
    for market, good, run, search in rows:
        seen[market, searches[search].request].add((good, run))
    assert all(r.readings == len(seen[r.market, r.request]) for r in plan)
    for market, gains in step_by_step(rows, 0.95).items():
        held = set().union(*(seen[r.market, r.request] for r in plan if r.market == market))
        assert len([r for r in plan if r.market == market]) == len(gains)
        assert len(held) >= 0.95 * len({r[1:3] for r in rows if r[0] == market})


def test_no_answers(spark):
    t = Tables(spark, tables_dir("odd"))
    subs = load_subscriptions(t.request_files, t.markets)[0]
    assert polling.polling_plan(t.responses.limit(0), t.markets, subs).count() == 0
