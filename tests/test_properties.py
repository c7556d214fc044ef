"""Properties of the change jobs: join form, partitioning, replay forms, plan shape."""

import tempfile

from pyspark.sql import Window, functions as F

from pricewatch import jobs
from pricewatch.operators import changes as C
from pricewatch.operators.replay import replay_runs, store_rows
from pricewatch.plans.replay import loop_replay_runs
from pricewatch.sources.tables import Tables
from tests.conftest import tables_dir


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_and_left_joins_give_the_same_changes(spark):
    t = Tables(spark, tables_dir("odd"))
    hits = jobs._run_hits(t)
    full = C.changes_from_deltas(C.price_deltas(C.compare_prices(hits, t.price_history, how="full")))
    assert _same(full, C.price_changes(hits, t.price_history))


def test_results_do_not_depend_on_partitioning(spark):
    where = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: getattr(jobs, n)(spark, where).collect() for n in ("price_alerts", "replay_runs", "history_quality")}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: getattr(jobs, n)(spark, where).collect() for n in one}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n in one:
        assert sorted(one[n]) == sorted(many[n]), n


def test_loop_equals_replay_with_one_price_per_run(spark):
    obs = Tables(spark, tables_dir("sf0.001")).observations
    # keep one price per good and run (the lowest), and rows with a title
    w = Window.partitionBy("market", "good_id", "run_id")
    single = (obs.filter(F.col("title").isNotNull())
              .withColumn("_min", F.min("price_from").over(w))
              .filter(F.col("price_from") == F.col("_min")).drop("_min"))
    store = loop_replay_runs(spark, single, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    assert _same(store_rows(replay_runs(single)), store)


def test_change_plans_stay_in_the_jvm(spark):
    where = tables_dir("sf0.001")
    for job in (jobs.price_changes, jobs.price_alerts, jobs.replay_runs):
        plan = job(spark, where)._jdf.queryExecution().executedPlan().toString()
        for bad in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)
