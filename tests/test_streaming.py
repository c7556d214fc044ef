"""Streaming change log and alerts: restart from checkpoints, late rows, equality with the replay."""

import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from pricewatch.operators.replay import replay_alerts, replay_runs
from pricewatch.sources.tables import read_table
from pricewatch.streaming.changes import StreamingChangeLog, observation_stream
from tests.conftest import tables_dir


def _write_chunk(df, folder, name):
    df.toPandas().to_parquet(os.path.join(folder, name), index=False,
                             coerce_timestamps="us", allow_truncated_timestamps=True)


def test_restart_and_late_rows(spark):
    obs = read_table(spark, tables_dir("sf0.001"), "observations")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _write_chunk(obs.filter("run_id <= 12"), inbox, "chunk1.parquet")
    _write_chunk(obs.filter("run_id > 12 and run_id <= 24"), inbox, "chunk2.parquet")

    job = StreamingChangeLog(spark, os.path.join(scratch, "state"))
    job.run_available(observation_stream(spark, inbox, max_files_per_trigger=1), alerts=True)
    first = job.change_log().count()

    # after the stop: the last runs arrive, then a re-delivery of old priced rows (late)
    _write_chunk(obs.filter("run_id > 24"), inbox, "chunk3.parquet")
    late = obs.filter("run_id = 5 and price_from <> 0").limit(7)
    _write_chunk(late, inbox, "chunk4.parquet")
    restarted = StreamingChangeLog(spark, os.path.join(scratch, "state"))
    restarted.run_available(observation_stream(spark, inbox, max_files_per_trigger=1), alerts=True)

    log = restarted.change_log()
    expected = replay_runs(obs)
    assert first < log.count()
    assert log.exceptAll(expected).count() == 0 and expected.exceptAll(log).count() == 0
    assert restarted.late_rows() == 7
    alerts = restarted.alert_rows()
    expected_alerts = replay_alerts(obs)
    assert alerts.exceptAll(expected_alerts).count() == 0
    assert expected_alerts.exceptAll(alerts).count() == 0


def test_state_never_forgets_a_good(spark):
    rows = [("m", r, "c", "g", "t", p, "u", f"2026090{r}", "10:00") for r, p in [(1, 100), (2, 100), (3, 90)]]
    df = spark.createDataFrame(rows, "market string, run_id int, chat_id string, good_id string, title string, "
                                     "price_from int, url string, load_date string, load_time string") \
        .withColumn("ingested_at", F.current_timestamp())
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for r in (1, 2, 3):
        _write_chunk(df.filter(F.col("run_id") == r), inbox, f"r{r}.parquet")
    job = StreamingChangeLog(spark, os.path.join(scratch, "state"))
    job.run_available(observation_stream(spark, inbox, max_files_per_trigger=1))
    got = sorted((r.run_id, r.price_from, r.price_to, r.avg_price) for r in job.change_log().collect())
    assert got == [(1, None, 100, None), (3, 100, 90, 100)]


def test_chats_of_a_run_lie_together(spark, tmp_path):
    # made up: six tasks with goods of two runs
    seen = spark.range(0, 600, 1, 6).select(
        F.lit("m").alias("market"), (F.col("id") % 2).cast("int").alias("run_id"), F.concat(F.lit("c"), "id").alias("chat_id"),
        F.concat(F.lit("g"), F.col("id") % 50).alias("good_id"), F.lit(5).alias("price_from"), F.lit("t").alias("title"),
        F.lit("u").alias("url"), F.lit("20260901").alias("load_date"), F.lit("10:00").alias("load_time"))
    job = StreamingChangeLog(spark, str(tmp_path))
    job._reduce_batch(seen, 0)
    files = [f.parent.name for f in Path(job.chats).rglob("*.parquet") if f.is_file()]
    assert sorted(files) == ["run_id=0", "run_id=1"]
    assert spark.read.parquet(job.chats).count() == 600
