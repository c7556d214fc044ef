"""Streaming change log and alerts over arriving observations.

Three streaming queries, each with its own checkpoint under ``base``:

1. ``reduce``: every micro-batch of observations is reduced by a Spark
   aggregation to one row per (market, good_id, run_id) - the replay's row
   choice plus the number of raw rows behind it - and to the distinct priced
   chats per run.  A hot good collapses map-side here, so the stateful step
   never receives more than one row per good and run from a batch.  Each
   epoch is written to its own folder once (a replayed epoch finds it done).
2. ``changes``: the reduced rows are read as a stream and grouped by good
   into ``applyInPandasWithState`` (state never expires, so a known good is
   never new again); change rows and late-row counts go to a file sink,
   which is exactly-once across restarts.
3. ``alerts``: the change log is read as a stream; each batch's significant
   changes are joined with the chats of the epochs that delivered them and
   written to the alert outbox, one folder per epoch, once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pricewatch.operators.replay import RUN_KEY, alerts_from_log, reduce_runs
from pricewatch.operators.runs import in_runs
from pricewatch.operators.skew import salted_join
from pricewatch.schemas import CHANGE_LOG_COLUMNS
from pricewatch.sources.history_store import _exists
from pricewatch.sources.partitions import by_partition
from pricewatch.sources.tables import table_stream
from pricewatch.streaming import state as S

REDUCED_SCHEMA = ("market string, good_id string, run_id int, price_from int, title string, "
                  "url string, load_date string, load_time string, n_rows long, batch_epoch long")
CHATS_SCHEMA = "good_id string, chat_id string, batch_epoch long, market string, run_id int"
ALERT_COLUMNS = ["market", "run_id", "chat_id", "good_id", "price_from", "price_to", "avg_price"]


def _write_once(df: DataFrame, path: str) -> None:
    if not _exists(df.sparkSession, os.path.join(path, "_SUCCESS")):
        df.write.mode("overwrite").parquet(path)


class StreamingChangeLog:
    """The replay change log (and alerts) built incrementally under ``base``."""

    def __init__(self, spark: SparkSession, base: str, with_alerts: bool = True):
        self.spark = spark
        self.base = base
        # the per-run chats are only needed by the alert stage
        self.with_alerts = with_alerts
        self.reduced = os.path.join(base, "reduced")
        self.chats = os.path.join(base, "chats")
        self.log = os.path.join(base, "change_log")
        self.alerts = os.path.join(base, "alerts")

    def _ck(self, name: str) -> str:
        return os.path.join(self.base, "_checkpoints", name)

    # -- stage 1 ---------------------------------------------------------
    def _reduce_batch(self, batch: DataFrame, epoch: int) -> None:
        tag = f"b{epoch:010d}"
        stamp = F.lit(epoch).cast("long").alias("batch_epoch")
        _write_once(reduce_runs(batch).select("*", stamp), os.path.join(self.reduced, tag))
        if not self.with_alerts:
            return
        chats = batch.filter(F.col("price_from").isNotNull() & (F.col("price_from") != 0))
        # by market and run inside the epoch, so the alert stage reads only its runs
        path = os.path.join(self.chats, f"batch_epoch={epoch}")
        if not _exists(self.spark, os.path.join(path, "_SUCCESS")):
            (by_partition(chats.select(*RUN_KEY, "chat_id").distinct(), "market", "run_id").write.mode("overwrite")
             .partitionBy("market", "run_id").parquet(path))

    def start_reduce(self, observations: DataFrame, trigger: dict):
        return (observations.writeStream.foreachBatch(self._reduce_batch)
                .option("checkpointLocation", self._ck("reduce")).trigger(**trigger).start())

    # -- stage 2 ---------------------------------------------------------
    def start_changes(self, trigger: dict):
        reduced = (self.spark.readStream.schema(REDUCED_SCHEMA)
                   .option("recursiveFileLookup", "true").parquet(self.reduced))
        out = reduced.groupBy("market", "good_id").applyInPandasWithState(
            S.advance, S.OUT_SCHEMA, S.STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
        return (out.writeStream.format("parquet").outputMode("append")
                .option("path", self.log).option("checkpointLocation", self._ck("changes"))
                .trigger(**trigger).start())

    # -- stage 3 ---------------------------------------------------------
    def _alert_batch(self, batch: DataFrame, epoch: int) -> None:
        changes = batch.filter(F.col("kind") == "change")
        runs = {(r.market, r.run_id) for r in changes.select("market", "run_id").distinct().collect()}
        if not runs:
            return
        # partition pruning: only the chats of this batch's runs are read
        chats = in_runs(self.spark.read.schema(CHATS_SCHEMA).option("basePath", self.chats).parquet(self.chats), runs)
        # chats of the epochs up to the one that delivered the run; later ones were late
        delivered = changes.select(*RUN_KEY, F.col("batch_epoch").alias("_delivered"))
        seen = (salted_join(chats, delivered, RUN_KEY, "inner", spread=["chat_id"])
                .filter(F.col("batch_epoch") <= F.col("_delivered"))
                .select(*RUN_KEY, "chat_id").distinct())
        alerts = alerts_from_log(changes, seen, chat_rows=chats.select(*RUN_KEY))
        _write_once(alerts, os.path.join(self.alerts, f"b{epoch:010d}"))

    def start_alerts(self, trigger: dict):
        log = self.spark.readStream.schema(S.OUT_SCHEMA).parquet(self.log)
        return (log.writeStream.foreachBatch(self._alert_batch)
                .option("checkpointLocation", self._ck("alerts")).trigger(**trigger).start())

    # -- driving and reading ---------------------------------------------
    def run_available(self, observations: DataFrame, alerts: bool = False) -> None:
        """Process everything available now through the stages, then stop."""
        once = {"availableNow": True}
        for start in ([lambda: self.start_reduce(observations, once), lambda: self.start_changes(once)]
                      + ([lambda: self.start_alerts(once)] if alerts else [])):
            q = start()
            q.awaitTermination()

    def change_log(self) -> DataFrame:
        if not _exists(self.spark, self.log):
            return self.spark.createDataFrame([], S.OUT_SCHEMA).select(*CHANGE_LOG_COLUMNS)
        out = self.spark.read.schema(S.OUT_SCHEMA).parquet(self.log)
        return out.filter(F.col("kind") == "change").select(*CHANGE_LOG_COLUMNS)

    def late_rows(self) -> int:
        out = self.spark.read.schema(S.OUT_SCHEMA).parquet(self.log)
        return out.filter(F.col("kind") == "late").agg(F.sum("late_rows")).first()[0] or 0

    def alert_rows(self) -> DataFrame:
        schema = ("market string, run_id int, chat_id string, good_id string, price_from int, "
                  "price_to int, avg_price int")
        if not _exists(self.spark, self.alerts):
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true").parquet(self.alerts).select(*ALERT_COLUMNS))


def observation_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    from pricewatch.schemas import OBSERVATIONS
    return table_stream(spark, path, OBSERVATIONS, max_files_per_trigger)
