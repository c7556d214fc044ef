"""Rebuilding the history store from the observation archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewatch.operators import changes as C
from pricewatch.operators.replay import replay_runs, store_rows
from pricewatch.plans.monitor import record_rows
from pricewatch.schemas import HISTORY, STORE_ROW_COLUMNS
from pricewatch.sources.history_store import HistoryStore
from pricewatch.sources.partitions import read_partitions, replace_partitions


def backfill_history(observations: DataFrame, path: str) -> DataFrame:
    """Write the store the archive's change log implies, replacing earlier rebuilds.

    The rebuild is written partitioned by market with dynamic partition
    overwrite, so rebuilding one market's archive leaves the others alone, and a
    market whose archive has no priced row is emptied.
    """
    replace_partitions(store_rows(replay_runs(observations)), observations.select("market"), path)
    return read_partitions(observations.sparkSession, path, HISTORY, "good_id").select(*STORE_ROW_COLUMNS)


def observed_stamps(observations: DataFrame) -> DataFrame:
    """(market, run_id, load_date, load_time): each run's stamp as the observations carry it."""
    first = F.min(F.struct("load_date", "load_time")).alias("_s")
    return (observations.groupBy("market", "run_id").agg(first)
            .select("market", "run_id", "_s.load_date", "_s.load_time"))


def loop_replay_runs(spark: SparkSession, observations: DataFrame, store_path: str,
                     last_run: int | None = None) -> DataFrame:
    """Poll run by run from an empty store; each run reads what earlier runs stored.

    This is the sequential definition that :func:`replay_runs` computes in one
    pass; it differs where one run saw a good at several prices (the stored
    price is then chosen among changed rows) or where a title is missing (it
    is then filled from the store).  Each run is one short Spark job whose
    input is the store written by the previous run, so lineage never grows.
    """
    # one stamp per market and run: a small table, fetched once
    stamp_rows = observed_stamps(observations).collect()
    stamps = spark.createDataFrame(stamp_rows, "market string, run_id int, load_date string, load_time string")
    if last_run is None:
        last_run = max((r.run_id for r in stamp_rows), default=0)
    store = HistoryStore(spark, store_path)
    for run in range(1, last_run + 1):
        hits = observations.filter(F.col("run_id") == run).select(*C.HIT_COLUMNS)
        changes = C.price_changes(hits, store.read())
        run_stamp = [(r.market, r.load_date, r.load_time) for r in stamp_rows if r.run_id == run]
        store.append_new(record_rows(changes, stamps), run_stamp)
    return store.read().select(*STORE_ROW_COLUMNS)
