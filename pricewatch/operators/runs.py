"""Choose the polling run each job looks at.

Most jobs look at one run per market.  ``run`` may be ``None`` (each market's
latest run in the given table), an ``int`` (that run in every market) or a
``dict`` mapping market to run.

The latest run of each market is one small aggregate (one row per
marketplace), fetched once.  The choice then becomes a literal filter on
``(market, run_id)``, which Spark pushes into the Parquet scan, so row groups
of other runs are skipped instead of read and joined away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def latest_runs(df: DataFrame) -> dict:
    """{market: largest run_id} over ``df`` (one small row per market)."""
    rows = df.groupBy("market").agg(F.max("run_id").alias("run_id")).collect()
    return {r.market: r.run_id for r in rows if r.market is not None and r.run_id is not None}


def chosen_runs(df: DataFrame, run=None) -> dict:
    if isinstance(run, dict):
        return {m: int(r) for m, r in run.items()}
    return {m: latest if run is None else int(run) for m, latest in latest_runs(df).items()}


def run_condition(choice: dict):
    """True for rows of the chosen (market, run_id) pairs."""
    terms = [(F.col("market") == F.lit(m)) & (F.col("run_id") == F.lit(int(r)))
             for m, r in sorted(choice.items())]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def in_runs(df: DataFrame, runs) -> DataFrame:
    """Rows of ``df`` in any of the (market, run_id) pairs ``runs``, however many there are.

    One list of runs per market keeps the filter flat, and it prunes partitions by market and run
    before anything is read.
    """
    by_market: dict = {}
    for market, run in runs:
        by_market.setdefault(market, []).append(int(run))
    terms = [F.col("market").eqNullSafe(F.lit(m)) & F.col("run_id").isin(sorted(found)) for m, found in by_market.items()]
    return df.filter(reduce(lambda a, b: a | b, terms, F.lit(False)))


def run_choice(df: DataFrame, run=None) -> DataFrame:
    """(market, run_id): the chosen run of each market, as a DataFrame."""
    spark = df.sparkSession
    if run is not None and not isinstance(run, dict):
        return df.select("market").distinct().withColumn("run_id", F.lit(int(run)))
    return spark.createDataFrame(sorted(chosen_runs(df, run).items()), "market string, run_id int")


def in_run(df: DataFrame, run=None) -> DataFrame:
    """Rows of ``df`` that belong to the chosen run of their market."""
    if run is not None and not isinstance(run, dict):
        return df.filter(F.col("run_id") == int(run))
    return df.filter(run_condition(chosen_runs(df, run)))
