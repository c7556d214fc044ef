"""Every stored good's baseline, kept up to date as runs append to the price history.

A good's state is one row: the sum and number of its prices, its latest row and its URLs.
States of any two sets of rows can be merged, so an append is reduced to states and merged
into the stored ones; no earlier history is read again, and neither the order of appends
nor the way rows are split into them matters.

The store is cut by market and hash of the good.  A merge reads and rewrites only the
parts that its goods lie in, and readers switch to them at once (see :mod:`versions`).
Each source numbers its appends, and the number of the last one merged is stored with
the version, so an append that is delivered again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewatch import KEY
from pricewatch.operators.history import drop_unpriced, load_key
from pricewatch.sources.versions import Versions

STATE = ("market string, good_id string, load_key string, latest struct<price_from: int, untitled: boolean, title: string>, "
         "total bigint, prices bigint, urls array<struct<url: string>>")


def append_states(history: DataFrame) -> DataFrame:
    """History rows as states, one per good and load."""
    latest = F.struct("price_from", F.col("title").isNull().alias("untitled"), "title")
    return (drop_unpriced(history).groupBy(*KEY, load_key().alias("load_key"))
            .agg(F.min(latest).alias("latest"), F.sum("price_from").alias("total"), F.count("*").alias("prices"),
                 F.collect_set(F.struct("url")).alias("urls")))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per good.  Of rows with the same load key, the lowest price and then title is the latest."""
    urls = F.array_distinct(F.flatten(F.collect_list("urls"))).alias("urls")
    sums = [F.sum("total").alias("total"), F.sum("prices").alias("prices"), urls]
    by_load = states.groupBy(*KEY, "load_key").agg(F.min("latest").alias("latest"), *sums)
    return (by_load.groupBy(*KEY).agg(F.max("load_key").alias("_key"), F.max_by("latest", "load_key").alias("latest"), *sums)
            .select(*KEY, F.col("_key").alias("load_key"), "latest", "total", "prices", "urls"))


def baseline_rows(states: DataFrame) -> DataFrame:
    """The baseline as ``price_baseline`` gives it: one row per good and URL."""
    average = (F.col("total") / F.col("prices")).cast("int").alias("avg_price")
    return (states.select(*KEY, F.explode("urls.url").alias("url"), "latest.title", "latest.price_from", average))


class BaselineStore:
    """Baselines under ``path``, in ``buckets`` parts per market (fixed by the first merge)."""

    KEPT = 3  # versions that stay readable, of those written by this object

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.buckets = buckets
        self.versions = Versions(spark, f"{path}/versions")
        self._written: dict[str, int] = {}  # own folders, and the last version that uses each

    def _place(self, buckets: int):
        return F.pmod(F.hash("good_id"), F.lit(buckets)).alias("bucket")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STATE)
        return self.spark.read.schema(STATE).parquet(*[f"{self.path}/{f}" for f in folders])

    def merge(self, rows: DataFrame, number: int, source: str = "history") -> bool:
        """Merge append ``number`` of ``source``; False if it was merged before.

        Numbers of a source rise.  A failed merge leaves the last version in place and can be repeated.
        """
        version, now = self.versions.latest()
        merged = now.get("merged", {})
        if number <= merged.get(source, -1):
            return False
        buckets = now.get("buckets", self.buckets)
        # at most one row per market and bucket
        touched = [tuple(r) for r in drop_unpriced(rows).select("market", self._place(buckets)).distinct().collect()]
        parts = {(market, bucket): folder for market, bucket, folder in now.get("parts", [])}
        if touched:
            folder = f"parts/{version + 1}-{uuid.uuid4().hex}"
            places = self.spark.createDataFrame([(*place, i) for i, place in enumerate(touched)], "_market string, _bucket int, part int")
            old = self._read([parts[p] for p in touched if p in parts])
            states = merge_states(append_states(rows).select(old.columns).unionByName(old)).withColumn("_place", self._place(buckets))
            placed = states.join(F.broadcast(places), F.col("market").eqNullSafe(F.col("_market")) & (F.col("_place") == F.col("_bucket")))
            (placed.select(*old.columns, "part").repartition("part").sortWithinPartitions("part", "good_id")
             .write.partitionBy("part").parquet(f"{self.path}/{folder}"))
            parts |= {place: f"{folder}/part={i}" for i, place in enumerate(touched)}
        content = {"buckets": buckets, "merged": merged | {source: number}, "parts": [[*place, f] for place, f in parts.items()]}
        self.versions.publish(version + 1, content)
        self._forget(version + 1, parts.values())
        return True

    def _forget(self, version: int, used) -> None:
        """Remove own parts that no kept version uses."""
        self._written |= {f: version for f in used if f in self._written or f.startswith(f"parts/{version}-")}
        for folder in [f for f, last in self._written.items() if last <= version - self.KEPT]:
            self.versions.remove(f"{self.path}/{folder}")
            del self._written[folder]

    def follow(self, appends: DataFrame, source: str = "history") -> None:
        """Merge what a stream of appended history rows holds by now; a later call goes on from there."""
        (appends.writeStream.foreachBatch(lambda rows, epoch: self.merge(rows, epoch, source))
         .option("checkpointLocation", f"{self.path}/checkpoints/{source}").trigger(availableNow=True).start().awaitTermination())

    def read(self, goods: DataFrame | None = None) -> DataFrame:
        """All baseline rows, or those of ``goods`` (market, good_id), for which only their parts are read."""
        _, now = self.versions.latest()
        parts = {(market, bucket): folder for market, bucket, folder in now.get("parts", [])}
        if goods is None:
            return baseline_rows(self._read(list(parts.values())))
        if not parts:
            return baseline_rows(self._read([]))
        places = {tuple(r) for r in goods.select("market", self._place(now["buckets"])).distinct().collect()}
        found = self._read([folder for place, folder in parts.items() if place in places])
        return baseline_rows(found.join(goods.select(*KEY).distinct(), list(KEY), "left_semi"))
