"""Subscribers' priced hits, kept current as captured answers arrive.

Answers and hits are stored by market, run and a hash bucket of the search.
Each micro-batch is merged into the answers already chosen in the buckets it
touches, the kept answer per search is chosen again (latest capture, then
lowest body), and the hits of those buckets are rewritten.  A late or repeated
capture therefore supersedes the rows of the answer it replaces at the cost of
one bucket, and a replayed epoch rewrites the same buckets with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pricewatch.operators import responses as R
from pricewatch.operators import snapshot as N
from pricewatch.operators import subscriptions as U
from pricewatch.operators.runs import in_runs
from pricewatch.schemas import RESPONSES
from pricewatch.sources.history_store import _exists
from pricewatch.sources.partitions import read_partitions, replace_partitions
from pricewatch.sources.tables import written

RESPONSE_COLUMNS = [f.name for f in RESPONSES.fields]
SNAPSHOT_SCHEMA = ("market string, run_id int, chat_id string, good_id string, title string, "
                   "price_from int, url string")


ANSWERS = StructType([*RESPONSES.fields, StructField("bucket", IntegerType())])
PLACE = ["market", "run_id", "bucket"]


class StreamingSnapshot:
    """Snapshot rows by market, run and bucket under ``base``; ``load_inputs`` returns
    (markets, request_files) and is read again every micro-batch, so new saved
    searches count from the next batch on.  ``buckets`` splits the searches of each
    market and run and stays the same for the life of the stream."""

    def __init__(self, spark: SparkSession, base: str, load_inputs, buckets: int = 16):
        self.spark = spark
        self.base = base
        self.load_inputs = load_inputs
        self.buckets = buckets
        self.answers = os.path.join(base, "answers")
        self.snapshot = os.path.join(base, "snapshot")

    def _batch(self, batch: DataFrame, epoch: int) -> None:
        markets, request_files = self.load_inputs()
        subs = U.load_subscriptions(request_files, markets)[0]
        bucket = F.pmod(F.hash("request"), F.lit(self.buckets))
        new = written(R.ingest_responses(batch.select(*RESPONSE_COLUMNS)).withColumn("bucket", bucket), "new_answers")
        # small: a row per market, run and bucket in the batch; failed answers change nothing
        touched = new.select(*PLACE).distinct()
        places = touched.collect()
        if not places:
            return
        merged = new.select(*RESPONSE_COLUMNS)
        if _exists(self.spark, self.answers):
            stored = read_partitions(self.spark, self.answers, ANSWERS, "request")
            # the lists prune the folders that are read, the join leaves exactly the buckets touched
            prior = (in_runs(stored, {(r.market, r.run_id) for r in places}).filter(F.col("bucket").isin(sorted({r.bucket for r in places})))
                     .join(touched, PLACE, "left_semi"))
            merged = R.ingest_responses(prior.select(*RESPONSE_COLUMNS).unionByName(merged))
        # the merged answers replace the partitions they were read from
        merged = written(merged.select(*RESPONSE_COLUMNS), "merged_answers")
        replace_partitions(merged.withColumn("bucket", bucket), touched, self.answers)
        # hits carry no search, so each bucket's are taken from the answers with it
        hits = N.priced_hits(N.flatten_goods(merged, subs, markets, keep=["request"])).withColumn("bucket", bucket).drop("request")
        # a search whose answer lists nothing any more loses its earlier hits
        replace_partitions(hits, touched, self.snapshot)

    def start(self, responses: DataFrame, trigger: dict):
        return (responses.writeStream.foreachBatch(self._batch)
                .option("checkpointLocation", os.path.join(self.base, "_checkpoints", "snapshot"))
                .trigger(**trigger).start())

    def run_available(self, responses: DataFrame) -> None:
        self.start(responses, {"availableNow": True}).awaitTermination()

    def rows(self) -> DataFrame:
        if not _exists(self.spark, self.snapshot):
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return (read_partitions(self.spark, self.snapshot, SNAPSHOT_SCHEMA, "chat_id")
                .select("market", "run_id", "chat_id", "good_id", "title", "price_from", "url"))
