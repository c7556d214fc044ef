"""Captured answers: canonical requests and one answer per market, run and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricewatch.functions.json import canonical_request, with_canonical_request
from pricewatch.operators.extract import successful_responses


def canonical_requests(responses: DataFrame) -> DataFrame:
    """(market, request, canonical) for each distinct request text.

    Distinct texts are taken first (partial aggregation collapses the many
    repeats of a search), so each text is normalised once.
    """
    return (responses.select("market", "request").distinct()
            .withColumn("canonical", canonical_request(F.col("request"))))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Answers with a non-2xx status, kept apart for monitoring."""
    return responses.filter(~F.col("status").between(200, 299))


def ingest_responses(responses: DataFrame) -> DataFrame:
    """One successful answer per (market, run_id, canonical request).

    Retries and late captures of the same search collapse to the latest
    ``fetched_at``, then the lowest body.  The answers are hash-partitioned
    by (market, request) before the reduction: that partitioning also serves
    the later join with subscriptions on the same key, so the answers (the
    widest rows, with their bodies) are shuffled only once.  A search has at
    most one answer per run plus retries, so no partition key is hot.
    """
    ok = with_canonical_request(successful_responses(responses))
    pick = F.min(F.struct((-F.unix_micros("fetched_at")).alias("_neg_ts"), "body", "status",
                          "fetched_at"))
    return (ok.repartition("market", "request")
            .groupBy("market", "run_id", "request").agg(pick.alias("_a"))
            .select("market", "run_id", "request", F.col("_a.status").alias("status"),
                    F.col("_a.body").alias("body"), F.col("_a.fetched_at").alias("fetched_at")))
