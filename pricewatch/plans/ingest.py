"""Write the cleaned inputs of the monitor: subscriptions and captured answers.

Both write by partition, so reloading one market (or one run of answers)
replaces exactly that part, also by nothing, and a rerun gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from pricewatch.operators import responses as R
from pricewatch.operators import subscriptions as U
from pricewatch.schemas import RESPONSES
from pricewatch.sources.partitions import read_partitions, replace_partitions


def load_subscriptions(request_files: DataFrame, markets: DataFrame, out_dir: str) -> DataFrame:
    """Write ``subscriptions`` (by market) and ``quarantine`` (unusable files with
    their status, by market) under ``out_dir``; return the subscriptions.

    All markets of ``markets`` are replaced, so one whose last search was
    switched off has no subscriptions afterwards.
    """
    subs, quarantine = U.load_subscriptions(request_files, markets)
    covered = markets.select("market")
    replace_partitions(quarantine, covered, os.path.join(out_dir, "quarantine"))
    path = os.path.join(out_dir, "subscriptions")
    replace_partitions(subs, covered, path)
    return read_partitions(request_files.sparkSession, path, "market string, chat_id string, request string", "chat_id").select(
        "market", "chat_id", "request")


def ingest_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Write ``answers`` (one per market, run and search, by market and run) and
    ``rejected`` (non-2xx answers) under ``out_dir``; return the answers.

    All runs in ``responses`` are replaced, also where nothing is left of them.
    """
    covered = responses.select("market", "run_id")
    replace_partitions(R.rejected_responses(responses), covered, os.path.join(out_dir, "rejected"))
    path = os.path.join(out_dir, "answers")
    replace_partitions(R.ingest_responses(responses), covered, path)
    return read_partitions(responses.sparkSession, path, RESPONSES, "request").select(*[f.name for f in RESPONSES.fields])
