"""Saved searches: select the files a run reads, validate them, parse subscriptions.

A saved search is a JSON file owned by a chat.  A file is usable when it is
one complete JSON object whose top-level ``isActive`` is JSON ``true``, with a
string ``chatId`` and a request (``body`` object or ``url`` string).  Unusable
files get a status instead of stopping the run:

``malformed`` -> ``inactive`` -> ``no_chat`` -> ``no_request`` -> ``active``
(the first that applies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch.functions.json import request_file_facts

STATUSES = ("malformed", "inactive", "no_chat", "no_request", "active")


def kept_by_scan(markets: DataFrame):
    """Condition (after joining ``markets``): the file lies directly in the
    market's request folder and its name ends with ``.json`` (case-sensitive)."""
    parent = F.regexp_extract(F.col("path"), r"([^/]*)/[^/]*$", 1)
    return F.coalesce((parent == F.col("request_dir")) & F.col("path").endswith(".json"),
                      F.lit(False))


def _with_dirs(request_files: DataFrame, markets: DataFrame) -> DataFrame:
    return request_files.join(F.broadcast(markets.select("market", "request_dir")), "market", "left")


def flatten_text(text):
    """The file as one line: every line break removed, nothing else changed."""
    return F.regexp_replace(text, "[\r\n]", "")


def scan_request_files(request_files: DataFrame, markets: DataFrame) -> DataFrame:
    """Files a run reads, each flattened to one line; identical copies stay separate."""
    return (_with_dirs(request_files, markets).filter(kept_by_scan(markets))
            .select("path", "market", flatten_text(F.col("text")).alias("text")))


def with_facts(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn("_f", request_file_facts(F.col("text")))


def status_of(f="_f"):
    f = F.col(f)
    return (F.when(~f["parsed"], F.lit("malformed"))
            .when(~f["is_object"] | ~f["active"], F.lit("inactive"))
            .when(f["chat_id"].isNull(), F.lit("no_chat"))
            .when(f["request"].isNull(), F.lit("no_request"))
            .otherwise(F.lit("active")))


def validate_requests(scanned: DataFrame) -> DataFrame:
    """(path, market, status [, facts]) for every scanned file."""
    return with_facts(scanned).withColumn("status", status_of())


def find_json_key(scanned: DataFrame) -> DataFrame:
    """The chosen ``chatId`` of each parseable file, in canonical JSON form."""
    f = with_facts(scanned)
    return (f.filter(F.col("_f.parsed"))
            .select("path", F.col("_f.chat_json").alias("chat_json"),
                    F.col("_f.chat_at_top").alias("at_top")))


def parse_subscriptions(validated: DataFrame) -> DataFrame:
    """Subscriber and request of each active file (body in canonical form, else url)."""
    return (validated.filter(F.col("status") == "active")
            .select("path", "market", F.col("_f.chat_id").alias("chat_id"),
                    F.col("_f.request").alias("request")))


def distinct_subscriptions(parsed: DataFrame) -> DataFrame:
    """Distinct (market, chat_id, request) with the number of files behind each."""
    return parsed.groupBy("market", "chat_id", "request").agg(F.count(F.lit(1)).alias("files"))


def load_subscriptions(request_files: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(subscriptions, quarantine): distinct subscriptions and non-active files with status."""
    validated = validate_requests(scan_request_files(request_files, markets))
    subs = (parse_subscriptions(validated).select("market", "chat_id", "request")
            .dropDuplicates(["market", "chat_id", "request"]))
    quarantine = validated.filter(F.col("status") != "active").select("path", "market", "status")
    return subs, quarantine


def request_status_counts(request_files: DataFrame, markets: DataFrame) -> DataFrame:
    """Files per (market, status); files the scan does not read count as ``skipped``."""
    d = _with_dirs(request_files, markets).withColumn("_kept", kept_by_scan(markets))
    kept = d.filter("_kept").select("path", "market", flatten_text(F.col("text")).alias("text"))
    statuses = validate_requests(kept).select("market", "status")
    skipped = d.filter(~F.col("_kept")).select("market", F.lit("skipped").alias("status"))
    return (statuses.unionByName(skipped).groupBy("market", "status")
            .agg(F.count(F.lit(1)).alias("files")))


def search_states(snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """(market, snapshot_date, chat_id, request, active): each search in each snapshot of the request folders.

    A search is active if any of its files is.  Files mostly stay the same from day to day, so each
    text is parsed once for all its days.
    """
    days = (_with_dirs(snapshots, markets).filter(kept_by_scan(markets))
            .groupBy("market", flatten_text(F.col("text")).alias("text")).agg(F.collect_set("snapshot_date").alias("days")))
    facts = (with_facts(days).filter("_f.parsed and _f.is_object and _f.chat_id is not null and _f.request is not null")
             .select("market", "_f.chat_id", "_f.request", "_f.active", F.explode("days").alias("snapshot_date")))
    return facts.groupBy("market", "snapshot_date", "chat_id", "request").agg(F.max("active").alias("active"))


def subscription_changes(snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Per snapshot of a market's request folder: active searches, and those added, resumed, paused and dropped.

    Each snapshot is compared with the market's previous one, however long ago that is.  A day
    without rows of a market is no snapshot of it, and the first one has nothing to compare with.
    """
    # one small row per market and day
    by_day = Window.partitionBy("market").orderBy("snapshot_date")
    taken = (snapshots.select("market", "snapshot_date").distinct()
             .withColumns({"before": F.lag("snapshot_date").over(by_day), "after": F.lead("snapshot_date").over(by_day)}))
    by_search = Window.partitionBy("market", "chat_id", "request").orderBy("snapshot_date")
    seen = (search_states(snapshots, markets).join(taken, ["market", "snapshot_date"])
            .withColumns({"was": F.when(F.lag("snapshot_date").over(by_search) == F.col("before"), F.lag("active").over(by_search)),
                          "stays": F.coalesce(F.lead("snapshot_date").over(by_search) == F.col("after"), F.lit(False))}))

    def count(condition, name):
        return F.count(F.when(condition, 1)).alias(name)

    active, was = F.col("active"), F.col("was")
    present = seen.groupBy("market", "snapshot_date").agg(
        count(active, "active"), count(active & was.isNull(), "added"), count(active & ~was, "resumed"), count(~active & was, "paused"))
    gone = seen.filter(active & ~F.col("stays")).groupBy("market", F.col("after").alias("snapshot_date")).agg(F.count("*").alias("dropped"))
    return (taken.filter("before is not null").select("market", "snapshot_date")
            .join(present, ["market", "snapshot_date"], "left").join(gone, ["market", "snapshot_date"], "left")
            .select("market", "snapshot_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("active", "added", "resumed", "paused", "dropped")]))


# Equivalent SQL over tables ``request_files`` and ``markets``, for tests.
SCAN_REQUEST_FILES_SQL = """
SELECT f.path, f.market, regexp_replace(f.text, '[\\r\\n]', '', 'g') AS text
FROM request_files f JOIN markets m ON f.market = m.market
WHERE regexp_extract(f.path, '([^/]*)/[^/]*$', 1) = m.request_dir AND f.path LIKE '%.json'
"""
