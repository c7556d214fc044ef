"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(),
                     T.DoubleType(), T.BooleanType(), T.TimestampType())


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MARKETS = struct(("market", S), ("layout", S), ("request_dir", S), ("store_name", S),
                 ("product_url_template", S), ("time_zone", S))
POLL_RUNS = struct(("market", S), ("run_id", I), ("started_at", TS))
REQUEST_FILES = struct(("path", S), ("market", S), ("text", S))
RESPONSES = struct(("market", S), ("run_id", I), ("request", S), ("status", I),
                   ("body", S), ("fetched_at", TS))
REQUEST_SNAPSHOTS = struct(("market", S), ("snapshot_date", S), ("path", S), ("text", S))
HISTORY = struct(("good_id", S), ("market", S), ("title", S), ("price_from", I),
                 ("url", S), ("load_date", S), ("load_time", S))
OBSERVATIONS = struct(("market", S), ("run_id", I), ("chat_id", S), ("good_id", S),
                      ("title", S), ("price_from", I), ("url", S), ("load_date", S),
                      ("load_time", S), ("ingested_at", TS))

TABLES = {
    "markets": MARKETS,
    "poll_runs": POLL_RUNS,
    "request_files": REQUEST_FILES,
    "responses": RESPONSES,
    "price_history": HISTORY,
    "observations": OBSERVATIONS,
    "later_responses": RESPONSES,
    "request_snapshots": REQUEST_SNAPSHOTS,
}

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
# The same columns, market first, as the store-building jobs return them.
STORE_ROW_COLUMNS = ["market", "good_id", "title", "price_from", "url", "load_date", "load_time"]

# One good as a search answer lists it.
GOOD = struct(("good_id", S), ("title", S), ("price_from", I), ("url", S))

CHANGE_COLUMNS = ["market", "good_id", "title", "price_from", "price_to", "price_diff_rur",
                  "price_diff_perc", "avg_price", "price_diff_avg", "url", "chat_id"]

CHANGE_LOG = struct(("market", S), ("run_id", I), ("good_id", S), ("price_from", I),
                    ("price_to", I), ("avg_price", I), ("title", S), ("url", S),
                    ("load_date", S), ("load_time", S))
CHANGE_LOG_COLUMNS = [f.name for f in CHANGE_LOG.fields]
