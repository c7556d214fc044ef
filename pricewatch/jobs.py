"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as Parquet datasets
(``markets``, ``poll_runs``, ``request_files``, ``responses``,
``price_history``, ``observations``).  Jobs that look at one polling run use
each market's latest run in the table they read; the operators they call take
an explicit ``run`` for other runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewatch.operators import alerts as A
from pricewatch.operators import changes as C
from pricewatch.operators import extract as X
from pricewatch.operators import forecast
from pricewatch.operators import history as H
from pricewatch.operators import market_watch as W
from pricewatch.operators import offers, polling, price_series
from pricewatch.operators import replay as P
from pricewatch.operators import reports as Q
from pricewatch.operators import responses as R
from pricewatch.operators import snapshot as N
from pricewatch.operators import subscriptions as U
from pricewatch.operators.runs import chosen_runs, in_run
from pricewatch.plans import ingest as I
from pricewatch.plans import monitor as M
from pricewatch.plans import replay as PR
from pricewatch.schemas import HISTORY, RESPONSES, STORE_ROW_COLUMNS
from pricewatch.session import configure, fresh_dir
from pricewatch.sources import outbox as O
from pricewatch.sources.history_store import HistoryStore, run_stamps
from pricewatch.sources.baseline_store import BaselineStore
from pricewatch.sources.tables import Tables, table_stream
from pricewatch.streaming.changes import StreamingChangeLog, observation_stream
from pricewatch.streaming.snapshot import StreamingSnapshot


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, tables_dir)


def _run_hits(t: Tables, run=None) -> DataFrame:
    """Observation hits of one run per market (unpriced ones included)."""
    return in_run(t.observations, run).select(*C.HIT_COLUMNS)


def _run_changes(t: Tables, run=None) -> DataFrame:
    return C.price_changes(_run_hits(t, run), t.price_history)


# -- history ---------------------------------------------------------------

def scan_history(spark, tables_dir):
    """The price-history store with declared types, every row kept."""
    return _tables(spark, tables_dir).price_history


def drop_unpriced(spark, tables_dir):
    """History rows with a usable price (not null, not 0)."""
    return H.drop_unpriced(_tables(spark, tables_dir).price_history)


def history_for_snapshot(spark, tables_dir):
    """History rows of the goods seen in the latest run, at any price."""
    t = _tables(spark, tables_dir)
    return H.history_for_snapshot(t.price_history, _run_hits(t))


def average_price(spark, tables_dir):
    """Each stored good's mean price, truncated toward zero."""
    return H.average_price(_tables(spark, tables_dir).price_history)


def latest_values(spark, tables_dir):
    """Each stored good's newest title and price with a repeatable tie-break."""
    return H.latest_values(_tables(spark, tables_dir).price_history)


def price_baseline(spark, tables_dir):
    """Each stored good's baseline, once per stored URL."""
    return H.price_baseline(_tables(spark, tables_dir).price_history)


def multi_url_goods(spark, tables_dir):
    """Stored goods with several URLs, whose changes repeat once per URL."""
    return H.multi_url_goods(_tables(spark, tables_dir).price_history)


# -- one run's changes -----------------------------------------------------

def compare_prices(spark, tables_dir):
    """The latest run's priced hits against stored baselines, full outer match."""
    t = _tables(spark, tables_dir)
    return C.compare_prices(_run_hits(t), t.price_history, how="full").select(
        "market", "good_id", "chat_id", "new_title", "new_price", "new_url",
        "old_title", "old_price", "old_url", "avg_price")


def price_deltas(spark, tables_dir):
    """Differences of every compared row, changed or not."""
    t = _tables(spark, tables_dir)
    return C.price_deltas(C.compare_prices(_run_hits(t), t.price_history, how="full")).select(
        "market", "good_id", "chat_id", "old_price", "new_price", "avg_price",
        "price_diff_rur", "price_diff_perc", "price_diff_avg")


def price_changes(spark, tables_dir):
    """New goods and moved prices of the latest run, once per subscriber hit."""
    return _run_changes(_tables(spark, tables_dir)).drop("run_id")


def run_counts(spark, tables_dir):
    """Per market: priced hits of the latest run and baseline rows compared."""
    t = _tables(spark, tables_dir)
    return C.run_counts(_run_hits(t), t.price_history)


def preview(spark, tables_dir):
    """First page (55 rows) of the latest run's changes in a fixed order."""
    return C.preview(_run_changes(_tables(spark, tables_dir)).drop("run_id"), 55)


# -- alerts ----------------------------------------------------------------

def significant_alerts(spark, tables_dir):
    """Alert records of the latest run worth a message."""
    ch = _run_changes(_tables(spark, tables_dir))
    return A.significant_alerts(A.alert_records(ch)).drop("run_id")


def classify_moves(spark, tables_dir):
    """Direction, big-move and average labels of each significant alert."""
    ch = _run_changes(_tables(spark, tables_dir))
    return A.classify_moves(A.significant_alerts(A.alert_records(ch))).select(
        "market", "chat_id", "good_id", "price_to", "direction", "size", "avg_note")


def render_message(spark, tables_dir):
    """The HTML alert text of every change of the latest run."""
    ch = _run_changes(_tables(spark, tables_dir))
    return A.with_text(A.alert_records(ch)).select(
        "market", "chat_id", "good_id", "price_to", "url", "text")


def quiet_hours(spark, tables_dir):
    """Whether each run's messages go out silently (22:00 to 08:59 local)."""
    t = _tables(spark, tables_dir)
    return A.run_info(t.poll_runs, t.markets).select("market", "run_id", "hour", "silent")


def load_stamp(spark, tables_dir):
    """The local date and time text each run writes into the history."""
    t = _tables(spark, tables_dir)
    return A.run_info(t.poll_runs, t.markets).select("market", "run_id", "load_date", "load_time")


def price_alerts(spark, tables_dir):
    """Send-ready payloads for the latest run's significant moves."""
    t = _tables(spark, tables_dir)
    return A.price_alerts(_run_changes(t), A.run_info(t.poll_runs, t.markets)).select(
        "market", "run_id", "chat_id", "good_id", "price_to", "silent", "text", "payload")



# -- saved searches --------------------------------------------------------

def _scanned(t: Tables) -> DataFrame:
    return U.scan_request_files(t.request_files, t.markets)


def scan_request_files(spark, tables_dir):
    """Saved-search files a run reads, each flattened to one line."""
    return _scanned(_tables(spark, tables_dir))


def validate_requests(spark, tables_dir):
    """Usability status of every saved-search file a run reads."""
    return U.validate_requests(_scanned(_tables(spark, tables_dir))).select("path", "market", "status")


def find_json_key(spark, tables_dir):
    """Each parseable file's chosen chatId (top level first, else first in the document)."""
    return U.find_json_key(_scanned(_tables(spark, tables_dir)))


def parse_subscriptions(spark, tables_dir):
    """Subscriber and canonical request of each active file."""
    return U.parse_subscriptions(U.validate_requests(_scanned(_tables(spark, tables_dir))))


def distinct_subscriptions(spark, tables_dir):
    """Distinct (market, chat, request) with the number of files behind each."""
    parsed = U.parse_subscriptions(U.validate_requests(_scanned(_tables(spark, tables_dir))))
    return U.distinct_subscriptions(parsed)


def load_subscriptions(spark, tables_dir):
    """Write the distinct subscriptions by market (unusable files set aside with
    their status) and return them."""
    t = _tables(spark, tables_dir)
    return I.load_subscriptions(t.request_files, t.markets, fresh_dir(spark, "subscriptions"))


def request_status_counts(spark, tables_dir):
    """Saved-search files per market and status, skipped files included."""
    t = _tables(spark, tables_dir)
    return U.request_status_counts(t.request_files, t.markets)


# -- captured answers ------------------------------------------------------

def canonical_request(spark, tables_dir):
    """Canonical form of each distinct captured request."""
    return R.canonical_requests(_tables(spark, tables_dir).responses)


def successful_responses(spark, tables_dir):
    """Captured answers with a 2xx status."""
    return X.successful_responses(_tables(spark, tables_dir).responses)


def response_errors(spark, tables_dir):
    """Captured answers that yield no goods, with the reason."""
    t = _tables(spark, tables_dir)
    return X.response_errors(t.responses, t.markets)


def stale_searches(spark, tables_dir):
    """Saved searches whose answers failed in their three or more latest runs, to warn their owners."""
    t = _tables(spark, tables_dir)
    subs = U.load_subscriptions(t.request_files, t.markets)[0]
    return X.stale_searches(t.responses.unionByName(t.later_responses), t.markets, subs)


def ingest_responses(spark, tables_dir):
    """Write one successful answer per market, run and canonical request (error
    answers stored apart) and return the answers."""
    return I.ingest_responses(_tables(spark, tables_dir).responses, fresh_dir(spark, "answers"))


def extract_items(spark, tables_dir):
    """Hits of answers in the items layout."""
    t = _tables(spark, tables_dir)
    return X.extract_goods(t.responses, t.markets, layouts=["items"])


def extract_products(spark, tables_dir):
    """Hits of answers in the products layout."""
    t = _tables(spark, tables_dir)
    return X.extract_goods(t.responses, t.markets, layouts=["products"])


def extract_goods(spark, tables_dir):
    """Hits of every successful answer, each with its market's layout."""
    t = _tables(spark, tables_dir)
    return X.extract_goods(t.responses, t.markets)


def attach_subscribers(spark, tables_dir):
    """Each run's chosen answer paired with every chat subscribed to its search."""
    t = _tables(spark, tables_dir)
    subs = U.load_subscriptions(t.request_files, t.markets)[0]
    return N.attach_subscribers(R.ingest_responses(t.responses), subs)


def flatten_goods(spark, tables_dir):
    """Subscribers' hits of every run, unpriced ones included."""
    t = _tables(spark, tables_dir)
    subs = U.load_subscriptions(t.request_files, t.markets)[0]
    return N.flatten_goods(R.ingest_responses(t.responses), subs, t.markets)


def _answer_hits(t: Tables, run=None) -> DataFrame:
    """Subscribers' hits (any price) of one run per market, from the captured answers."""
    subs = U.load_subscriptions(t.request_files, t.markets)[0]
    answers = R.ingest_responses(in_run(t.responses, run))
    return N.flatten_goods(answers, subs, t.markets)


def run_snapshot(spark, tables_dir):
    """Priced hits of each market's latest captured run."""
    return N.priced_hits(_answer_hits(_tables(spark, tables_dir)))


# -- run reports -----------------------------------------------------------

def new_goods(spark, tables_dir):
    """Goods the latest run reports for the first time."""
    return Q.new_goods(_run_changes(_tables(spark, tables_dir)))


def repeated_chat_goods(spark, tables_dir):
    """Chat and good pairs hit more than once in the latest run."""
    return Q.repeated_chat_goods(_run_hits(_tables(spark, tables_dir)))


def shared_goods(spark, tables_dir):
    """Priced goods of the latest run seen by several chats."""
    return Q.shared_goods(_run_hits(_tables(spark, tables_dir)))


def top_price_drops(spark, tables_dir):
    """The twenty largest percentage falls of the latest run per market."""
    return Q.top_price_drops(_run_changes(_tables(spark, tables_dir)), 20)


def silent_bargains(spark, tables_dir):
    """Unchanged prices well below average in the latest run, which never alert."""
    t = _tables(spark, tables_dir)
    return Q.silent_bargains(C.price_deltas(C.compare_prices(_run_hits(t), t.price_history, "inner")))


def _outbox_rows(t: Tables) -> DataFrame:
    return O.outbox_rows(A.price_alerts(_run_changes(t), A.run_info(t.poll_runs, t.markets)))


def alerts_per_chat(spark, tables_dir):
    """Messages each chat gets from the latest run, with its silent flag."""
    return Q.alerts_per_chat(_outbox_rows(_tables(spark, tables_dir)))


def history_rows(spark, tables_dir):
    """The latest run's changes shaped as history rows with the run's local stamp."""
    t = _tables(spark, tables_dir)
    return M.history_rows(_run_changes(t), A.run_info(t.poll_runs, t.markets)).select(
        "market", "good_id", "title", "price_from", "url", "load_date", "load_time")


def run_summary(spark, tables_dir):
    """One monitoring line per market for the latest run."""
    t = _tables(spark, tables_dir)
    hits = _run_hits(t)
    return Q.run_summary(C.price_changes(hits, t.price_history), C.run_counts(hits, t.price_history))


# -- store and outbox writes -----------------------------------------------

def record_history(spark, tables_dir):
    """Append the latest run's rows to a store over the history; return the rows it stores."""
    t = _tables(spark, tables_dir)
    store = HistoryStore(spark, fresh_dir(spark, "history"),
                         read_paths=[f"{tables_dir.rstrip('/')}/price_history.parquet"])
    runs = chosen_runs(t.observations)
    info = A.run_info(t.poll_runs, t.markets)
    rows = M.record_rows(_run_changes(t, runs), info)
    store.append_new(rows, run_stamps(info, runs))
    return rows.select(*STORE_ROW_COLUMNS)


def write_outbox(spark, tables_dir):
    """Write the latest run's outbox partition and read it back."""
    t = _tables(spark, tables_dir)
    path = fresh_dir(spark, "outbox")
    runs = spark.createDataFrame(sorted(chosen_runs(t.observations).items()), "market string, run_id int")
    O.write_outbox(_outbox_rows(t), path, runs)
    return O.read_outbox(spark, path)


def monitor_run(spark, tables_dir):
    """One whole polling run at level 0 (changes only) for each market's latest run."""
    t = _tables(spark, tables_dir)
    store = HistoryStore(spark, fresh_dir(spark, "history"),
                         read_paths=[f"{tables_dir.rstrip('/')}/price_history.parquet"])
    job = M.MonitorRun(spark, store, fresh_dir(spark, "runs"), fresh_dir(spark, "outbox"))
    return job.run(t.markets, t.poll_runs, t.request_files, t.responses, level=0)


# -- archive replays -------------------------------------------------------

def replay_runs(spark, tables_dir):
    """The change log of polling every archived run in order from an empty store."""
    return P.replay_runs(_tables(spark, tables_dir).observations)


def replay_alerts(spark, tables_dir):
    """Backtest: chats that would have been alerted, per run and good."""
    return P.replay_alerts(_tables(spark, tables_dir).observations)


def daily_change_counts(spark, tables_dir):
    """Daily counts of logged changes, new goods, falls and rises per market."""
    return P.daily_change_counts(P.replay_runs(_tables(spark, tables_dir).observations))


def approx_move_quantiles(spark, tables_dir):
    """Approximate quantiles of recorded percentage moves per market."""
    return P.approx_move_quantiles(P.replay_runs(_tables(spark, tables_dir).observations))


def late_observations(spark, tables_dir):
    """Observations that arrived after a later run of the same good."""
    return P.late_observations(_tables(spark, tables_dir).observations)


def backfill_history(spark, tables_dir):
    """Rebuild a history store from the archive and read it back."""
    t = _tables(spark, tables_dir)
    return PR.backfill_history(t.observations, fresh_dir(spark, "backfill"))


def loop_replay_runs(spark, tables_dir):
    """Poll every archived run in order against a store that starts empty."""
    t = _tables(spark, tables_dir)
    return PR.loop_replay_runs(spark, t.observations, fresh_dir(spark, "loop"))


def history_quality(spark, tables_dir):
    """Per market health of the history store."""
    return Q.history_quality(_tables(spark, tables_dir).price_history)


def top_watched_goods(spark, tables_dir):
    """The twenty goods per market followed by the most chats across the archive."""
    return Q.top_watched_goods(_tables(spark, tables_dir).observations, 20)


def approx_distinct_goods(spark, tables_dir):
    """Approximate distinct priced goods per market and run."""
    return Q.approx_distinct_goods(_tables(spark, tables_dir).observations)


def approx_chat_reach(spark, tables_dir):
    """Approximate distinct chats that saw each good across the archive."""
    return Q.approx_chat_reach(_tables(spark, tables_dir).observations)


# -- streams ---------------------------------------------------------------

def _table_file(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_price_changes(spark, tables_dir):
    """The replay change log produced incrementally from the observation stream."""
    _tables(spark, tables_dir)
    job = StreamingChangeLog(spark, fresh_dir(spark, "stream_changes"), with_alerts=False)
    job.run_available(observation_stream(spark, _table_file(tables_dir, "observations")))
    return job.change_log()


def stream_alerts(spark, tables_dir):
    """Backtest alerts produced incrementally from the streaming change log."""
    _tables(spark, tables_dir)
    job = StreamingChangeLog(spark, fresh_dir(spark, "stream_alerts"))
    job.run_available(observation_stream(spark, _table_file(tables_dir, "observations")), alerts=True)
    return job.alert_rows()


def stream_snapshot(spark, tables_dir):
    """Subscribers' priced hits kept current from the stream of captured answers."""
    t = _tables(spark, tables_dir)
    job = StreamingSnapshot(spark, fresh_dir(spark, "stream_snapshot"),
                            lambda: (t.markets, t.request_files))
    job.run_available(table_stream(spark, _table_file(tables_dir, "responses"), RESPONSES))
    return job.rows()


# -- archive reports -------------------------------------------------------

def price_volatility(spark, tables_dir):
    """Per good over the archive: price moves and the largest fall and rise."""
    return P.price_volatility(P.replay_runs(_tables(spark, tables_dir).observations))


def chat_daily_alerts(spark, tables_dir):
    """Backtest alerts per chat and day, to size digests and spot flooded chats."""
    obs = _tables(spark, tables_dir).observations
    return P.chat_daily_alerts(P.replay_runs(obs), P.priced_chats(obs),
                               chat_rows=obs.filter(H.priced()).select(*P.RUN_KEY))


def restock_alerts(spark, tables_dir):
    """Goods back in stock, per chat that saw them return; price alerts miss an unchanged price."""
    return W.restock_alerts(_tables(spark, tables_dir).observations)


def inflated_discounts(spark, tables_dir):
    """Price falls that only undo a rise of the last seven days (21 runs)."""
    obs = _tables(spark, tables_dir).observations
    return W.inflated_discounts(P.replay_runs(obs), W.lowest_prices(obs))


def price_index(spark, tables_dir):
    """Each market's price level from run to run, over goods seen in both."""
    return W.price_index(W.lowest_prices(_tables(spark, tables_dir).observations))


def repair_history(spark, tables_dir):
    """Write a clean copy of the history store, removed rows set apart with a reason, and return it."""
    return W.repair_history(_tables(spark, tables_dir).price_history, fresh_dir(spark, "repaired"))


def cross_market_offers(spark, tables_dir):
    """The same product on two marketplaces, by its title, and where it is cheaper."""
    return offers.cross_market_offers(_tables(spark, tables_dir).price_history)


def subscription_changes(spark, tables_dir):
    """Saved searches added, resumed, paused and dropped from one folder snapshot to the next."""
    t = _tables(spark, tables_dir)
    return U.subscription_changes(t.request_snapshots, t.markets)


def chat_digest(spark, tables_dir):
    """Each chat's backtest alerts of a day as one message, biggest falls first."""
    obs = _tables(spark, tables_dir).observations
    return A.chat_digest(P.alerts_from_log(P.replay_runs(obs), P.priced_chats(obs), keep=["load_date", "title", "url"],
                                           chat_rows=obs.filter(H.priced()).select(*P.RUN_KEY)))


def maintain_baseline(spark, tables_dir):
    """Merge the price history, read as a stream of appends, into a stored baseline and return it."""
    _tables(spark, tables_dir)
    baselines = BaselineStore(spark, fresh_dir(spark, "baselines"))
    baselines.follow(table_stream(spark, _table_file(tables_dir, "price_history"), HISTORY))
    return baselines.read()


def daily_prices(spark, tables_dir):
    """Every good's price on each calendar day, for price charts; the history only stores changes."""
    return price_series.daily_prices(_tables(spark, tables_dir).price_history)


def audit_history(spark, tables_dir):
    """Goods whose stored price disagrees with what a run saw: they alert falsely, or not at all."""
    t = _tables(spark, tables_dir)
    return price_series.audit_history(t.observations, t.price_history, A.run_info(t.poll_runs, t.markets))


def fall_forecast(spark, tables_dir):
    """How likely each good is to get 5% cheaper within nine runs, with a backtest nine runs ago."""
    obs = _tables(spark, tables_dir).observations
    return forecast.fall_forecast(W.lowest_prices(obs), obs.groupBy("market").agg(F.max("run_id").alias("run_id")))


def polling_plan(spark, tables_dir):
    """Few saved searches that together still see 95% of all prices, to send marketplaces fewer requests."""
    t = _tables(spark, tables_dir)
    return polling.polling_plan(t.responses, t.markets, U.load_subscriptions(t.request_files, t.markets)[0])
