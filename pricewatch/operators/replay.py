"""Replays of the observation archive: the change log polling would have written.

Polling every run in order from an empty store logs a good in a run when it
is first priced or its price differs from its previous priced run.  That is
computed here in one pass:

1. each (market, good_id, run_id) is reduced to one row - lowest price, then
   title (nulls last), then url - by an aggregation with map-side partial
   aggregation, so a good seen by thousands of chats costs one row per run
   before anything is shuffled;
2. per good, ``lag`` over runs keeps the runs whose price changed, and a
   second window over the kept rows gives the previous logged price and the
   mean of all earlier logged prices.

After step 1 a good has at most one row per run, so the window partitions
are bounded by the number of runs however hot the good is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch import KEY
from pricewatch.operators.history import priced
from pricewatch.operators.skew import salted_join
from pricewatch.schemas import CHANGE_LOG_COLUMNS

RUN_KEY = ["market", "good_id", "run_id"]


def run_choice_order():
    """Struct whose minimum is the chosen row of a good in a run."""
    return F.struct(F.col("price_from"), F.col("title").isNull().alias("_title_null"),
                    F.col("title"), F.col("url"), F.col("load_date"), F.col("load_time"))


def reduce_runs(observations: DataFrame) -> DataFrame:
    """One priced row per (market, good_id, run_id), with ``n_rows`` behind it."""
    return (observations.filter(priced())
            .groupBy(*RUN_KEY)
            .agg(F.min(run_choice_order()).alias("_c"), F.count(F.lit(1)).alias("n_rows"))
            .select(*RUN_KEY, "_c.price_from", "_c.title", "_c.url", "_c.load_date",
                    "_c.load_time", "n_rows"))


def change_log(reduced: DataFrame) -> DataFrame:
    """Logged runs of reduced rows, with previous price and prior average."""
    by_run = Window.partitionBy(*KEY).orderBy("run_id")
    logged = (reduced.withColumn("_prev", F.lag("price_from").over(by_run))
              .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("price_from"))))
    earlier = by_run.rowsBetween(Window.unboundedPreceding, -1)
    return logged.select(
        "market", "run_id", "good_id",
        F.lag("price_from").over(by_run).alias("price_from"),
        F.col("price_from").alias("price_to"),
        F.avg("price_from").over(earlier).cast("int").alias("avg_price"),
        "title", "url", "load_date", "load_time")


def replay_runs(observations: DataFrame) -> DataFrame:
    """The change log of polling every run in order, from an empty store."""
    return change_log(reduce_runs(observations)).select(*CHANGE_LOG_COLUMNS)


def is_significant_move(pct: float = 5.0, avg_ratio: float = 0.95):
    move = (F.lit(100.0) / F.col("price_from")) * (F.col("price_from") - F.col("price_to"))
    return (F.col("price_from").isNull() | (move <= -pct) | (move >= pct)
            | (F.col("avg_price") * F.lit(float(avg_ratio)) > F.col("price_to")))


def alerts_from_log(log: DataFrame, chats: DataFrame, pct: float = 5.0,
                    avg_ratio: float = 0.95, chat_rows: DataFrame | None = None, keep=()) -> DataFrame:
    """Significant logged rows, once per distinct chat that saw the good priced in that run.

    ``chats`` has (market, good_id, run_id, chat_id).  The join is on the run
    key; a hot good's chat side is the large one, so it is salted.  When
    ``chats`` is a distinct of ``chat_rows``, hot keys are counted on
    ``chat_rows`` so the distinct is computed once.  ``keep`` names further
    columns of ``log`` to return.
    """
    sig = log.filter(is_significant_move(pct, avg_ratio)).select(
        *RUN_KEY, "price_from", "price_to", "avg_price", *keep)
    return (salted_join(chats, sig, RUN_KEY, "inner", spread=["chat_id"], count_from=chat_rows)
            .select("market", "run_id", "chat_id", "good_id", "price_from", "price_to", "avg_price", *keep))


def priced_chats(observations: DataFrame) -> DataFrame:
    """Distinct (market, good_id, run_id, chat_id) of priced observations."""
    return observations.filter(priced()).select(*RUN_KEY, "chat_id").distinct()


def replay_alerts(observations: DataFrame) -> DataFrame:
    """Backtest: for every run, which chats would have been alerted about which goods."""
    return alerts_from_log(replay_runs(observations), priced_chats(observations),
                           chat_rows=observations.filter(priced()).select(*RUN_KEY))


def store_rows(log: DataFrame) -> DataFrame:
    """History-store rows of a change log: the logged price becomes ``price_from``."""
    return log.select("market", "good_id", "title", F.col("price_to").alias("price_from"),
                      "url", "load_date", "load_time")


def daily_change_counts(log: DataFrame) -> DataFrame:
    """Per (market, load_date): logged rows, new goods, falls and rises."""
    return log.groupBy("market", "load_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("price_from").isNull(), 1)).alias("new_goods"),
        F.count(F.when(F.col("price_to") < F.col("price_from"), 1)).alias("falls"),
        F.count(F.when(F.col("price_to") > F.col("price_from"), 1)).alias("rises"))


def approx_move_quantiles(log: DataFrame, qs=(0.1, 0.25, 0.5, 0.75, 0.9),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of recorded percentage moves per market (rank error 1/accuracy)."""
    move = (F.lit(100.0) / F.col("price_from")) * (F.col("price_from") - F.col("price_to"))
    per_market = (log.filter(F.col("price_from").isNotNull()).groupBy("market")
                  .agg(F.percentile_approx(move, list(qs), accuracy).alias("_v")))
    q = F.array(*[F.lit(float(x)) for x in qs])
    return (per_market.select("market", F.explode(F.arrays_zip(q.alias("q"), F.col("_v").alias("value"))).alias("_z"))
            .select("market", F.col("_z.q").alias("q"), F.col("_z.value").alias("value")))


def late_observations(observations: DataFrame) -> DataFrame:
    """Rows that arrived after a later run of the same good had already arrived.

    Per good and run the earliest arrival is taken first (an aggregation, so
    hot goods collapse map-side), then a window over runs in descending order
    gives the earliest arrival of any later run; rows are joined back on the
    run key (salted, since a hot good's rows are many) and compared.
    """
    first_seen = (observations.groupBy(*RUN_KEY)
                  .agg(F.min("ingested_at").alias("_first")))
    later = (Window.partitionBy(*KEY).orderBy(F.col("run_id").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    bound = first_seen.select(*RUN_KEY, F.min("_first").over(later).alias("_later_first"))
    rows = (salted_join(observations, bound, RUN_KEY, "inner")
            .filter(F.col("_later_first") < F.col("ingested_at")))
    lag = (F.unix_micros("ingested_at") - F.unix_micros("_later_first")) / 1000000
    return rows.select("market", "run_id", "chat_id", "good_id", "price_from", "ingested_at",
                       F.floor(lag).cast("bigint").alias("lag_seconds"))


# Equivalent SQL over a table ``observations``, for tests.
REPLAY_RUNS_SQL = """
WITH reduced AS (
  SELECT market, good_id, run_id, price_from, title, url, load_date, load_time FROM (
    SELECT *, row_number() OVER (PARTITION BY market, good_id, run_id
                                 ORDER BY price_from, title ASC NULLS LAST, url, load_date, load_time) AS rn
    FROM observations WHERE price_from <> 0) t WHERE rn = 1),
marked AS (SELECT *, lag(price_from) OVER (PARTITION BY market, good_id ORDER BY run_id) AS prev
           FROM reduced),
logged AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> price_from)
SELECT market, run_id, good_id,
       lag(price_from) OVER (PARTITION BY market, good_id ORDER BY run_id) AS price_from,
       price_from AS price_to,
       CAST(trunc(avg(price_from) OVER (PARTITION BY market, good_id ORDER BY run_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS INTEGER) AS avg_price,
       title, url, load_date, load_time
FROM logged
"""

REPLAY_ALERTS_SQL = f"""
WITH log AS ({REPLAY_RUNS_SQL}),
chats AS (SELECT DISTINCT market, good_id, run_id, chat_id FROM observations WHERE price_from <> 0)
SELECT l.market, l.run_id, c.chat_id, l.good_id, l.price_from, l.price_to, l.avg_price
FROM log l JOIN chats c ON l.market = c.market AND l.good_id = c.good_id AND l.run_id = c.run_id
WHERE l.price_from IS NULL
   OR (CAST(100 AS DOUBLE) / l.price_from) * (l.price_from - l.price_to) <= -5
   OR (CAST(100 AS DOUBLE) / l.price_from) * (l.price_from - l.price_to) >= 5
   OR l.avg_price * CAST(0.95 AS DOUBLE) > l.price_to
"""

DAILY_CHANGE_COUNTS_SQL = f"""
SELECT market, load_date, count(*) AS changes,
       count(*) FILTER (WHERE price_from IS NULL) AS new_goods,
       count(*) FILTER (WHERE price_to < price_from) AS falls,
       count(*) FILTER (WHERE price_to > price_from) AS rises
FROM ({REPLAY_RUNS_SQL}) l GROUP BY market, load_date
"""

BACKFILL_HISTORY_SQL = f"""
SELECT market, good_id, title, price_to AS price_from, url, load_date, load_time
FROM ({REPLAY_RUNS_SQL}) l
"""

LATE_OBSERVATIONS_SQL = """
WITH first_seen AS (SELECT market, good_id, run_id, min(ingested_at) AS first_in
                    FROM observations GROUP BY market, good_id, run_id),
bound AS (SELECT market, good_id, run_id,
                 min(first_in) OVER (PARTITION BY market, good_id ORDER BY run_id DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_first
          FROM first_seen)
SELECT o.market, o.run_id, o.chat_id, o.good_id, o.price_from, o.ingested_at,
       CAST((epoch_us(o.ingested_at) - epoch_us(b.later_first)) // 1000000 AS BIGINT) AS lag_seconds
FROM observations o JOIN bound b ON o.market = b.market AND o.good_id = b.good_id AND o.run_id = b.run_id
WHERE b.later_first < o.ingested_at
"""


def price_volatility(log: DataFrame) -> DataFrame:
    """Per good: logged runs, price moves, and its largest fall and rise in percent (null if it never fell or rose).

    A percentage needs two prices above 0; other moves only count as moves.

    Goods that move often or far flood their subscribers with alerts; this
    ranks them over the whole archive.  Only goods with at least one move
    (a logged run after the first) appear.
    """
    move = F.when((F.col("price_from") > 0) & (F.col("price_to") > 0),
                  (F.lit(100.0) / F.col("price_from")) * (F.col("price_from") - F.col("price_to")))
    return (log.groupBy(*KEY).agg(
                F.count(F.lit(1)).alias("logged"),
                F.count("price_from").alias("moves"),
                F.max(F.when(move > 0, move)).alias("max_fall_pct"),
                F.max(F.when(move < 0, -move)).alias("max_rise_pct"))
            .filter(F.col("moves") > 0))


def chat_daily_alerts(log: DataFrame, chats: DataFrame, chat_rows: DataFrame | None = None) -> DataFrame:
    """Backtest alerts per chat and local day: alerts, distinct goods and new goods.

    Sizes a daily digest per subscriber and shows which chats would be
    flooded on busy days.
    """
    alerts = alerts_from_log(log, chats, chat_rows=chat_rows, keep=["load_date"])
    return alerts.groupBy("market", "chat_id", "load_date").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("good_id").alias("goods"),
        F.count(F.when(F.col("price_from").isNull(), 1)).alias("new_goods"))


PRICE_VOLATILITY_SQL = f"""
SELECT market, good_id, count(*) AS logged, count(price_from) AS moves,
       max((CAST(100 AS DOUBLE) / price_from) * (price_from - price_to)) FILTER (WHERE price_to < price_from AND price_to > 0) AS max_fall_pct,
       max(-((CAST(100 AS DOUBLE) / price_from) * (price_from - price_to))) FILTER (WHERE price_to > price_from AND price_from > 0) AS max_rise_pct
FROM ({REPLAY_RUNS_SQL}) l GROUP BY market, good_id HAVING count(price_from) > 0
"""

CHAT_DAILY_ALERTS_SQL = f"""
WITH log AS ({REPLAY_RUNS_SQL}), alerts AS ({REPLAY_ALERTS_SQL})
SELECT a.market, a.chat_id, l.load_date, count(*) AS alerts, count(DISTINCT a.good_id) AS goods,
       count(*) FILTER (WHERE a.price_from IS NULL) AS new_goods
FROM alerts a JOIN log l ON a.market = l.market AND a.good_id = l.good_id AND a.run_id = l.run_id
GROUP BY a.market, a.chat_id, l.load_date
"""

CHAT_DIGEST_SQL = f"""
WITH log AS ({REPLAY_RUNS_SQL}), alerts AS ({REPLAY_ALERTS_SQL}),
entries AS (
  SELECT a.chat_id, l.load_date, a.market, a.good_id, count(*) AS alerts,
         coalesce(first(a.price_from ORDER BY a.run_id), 0) AS old, last(a.price_to ORDER BY a.run_id) AS new,
         last(coalesce(l.title, 'null') ORDER BY a.run_id) AS title, last(l.url ORDER BY a.run_id) AS url
  FROM alerts a JOIN log l ON a.market = l.market AND a.good_id = l.good_id AND a.run_id = l.run_id
  GROUP BY a.chat_id, l.load_date, a.market, a.good_id),
digests AS (
  SELECT chat_id, load_date, CAST(sum(alerts) AS BIGINT) AS alerts, count(*) AS goods,
         replace(string_agg('<b>' || title || '</b>' || chr(10) || ' <s>' || old || ' руб</s>  →  ' || new || ' руб' || chr(10) || url,
                            chr(10) || chr(10) ORDER BY old - new DESC, market, good_id), '"', '''''') AS text
  FROM entries GROUP BY chat_id, load_date)
SELECT *, CAST(json_object('chat_id', chat_id, 'text', text, 'parse_mode', 'html', 'disable_notification', false) AS VARCHAR) AS payload
FROM digests
"""
