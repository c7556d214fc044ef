"""Monitoring reports over runs, the history store and the archive.

Top-k reports rank with ``row_number() <= k`` per market: Spark plans that as
a partial per-task group limit before the shuffle, so each task sends at most
k rows per market and no task ever holds a whole market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch import KEY
from pricewatch.operators.history import priced


def run_summary(changes: DataFrame, counts: DataFrame, pct: float = 5.0,
                avg_ratio: float = 0.95) -> DataFrame:
    """One line per market: hits, changes, new goods, falls, rises, alerts, outbox size.

    Everything after the hit counts comes from one aggregation over the change
    rows: an alert is a change passing the significance rule, and the outbox
    holds one message per chat and good among the alerts.
    """
    from pricewatch.operators.alerts import alert_records, is_significant
    rows = alert_records(changes.withColumn("_new", F.col("price_from").isNull()))
    sig = is_significant(pct, avg_ratio)
    perc = F.col("price_diff_perc")
    per_market = rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("_new"), 1)).alias("new_goods"),
        F.count(F.when(perc >= pct, 1)).alias("falls"),
        F.count(F.when(perc <= -pct, 1)).alias("rises"),
        F.count(F.when(sig, 1)).alias("alerts"),
        F.countDistinct(F.when(sig, F.struct("chat_id", "good_id"))).alias("outbox"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (counts.join(per_market, "market", "left")
            .select("market", "run_id", F.col("new_rows").alias("hits"), z("changes"), z("new_goods"),
                    z("falls"), z("rises"), z("alerts"), z("outbox")))


def top_k_per_market(df: DataFrame, order, k: int) -> DataFrame:
    w = Window.partitionBy("market").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def new_goods(changes: DataFrame) -> DataFrame:
    """Goods reported for the first time: lowest price and number of chats."""
    return (changes.filter(F.col("price_from").isNull()).groupBy(*KEY)
            .agg(F.min("price_to").alias("price_to"), F.countDistinct("chat_id").alias("chats")))


def repeated_chat_goods(hits: DataFrame) -> DataFrame:
    """(market, chat, good) hit more than once by priced hits of a run."""
    return (hits.filter(priced()).groupBy("market", "chat_id", "good_id")
            .agg(F.count(F.lit(1)).alias("hits")).filter("hits > 1"))


def shared_goods(hits: DataFrame) -> DataFrame:
    """Priced goods of a run seen by two or more chats."""
    return (hits.filter(priced()).groupBy(*KEY)
            .agg(F.countDistinct("chat_id").alias("chats")).filter("chats >= 2"))


def alerts_per_chat(outbox: DataFrame) -> DataFrame:
    """Messages per (market, run, chat) of outbox rows, with the run's silent flag."""
    return (outbox.groupBy("market", "run_id", "chat_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("silent").alias("silent")))


def top_price_drops(changes: DataFrame, k: int = 20) -> DataFrame:
    """The k goods per market with the largest percentage fall (rises count as negative)."""
    best = (changes.filter(F.col("price_from").isNotNull()).groupBy(*KEY)
            .agg(F.max(F.struct("price_diff_perc", "price_from", "price_to")).alias("_b"))
            .select(*KEY, "_b.price_diff_perc", "_b.price_from", "_b.price_to"))
    ranked = top_k_per_market(best, [F.col("price_diff_perc").desc(), F.col("good_id").asc()], k)
    return ranked.select("market", F.col("rank").cast("int").alias("rank"), "good_id",
                         "price_from", "price_to", "price_diff_perc")


def silent_bargains(deltas: DataFrame, avg_ratio: float = 0.95) -> DataFrame:
    """Unchanged prices well below average, which never alert."""
    cond = ((F.col("new_price") == F.col("old_price"))
            & (F.col("avg_price") * F.lit(float(avg_ratio)) > F.col("new_price")))
    return (deltas.filter(cond)
            .select(*KEY, F.col("new_price").alias("price"), "avg_price").distinct())


def history_quality(history: DataFrame) -> DataFrame:
    """Per market: rows, unusable prices, repeated rows, conflicting stamps, missing stamps.

    The store is scanned once: rows are first counted per distinct row (map-side
    combined), and both the per-market counts and the stamp conflicts are
    computed from that reduced table.
    """
    cols = history.columns
    distinct_rows = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    p, n = F.col("price_from"), F.col("_n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    counts = distinct_rows.groupBy("market").agg(
        F.sum(n).alias("rows"),
        rows_where(p == 0).alias("zero_price"),
        rows_where(p.isNull()).alias("null_price"),
        rows_where(p < 0).alias("negative_price"),
        F.sum(n - 1).alias("repeated_rows"),
        rows_where(F.col("load_date").isNull() | F.col("load_time").isNull()).alias("missing_stamp"))
    stamp = ["market", "good_id", "load_date", "load_time"]
    conflicts = (distinct_rows.filter(F.col("good_id").isNotNull() & F.col("load_date").isNotNull()
                                      & F.col("load_time").isNotNull())
                 .groupBy(*stamp).agg(F.countDistinct("price_from").alias("_prices"))
                 .filter("_prices >= 2").groupBy("market").agg(F.count(F.lit(1)).alias("conflicts")))
    big = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (counts.join(conflicts, "market", "left")
            .select("market", big("rows"), big("zero_price"), big("null_price"), big("negative_price"),
                    big("repeated_rows"), big("conflicts"), big("missing_stamp")))


def top_watched_goods(observations: DataFrame, k: int = 20) -> DataFrame:
    """The k goods per market followed by the most distinct chats."""
    chats = (observations.filter(priced()).groupBy(*KEY)
             .agg(F.countDistinct("chat_id").alias("chats")))
    ranked = top_k_per_market(chats, [F.col("chats").desc(), F.col("good_id").asc()], k)
    return ranked.select("market", F.col("rank").cast("int").alias("rank"), "good_id", "chats")


def approx_distinct_goods(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct priced goods per market and run."""
    return (observations.filter(priced()).groupBy("market", "run_id")
            .agg(F.approx_count_distinct("good_id", rsd).cast("double").alias("goods_est")))


def approx_chat_reach(observations: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimate of distinct chats that saw each priced good; the sketch of a rarely seen good stays small."""
    return (observations.filter(priced()).groupBy(*KEY)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("chat_id", log_buckets)).cast("double").alias("chats_est")))


def _changes_sql():
    from pricewatch.operators.changes import PRICE_CHANGES_SQL
    return PRICE_CHANGES_SQL


_RUN_HITS = """
WITH run_choice AS (SELECT market, max(run_id) AS run_id FROM observations GROUP BY market),
hits AS (SELECT o.* FROM observations o JOIN run_choice r ON o.market = r.market AND o.run_id = r.run_id
         WHERE o.price_from <> 0)
"""

NEW_GOODS_SQL = f"""
SELECT market, good_id, min(price_to) AS price_to, count(DISTINCT chat_id) AS chats
FROM ({_changes_sql()}) c WHERE price_from IS NULL GROUP BY market, good_id
"""

REPEATED_CHAT_GOODS_SQL = _RUN_HITS + """
SELECT market, chat_id, good_id, count(*) AS hits FROM hits
GROUP BY market, chat_id, good_id HAVING count(*) > 1
"""

SHARED_GOODS_SQL = _RUN_HITS + """
SELECT market, good_id, count(DISTINCT chat_id) AS chats FROM hits
GROUP BY market, good_id HAVING count(DISTINCT chat_id) >= 2
"""

TOP_PRICE_DROPS_SQL = f"""
SELECT market, CAST(rnk AS INTEGER) AS rank, good_id, price_from, price_to, price_diff_perc FROM (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY price_diff_perc DESC, good_id) AS rnk
  FROM (SELECT market, good_id, price_from, price_to, price_diff_perc FROM (
          SELECT *, row_number() OVER (PARTITION BY market, good_id
                                       ORDER BY price_diff_perc DESC, price_from DESC, price_to DESC) AS r
          FROM ({_changes_sql()}) c WHERE price_from IS NOT NULL) t WHERE r = 1) b) x
WHERE rnk <= 20
"""


def _silent_bargains_sql():
    from pricewatch.operators.changes import PRICE_DELTAS_SQL
    return f"""
SELECT DISTINCT market, good_id, new_price AS price, avg_price FROM ({PRICE_DELTAS_SQL}) d
WHERE new_price = old_price AND avg_price * CAST(0.95 AS DOUBLE) > new_price
"""


SILENT_BARGAINS_SQL = _silent_bargains_sql()

HISTORY_QUALITY_SQL = """
WITH c AS (SELECT market, count(*) AS n,
                  count(*) FILTER (WHERE price_from = 0) AS zero_price,
                  count(*) FILTER (WHERE price_from IS NULL) AS null_price,
                  count(*) FILTER (WHERE price_from < 0) AS negative_price,
                  count(*) FILTER (WHERE load_date IS NULL OR load_time IS NULL) AS missing_stamp
           FROM price_history GROUP BY market),
d AS (SELECT market, count(*) AS n FROM (SELECT DISTINCT * FROM price_history) x GROUP BY market),
k AS (SELECT market, count(*) AS conflicts FROM (
        SELECT market, good_id, load_date, load_time FROM price_history
        WHERE good_id IS NOT NULL AND load_date IS NOT NULL AND load_time IS NOT NULL
        GROUP BY market, good_id, load_date, load_time HAVING count(DISTINCT price_from) >= 2) y
      GROUP BY market)
SELECT c.market, c.n AS "rows", c.zero_price, c.null_price, c.negative_price,
       c.n - d.n AS repeated_rows, coalesce(k.conflicts, 0) AS conflicts, c.missing_stamp
FROM c JOIN d ON c.market = d.market LEFT JOIN k ON c.market = k.market
"""

TOP_WATCHED_GOODS_SQL = """
SELECT market, CAST(rnk AS INTEGER) AS rank, good_id, chats FROM (
  SELECT market, good_id, chats,
         row_number() OVER (PARTITION BY market ORDER BY chats DESC, good_id) AS rnk
  FROM (SELECT market, good_id, count(DISTINCT chat_id) AS chats FROM observations
        WHERE price_from <> 0 GROUP BY market, good_id) g) t
WHERE rnk <= 20
"""
