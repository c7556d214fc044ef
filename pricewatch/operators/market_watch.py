"""Reports over the archive beyond single price moves: returns to stock, fake sales,
price levels and the repair of a damaged history store.

All start from one row per good and run, built by an aggregation with map-side
partial sums.  Windows over a good therefore hold one row per run at most,
however many chats follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch import KEY
from pricewatch.operators.history import load_key, priced
from pricewatch.operators.replay import REPLAY_RUNS_SQL, RUN_KEY, priced_chats
from pricewatch.operators.skew import salted_join
from pricewatch.schemas import STORE_ROW_COLUMNS


def by_run():
    """A good's runs in order."""
    return Window.partitionBy(*KEY).orderBy("run_id")


def lowest_prices(observations: DataFrame) -> DataFrame:
    """Each good's lowest price above 0 in each run (``price``)."""
    return observations.where("price_from > 0").groupBy(*RUN_KEY).agg(F.min("price_from").alias("price"))


def restock_alerts(observations: DataFrame) -> DataFrame:
    """Goods that are priced again after runs out of stock, once per chat that saw them return.

    Runs that did not see the good are passed over, and a good's first price is no return.
    """
    runs = observations.groupBy(*RUN_KEY).agg(F.min(F.when(priced(), F.col("price_from"))).alias("price_to"))
    placed = runs.withColumns({"_at": F.row_number().over(by_run()), "_next": F.lead("run_id").over(by_run())})
    returns = (placed.where("price_to is not null")
               .withColumns({"price_before": F.lag("price_to").over(by_run()), "out_since": F.lag("_next").over(by_run()),
                             "runs_out": (F.col("_at") - F.lag("_at").over(by_run()) - 1).cast("long")})
               .where("runs_out > 0").drop("_at", "_next"))
    return (salted_join(priced_chats(observations), returns, RUN_KEY, "inner", spread=["chat_id"],
                        count_from=observations.where(priced()).select(*RUN_KEY))
            .select("market", "run_id", "chat_id", "good_id", "price_before", "price_to", "out_since", "runs_out"))


def inflated_discounts(log: DataFrame, prices: DataFrame, runs: int = 21, pct: float = 5.0) -> DataFrame:
    """Price falls of ``pct`` percent or more to a price the good already had in the ``runs`` runs before.

    ``log`` is the replayed change log and ``prices`` the result of ``lowest_prices``.
    """
    move = (F.lit(100.0) / F.col("price_from")) * (F.col("price_from") - F.col("price_to"))
    falls = (log.where("price_from > 0 and price_to > 0")
             .select(*RUN_KEY, "price_from", "price_to", move.alias("price_diff_perc")).where(F.col("price_diff_perc") >= pct))
    lowest = F.min(F.struct("price", (-F.col("run_id")).alias("run"))).over(by_run().rangeBetween(-runs, -1))
    before = prices.withColumn("_low", lowest).select(*RUN_KEY, F.col("_low.price").alias("low_price"), (-F.col("_low.run")).alias("low_run"))
    return (falls.join(before, RUN_KEY).where("low_price <= price_to")
            .select("market", "run_id", "good_id", "price_from", "price_to", "price_diff_perc", "low_price", "low_run"))


def price_index(prices: DataFrame) -> DataFrame:
    """Each market's price level per run, 100 in its first, chained over goods priced in two runs in a row.

    ``prices`` is the result of ``lowest_prices``.  The change from run to run is the
    geometric mean of the goods' price ratios.  Only sums per pair of runs reach the last windows.
    """
    ratio = F.log(F.col("price") / F.lag("price").over(by_run()))
    sums = (prices.select("market", "run_id", F.lag("run_id").over(by_run()).alias("before"), ratio.alias("ratio"))
            .groupBy("market", "run_id", "before").agg(F.count("ratio").alias("matched"), F.avg("ratio").alias("change")))
    in_market = Window.partitionBy("market").orderBy("run_id")
    steps = sums.select("market", "run_id").distinct().withColumn("before", F.lag("run_id").over(in_market))
    level = F.coalesce("change", F.lit(0.0))
    return steps.join(sums, ["market", "run_id", "before"], "left").select(
        "market", "run_id", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), F.exp(level).alias("relative"),
        (100 * F.exp(F.sum(level).over(in_market))).alias("price_index"))


def mark_damage(history: DataFrame) -> DataFrame:
    """The history with ``reason``: why a row does not belong in a clean store, or null.

    ``unpriced``: no price above 0.  ``repeated``: another row of the good has the same stamp
    and a lower price, title or url, or is equal.  ``unchanged``: the price before was the same.
    """
    usable = F.coalesce(F.col("price_from") > 0, F.lit(False))
    stamp = (Window.partitionBy(*KEY, "_stamp", "_usable")
             .orderBy("price_from", F.col("title").asc_nulls_last(), F.col("url").asc_nulls_last()))
    good = Window.partitionBy(*KEY, "_first").orderBy("_stamp")
    return (history.repartition(*KEY)  # one exchange for both windows
            .withColumns({"_stamp": load_key(), "_usable": usable})
            .withColumn("_first", F.col("_usable") & (F.row_number().over(stamp) == 1))
            .withColumn("_before", F.lag("price_from").over(good))
            .select(*STORE_ROW_COLUMNS, F.when(~F.col("_usable"), "unpriced").when(~F.col("_first"), "repeated")
                    .when(F.col("_before") == F.col("price_from"), "unchanged").alias("reason")))


def repair_history(history: DataFrame, path: str) -> DataFrame:
    """Write a clean copy of a damaged store to the new folder ``path`` and return it.

    Kept rows lie by market under ``kept=true``, removed ones with their reason under
    ``kept=false``.  The damaged store stays as it is.
    """
    marked = mark_damage(history).withColumn("kept", F.col("reason").isNull())
    marked.write.partitionBy("kept", "market").parquet(path)
    return history.sparkSession.read.schema(marked.schema).parquet(path).where("kept").select(*STORE_ROW_COLUMNS)


RESTOCK_ALERTS_SQL = """
WITH runs AS (
  SELECT market, good_id, run_id, min(nullif(price_from, 0)) AS price FROM observations GROUP BY ALL
), last AS (
  SELECT r.*, (SELECT max(b.run_id) FROM runs b WHERE b.market = r.market AND b.good_id = r.good_id
               AND b.run_id < r.run_id AND b.price IS NOT NULL) AS run_before
  FROM runs r WHERE price IS NOT NULL
), gaps AS (
  SELECT l.market, l.good_id, l.run_id, l.run_before, l.price, min(o.run_id) AS out_since, count(*) AS runs_out
  FROM last l JOIN runs o ON o.market = l.market AND o.good_id = l.good_id AND o.run_id > l.run_before AND o.run_id < l.run_id
  GROUP BY ALL
)
SELECT DISTINCT g.market, g.run_id, c.chat_id, g.good_id, b.price AS price_before, g.price AS price_to, g.out_since, g.runs_out
FROM gaps g JOIN runs b ON b.market = g.market AND b.good_id = g.good_id AND b.run_id = g.run_before
JOIN observations c ON c.market = g.market AND c.good_id = g.good_id AND c.run_id = g.run_id AND c.price_from <> 0
"""

PRICE_INDEX_SQL = """
WITH prices AS (
  SELECT market, good_id, run_id, min(price_from) AS price FROM observations WHERE price_from > 0 GROUP BY ALL
), runs AS (
  SELECT market, run_id, lag(run_id) OVER (PARTITION BY market ORDER BY run_id) AS before
  FROM (SELECT DISTINCT market, run_id FROM prices)
), steps AS (
  SELECT r.market, r.run_id, count(b.price) AS matched, coalesce(avg(ln(p.price / b.price)), 0) AS change
  FROM runs r JOIN prices p ON p.market = r.market AND p.run_id = r.run_id
  LEFT JOIN prices b ON b.market = r.market AND b.run_id = r.before AND b.good_id = p.good_id
  GROUP BY ALL
)
SELECT market, run_id, matched, exp(change) AS relative,
       100 * exp(sum(change) OVER (PARTITION BY market ORDER BY run_id)) AS price_index
FROM steps
"""

REPAIR_HISTORY_SQL = """
WITH stamped AS (
  SELECT *, concat_ws(' ', load_date, load_time) AS stamp FROM price_history WHERE price_from > 0
), firsts AS (
  SELECT * FROM stamped QUALIFY row_number() OVER (
    PARTITION BY market, good_id, stamp ORDER BY price_from, title NULLS LAST, url NULLS LAST) = 1
)
SELECT market, good_id, title, price_from, url, load_date, load_time FROM firsts
QUALIFY lag(price_from) OVER (PARTITION BY market, good_id ORDER BY stamp) IS DISTINCT FROM price_from
"""

INFLATED_DISCOUNTS_SQL = f"""
WITH log AS ({REPLAY_RUNS_SQL}), falls AS (
  SELECT market, run_id, good_id, price_from, price_to,
         (CAST(100 AS DOUBLE) / price_from) * (price_from - price_to) AS price_diff_perc
  FROM log WHERE price_from > 0 AND price_to > 0
), lows AS (
  SELECT f.market, f.run_id, f.good_id, f.price_from, f.price_to, f.price_diff_perc, o.price_from AS low_price, max(o.run_id) AS low_run
  FROM falls f JOIN observations o ON o.market = f.market AND o.good_id = f.good_id
   AND o.run_id BETWEEN f.run_id - 21 AND f.run_id - 1 AND o.price_from > 0
  WHERE f.price_diff_perc >= 5 GROUP BY ALL
)
SELECT * FROM lows WHERE low_price <= price_to
QUALIFY row_number() OVER (PARTITION BY market, run_id, good_id ORDER BY low_price) = 1
"""
