"""What the price history says about single days and runs: daily series for charts, and an audit against seen prices.

Both reduce the rows of a good to one per stamp before any window, so a good's
window holds as many rows as it has loads and runs, however many chats follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch import KEY
from pricewatch.operators.alerts import LOAD_STAMP_SQL
from pricewatch.operators.history import drop_unpriced, load_key


def daily_prices(history: DataFrame) -> DataFrame:
    """Every good's price on each calendar day, from its first load to the market's last one.

    A stored price holds until the good's next load.  ``price`` is that at the end of the day, ``low`` and
    ``high`` span the day's prices and the one carried over from the day before.  Rows without a price
    above 0 or a valid date are left out, and of loads with one stamp the lowest price counts.
    """
    day = F.when(F.col("load_date").rlike(r"^[0-9]{8}\z"), F.try_to_date("load_date", "yyyyMMdd"))
    loads = (history.where("price_from > 0").select(*KEY, day.alias("day"), load_key().alias("stamp"), "price_from")
             .where("day is not null").groupBy(*KEY, "day", "stamp").agg(F.min("price_from").alias("price")))
    days = loads.groupBy(*KEY, "day").agg(F.max_by("price", "stamp").alias("price"), F.min("price").alias("low"), F.max("price").alias("high"))
    ends = days.groupBy("market").agg(F.max("day").alias("end"))  # a row per marketplace
    by_day = Window.partitionBy(*KEY).orderBy("day")
    before = F.lag("price").over(by_day)
    spans = (days.select(*KEY, "day", "price", F.least("low", before).alias("low"), F.greatest("high", before).alias("high"),
                         F.date_sub(F.lead("day").over(by_day), 1).alias("until"))
             .join(F.broadcast(ends), "market"))
    first = F.col("day") == F.col("loaded")
    return (spans.withColumnRenamed("day", "loaded")
            .withColumn("day", F.explode(F.sequence("loaded", F.coalesce("until", "end"))))
            .select(*KEY, "day", "price", F.when(first, F.col("low")).otherwise(F.col("price")).alias("low"),
                    F.when(first, F.col("high")).otherwise(F.col("price")).alias("high")))


def audit_history(observations: DataFrame, history: DataFrame, runs: DataFrame) -> DataFrame:
    """Goods whose stored price right after a run is none of the prices that the run saw.

    ``runs`` has each run's ``load_date`` and ``load_time``.  The stored price is the good's latest one up to
    that stamp; ``stored_price`` and ``stored_key`` are null if there is none.  Loads and seen prices are
    lined up in one ordered pass over each good.
    """
    stamps = runs.select("market", "run_id", load_key().alias("stamp"))  # a row per market and run
    seen = (drop_unpriced(observations).select(*KEY, "run_id", "price_from").distinct()
            .join(F.broadcast(stamps), ["market", "run_id"])
            .select(*KEY, "stamp", "run_id", F.col("price_from").alias("seen"), F.lit(None).cast("int").alias("stored")))
    loads = (drop_unpriced(history).groupBy(*KEY, load_key().alias("stamp")).agg(F.min("price_from").alias("stored"))
             .select(*KEY, "stamp", F.lit(None).cast("int").alias("run_id"), F.lit(None).cast("int").alias("seen"), "stored"))
    # at equal stamps the load comes first
    so_far = Window.partitionBy(*KEY).orderBy("stamp", F.col("run_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    load = F.when(F.col("stored").isNotNull(), F.struct("stored", "stamp"))
    compared = loads.unionByName(seen).withColumn("load", F.last(load, ignorenulls=True).over(so_far)).where("run_id is not null")
    return (compared.groupBy("market", "run_id", "good_id")
            .agg(F.min("seen").alias("seen_price"), F.first("load").alias("load"),
                 F.max(F.col("seen").eqNullSafe(F.col("load.stored"))).alias("agrees"))
            .where("not agrees")
            .select("market", "run_id", "good_id", "seen_price", F.col("load.stored").alias("stored_price"),
                    F.col("load.stamp").alias("stored_key")))


# Equivalent SQL over tables ``price_history``, ``observations``, ``poll_runs`` and ``markets``, for tests.
DAILY_PRICES_SQL = """
WITH loads AS (
  SELECT market, good_id, concat_ws(' ', load_date, load_time) AS stamp, min(price_from) AS price,
         CAST(any_value(try_strptime(load_date, '%Y%m%d')) AS DATE) AS day
  FROM price_history
  WHERE price_from > 0 AND regexp_full_match(load_date, '[0-9]{8}') AND try_strptime(load_date, '%Y%m%d') IS NOT NULL
  GROUP BY ALL
), goods AS (
  SELECT market, good_id, min(day) AS first_day, (SELECT max(day) FROM loads m WHERE m.market = l.market) AS last_day
  FROM loads l GROUP BY ALL
), days AS (
  SELECT market, good_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM goods
), ends AS (
  SELECT d.market, d.good_id, d.day, arg_max(l.price, l.stamp) AS price, arg_max(l.price, l.stamp) FILTER (WHERE l.day < d.day) AS carried,
         min(l.price) FILTER (WHERE l.day = d.day) AS low, max(l.price) FILTER (WHERE l.day = d.day) AS high
  FROM days d JOIN loads l ON l.market = d.market AND l.good_id = d.good_id AND l.day <= d.day GROUP BY ALL
)
SELECT market, good_id, day, price, least(low, carried) AS low, greatest(high, carried) AS high FROM ends
"""

AUDIT_HISTORY_SQL = f"""
WITH stamps AS ({LOAD_STAMP_SQL}), seen AS (
  SELECT o.market, o.run_id, o.good_id, any_value(concat_ws(' ', s.load_date, s.load_time)) AS stamp,
         min(o.price_from) AS seen_price, list(DISTINCT o.price_from) AS prices
  FROM observations o JOIN stamps s ON s.market = o.market AND s.run_id = o.run_id
  WHERE o.price_from <> 0 GROUP BY o.market, o.run_id, o.good_id
), loads AS (
  SELECT market, good_id, concat_ws(' ', load_date, load_time) AS stored_key, min(price_from) AS stored_price
  FROM price_history WHERE price_from <> 0 GROUP BY ALL
), stored AS (
  SELECT s.*, l.stored_price, l.stored_key
  FROM seen s LEFT JOIN loads l ON l.market = s.market AND l.good_id = s.good_id AND l.stored_key <= s.stamp
  QUALIFY row_number() OVER (PARTITION BY s.market, s.run_id, s.good_id ORDER BY l.stored_key DESC NULLS LAST) = 1
)
SELECT market, run_id, good_id, seen_price, stored_price, stored_key FROM stored
WHERE stored_price IS NULL OR NOT list_contains(prices, stored_price)
"""
