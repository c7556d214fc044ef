"""How likely a good is to get clearly cheaper soon, learned from the archive itself.

Prices tend to return to their usual level.  A good's chance of a fall is
therefore the share of falls among earlier prices that stood as far above or
below their own average, and as far above their own lowest price.  Learning is
one aggregation to a few dozen rows per market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch.operators.market_watch import by_run

STEP = 0.04  # width of a class of prices, as a share of the average
PRIOR = 20  # earlier prices that the market's overall share counts for in each class


def with_falls(prices: DataFrame, runs: int = 9, pct: float = 5.0) -> DataFrame:
    """``prices`` (one per good and run) with ``fell``: whether it was ``pct`` percent lower within the next ``runs`` runs.

    ``fell`` is null where no later price is known.
    """
    later = F.min("price").over(by_run().rangeBetween(1, runs))
    return prices.withColumn("fell", (F.lit(100.0) / F.col("price")) * (F.col("price") - later) >= pct)


def price_class():
    """(level, above): the price against the good's average so far and against its lowest so far."""
    so_far = by_run().rowsBetween(Window.unboundedPreceding, 0)
    level = F.round(F.col("price") / F.avg("price").over(so_far) / STEP)
    above = F.round(F.col("price") / F.min("price").over(so_far) / STEP)
    # prices far from the average are rare and share the outermost classes
    return (F.greatest(F.lit(0.8 / STEP), F.least(F.lit(1.2 / STEP), level)).cast("int").alias("level"),
            F.least(F.lit(1.2 / STEP), above).cast("int").alias("above"))


def fall_forecast(prices: DataFrame, last_runs: DataFrame, runs: int = 9, pct: float = 5.0) -> DataFrame:
    """The chance of a fall by ``pct`` percent within ``runs`` runs, for each good priced in its market's last run.

    ``last_runs`` has each market's last ``run_id``.  Goods priced ``runs`` runs before it are returned too, as a
    backtest: their chance uses nothing later than their own run, and ``fell`` tells what happened.
    A price serves for learning once all the runs after it that count are over.
    """
    last = F.broadcast(last_runs.select("market", F.col("run_id").alias("last")))  # a row per marketplace
    known = with_falls(prices, runs, pct).select("*", *price_class()).join(last, "market")
    # when a forecast is made: at the last run, and as a backtest ``runs`` runs before it
    made = F.explode(F.array("last", F.col("last") - runs)).alias("made")
    past = known.where(F.col("fell").isNotNull()).select("market", "run_id", "level", "above", "fell", made).where(F.col("run_id") <= F.col("made") - runs)
    classes = past.groupBy("market", "made", "level", "above").agg(F.count("*").alias("n"), F.count_if("fell").alias("falls"))
    overall = classes.groupBy("market", "made").agg(((F.sum("falls") + 1) / (F.sum("n") + 2)).alias("share"))
    asked = known.where(F.col("run_id").isin(F.col("last"), F.col("last") - runs)).withColumn("made", F.col("run_id"))
    share = F.coalesce("share", F.lit(0.5))
    chance = (F.coalesce("falls", F.lit(0)) + PRIOR * share) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return (asked.join(F.broadcast(classes), ["market", "made", "level", "above"], "left").join(F.broadcast(overall), ["market", "made"], "left")
            .select("market", "run_id", "good_id", "price", chance.alias("fall_chance"), "fell"))


# SQL over a table ``observations`` for everything but the chance, for tests.
FALLS_SQL = """
WITH prices AS (
  SELECT market, good_id, run_id, min(price_from) AS price FROM observations WHERE price_from > 0 GROUP BY ALL
), last AS (SELECT market, max(run_id) AS run_id FROM observations GROUP BY market)
SELECT p.market, p.run_id, p.good_id, p.price, bool_or((CAST(100 AS DOUBLE) / p.price) * (p.price - l.price) >= 5) AS fell
FROM prices p JOIN last r ON r.market = p.market AND p.run_id IN (r.run_id, r.run_id - 9)
LEFT JOIN prices l ON l.market = p.market AND l.good_id = p.good_id AND l.run_id BETWEEN p.run_id + 1 AND p.run_id + 9
GROUP BY ALL
"""
