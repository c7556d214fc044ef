"""Baselines from the append-only price history.

The history holds one row per good and load in which the good was new or its
price changed.  A good's baseline is its latest stored title and price plus
the mean of its stored prices.  Rows without a usable price (null or 0) never
count.  Everything here is keyed by ``(market, good_id)``: a single hash
exchange on that key serves the semi-join, both windows and the distinct, and
a key gains at most one row per run, so no window partition is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch import KEY

def priced(col: str = "price_from"):
    """True where the price is usable: neither null nor 0."""
    return F.col(col).isNotNull() & (F.col(col) != 0)


def drop_unpriced(df: DataFrame) -> DataFrame:
    """Rows whose ``price_from`` is neither null nor 0; negative prices pass."""
    return df.filter(priced())


def load_key(date_col="load_date", time_col="load_time"):
    """``yyyyMMdd HH:mm``, which orders loads by time as text; a null part is left out."""
    return F.concat_ws(" ", F.col(date_col), F.col(time_col))


def history_for_snapshot(history: DataFrame, seen: DataFrame) -> DataFrame:
    """History rows of the goods in ``seen`` (any price), unchanged.

    The keys are de-duplicated before the semi-join, so a good seen by many
    subscribers costs one key, collapsed map-side before the shuffle.
    """
    keys = seen.select(*KEY).distinct()
    return history.join(keys, list(KEY), "left_semi").select(*history.columns)


def _latest_order():
    return (Window.partitionBy(*KEY)
            .orderBy(F.col("load_key").desc(), F.col("price_from").asc_nulls_last(),
                     F.col("title").asc_nulls_last()))


def average_price(history: DataFrame) -> DataFrame:
    """(market, good_id, avg_price): mean stored price, truncated toward zero."""
    return (drop_unpriced(history).groupBy(*KEY)
            .agg(F.avg("price_from").cast("int").alias("avg_price")))


def latest_values(history: DataFrame) -> DataFrame:
    """(market, good_id, title, price_from, load_key) of each good's newest load.

    Ties on the load key go to the lower price, then the lower title, nulls
    last, so the choice repeats across runs and partitionings.
    """
    rows = drop_unpriced(history).withColumn("load_key", load_key())
    return (rows.withColumn("_rn", F.row_number().over(_latest_order()))
            .filter("_rn = 1")
            .select(*KEY, "title", "price_from", "load_key"))


def price_baseline(history: DataFrame) -> DataFrame:
    """One row per stored (market, good_id, url) with the good's baseline.

    ``title`` and ``price_from`` are the latest values, ``avg_price`` the mean
    over all priced rows, so the rows of one good differ only in ``url``.
    """
    rows = drop_unpriced(history).withColumn("load_key", load_key())
    by_good = Window.partitionBy(*KEY)
    latest = F.first(F.struct("title", "price_from")).over(_latest_order())
    return (rows.select(*KEY, "url", latest.alias("_latest"),
                        F.avg("price_from").over(by_good).cast("int").alias("avg_price"))
            .select(*KEY, "url", F.col("_latest.title").alias("title"),
                    F.col("_latest.price_from").alias("price_from"), "avg_price")
            .distinct())


def multi_url_goods(history: DataFrame) -> DataFrame:
    """Goods with two or more baseline rows (stored URLs); ``urls`` is that number."""
    return (drop_unpriced(history).groupBy(*KEY)
            .agg(F.countDistinct("url").alias("urls"))
            .filter("urls >= 2"))


# Equivalent SQL over a table ``price_history``, for tests.
AVERAGE_PRICE_SQL = """
SELECT market, good_id, CAST(trunc(avg(price_from)) AS INTEGER) AS avg_price
FROM price_history WHERE price_from <> 0 GROUP BY market, good_id
"""

LATEST_VALUES_SQL = """
SELECT market, good_id, title, price_from, load_key FROM (
  SELECT market, good_id, title, price_from, concat_ws(' ', load_date, load_time) AS load_key,
         row_number() OVER (PARTITION BY market, good_id
                            ORDER BY concat_ws(' ', load_date, load_time) DESC,
                                     price_from ASC NULLS LAST, title ASC NULLS LAST) AS rn
  FROM price_history WHERE price_from <> 0) t
WHERE rn = 1
"""

PRICE_BASELINE_SQL = f"""
WITH latest AS ({LATEST_VALUES_SQL}), average AS ({AVERAGE_PRICE_SQL}),
urls AS (SELECT DISTINCT market, good_id, url FROM price_history WHERE price_from <> 0)
SELECT u.market, u.good_id, u.url, l.title, l.price_from, a.avg_price
FROM urls u JOIN latest l ON u.market = l.market AND u.good_id = l.good_id
JOIN average a ON u.market = a.market AND u.good_id = a.good_id
"""

DROP_UNPRICED_SQL = """
SELECT good_id, market, title, price_from, url, load_date, load_time
FROM price_history WHERE price_from <> 0
"""

MULTI_URL_GOODS_SQL = """
SELECT market, good_id, count(DISTINCT url) AS urls FROM price_history
WHERE price_from <> 0 GROUP BY market, good_id HAVING count(DISTINCT url) >= 2
"""

SCAN_HISTORY_SQL = """
SELECT good_id, market, title, price_from, url, load_date, load_time FROM price_history
"""
