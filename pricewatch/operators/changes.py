"""Compare a run's hits with the stored baselines and keep the changes.

``hits`` are one run's subscriber hits: ``market, run_id, chat_id, good_id,
title, price_from, url``, unpriced ones included (they still decide which
baselines are read).  The comparison is a join on ``(market, good_id)``.

The change set is written as a *left* join of priced hits to baselines: a
baseline-only row (a good seen in the run only unpriced) can never pass the
change filter, and a left join lets adaptive execution broadcast a small
baseline or split a hot good on the hit side, which a full join cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricewatch import KEY
from pricewatch.operators.history import priced, history_for_snapshot, price_baseline
from pricewatch.operators.skew import salted_join

HIT_COLUMNS = ["market", "run_id", "chat_id", "good_id", "title", "price_from", "url"]
CHANGE_COLUMNS = ["market", "good_id", "title", "price_from", "price_to", "price_diff_rur",
                  "price_diff_perc", "avg_price", "price_diff_avg", "url", "chat_id"]


def baseline_for(history: DataFrame, hits: DataFrame) -> DataFrame:
    """Baselines of the goods in ``hits`` (any price)."""
    return price_baseline(history_for_snapshot(history, hits))


def compare_prices(hits: DataFrame, history: DataFrame, how: str = "full") -> DataFrame:
    """Priced hits lined up with baselines of the same good, computed from the history."""
    return compare_with(hits, baseline_for(history, hits), how)


def compare_with(hits: DataFrame, baseline: DataFrame, how: str = "full") -> DataFrame:
    """Priced hits lined up with the ``baseline`` rows of the same good.

    ``new_*`` columns come from the hit, ``old_*`` and ``avg_price`` from the
    baseline.  ``how="full"`` keeps unmatched rows of both sides.  Matches are
    salted, so a good in most subscribers' answers is spread over several tasks.
    """
    new = hits.filter(priced()).select(
        *KEY, "run_id", "chat_id", F.col("title").alias("new_title"),
        F.col("price_from").alias("new_price"), F.col("url").alias("new_url"))
    old = baseline.select(
        *KEY, F.col("title").alias("old_title"), F.col("price_from").alias("old_price"),
        F.col("url").alias("old_url"), "avg_price")
    matched = salted_join(new, old, list(KEY), "inner" if how == "inner" else "left")
    if how != "full":
        return matched
    # goods that the run saw only unpriced; the hits are reduced to keys before the shuffle
    return matched.unionByName(old.join(new.select(*KEY).distinct(), list(KEY), "left_anti"), allowMissingColumns=True)


def price_deltas(compared: DataFrame) -> DataFrame:
    """Add the three differences; positive means cheaper now, null without a baseline.

    The percentage divides first, ``(100 / old) * (old - new)``, in double:
    a fall from 1540 to 1463 computes to 4.999... and is kept that way.
    """
    old, new = F.col("old_price"), F.col("new_price")
    return compared.withColumns({
        "price_diff_rur": old - new,
        "price_diff_perc": (F.lit(100.0) / old) * (old - new),
        "price_diff_avg": F.col("avg_price") - new,
    })


def merge_attributes(deltas: DataFrame) -> DataFrame:
    """Change columns: title and url from the hit, else the baseline's (an empty
    string is kept); the old price becomes ``price_from``, the new ``price_to``."""
    return deltas.select("run_id", *KEY,
                         F.coalesce("new_title", "old_title").alias("title"),
                         F.col("old_price").alias("price_from"),
                         F.col("new_price").alias("price_to"),
                         "price_diff_rur", "price_diff_perc", "avg_price", "price_diff_avg",
                         F.coalesce("new_url", "old_url").alias("url"), "chat_id")


def changed_or_new(changes: DataFrame) -> DataFrame:
    """Rows whose price moved, or whose good has no baseline (new)."""
    return changes.filter((F.col("price_diff_rur") != 0) | F.col("price_from").isNull())


def changes_from_deltas(deltas: DataFrame) -> DataFrame:
    """Change rows: new goods and moved prices, titles and links filled from the baseline."""
    return changed_or_new(merge_attributes(deltas))


def price_changes(hits: DataFrame, history: DataFrame) -> DataFrame:
    """Every hit whose good is new or whose price moved, once per hit and stored URL."""
    return changes_from_deltas(price_deltas(compare_prices(hits, history, how="left")))


def price_changes_from(hits: DataFrame, baseline: DataFrame) -> DataFrame:
    """:func:`price_changes` for baselines that are kept in a store."""
    return changes_from_deltas(price_deltas(compare_with(hits, baseline, how="left")))


def run_counts(hits: DataFrame, history: DataFrame) -> DataFrame:
    """Per market: priced hits of the run, and baseline rows they are compared with."""
    new_rows = (hits.filter(priced()).groupBy("market", "run_id")
                .agg(F.count(F.lit(1)).alias("new_rows")))
    runs = hits.select("market", "run_id").distinct()
    old_rows = (baseline_for(history, hits).groupBy("market")
                .agg(F.count(F.lit(1)).alias("old_rows")))
    return (runs.join(new_rows, ["market", "run_id"], "left")
            .join(old_rows, "market", "left")
            .select("market", "run_id",
                    F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
                    F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows")))


def preview(changes: DataFrame, n: int = 55) -> DataFrame:
    """A repeatable first page of changes for people to read."""
    order = [F.col(c).asc_nulls_first() for c in
             ("market", "good_id", "chat_id", "url", "title", "price_to", "price_from")]
    return changes.orderBy(*order).limit(n)


# Equivalent SQL over tables ``observations`` and ``price_history``, for tests:
# the latest run per market, its hits, and the baselines of those hits' goods.
RUN_HITS_SQL = """
run_choice AS (SELECT market, max(run_id) AS run_id FROM observations GROUP BY market),
hits AS (SELECT o.market, o.run_id, o.chat_id, o.good_id, o.title, o.price_from, o.url
         FROM observations o JOIN run_choice r ON o.market = r.market AND o.run_id = r.run_id),
seen AS (SELECT DISTINCT market, good_id FROM hits),
hist AS (SELECT h.* FROM price_history h JOIN seen k ON h.market = k.market AND h.good_id = k.good_id
         WHERE h.price_from <> 0),
latest AS (SELECT market, good_id, title, price_from FROM (
             SELECT market, good_id, title, price_from,
                    row_number() OVER (PARTITION BY market, good_id
                                       ORDER BY concat_ws(' ', load_date, load_time) DESC,
                                                price_from ASC NULLS LAST, title ASC NULLS LAST) AS rn
             FROM hist) t WHERE rn = 1),
average AS (SELECT market, good_id, CAST(trunc(avg(price_from)) AS INTEGER) AS avg_price
            FROM hist GROUP BY market, good_id),
base AS (SELECT u.market, u.good_id, u.url, l.title, l.price_from, a.avg_price
         FROM (SELECT DISTINCT market, good_id, url FROM hist) u
         JOIN latest l ON u.market = l.market AND u.good_id = l.good_id
         JOIN average a ON u.market = a.market AND u.good_id = a.good_id),
priced_hits AS (SELECT * FROM hits WHERE price_from <> 0)
"""

PRICE_CHANGES_SQL = "WITH " + RUN_HITS_SQL + """
SELECT s.market, s.good_id, coalesce(s.title, b.title) AS title, b.price_from,
       s.price_from AS price_to, b.price_from - s.price_from AS price_diff_rur,
       (CAST(100 AS DOUBLE) / b.price_from) * (b.price_from - s.price_from) AS price_diff_perc,
       b.avg_price, b.avg_price - s.price_from AS price_diff_avg,
       coalesce(s.url, b.url) AS url, s.chat_id
FROM priced_hits s LEFT JOIN base b ON s.market = b.market AND s.good_id = b.good_id
WHERE b.price_from IS NULL OR b.price_from - s.price_from <> 0
"""

COMPARE_PRICES_SQL = "WITH " + RUN_HITS_SQL + """
SELECT coalesce(s.market, b.market) AS market, coalesce(s.good_id, b.good_id) AS good_id,
       s.chat_id, s.title AS new_title, s.price_from AS new_price, s.url AS new_url,
       b.title AS old_title, b.price_from AS old_price, b.url AS old_url, b.avg_price
FROM priced_hits s FULL OUTER JOIN base b ON s.market = b.market AND s.good_id = b.good_id
"""

PRICE_DELTAS_SQL = f"""
SELECT market, good_id, chat_id, old_price, new_price, avg_price,
       old_price - new_price AS price_diff_rur,
       (CAST(100 AS DOUBLE) / old_price) * (old_price - new_price) AS price_diff_perc,
       avg_price - new_price AS price_diff_avg
FROM ({COMPARE_PRICES_SQL}) c
"""

HISTORY_FOR_SNAPSHOT_SQL = """
WITH run_choice AS (SELECT market, max(run_id) AS run_id FROM observations GROUP BY market),
seen AS (SELECT DISTINCT o.market, o.good_id FROM observations o
         JOIN run_choice r ON o.market = r.market AND o.run_id = r.run_id)
SELECT h.good_id, h.market, h.title, h.price_from, h.url, h.load_date, h.load_time
FROM price_history h JOIN seen s ON h.market = s.market AND h.good_id = s.good_id
"""

RUN_COUNTS_SQL = "WITH " + RUN_HITS_SQL + """
SELECT r.market, r.run_id,
       (SELECT count(*) FROM priced_hits h WHERE h.market = r.market) AS new_rows,
       (SELECT count(*) FROM base b WHERE b.market = r.market) AS old_rows
FROM run_choice r
"""

PREVIEW_SQL = f"""
SELECT * FROM ({PRICE_CHANGES_SQL}) c
ORDER BY market NULLS FIRST, good_id NULLS FIRST, chat_id NULLS FIRST, url NULLS FIRST,
         title NULLS FIRST, price_to NULLS FIRST, price_from NULLS FIRST
LIMIT 55
"""
