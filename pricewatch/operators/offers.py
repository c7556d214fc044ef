"""The same product on different marketplaces, found by the words of its titles.

Two titles match when the words in both are at least a share ``similarity`` of the
words in either.  Goods are compared through signatures, small groups of a title's
rarest words that two matching titles must have in common:

* Two sets of a and b words match only if they share some number o of words.  Sorted
  from rare to common, the first k shared words then lie among the first a - o + k words
  of one set and b - o + k of the other.  Every choice of k of these words is a signature.
* k is as large as MOST_CHOICES allows.  Short titles, which may differ in a word or
  two, are thus matched on nearly all of their words, so one common word, or even a
  title of nothing but common words, does not bring unlike goods together.
* Titles of more than LONG words are matched on single words of their rarest part.

Equal titles of a marketplace are compared once, and signatures or titles with very many
goods are spread over several tasks.  Every pair found is checked on its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from pricewatch.operators.history import latest_values
from pricewatch.operators.skew import salted_join
from pricewatch.sources.tables import written

LONG = 32
MOST_CHOICES = 16
COMMON = 10_000  # a word is common if it makes up more than one in so many words


@lru_cache(None)
def least_shared(a: int, b: int, similarity: float) -> int:
    """The fewest words that sets of a and b words share if they match."""
    shared = max(int(similarity / (1 + similarity) * (a + b)) - 1, 1)
    while shared / (a + b - shared) < similarity:
        shared += 1
    return shared


@lru_cache(None)
def signature_plan(size: int, similarity: float) -> list[tuple[int, int, int]]:
    """(label, first words to choose from, number chosen) for each kind of match of a set of ``size`` words."""
    plan = []
    for other in range(max(int(size * similarity) - 1, 1), min(int(size / similarity) + 1, LONG) + 1):
        shared = least_shared(size, other, similarity)
        if shared > min(size, other) or size > LONG:
            continue
        spare = max(size, other) - shared
        chosen = max((k for k in range(1, shared + 1) if comb(spare + k, k) <= MOST_CHOICES), default=1)
        plan.append((min(size, other) * (LONG + 1) + max(size, other), size - shared + chosen, chosen))
    if size / similarity > LONG:
        plan.append((0, size - ceil(size * similarity - 1e-9) + 1, 1))
    return plan


def signatures(words: list[int], similarity: float) -> set[int]:
    """Signatures of a set of word hashes, sorted from rare to common."""
    found = set()
    for label, first, chosen in signature_plan(len(words), similarity):
        for some in combinations(words[:first], chosen):
            value = (sum(some) * 0x9E3779B97F4A7C15 + label * 0xD6E8FEB86659FD93) & (1 << 64) - 1
            found.add(value - (1 << 63))
    return found


def titled_goods(history: DataFrame) -> DataFrame:
    """Goods with a price above 0 and their title's distinct words: sorted, and joined by blanks as ``title_words``."""
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return (latest_values(history).where("title is not null and price_from > 0")
            .select("market", "good_id", F.col("price_from").alias("price"), F.array_sort(F.array_distinct(words)).alias("words"))
            .where(F.size("words") > 0).withColumn("title_words", F.array_join("words", " ")))


def _with_signatures(titles: DataFrame, similarity: float) -> DataFrame:
    """``titles`` once per signature.  Only common words are counted for the order; there are at most COMMON of them."""
    hashed = F.transform("words", lambda w: F.xxhash64(w))
    total = titles.agg(F.sum(F.size("words"))).first()[0] or 0
    common = (titles.select(F.explode(hashed).alias("word")).groupBy("word").count()
              .where(F.col("count") * COMMON > total).collect())
    counts = titles.sparkSession.sparkContext.broadcast({r["word"]: r["count"] for r in common})

    @F.pandas_udf("array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        often = counts.value
        for batch in batches:
            yield pd.Series([list(signatures(sorted(map(int, words), key=lambda w: (often.get(w, 0), w)), similarity)) for words in batch])

    return titles.select("market", "words", "title_words", F.explode(signed(hashed)).alias("signature"))


def cross_market_offers(history: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every pair of goods of different markets whose titles match, and where the good is cheaper.

    A good may be in several pairs.  Goods without a title, without words in it or without a price
    above 0 are in none.  ``market`` is the lower of the two names.
    """
    goods = written(titled_goods(history), "titled_goods")
    signed = written(_with_signatures(goods.select("market", "words", "title_words").distinct(), similarity), "signatures")
    other = signed.select(*[F.col(c).alias(f"other_{c}") for c in ("market", "words", "title_words")], "signature")
    shared = F.size(F.array_intersect("words", "other_words"))
    alike = shared / (F.size("words") + F.size("other_words") - shared)
    titles = (salted_join(signed, other, ["signature"], spread=["market", "title_words"])
              .where("market < other_market").withColumn("similarity", alike).where(F.col("similarity") >= similarity)
              .select("market", "title_words", "other_market", "other_title_words", "similarity").distinct())

    goods = goods.drop("words")
    others = goods.select(*[F.col(c).alias(f"other_{c}") for c in goods.columns])
    first = salted_join(goods, titles, ["market", "title_words"], spread=["good_id"])
    pairs = salted_join(others, first, ["other_market", "other_title_words"], spread=["other_good_id"])
    cheaper = F.when(F.col("price") < F.col("other_price"), F.col("market")).when(F.col("price") > F.col("other_price"), F.col("other_market"))
    return pairs.select("market", "good_id", "other_market", "other_good_id", "similarity", "price", "other_price",
                        cheaper.alias("cheaper_market"))


# Equivalent SQL over a table ``price_history``, for tests: compares all pairs.
CROSS_MARKET_OFFERS_SQL = r"""
WITH latest AS (
  SELECT market, good_id, title, price_from FROM price_history WHERE price_from <> 0
  QUALIFY row_number() OVER (PARTITION BY market, good_id ORDER BY concat_ws(' ', load_date, load_time) DESC,
                             price_from ASC NULLS LAST, title ASC NULLS LAST) = 1),
goods AS (
  SELECT market, good_id, price_from AS price, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
  FROM latest WHERE title IS NOT NULL AND price_from > 0),
pairs AS (
  SELECT a.market, a.good_id, b.market AS other_market, b.good_id AS other_good_id, a.price, b.price AS other_price,
         len(list_intersect(a.words, b.words)) AS both_have, len(a.words) + len(b.words) AS words
  FROM goods a JOIN goods b ON a.market < b.market WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT market, good_id, other_market, other_good_id, both_have / (words - both_have) AS similarity, price, other_price,
       CASE WHEN price < other_price THEN market WHEN price > other_price THEN other_market END AS cheaper_market
FROM pairs WHERE both_have / (words - both_have) >= 0.8
"""
