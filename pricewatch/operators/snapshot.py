"""Subscribers' hits: answers paired with the chats that saved their search."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricewatch.operators.extract import explode_goods, with_layout
from pricewatch.operators.history import priced
from pricewatch.operators.skew import default_rows_per_task, salted_join
from pricewatch.sources.tables import written

HIT_COLUMNS = ["market", "run_id", "chat_id", "good_id", "title", "price_from", "url"]


SEARCH = ["market", "request"]
FEW_CHATS = 1000  # a search of so few chats needs no splitting
GOOD_CHARS = 300  # about what a listed good takes up in an answer


def _with_chats(rows: DataFrame, answers: DataFrame, subscriptions: DataFrame, per_answer=None) -> DataFrame:
    """``rows`` of answered searches, once per subscribed chat.

    The result has rows times chats for each search, so a popular one is split over several tasks by
    the size of its result, although neither side has many rows of it.  ``per_answer`` is the number
    of rows that an answer gives (default 1).  Without popular searches the answers are read only once.
    """
    subs = subscriptions.select(*SEARCH, "chat_id")
    rows_per_task = default_rows_per_task(rows)
    chats = subs.groupBy(*SEARCH).agg(F.count("*").alias("chats")).where(F.col("chats") > min(FEW_CHATS, rows_per_task))
    popular = written(chats, "popular_searches")
    if popular.isEmpty():
        return rows.join(subs, SEARCH)
    sizes = (answers.join(popular, SEARCH).groupBy(*SEARCH, "chats").agg(F.sum(F.lit(1) if per_answer is None else per_answer).alias("rows"))
             .select(*SEARCH, F.ceil(F.col("rows") * F.col("chats") / rows_per_task).cast("int").alias("_salts")).where("_salts > 1"))
    return salted_join(subs, rows, SEARCH, spread=["chat_id"], hot=sizes)


def attach_subscribers(answers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """(market, run_id, request, chat_id, fetched_at) for each answer and subscribed chat."""
    answers = answers.select("market", "run_id", "request", "fetched_at")
    return _with_chats(answers, answers, subscriptions).select("market", "run_id", "request", "chat_id", "fetched_at")


def flatten_goods(answers: DataFrame, subscriptions: DataFrame, markets: DataFrame, keep=()) -> DataFrame:
    """Every hit of every answer, once per subscribed chat; no price filter.

    Goods are extracted once per answer and then joined to the chats on (market, request).
    ``keep`` may name "request" to return the search, too.
    """
    hits = explode_goods(with_layout(answers, markets))
    return _with_chats(hits, answers, subscriptions, 1 + F.length("body") / GOOD_CHARS).select(*HIT_COLUMNS, *keep)


def priced_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(priced())
