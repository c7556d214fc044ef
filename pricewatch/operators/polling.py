"""Choose few saved searches that together still see nearly all prices.

Many searches list the same goods.  Always taking the search that adds most
readings (a good's price in a run) is the usual way to need few of them, but
it is one step per search.  Here a search is taken as soon as it adds more
than every other search that shares a missing reading with it: none of those
can be taken before it, so its gain is final.  All such searches are taken at
once, and sorting by gain gives the order of the step-by-step choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from pricewatch.functions.json import with_canonical_request
from pricewatch.operators.extract import explode_goods, successful_responses, with_layout
from pricewatch.operators.history import priced
from pricewatch.sources.tables import written

READING = ["market", "good_id", "run_id"]
PARTS = 64  # parts that searches of equal gain are cut into, so that no task orders all of them


def search_readings(responses: DataFrame, markets: DataFrame, searches: DataFrame) -> DataFrame:
    """(market, good_id, run_id, search): the distinct priced goods that each search's answers list."""
    answers = with_canonical_request(successful_responses(responses)).join(searches, ["market", "request"])
    goods = explode_goods(with_layout(answers, markets), keep=("market", "run_id", "search"))
    # a filter above the aggregation does not make Spark read the answers' fields once more for it
    usable = F.max(priced() & (F.col("good_id") != ""))
    return goods.groupBy(*READING, "search").agg(usable.alias("usable")).where("usable").drop("usable")


def greedy_gains(readings: DataFrame, share: float) -> DataFrame:
    """(market, search, gain): what each search adds when always the one that adds most is taken, ties to the lower search.

    Goes on until the searches of the largest gains hold ``share`` of each market's readings.
    """
    # one row per marketplace reaches the driver
    wanted = {r.market: share * r.n for r in readings.select(*READING).distinct().groupBy("market").agg(F.count("*").alias("n")).collect()}
    taken = []
    left = readings
    while wanted:
        gains = left.groupBy("market", "search").agg(F.count("*").alias("gain"))
        best = written(left.join(gains, ["market", "search"]).groupBy(*READING)
                       .agg(F.min(F.struct((-F.col("gain")).alias("loss"), "search")).alias("b"))
                       .select(*READING, "b.search", (-F.col("b.loss")).alias("gain")), "best_searches")
        # a search that is the best for all its missing readings
        won = written(best.groupBy("market", "search", "gain").agg(F.count("*").alias("n")).where("n = gain").drop("n"), "taken_searches")
        taken.append(won)
        # written first, so that Spark can split the rows of a good that very many searches list
        held = written(best.join(won.select("market", "search"), ["market", "search"]).select(*READING), "held_readings")
        left = written(left.join(held, READING, "left_anti"), "missing_readings")
        most = left.groupBy("market", "search").agg(F.count("*").alias("gain")).groupBy("market").agg(F.max("gain").alias("most"))
        sums = (reduce(DataFrame.unionByName, taken).join(most, "market", "left").where("most is null or gain >= most")
                .groupBy("market").agg(F.sum("gain").alias("held")).collect())
        wanted = {m: n for m, n in wanted.items() if n > {r.market: r.held for r in sums}.get(m, 0)}
        left = left.where(F.col("market").isin(list(wanted)))
    return reduce(DataFrame.unionByName, taken) if taken else readings.select("market", "search", F.lit(0).cast("long").alias("gain"))


def first_to_hold(gains: DataFrame, totals: DataFrame, share: float) -> DataFrame:
    """The searches of the largest gains that together reach ``share`` of the market's ``total``."""
    cut = gains.withColumn("part", F.pmod(F.xxhash64("search"), F.lit(PARTS)))
    order = Window.partitionBy("market").orderBy(F.desc("gain"), "part").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy("market", "gain", "part").agg(F.sum("gain").alias("sum"))
    before = sums.select("market", "gain", "part", F.coalesce(F.sum("sum").over(order), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("market", "gain", "part").orderBy("search")) - 1
    return (cut.join(before, ["market", "gain", "part"]).join(F.broadcast(totals), "market")  # totals: a row per marketplace
            .where(F.col("before") < share * F.col("total"))
            .withColumn("before", F.col("before") + place * F.col("gain"))
            .where(F.col("before") < share * F.col("total")).select("market", "search"))


def polling_plan(responses: DataFrame, markets: DataFrame, subscriptions: DataFrame, share: float = 0.95) -> DataFrame:
    """Searches that together see at least ``share`` of each market's readings, with the number each sees.

    As many as the step-by-step choice of the search that adds most would need.
    """
    # numbers in the order of the requests stand for their long texts
    searches = written(subscriptions.select("market", "request").distinct().orderBy("request", "market")
                       .withColumn("search", F.monotonically_increasing_id()), "searches")
    readings = written(search_readings(responses, markets, searches), "readings")
    totals = readings.select(*READING).distinct().groupBy("market").agg(F.count("*").alias("total"))
    chosen = first_to_hold(greedy_gains(readings, share), totals, share)
    sizes = readings.groupBy("market", "search").agg(F.count("*").alias("readings"))
    return chosen.join(sizes, ["market", "search"]).join(searches, ["market", "search"]).select("market", "request", "readings")
