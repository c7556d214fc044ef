"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricewatch.llm.tables import own_exchange, stored


def _least(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with the smallest of itself and its neighbours ``v``."""
    return own_exchange(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _has_two_roots(edges: DataFrame) -> bool:
    return not edges.groupBy("u").count().where("count > 1").isEmpty()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of a link with the smallest node reachable from it: ``id``, ``component``.

    Large-star and small-star steps in turn link each node's neighbours to its smallest
    one until every link leads to the root of its component.  Nodes without links are not
    listed.  Each round is written to shared storage.
    """
    edges = stored(_ordered(links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))), "links")
    while not edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty() or _has_two_roots(edges):
        both = edges.union(edges.select("v", "u"))
        large = (both.join(_least(both.select("u", F.least("u", "v").alias("v"))), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _least(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        edges = stored(_ordered(small), "links")
    return edges.toDF("id", "component").union(edges.select("v", "v").distinct())
