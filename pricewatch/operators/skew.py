"""Joins that stay balanced when one key holds a large share of the rows.

A good seen by most subscribers, or a group chat with a tenth of all hits,
puts all of its rows into one join partition.  :func:`salted_join` finds the
hot keys of the large side with an aggregation (combined map-side), splits
each into ``ceil(rows / rows_per_task)`` salts, spreads the large side's rows
of that key over the salts and replicates the small side's few rows of that
key once per salt.  Keys below the threshold join as usual (salt 0).

The hot-key table is written once to shared storage.  It has at most
``rows / rows_per_task`` rows; up to ``BROADCAST_KEYS`` it is broadcast, beyond
that joined, where adaptive execution splits its large partitions.  When no key is hot the join is
planned as a plain join.  Only inner and left joins (large side
on the left) are salted: replicating the small side is exact for them, while
a full or right join would repeat unmatched small-side rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricewatch.session import fresh_dir

DEFAULT_ROWS_PER_TASK = 2_000_000
BROADCAST_KEYS = 500_000
# Session setting that overrides the default, e.g. to size salts for a cluster.
ROWS_PER_TASK_CONF = "pricewatch.skew.rowsPerTask"


def hot_keys(df: DataFrame, on, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """(on..., _salts): keys of ``df`` with more than ``rows_per_task`` rows."""
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") > rows_per_task)
    return hot.select(*on, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts"))


def default_rows_per_task(df: DataFrame) -> int:
    """The session's setting."""
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def salted_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                spread=None, rows_per_task: int | None = None,
                count_from: DataFrame | None = None, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` split across tasks.

    ``spread`` names the columns of ``big`` whose hash picks a row's salt
    (default: all columns of ``big``); the result is the same as the plain
    join, row for row.  ``count_from`` may give a cheaper table whose rows per
    key are at least ``big``'s (e.g. the rows ``big`` is a distinct of), so
    ``big`` itself is not computed twice; more salts than needed stay exact.
    ``hot`` gives the hot keys (on..., _salts) where rows of ``big`` do not tell,
    as when the result is much larger than either side.
    """
    if rows_per_task is None:
        rows_per_task = default_rows_per_task(big)
    if how not in ("inner", "left", "left_outer", "leftouter"):
        raise ValueError(f"salting keeps results exact only for inner and left joins, not {how}")
    on = list(on)
    found = hot_keys(big if count_from is None else count_from, on, rows_per_task) if hot is None else hot
    path = fresh_dir(big.sparkSession, "hot_keys")
    found.write.parquet(path)
    hot = big.sparkSession.read.schema(found.schema).parquet(path)
    keys = hot.count()
    if not keys:
        return big.join(small, on, how)
    if keys <= BROADCAST_KEYS:
        hot = F.broadcast(hot)
    spread = list(spread or big.columns)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    b = (big.join(hot, on, "left")
         .withColumn("_salt", F.pmod(F.xxhash64(*spread), salts).cast("int")).drop("_salts"))
    s = (small.join(hot, on, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts"))
    return b.join(s, on + ["_salt"], how).drop("_salt")
