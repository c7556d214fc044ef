"""Hard negatives for contrastive training: the best rows of other labels that score clearly below a positive.

An anchor's positives are the rows of its label with the highest inner products.  Its
negatives for a positive are the rows of other labels with the highest scores among those
from ``least`` to ``most`` percent of the positive's score.

Anchors are clustered by direction.  For a whole cluster the candidates are sorted once, by
the highest score that any anchor of it can reach: the angle between an anchor and a
candidate is at least the candidate's angle to the cluster's centre less the cluster's own
width.  Every anchor walks this list in steps and stops as soon as no later candidate can
enter its result, so the result is exact.

Candidates are searched in shards, and the best of all shards are merged.  Each task holds one
shard of about SHARD rows and up to GROUP anchors.  Rows with a null id, label or vector, or a null or
non-finite component, take no part.  Vectors may differ in length; missing components count
as 0.  Of rows with equal ids one counts.  Scores are exact while they are whole numbers below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pricewatch.llm.tables import runs, stored

SHARD = 16_384
GROUP = 8_192
CLUSTER = 256  # anchors in a cluster, as far as MOST_CLUSTERS allows
MOST_CLUSTERS = 1024
STEP = 1024
SLACK = 1e-6  # for rounding in angles, far above its size


def usable(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """List values as rows of a matrix, filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and vectors of length 1 (zeros stay)."""
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, vectors / np.maximum(lengths, np.finfo(float).tiny)[:, None]


class Best:
    """The ``k`` highest scores so far, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0), np.zeros(0, np.int64)

    @property
    def floor(self) -> float:
        """No lower score can enter."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.floor
        if enough.any():
            scores, ids = np.append(self.scores, scores[enough]), np.append(self.ids, ids[enough])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


class Positives:
    """What an anchor looks for at first: rows of its own label."""

    def __init__(self, anchor: int, label: int, k: int):
        self.anchor, self.label, self.best = anchor, label, Best(k)

    def see(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        own = (labels == self.label) & (ids != self.anchor)
        self.best.add(scores[own], ids[own])

    def done(self, highest: float) -> bool:
        """Whether no row of at most this score can enter."""
        return highest < self.best.floor

    def rows(self) -> Iterator[tuple]:
        yield from ((self.anchor, None, None, int(i), float(s)) for i, s in zip(self.best.ids, self.best.scores))


class Negatives:
    """Then, for each of its positives (id, score): rows of other labels within a range below its score."""

    def __init__(self, anchor: int, label: int, k: int, positives: list[tuple[int, float]], least: int, most: int):
        self.anchor, self.label = anchor, label
        self.wanted = [(i, score, least * score, most * score, Best(k)) for i, score in positives]

    def see(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        other = labels != self.label
        scores, ids = scores[other], ids[other]
        for _, _, low, high, best in self.wanted:
            fits = (100 * scores >= low) & (100 * scores <= high) & (scores >= best.floor)
            best.add(scores[fits], ids[fits])

    def done(self, highest: float) -> bool:
        return all(highest < best.floor or 100 * highest < low or low > high for _, _, low, high, best in self.wanted)

    def rows(self) -> Iterator[tuple]:
        for i, score, _, _, best in self.wanted:
            yield from ((self.anchor, i, score, int(j), float(s)) for j, s in zip(best.ids, best.scores))


def walk(anchors: np.ndarray, seekers: list, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> int:
    """Let a cluster's anchors go through the candidates, best bound first; returns the number of scores computed."""
    lengths, ways = directions(anchors)
    centre = directions(ways.sum(axis=0)[None])[1][0]
    width = np.arccos(np.clip(ways[lengths > 0] @ centre, -1, 1)).max(initial=0) + SLACK
    sizes, candidates = directions(vectors)
    bounds = sizes * np.cos(np.maximum(np.arccos(np.clip(candidates @ centre, -1, 1)) - width, 0))
    order = np.argsort(-bounds, kind="stable")
    walking, computed = list(range(len(seekers))), 0
    for at in range(0, len(order), STEP):
        top = bounds[order[at]]
        # a bound below 0 is nearest to 0 for the shortest anchor, so it is taken as 0
        walking = [i for i in walking if not seekers[i].done(max(top, 0) * lengths[i] * (1 + SLACK) + SLACK)]
        if not walking:
            break
        some = order[at:at + STEP]
        scores = anchors[walking] @ vectors[some].T
        computed += scores.size
        for i, found in zip(walking, scores):
            seekers[i].see(found, ids[some], labels[some])
    return computed


RESULT = "anchor_id long, positive_id long, positive_score double, found_id long, score double"


def _search(rows: DataFrame, anchors: DataFrame, shards: int, groups: int, k: int, least: int, most: int) -> DataFrame:
    """The best ``k`` of each shard for all anchors: positives, or negatives where ``positives`` is not null."""
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    nothing = F.lit(None).cast("array<struct<id: long, score: double>>")
    columns = ["shard", "turn", "id", "label", "vector", "cluster", "positives"]
    each = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    dealt = (rows.select(shard.alias("shard"), each.alias("turn"), "id", "label", "vector", F.lit(-1).alias("cluster"), nothing.alias("positives"))
             .unionByName(anchors.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))),
                                               "turn": F.pmod(F.xxhash64("cluster", "part"), F.lit(groups)).cast("int")}).select(columns)))

    def scan(batches):
        for group in runs(batches, ["shard", "turn"]):
            kind = group["cluster"].to_numpy()
            vectors, ids, labels = matrix(group["vector"]), group["id"].to_numpy(), group["label"].to_numpy()
            own = kind < 0
            own[1:] &= (ids[1:] != ids[:-1]) | (kind[:-1] >= 0)
            out = []
            for cluster in np.unique(kind[kind >= 0]):
                at = np.flatnonzero(kind == cluster)
                wanted = group["positives"].take(pa.array(at)).to_pylist()
                seekers = [Positives(ids[i], labels[i], k) if w is None else
                           Negatives(ids[i], labels[i], k, [(p["id"], p["score"]) for p in w], least, most) for i, w in zip(at, wanted)]
                walk(vectors[at], seekers, vectors[own], ids[own], labels[own])
                out += [row for s in seekers for row in s.rows()]
            if out:
                names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    laid = dealt.repartition(shards * groups, "shard", "turn").sortWithinPartitions("shard", "turn", "cluster", "id", "label", F.xxhash64("vector"))
    return laid.mapInArrow(scan, RESULT)


def _clustered(anchors: DataFrame) -> DataFrame:
    """``anchors`` with the ``cluster`` of the nearest of up to MOST_CLUSTERS anchors, and the ``part`` of large clusters."""
    number = anchors.count()
    chosen = anchors.orderBy(F.xxhash64("id"), "id").limit(min(max(number // CLUSTER, 1), MOST_CLUSTERS)).select("vector").toArrow()
    centres = anchors.sparkSession.sparkContext.broadcast(directions(matrix(chosen["vector"]))[1])

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        points, found = matrix(vectors, centres.value.shape[1]), centres.value
        return pa.array((points[:, :found.shape[1]] @ found.T).argmax(axis=1) if len(points) else [], pa.int32())

    # so many parts that even a cluster of all anchors is cut into pieces that a task can hold
    return anchors.withColumns({"cluster": nearest("vector"), "part": F.pmod(F.xxhash64("id"), F.lit(-(-max(number, 1) // GROUP)))})


def _top(found: DataFrame, k: int, *keys: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has columns ``id``, ``label`` and ``vector``; ``is_anchor`` is a condition on them.
    """
    rows = stored(usable(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))), "vectors")
    chosen = _clustered(rows.where(is_anchor).dropDuplicates(["id"]))
    anchors = stored(chosen.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: double>>")), "anchors")
    shards, groups = max(-(-rows.count() // SHARD), 1), max(-(-anchors.count() // GROUP), 1)
    first = _top(_search(rows, anchors, shards, groups, positives, least, most), positives, "anchor_id")
    known = first.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    ready = stored(anchors.drop("positives").join(known, "id"), "positives")
    found = _top(_search(rows, ready, shards, groups, negatives, least, most), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
