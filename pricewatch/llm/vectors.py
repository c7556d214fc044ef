"""Link nearly equal embeddings: all pairs of one label whose cosine reaches a limit.

Vectors with the same label are dealt out to shards of bounded size, and every vector
of the label is compared with every shard in blocks, so no link is missed.  At this
shard size a matrix product costs less than a walk through a proximity graph.  Equal
vectors are compared once and count as often as they occur.  A task returns the number
of links of each query and a spanning forest, never all pairs; components are exact.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components link with nothing, nor do rows with a null label.  Rows with
equal ids and labels are separate vectors whose links add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewatch.llm.graph import components
from pricewatch.llm.tables import id_hash, own_exchange, runs, stored

SHARD_ROWS = 16_384
QUERY_ROWS = 65_536
BLOCK_CELLS = 1 << 22  # cosines held at once
PAIRS = 1 << 16


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision of the usable rows, and which rows these are."""
    rows = [np.array(v, float) if v is not None and None not in v else np.zeros(0) for v in column.to_pylist()]
    width = np.bincount([len(r) for r in rows] or [0])
    width[0] = 0
    length = int(width.argmax())
    usable = [i for i, r in enumerate(rows) if len(r) == length > 0 and np.isfinite(r).all() and r.any()]
    x = np.stack([rows[i] for i in usable]) if usable else np.zeros((0, max(length, 1)))
    x = x / np.abs(x).max(1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True), np.array(usable, int)


def linked(members: np.ndarray, queries: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """For each query all members with at least this cosine.

    Blocks are compared in single precision; pairs within its rounding error of the limit are decided in double precision.
    """
    single, error = members.astype(np.float32).T, (members.shape[1] + 4) * np.finfo(np.float32).eps
    size = max(1, BLOCK_CELLS // max(len(members), 1))
    for start in range(0, len(queries), size):
        some = queries[start:start + size]
        near = some.astype(np.float32) @ single
        q, m = np.nonzero(near >= least - error)
        unsure = np.flatnonzero(near[q, m] < least + error)
        keep = np.ones(len(q), bool)
        for i in range(0, len(unsure), PAIRS):
            part = unsure[i:i + PAIRS]
            keep[part] = np.einsum("nd,nd->n", some[q[part]], members[m[part]]) >= least
        q, m = q[keep], m[keep]
        yield from np.split(m, np.searchsorted(q, np.arange(1, len(some))))


def link_vectors(table: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``table``."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.where("label is not null and id is not null and vector is not null")
    sizes = usable.groupBy("label").count().select(
        "label", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("shards"), F.ceil(F.col("count") / QUERY_ROWS).cast("int").alias("calls"))
    shard, call = (id_hash("id", F.lit(k)) % F.col(c) for k, c in enumerate(("shards", "calls")))
    placed = usable.join(own_exchange(sizes, "label"), "label").withColumns({"own": shard.cast("int"), "ask": call.cast("int")})
    member = F.transform(F.sequence(F.lit(0), F.col("calls") - 1), lambda c: F.struct(F.col("own").alias("shard"), c.alias("call")))
    query = F.transform(F.sequence(F.lit(0), F.col("shards") - 1), lambda s: F.struct(s.alias("shard"), F.col("ask").alias("call")))
    dealt = (placed.withColumn("at", F.explode(F.array_union(member, query)))
             .select("label", "at.shard", "at.call", "id", "vector", (F.col("at.shard") == F.col("own")).alias("member"),
                     (F.col("at.call") == F.col("ask")).alias("query")))

    def scan(batches):
        for group in runs(batches, ["label", "shard", "call"]):
            group = group.combine_chunks()
            x, which = unit_vectors(group["vector"])
            member, query = (np.flatnonzero(group[c].to_numpy()[which]) for c in ("member", "query"))
            ids = group["id"].to_numpy()[which]
            if not len(member) or not len(query):
                continue
            # equal vectors are one node, numbered by its first row
            seen: dict[bytes, int] = {}
            node = np.array([seen.setdefault(v.tobytes(), i) for i, v in enumerate(x)])
            joined = node.copy()

            def root(i, joined=joined):
                while joined[i] != i:
                    joined[i] = joined[joined[i]]
                    i = joined[i]
                return i

            weight = np.bincount(node[member], minlength=len(x))
            hosts, guests = np.flatnonzero(weight), np.unique(node[query])
            links = np.zeros(len(x), int)
            for q, near in zip(guests, linked(x[hosts], x[guests], least), strict=True):
                near = hosts[near]
                links[q] = weight[near].sum()
                for i in np.unique(joined[near]):
                    a, b = root(q), root(i)
                    joined[max(a, b)] = min(a, b)
            roots = np.array([root(i) for i in range(len(x))])
            linked_ids = np.zeros(len(x), int)
            linked_ids[query] = links[node[query]]
            linked_ids[np.intersect1d(query, member)] -= 1  # itself
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked_ids), pa.array(ids[roots])], names=["id", "n", "root"])

    keys = ["label", "shard", "call"]
    found = stored(dealt.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(scan, "id long, n long, root long"), "vectors")
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    joined = components(found.where("id != root"), "id", "root")
    return (rows.select("id").join(counts, "id", "left").join(joined, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
