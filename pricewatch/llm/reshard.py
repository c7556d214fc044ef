"""Reshard a table so that shard sizes come out near equal while few bytes move.

Rows are grouped into blocks (old shard, hash bucket of the id).  A minimum-cost
flow from the old shards' sizes to the new shards' capacities says how many bytes
go from where to where; whole blocks then carry these transfers.  Only block
sizes reach the driver: ``old shards * blocks`` rows at most, whatever the input.
Shards that gain or lose rows are then rewritten; all others stay as they are.

Null or empty texts count 8 bytes.  Repeated rows share a block and get slots of
their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window, functions as F

from pricewatch.llm.tables import id_hash
from pricewatch.session import fresh_dir

#: Share of all bytes, in the smallest blocks, that fills what larger ones leave uneven.
LEVELLING_SHARE = 0.05


def transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """The flow (from, to) -> bytes that moves the fewest bytes.

    Staying costs nothing and moving costs 1 a byte.  Shortest augmenting paths
    (Bellman-Ford with a queue) over source, old shards, new shards and sink.
    ``sum(capacities)`` must be at least ``sum(sizes)``.
    """
    n, m = len(sizes), len(capacities)
    source, sink = n + m, n + m + 1
    room: dict[int, dict[int, int]] = defaultdict(dict)
    cost: dict[tuple[int, int], int] = defaultdict(int)
    for i, size in enumerate(sizes):
        room[source][i], room[i][source] = size, 0
        for j in range(m):
            room[i][n + j], room[n + j][i] = size, 0
            cost[i, n + j], cost[n + j, i] = int(i != j), -int(i != j)
    for j, capacity in enumerate(capacities):
        room[n + j][sink], room[sink][n + j] = capacity, 0
    while True:
        best, before, queue = {source: 0}, {}, deque([source])
        while queue:
            u = queue.popleft()
            for v, free in room[u].items():
                if free > 0 and best[u] + cost[u, v] < best.get(v, 1 << 60):
                    best[v], before[v] = best[u] + cost[u, v], u
                    queue.append(v)
        if sink not in best:
            break
        path, v = [], sink
        while v != source:
            path.append((before[v], v))
            v = before[v]
        amount = min(room[u][v] for u, v in path)
        for u, v in path:
            room[u][v] -= amount
            room[v][u] += amount
    return {(i, j): room[n + j][i] for i in range(n) for j in range(m) if room[n + j][i]}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """The new shard of each block (old shard, bytes, rows), by :func:`transfers`."""
    total = sum(size for _, size, _ in blocks)
    old = max([shards - 1, *(o for o, _, _ in blocks)]) + 1
    sizes = [0] * old
    for o, size, _ in blocks:
        sizes[o] += size
    capacities = [total // shards + (j < total % shards) for j in range(shards)]
    wanted: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for (i, j), amount in transfers(sizes, capacities).items():
        heapq.heappush(wanted[i], (-amount, j))
    free = capacities[:]
    result = [0] * len(blocks)
    left = total
    small: list[int] = []
    for b in sorted(range(len(blocks)), key=lambda b: (-blocks[b][1], b)):
        o, size, _ = blocks[b]
        if left > LEVELLING_SHARE * total:
            amount, j = heapq.heappop(wanted[o])
            heapq.heappush(wanted[o], (amount + size, j))
        elif o < shards and size <= free[o]:
            j = o
        else:
            small.append(b)
            continue
        result[b], free[j], left = j, free[j] - size, left - size
    # the smallest blocks that found no room where they were level the shards
    levels = [(-space, j) for j, space in enumerate(free)]
    heapq.heapify(levels)
    for b in small:
        amount, result[b] = heapq.heappop(levels)
        heapq.heappush(levels, (amount + blocks[b][1], result[b]))
    return result


def place_rows(docs: DataFrame, old_shard: Column, shards: int = 24, blocks: int = 1024,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``size``, ``old_shard``, ``shard`` and ``slot`` (gapless from 0 in each shard).

    ``old_shard`` is a number from 0; a null counts as shard 0.
    """
    sized = docs.withColumns({
        "size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8,
        "old_shard": F.coalesce(old_shard.cast("int"), F.lit(0)),
        "_block": (id_hash(id_col) % blocks).cast("int")})
    found = sized.groupBy("old_shard", "_block").agg(F.sum("size"), F.count("*")).collect()
    found.sort()
    placed = place_blocks([(r[0], r[2], r[3]) for r in found], shards)
    ends = [0] * shards
    rows = []
    for r, j in zip(found, placed, strict=True):
        rows.append((r[0], r[1], j, ends[j]))
        ends[j] += r[3]
    plan = docs.sparkSession.createDataFrame(rows, "old_shard int, _block int, shard int, _first long")
    within = Window.partitionBy("old_shard", "_block").orderBy(id_col, "size")
    return (sized.join(F.broadcast(plan), ["old_shard", "_block"])
            .withColumn("slot", F.col("_first") + F.row_number().over(within) - 1)
            .drop("_block", "_first"))


def rewrite_affected(placed: DataFrame, path: str) -> DataFrame:
    """Write the shards that gain or lose rows under ``path`` (one folder each) and return their numbers.

    ``placed`` comes from :func:`place_rows`; the files of all other shards stay valid where they are.
    """
    moved = placed.where("shard != old_shard")
    affected = moved.select(F.explode(F.array("shard", "old_shard")).alias("shard")).distinct()
    (placed.join(F.broadcast(affected), "shard", "left_semi")
     .write.partitionBy("shard").option("maxRecordsPerFile", 1_000_000).parquet(path))
    return affected


def reshard(docs: DataFrame, old_shard: Column, shards: int = 24, blocks: int = 1024,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The table after resharding, with the columns of :func:`place_rows`.

    Rows of affected shards are read from their new files on shared storage, the others from ``docs``.
    """
    placed = place_rows(docs, old_shard, shards, blocks, id_col, text_col)
    path = fresh_dir(docs.sparkSession, "shards")
    affected = {r["shard"] for r in rewrite_affected(placed, path).collect()}
    rewritten = docs.sparkSession.read.schema(placed.schema).parquet(path).select(placed.columns)
    untouched = sorted(set(range(shards)) - affected)
    return rewritten.union(placed.where(F.col("shard").isin(untouched))) if untouched else rewritten
