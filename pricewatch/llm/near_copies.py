"""Group documents whose sets of word n-grams are nearly equal (Jaccard similarity).

The join is a T-occurrence search: two sets are similar enough only if they share
at least T elements, so a document's partners are those found in T of the inverted
lists of its elements.  DivideSkip merges only the short lists, keeps documents
that occur often enough there, and looks them up in the long lists by binary search.

An inverted index over a whole corpus has no bounds, so the search runs in blocks:

* Sets are cut into more parts, by ranges of the elements' hashes, than two similar
  sets can have differences, so similar sets agree in two of five parts or more.  The
  first WINDOW parts are compared, which keeps the search the same size for long texts.
  A pair at the very threshold shares too few of these by chance less than once in a
  million pairs.  In sets of fewer than SMALL elements each element is a part, so no pair
  of them is missed.  Components over shared parts are the blocks; few unlike documents meet.
* A document stays only if it shares as many parts with others as a similar set would; one
  that merely quotes a passage shares fewer.
* Parts of nothing but common elements, as of a passage that many documents share, are
  left out where a document has enough other parts to meet every similar set.
* Equal sets count once.  Blocks are dealt out in groups of bounded size, each of which
  also gets the block's first document, so that groups of one component find together.
* Documents outside the largest component of their block are then compared with
  all its groups, which leaves no pair of separate components unseen.

Null and empty texts have empty sets, which match nothing.  A text with fewer words
than an n-gram is one element.  Rows with equal ids are one document with the union of
their links.  An empty table gives an empty result.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from pricewatch.llm.graph import components
from pricewatch.llm.tables import FILTER_BITS, id_hash, key_bits, likely_in, map_arrow, own_exchange, runs, stored, text_batches
from pricewatch.llm.words import BLANK_SPLIT, LOWER, Words, mix, words

GROUP_DOCS = 512
GROUP_ELEMENTS = 1_000_000
BUCKETS = 1 << 20
CHUNKS = 256
COMMON = 4
GROWTH = 1.5  # of the sizes that are cut into the same number of parts
WINDOW = 48  # parts of a set that are compared
SMALL = 14  # sets of fewer elements are not cut into parts
SINGLE = 1 << 32  # parts, if each element is one
TASK_PARTS = 1 << 19  # parts that one task counts


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of n-word runs, sorted within each document, and each document's first (one more at the end)."""
    starts, hashes = w.windows(n)
    doc = w.doc()[starts]
    for k in range(1, n):
        few = w.counts == k
        if few.any():
            s, h = w.windows(k)
            own = few[w.doc()[s]]
            doc, hashes = np.append(doc, w.doc()[s][own]), np.append(hashes, h[own])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(w.first)))


class Parts:
    """How many parts the sets of each size band are cut into, for similarity ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent
        # sets smaller than the first edge have no similar set but an equal one
        self.edges = [ceil(percent / (100 - percent))]
        while self.edges[-1] < 1 << 40:
            self.edges.append(ceil(self.edges[-1] * GROWTH))
        most = [(e - 1) * (100 - percent) // percent for e in self.edges[1:]]
        self.numbers = np.array([SINGLE if e < SMALL else m + 6 + m // 8 for e, m in zip(self.edges, most)])
        self.edges = np.array(self.edges)

    def bands(self, size: int) -> list[int]:
        """Bands in which a similar set of at most this size may lie."""
        own = int(np.searchsorted(self.edges, size, "right")) - 1
        low = int(np.searchsorted(self.edges, -(-size * self.percent // 100), "right")) - 1
        return [b for b in range(max(low, 0), own + 1)]

    def signatures(self, elements: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One value for each compared part that holds elements, in each band, and how many of these a similar set shares at least.

        The differences to a similar set fall on parts by chance, as hashes do; ``spoilt`` is how many
        parts they reach on average, and ``spread`` five standard deviations.  Parts of common elements
        alone are not needed where enough of the others stay equal.
        """
        most = len(elements) * (100 - self.percent) // self.percent
        out, needs = [], []
        for band in self.bands(len(elements)):
            number = int(self.numbers[band])
            part = ((elements >> np.uint64(32)) * np.uint64(number)) >> np.uint64(32)  # rises with the elements
            if number < SINGLE:
                part = part[:np.searchsorted(part, np.uint64(WINDOW))]
            if not len(part):
                continue
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            label = part[first] + (np.uint64(band) << np.uint64(48))
            values = mix(np.add.reduceat(mix(elements[:len(part)]), first) + mix(label))
            if number <= WINDOW or number == SINGLE:
                spoilt, spread, enough = most, 0, 1
            else:
                hit = 1 - (1 - 1 / number) ** most
                spoilt, spread, enough = WINDOW * hit, 5 * (WINDOW * hit * (1 - hit)) ** 0.5, 0.3 * WINDOW
            telling = ~np.logical_and.reduceat(common[:len(part)], first)
            out.append(values[telling] if telling.sum() - spoilt >= enough else values)
            # a similar set may have left out its parts of common elements, so these do not count
            needs.append(np.full(len(out[-1]), max(int(telling.sum() - spoilt - spread), 1), np.int32))
        return (np.concatenate(out), np.concatenate(needs)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.int32))


def _common(docs: DataFrame, n: int) -> np.ndarray:
    """Which of BUCKETS hash buckets hold elements far more often than most."""
    names = ["chunk", "counts"]

    def scan(batches):
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for w in words(batch["text"], BLANK_SPLIT, LOWER):
                sums += np.bincount((shingles(w, n)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([x.tobytes() for x in np.split(sums, CHUNKS)])], names=names)

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(batch[c].to_pylist() for c in names), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()])], names=names)

    found = docs.select("text").mapInArrow(scan, "chunk int, counts binary").repartition("chunk").mapInArrow(add, "chunk int, counts binary")
    sums = np.zeros((CHUNKS, BUCKETS // CHUNKS), np.int64)
    for row in found.collect():
        sums[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    return sums.ravel() > max(COMMON * sums.mean(), 20)


def _sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: the set's size, a 128-bit sum of it, and its signatures."""
    parts, common = Parts(percent), _common(docs, n)

    def scan(batch):
        for w in words(batch["text"], BLANK_SPLIT, LOWER):
            elements, first = shingles(w, n)
            sizes = np.diff(first)
            sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[first]) for x in (mix(elements), mix(~elements))]
            often = common[(elements % np.uint64(BUCKETS)).astype(np.int64)]
            signed = [parts.signatures(elements[a:b], often[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            ends = np.cumsum([0, *(len(values) for values, _ in signed)]).astype(np.int32)
            values, needs = (np.concatenate(x) for x in zip(*signed, strict=True)) if signed else (np.zeros(0, np.uint64), np.zeros(0, np.int32))
            parts_of = pa.StructArray.from_arrays([pa.array(values.view(np.int64)), pa.array(needs)], names=["part", "need"])
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].slice(w.rows.start, len(sizes)) for c in ("id", "text_sum")], pa.array(sizes.astype(np.int64)), *[pa.array(s.view(np.int64)) for s in sums],
                 pa.ListArray.from_arrays(pa.array(ends), parts_of)], names=["id", "text_sum", "n", "sum1", "sum2", "parts"])

    return map_arrow(docs, scan, "id long, text_sum long, n long, sum1 long, sum2 long, parts array<struct<part: long, need: int>>")


def similar_pairs(sets: list[np.ndarray], percent: int, joined: list[int]) -> list[tuple[int, int]]:
    """Links that join separate components: a T-occurrence search for each set among those before it.

    ``joined`` gives each set's component (an index of one of them) and is updated; pairs that
    are already joined are not compared.
    """
    def root(i: int) -> int:
        while joined[i] != i:
            joined[i] = joined[joined[i]]
            i = joined[i]
        return i

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements, which = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(which, kind="stable")
    lists, ends = owner[order], np.cumsum(np.bincount(which, minlength=len(elements)))
    firsts, lengths = np.append(0, ends[:-1]), np.diff(np.append(0, ends))
    ids = np.split(which, np.cumsum(sizes)[:-1])  # sorted, as the sets are
    links = []
    for i in range(1, len(sets)):
        own = ids[i]
        least = -(-percent * len(own) // 100)  # T for any partner
        skip = min(least - 1, int(least / (0.02 * np.log2(len(sets)) + 1)))
        by_length = own[np.argsort(lengths[own], kind="stable")]
        short, long = by_length[:len(own) - skip], np.sort(by_length[len(own) - skip:])
        size = lengths[short]
        merged = lists[np.repeat(firsts[short] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        counts = np.bincount(merged, minlength=len(sets))[:i]
        fits = (sizes[:i] * 100 >= percent * len(own)) & (len(own) * 100 >= percent * sizes[:i])
        for j in np.flatnonzero((counts >= max(least - skip, 1)) & fits):
            a, b = root(i), root(int(j))
            if a == b:
                continue
            at = np.searchsorted(ids[j], long)
            common = counts[j] + np.count_nonzero(ids[j][np.minimum(at, len(ids[j]) - 1)] == long)
            if 100 * common >= percent * (len(own) + len(ids[j]) - common):
                joined[max(a, b)] = min(a, b)
                links.append((i, int(j)))
    return links


def _search(groups: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within the groups (block, part) of documents ``id``, ``text`` and ``component``."""
    def scan(batches):
        for group in runs(batches, ["block", "part"]):
            group = group.combine_chunks()
            sets = []
            for w in words(group["text"], BLANK_SPLIT, LOWER):
                elements, first = shingles(w, n)
                sets += np.split(elements, first[1:-1])
            ids = group["id"].to_numpy()
            seen: dict[int, int] = {}
            joined = [seen.setdefault(c, i) for i, c in enumerate(group["component"].to_pylist())]
            found = similar_pairs(sets, percent, joined)
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    laid = groups.repartition("block", "part").sortWithinPartitions("block", "part", "id")
    return laid.select("block", "part", "id", "component", "text").mapInArrow(scan, "a long, b long")


def _shared_parts(sets: DataFrame) -> DataFrame:
    """Each ``part`` that occurs more than once.

    Nearly all parts occur once, so counting them before the shuffle would only fill the executors' memory.
    Repeats within a batch are merged, which keeps a very common part small, and the number
    of tasks grows with the number of parts.
    """
    def merge(batch):
        parts, counts = np.unique(batch["part"].flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(counts > 1)], names=["part", "again"])

    total = sets.agg(F.sum(F.size("parts"))).first()[0] or 0
    merged = map_arrow(sets.select("parts.part"), merge, "part long, again boolean")
    return (merged.repartition(total // TASK_PARTS + 1, "part").groupBy("part").agg(F.count("*").alias("batches"), F.max("again").alias("again"))
            .where("again or batches > 1").select("part"))


def _likely_parts(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """A row (``id``, ``part``, ``need``) for each part that may be among ``shared``; the others never become rows."""
    bits = key_bits(shared, F.pmod("part", F.lit(FILTER_BITS)))  # parts are hashes already

    def pick(batch):
        parts = batch["parts"].flatten()
        place = parts.field("part").to_numpy() % FILTER_BITS
        kept = pa.array((bits.value[place >> 3] >> (place & 7)) & 1 == 1)
        ids = batch["id"].take(pc.list_parent_indices(batch["parts"]))
        yield pa.RecordBatch.from_arrays([ids.filter(kept), *(parts.field(c).filter(kept) for c in ("part", "need"))], names=["id", "part", "need"])

    return map_arrow(sets.select("id", "parts"), pick, "id long, part long, need int")


def _with_shared_parts(sets: DataFrame) -> DataFrame:
    """Parts (``id``, ``part``, ``need``) that other documents hold too, of documents with enough of them for a similar set.

    Documents that merely quote the same passage share a few parts and go here.
    """
    def enough(parts: DataFrame) -> DataFrame:
        return parts.groupBy("id", "need").count().where("count >= need").select("id").distinct()

    shared = stored(_shared_parts(sets), "shared")
    # written, so that it is made once and no task runs two Python steps side by side
    likely = stored(_likely_parts(sets, shared), "signed")
    # a document's parts lie together in the table, so that they are counted before the shuffle
    likely = likely_in(likely, "id", stored(enough(likely), "likely"), "id")
    found = stored(likely.join(own_exchange(shared, "part"), "part", "left_semi"), "parts")
    return stored(found.join(own_exchange(enough(found), "id"), "id", "left_semi"), "parts")


def near_copy_groups(docs: DataFrame, n: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents are linked if their sets have a Jaccard similarity of at least
    ``percent`` / 100; a component has the smallest id that links lead to.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_sum"), text.alias("text"))
    with text_batches(docs.sparkSession):
        sets = stored(_sets(rows, n, percent), "sets")
    known = sets.where("id is not null and n > 0")

    # equal sets: one document stands for all
    equal = known.groupBy("sum1", "sum2", "n").agg(F.min(F.struct("id", "text_sum")).alias("first"))
    copies = stored(known.drop("parts").join(own_exchange(equal, "sum1", "sum2", "n"), ["sum1", "sum2", "n"]), "copies")

    # blocks: documents that share a part with others
    signed = _with_shared_parts(known)
    shared = signed.groupBy("part").agg(F.min("id").alias("low"))
    meets = signed.join(own_exchange(shared, "part"), "part").where("low < id").select("id", "low").distinct()
    blocks = components(meets, "id", "low").withColumnRenamed("component", "block")
    members = copies.where("id = first.id and text_sum = first.text_sum").select("id", "text_sum", "n").distinct().join(blocks, "id")
    sizes = members.groupBy("block").agg(F.count("*").alias("docs"), F.sum("n").alias("elements"), F.min("id").alias("pivot")).where("docs > 1")
    groups = F.greatest(F.ceil(F.col("docs") / GROUP_DOCS), F.ceil(F.col("elements") / GROUP_ELEMENTS)).cast("int")
    sizes = sizes.select("block", groups.alias("groups"), "pivot")
    members = stored(members.join(own_exchange(sizes, "block"), "block"), "members")
    with text_batches(docs.sparkSession):
        texts = stored(likely_in(rows, "id", members, "id").join(members.select("id", "text_sum").distinct(), ["id", "text_sum"], "left_semi")
                       .dropDuplicates(["id", "text_sum"]), "texts")

    every = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    own = (id_hash("id") % F.col("groups")).cast("int")
    columns = ["block", "id", "text_sum", "component"]
    alone = members.withColumn("component", F.col("id"))
    placed = (alone.where("id != pivot").select(*columns, own.alias("part"))
              .union(alone.where("id = pivot").select(*columns, every.alias("part"))))
    with text_batches(docs.sparkSession):
        links = stored(_search(placed.join(texts, ["id", "text_sum"]), n, percent), "links")

    # documents that are not yet with most of their block meet all of its groups
    split = stored(members.where("groups > 1").join(components(links, "a", "b"), "id", "left")
                   .withColumn("component", F.coalesce("component", "id")), "split")
    largest = (split.groupBy("block", "component").count().groupBy("block")
               .agg(F.max(F.struct("count", "component"))["component"].alias("largest")))
    apart = split.join(own_exchange(largest, "block"), "block").where("component != largest")
    visits = apart.groupBy("block").agg(F.ceil(F.count("*") / GROUP_DOCS).cast("int").alias("calls"))
    visitors = (apart.join(own_exchange(visits, "block"), "block")
                .select(*columns, "calls", (id_hash("id", "block") % F.col("calls")).cast("int").alias("call"), every.alias("part")))
    hosts = (split.join(own_exchange(visits, "block"), "block")
             .select(*columns, "calls", F.explode(F.sequence(F.lit(0), F.col("calls") - 1)).alias("call"), own.alias("part")))
    meetings = (visitors.union(hosts).select(*columns, (F.col("part") * F.col("calls") + F.col("call")).alias("part")).distinct())
    with text_batches(docs.sparkSession):
        more = stored(_search(meetings.join(texts, ["id", "text_sum"]), n, percent), "links")

    same = copies.select(F.col("id").alias("a"), F.col("first.id").alias("b"))
    found = components(links.union(more).union(same.where("a != b")), "a", "b")
    return (sets.select("id", F.col("n").alias("n_shingles")).join(found, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
