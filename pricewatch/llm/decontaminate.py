"""Find and remove passages of test sets in training documents.

All runs of ``n`` normalised words of the test items form a hash set that every
task holds.  Sliding windows of each document are looked up in it, and a hit
counts only if the words themselves are equal.  The set is sent in parts of at
most ``part_bytes`` of item text, so its size in a task is bounded; further
parts are further scans whose hits are merged per document.

Null or empty texts have no words.  An item of fewer than ``n`` words is one
window; an item without words matches nothing.  Repeated documents are judged
each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewatch.llm.tables import map_arrow, with_fields
from pricewatch.llm.words import ALNUM, LOWER, Words, words

FILTER_BITS = 20


class Grams:
    """The windows of test items by length: sorted hashes, their words and items, and a bit filter."""

    def __init__(self, items: list[tuple[str, str]], n: int):
        found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        texts = pa.array([text for _, text in items], pa.large_string())
        for w in words(texts, ALNUM, LOWER):
            counts = w.counts
            for length in {int(min(c, n)) for c in counts if c}:
                starts, hashes = w.windows(length)
                docs = w.doc()[starts]
                for s, h, d in zip(starts, hashes, docs, strict=True):
                    if min(counts[d], n) == length:
                        found[length][int(h)][phrase(w, s, length)].add(items[w.rows.start + d][0])
        self.lengths = {}
        for length, by_hash in found.items():
            hashes = np.array(sorted(by_hash), np.uint64)
            bits = np.zeros(1 << FILTER_BITS, bool)
            bits[hashes & np.uint64(len(bits) - 1)] = True
            self.lengths[length] = (hashes, bits, [{k: sorted(v) for k, v in by_hash[int(h)].items()} for h in hashes])


def phrase(w: Words, start: int, length: int) -> bytes:
    """The words from ``start``, joined by blanks."""
    return b" ".join(w.data[w.start[i]:w.end[i]].tobytes() for i in range(start, start + length))


def _hits(w: Words, grams: Grams) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words are covered by a window of an item, and the items found per document."""
    change = np.zeros(len(w.hash) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    docs = None
    for length, (known, bits, phrases) in grams.lengths.items():
        starts, hashes = w.windows(length)
        near = np.flatnonzero(bits[hashes & np.uint64(len(bits) - 1)])
        at = np.minimum(np.searchsorted(known, hashes[near]), len(known) - 1)
        same = known[at] == hashes[near]
        if same.any():
            docs = w.doc() if docs is None else docs
        for s, k in zip(starts[near[same]], at[same], strict=True):
            if owners := phrases[k].get(phrase(w, s, length)):
                change[s] += 1
                change[s + length] -= 1
                items[int(docs[s])].update(owners)
    return np.cumsum(change[:-1]) > 0, items


def _spans(hit: np.ndarray, first: int, last: int) -> list[list[int]]:
    inside = np.diff(np.concatenate([[0], hit[first:last].astype(np.int8), [0]]))
    return [list(map(int, x)) for x in zip(np.flatnonzero(inside > 0), np.flatnonzero(inside < 0), strict=True)]


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, part_bytes: int = 32 << 20,
                  text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Columns of ``docs`` with ``n_words``, ``hit_spans`` (word ranges, end exclusive) and ``items`` found.

    A column of ``docs`` with one of these names is replaced.  Items without an id are named "".
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    docs = docs.drop("n_words", "hit_spans", "items")
    schema = with_fields(docs, "n_words long, hit_spans array<array<int>>, items array<string>")
    columns, names = docs.columns, schema.names
    result = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_spans": F.lit(None).cast("array<array<int>>"),
                               "items": F.lit(None).cast("array<string>")})
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().to_pylist()
        grams = spark.sparkContext.broadcast(Grams([(r["item"], r["text"]) for r in rows], n))

        def scan(batch, grams=grams):
            counts, spans, owners = [], [], []
            old_spans, old_items = batch["hit_spans"].to_pylist(), batch["items"].to_pylist()
            for w in words(batch[text_col], ALNUM, LOWER):
                hit, found = _hits(w, grams.value)
                for d, (a, b) in enumerate(zip(w.first[:-1], w.first[1:], strict=True)):
                    row = w.rows.start + d
                    own = set(old_items[row] or ()) | found.get(d, set())
                    if old_spans[row]:
                        for x, y in old_spans[row]:
                            hit[a + x:a + y] = True
                    counts.append(int(b - a))
                    spans.append(_spans(hit, a, b) if own else [])
                    owners.append(sorted(own))
            keep = [batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*keep, pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                 pa.array(owners, pa.list_(pa.string()))], names=names)

        result = map_arrow(result, scan, schema)
    return result


def clean_documents(docs: DataFrame, benchmark: DataFrame, n: int = 10, least: int = 2, **options) -> DataFrame:
    """The documents without any passage of the test items; all others are dropped.

    Items of fewer than ``least`` words, a mere "Yes", also stand in texts that never saw the test, so they drop none.
    """
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    telling = benchmark.where(F.regexp_count(options.get("text_col", "text"), F.lit(word)) >= least)
    return find_passages(docs, telling, n, **options).where(F.size("items") == 0).select(docs.columns)
