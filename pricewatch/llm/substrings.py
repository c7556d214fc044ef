"""Remove long passages that an earlier document already holds.

Documents are factored against all documents with smaller ids, in the manner of
relative Lempel-Ziv parsing: a factor is a run of words that a reference holds,
and only factors of at least ``span`` words count.

* Every possible factor start has an anchor: the smallest hash of the ``GRAM``-word
  runs among its next ``span`` words.  Neighbouring starts share their anchor, so a
  document is covered by few blocks (anchor, words), and equal passages have equal
  anchors.  The blocks of all documents are the index.
* A block that an earlier document holds whole becomes a factor at once.
* At factor boundaries, where blocks with the same anchor differ, each start is
  looked up by the hash of its next ``span`` words.

So each start is decided exactly, and only shared passages are looked at closely.

Null texts have no words.  Equal ids never serve as references for each other, and
rows with a null id count as last.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewatch.llm.tables import keyed, map_arrow, own_exchange, stored, with_fields
from pricewatch.llm.words import BLANK_SPLIT, STEP, span_hashes, words

GRAM = 16
KEY = ["_id", "_sum"]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])


def _blocks(docs: DataFrame, span: int) -> DataFrame:
    """Runs of factor starts with one anchor: where they begin, how many, and a hash of all their words."""
    def scan(batch):
        for w in words(batch["_text"], BLANK_SPLIT):
            last = np.repeat(w.first[1:], w.counts)
            starts = np.flatnonzero(np.arange(len(w.hash)) + span <= last)
            if not len(starts):
                continue
            at = np.arange(len(w.hash) - GRAM + 1)
            anchor = sliding_min(span_hashes(w.hash, at, at + GRAM, STEP), span - GRAM + 1)[starts]
            doc = w.doc()[starts]
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
            size = np.diff(np.append(new, len(starts)))
            begin = starts[new]
            block = span_hashes(w.hash, begin, begin + size + span - 1, STEP)
            rows = pa.array(doc[new] + w.rows.start)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(rows), batch["_sum"].take(rows), pa.array(anchor[new].view(np.int64)), pa.array(block.view(np.int64)),
                 pa.array((begin - w.first[doc[new]]).astype(np.int32)), pa.array(size.astype(np.int32))],
                names=["_id", "_sum", "anchor", "block", "start", "size"])

    return map_arrow(docs, scan, "_id long, _sum long, anchor long, block long, start int, size int")


def _starts(docs: DataFrame, span: int) -> DataFrame:
    """The single starts of the ``blocks`` listed for each document, with a hash of the next ``span`` words."""
    def scan(batch):
        listed = batch["blocks"].to_pylist()
        for w in words(batch["_text"], BLANK_SPLIT):
            begin, size, anchor, doc = [], [], [], []
            for d in range(len(w.first) - 1):
                for b in listed[w.rows.start + d]:
                    begin.append(b["start"] + w.first[d])
                    size.append(b["size"])
                    anchor.append(b["anchor"])
                    doc.append(d)
            if not begin:
                continue
            begin, size, doc = np.array(begin), np.array(size), np.array(doc)
            at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            owner = np.repeat(doc, size)
            rows = pa.array(owner + w.rows.start)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(rows), batch["_sum"].take(rows), pa.array(np.repeat(np.array(anchor, np.int64), size)),
                 pa.array(span_hashes(w.hash, at, at + span, STEP).view(np.int64)), pa.array((at - w.first[owner]).astype(np.int32))],
                names=["_id", "_sum", "anchor", "block", "start"])

    return map_arrow(docs, scan, "_id long, _sum long, anchor long, block long, start int")


def _earliest(rows: DataFrame) -> DataFrame:
    """``rows`` with ``source``: the smallest id that holds the same anchor and block."""
    first = rows.groupBy("anchor", "block").agg(F.min("_id").alias("source"))
    return rows.join(own_exchange(first, "anchor", "block"), ["anchor", "block"])


def repeated_factors(docs: DataFrame, span: int = 50) -> DataFrame:
    """Factors of at least ``span`` words with an earlier source: ``_id``, ``_sum``, ``start``, ``end``, ``source``.

    ``docs`` comes from :func:`~pricewatch.llm.tables.keyed`; positions count words.
    """
    blocks = stored(_blocks(docs, span), "blocks")
    anchors = (blocks.groupBy("anchor").agg(F.min("_id").alias("low"), F.max("_id").alias("high"),
                                            (F.min("block") != F.max("block")).alias("differ")).where("low < high"))
    shared = blocks.join(own_exchange(anchors.select("anchor", "differ"), "anchor"), "anchor")
    shared = stored(_earliest(shared), "shared")
    whole = shared.where("source < _id").select(*KEY, "start", (F.col("start") + F.col("size") + span - 1).alias("end"), "source")
    edges = (shared.where("source = _id and differ").groupBy(*KEY)
             .agg(F.collect_set(F.struct("start", "size", "anchor")).alias("blocks")))
    starts = stored(_starts(docs.join(edges, KEY), span), "starts")
    single = (_earliest(starts).where("source < _id")
              .select(*KEY, "start", (F.col("start") + span).alias("end"), "source"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, span: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns of ``docs`` with ``n_words``, ``removed`` (word ranges) and ``kept_text`` (words joined by one blank)."""
    factors = repeated_factors(keyed(docs, id_col, text_col), span)
    listed = factors.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("_factors"))
    docs = docs.drop("n_words", "removed", "kept_text")
    columns = docs.columns
    schema = with_fields(docs, "n_words long, removed array<array<int>>, kept_text string")
    names = schema.names
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumns({"_id": F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)), "_sum": F.xxhash64(text)})

    def scan(batch):
        listed = batch["_factors"].to_pylist()
        counts, ranges, texts = [], [], []
        for w in words(batch[text_col], BLANK_SPLIT):
            for d, (a, b) in enumerate(zip(w.first[:-1], w.first[1:], strict=True)):
                change = np.zeros(b - a + 1, np.int64)
                for f in listed[w.rows.start + d] or ():
                    change[f["start"]] += 1
                    change[f["end"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                step = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
                cuts = list(zip(np.flatnonzero(step > 0).tolist(), np.flatnonzero(step < 0).tolist(), strict=True))
                kept = np.flatnonzero(~gone) + a
                data = w.data
                parts = [data[s:e].tobytes() for s, e in zip(w.start[kept], w.end[kept], strict=True)]
                counts.append(int(b - a))
                ranges.append(cuts)
                texts.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in columns], pa.array(counts, pa.int64()), pa.array(ranges, pa.list_(pa.list_(pa.int32()))),
             pa.array(texts, pa.binary()).cast(pa.string())], names=names)

    return map_arrow(rows.join(listed, KEY, "left").select(*columns, "_factors"), scan, schema)
