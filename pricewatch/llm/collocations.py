"""Phrases whose words occur together far more often than chance would have it, per language.

Counts of phrases are kept as sorted streams, as external language-model estimation does.
In the order of their first words, a phrase meets the count of its beginning, and in the order of
their last words that of its end; merge joins walk through the streams in step, so nothing has to
fit in memory.  The same streams tell how often a phrase is part of a longer one.

A phrase that occurs ``least`` times consists of shorter ones that do so, too, so words are counted
first, then pairs, then all longer phrases at once, each time only where the shorter ones are
frequent.  Tasks know these from a table of bits of fixed size, which lets through a few others but
drops none.  While counting, a phrase is a 64-bit code.  Tasks write sorted runs of codes and counts for each range of
codes, which are merged range by range.  The merge also picks one document of each frequent phrase,
and only that one and its copies tell the phrase's text.

Letters A to Z are lower-cased.  Texts are cut at . , ; : ! ? and line breaks, and phrases do not
cross a cut.  Null and empty texts have no words, a null language is ``und``, and every row counts,
repeated ones too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricewatch.llm.tables import FILTER_BITS, map_arrow, runs, stored
from pricewatch.llm.words import LOWER, STEP, Words, byte_table, mix, span_hashes, words

CUT = byte_table(b".,;:!?\n\x0b\x0c\r")
INSIDE = ~(CUT | byte_table(b" \t"))
UNKNOWN = "und"
RANGE_BYTES = 24 << 20  # of text per range of codes
NUMBER = "decimal(38,0)"  # products of counts pass 64 bits


def phrase_texts(w: Words, first: np.ndarray, n: int) -> pa.Array:
    """The n words from each position of ``first`` on, joined by single blanks."""
    each = (first[:, None] + np.arange(n)).ravel()
    sizes = w.end[each] - w.start[each] + 1  # with the byte after the word, which becomes the blank
    sizes[n - 1::n] -= 1
    ends = np.cumsum(sizes)
    at = np.repeat(w.start[each] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    data = w.data[np.minimum(at, len(w.data) - 1)]
    blanks = np.ones(len(each), bool)
    blanks[n - 1::n] = False
    data[ends[blanks] - 1] = 0x20
    offsets = np.append(0, ends[n - 1::n]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


class Phrases:
    """Finds phrases and their codes in a slice of texts."""

    def __init__(self, w: Words, languages: np.ndarray):
        self.w, self.doc = w, w.doc()
        self.language = languages[self.doc]
        self.piece = np.cumsum(CUT[w.data])[w.start] + self.doc  # rises at every cut and with every document

    def find(self, n: int, within: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First words and codes of all phrases of n words whose two parts of a word less begin at marked words."""
        words = len(self.piece)
        first = np.flatnonzero(self.piece[:words - n + 1] == self.piece[n - 1:]) if words >= n else np.zeros(0, np.int64)
        if within is not None:
            first = first[within[first] & within[first + 1]]
        return first, mix(span_hashes(self.w.hash, first, first + n, STEP) ^ self.language[first])

    def marks(self, first: np.ndarray) -> np.ndarray:
        """One mark per word, and one more at the end."""
        marks = np.zeros(len(self.piece) + 1, bool)
        marks[first] = True
        return marks


def _known(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(FILTER_BITS - 1)  # FILTER_BITS is a power of 2
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _told(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One code for a phrase and a document."""
    return mix(codes ^ docs.astype(np.uint64))


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, the sum of each one's counts, and its lowest document."""
    codes, counts, docs = map(np.concatenate, zip(*parts))
    order = np.argsort(codes)
    codes = codes[order]
    at = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    if not len(at):
        return codes, counts, docs
    return codes[at], np.add.reduceat(counts[order], at), np.minimum.reduceat(docs[order], at)


def _frequent_bits(counted: DataFrame, column: str = "code") -> np.ndarray:
    """FILTER_BITS bits, set for the codes of the phrases."""
    at = F.col(column).bitwiseAND(FILTER_BITS - 1)
    found = (counted.select(F.floor(at / 32768).cast("int").alias("part"), (at % 32768).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in found:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def count_phrases(docs: DataFrame, sizes: range, least: int, ranges: int, shorter: DataFrame | None = None) -> DataFrame:
    """``code`` and ``f`` of phrases that occur ``least`` times, for numbers of words in ``sizes``.

    ``told`` is a code of the phrase in the document that tells its text.  ``shorter`` has the frequent phrases of a word less than the first size.
    """
    bits = None if shorter is None else docs.sparkSession.sparkContext.broadcast(_frequent_bits(shorter))
    edges = [-(-(i << 64) // ranges) for i in range(1, ranges)]

    def scan(batch):
        languages, found_runs = batch["lang_sum"].to_numpy().view(np.uint64), []
        texts = (batch["text_sum"].to_numpy().view(np.uint64) >> np.uint64(32)).astype(np.uint32)
        for w in words(batch["text"], INSIDE, LOWER):
            found, within = Phrases(w, languages[w.rows]), None
            if bits is not None:
                first, known = found.find(sizes[0] - 1, None)
                within = found.marks(first[_known(known, bits.value)])
            for n in sizes:
                first, new = found.find(n, within)
                within = found.marks(first)
                found_runs.append(_merged([(new, np.ones(len(new), np.int64), texts[w.rows][found.doc[first]])]))
        if found_runs:
            run = _merged(found_runs)
            cuts = np.searchsorted(run[0], np.array(edges, np.uint64))
            parts = [(i, *(x.tobytes() for x in part)) for i, part in enumerate(zip(*(np.split(x, cuts) for x in run))) if len(part[0])]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), *[pa.binary()] * 3))], names=["range", "codes", "counts", "docs"])

    def merge(batches):
        for run in runs(batches, ["range"]):
            columns = [[np.frombuffer(x, kind) for x in run[c].to_pylist()] for c, kind in (("codes", np.uint64), ("counts", np.int64), ("docs", np.uint32))]
            codes, number, docs = _merged(list(zip(*columns)))
            often = number >= least
            codes, number, told = codes[often], number[often], _told(codes[often], docs[often])
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(number), pa.array(told.view(np.int64))], names=["code", "f", "told"])

    sorted_runs = map_arrow(docs, scan, "range int, codes binary, counts binary, docs binary")
    return stored(sorted_runs.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(merge, "code long, f long, told long"), "phrases")


def phrase_counts(docs: DataFrame, counted: DataFrame, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the phrases of ``counted``; the row without a phrase has all words of the language."""
    bits = docs.sparkSession.sparkContext.broadcast(_frequent_bits(counted))
    tellers = docs.sparkSession.sparkContext.broadcast(_frequent_bits(counted, "told"))
    names = ["lang", "phrase", "code", "f"]

    def scan(batches):
        told = np.zeros(0, np.uint64)  # of copies in one task, the first tells
        for batch in batches:
            languages = batch["lang_sum"].to_numpy().view(np.uint64)
            texts = (batch["text_sum"].to_numpy().view(np.uint64) >> np.uint64(32)).astype(np.uint32)
            for w in words(batch["text"], INSIDE, LOWER):
                found, within = Phrases(w, languages[w.rows]), None
                rows = pa.array(np.arange(w.rows.start, w.rows.stop))
                yield pa.RecordBatch.from_arrays([batch["lang"].take(rows), pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), pa.int64()), pa.array(w.counts)], names=names)
                for n in range(1, longest + 1):
                    first, codes = found.find(n, within)
                    known = _known(codes, bits.value)
                    first, codes = first[known], codes[known]
                    within = found.marks(first)
                    own = _known(_told(codes, texts[w.rows][found.doc[first]]), tellers.value)
                    first, codes = first[own], codes[own]
                    distinct, at = np.unique(codes, return_index=True)
                    place = np.searchsorted(told, distinct)
                    new = told[np.minimum(place, len(told) - 1)] != distinct if len(told) else np.ones(len(distinct), bool)
                    told, at = np.insert(told, place[new], distinct[new]), at[new]
                    owner = pa.array(found.doc[first[at]] + w.rows.start)
                    yield pa.RecordBatch.from_arrays([batch["lang"].take(owner), phrase_texts(w, first[at], n), pa.array(codes[at].view(np.int64)), pa.nulls(len(at), pa.int64())], names=names)

    found = docs.mapInArrow(scan, "lang string, phrase string, code long, f long").groupBy("lang", "phrase", "code").agg(F.sum("f").alias("n"))
    return stored(found.join(counted, "code", "left").where("phrase is null or f is not null").select("lang", "phrase", F.coalesce("f", "n").alias("f")), "phrases")


def _part(start, size):
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, share: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least ``least``, is scored at its weakest cut
    into a beginning that occurs ``l`` times and an end that occurs ``r`` times: 1000 a n / (l r), rounded down,
    where ``n`` is the number of words of the language.  Phrases that lie within a longer one in ``share``
    percent of their occurrences are left out.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumns({"lang_sum": F.xxhash64("lang"), "text_sum": F.xxhash64("text")})
    ranges = max(-(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES), 1)
    single = count_phrases(docs, range(1, 2), least, ranges)
    pairs = count_phrases(docs, range(2, 3), least, ranges, single)
    every = single.union(pairs).union(count_phrases(docs, range(3, longest + 1), least, ranges, pairs))
    counts = phrase_counts(docs, every, longest)
    totals = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    counts = counts.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    longer = counts.where(size > 1)

    cuts = longer.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("head"), _part(F.col("k") + 1, size).alias("tail"))
    beginnings = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")).hint("merge")
    ends = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")).hint("merge")
    wide = {c: F.col(c).cast(NUMBER) for c in "alrn"}
    # one row per language
    scored = (cuts.join(beginnings, ["lang", "head"]).join(ends, ["lang", "tail"]).join(F.broadcast(totals), "lang")
              .withColumns({"above": (wide["a"] * wide["n"] * 1000).cast(NUMBER), "below": (wide["l"] * wide["r"]).cast(NUMBER)})
              .withColumn("score", F.expr("above div below")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # a phrase within a longer one lies within one that has a word more, before it or after it
    within = longer.where(size > 2).select("lang", "f", F.explode(F.array(_part(F.lit(1), size - 1), _part(F.lit(2), size - 1))).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("f").alias("longer")).hint("merge")
    kept = weakest.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
