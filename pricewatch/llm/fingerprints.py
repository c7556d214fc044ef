"""SimHash fingerprints of texts, and the search for all that differ in few bits.

Every run of SHINGLE words votes on each bit of the fingerprint, for 1 or for 0 as its own
hash says, and as often as it occurs; the majority decides.  Texts that share most of their
word runs therefore agree in most bits, and unrelated ones in about half.  Texts with
fewer words also vote with all their shorter runs.

Null and empty texts, and those of blanks alone, have the fingerprint of zeros.  The
search cuts fingerprints into one block more than bits may differ, so that two similar
ones agree in a whole block, and keeps one table per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pricewatch.llm.tables import own_exchange, stored
from pricewatch.llm.words import BLANK_SPLIT, LOWER, Words, mix, words

BITS = 256
SHINGLE = 3
SHORT = 12  # words below which shorter runs vote, too
_BYTES = np.uint64(0x0101010101010101)


def votes(terms: np.ndarray, first: np.ndarray, bits: int = BITS) -> np.ndarray:
    """For each document the number of its terms (64-bit hashes) that set each bit.

    ``first`` has each document's first term, and the number of terms at the end.  Eight counts
    at a time are summed in the bytes of one number, over at most 255 terms.
    """
    sizes = np.diff(first)
    chunks = -(-sizes // 255)
    owner = np.repeat(np.arange(len(sizes)), chunks)
    if not len(owner):
        return np.zeros((len(sizes), bits), np.int64)
    starts = first[owner] + 255 * (np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks))
    filled = np.flatnonzero(sizes)
    heads = np.searchsorted(owner, filled)
    out = np.zeros((len(sizes), bits // 64, 8, 8), np.int64)  # number, bit of a byte, byte
    for i in range(bits // 64):
        hashes = mix(terms + np.uint64((0x9E3779B97F4A7C15 * (i + 1)) % (1 << 64)))
        for bit in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTES, starts)
            out[filled, i, bit] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), heads, axis=0, dtype=np.int64)
    return out.reshape(len(sizes), bits)


def terms(w: Words, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The voting terms of each document, and where each document's begin (one more at the end)."""
    starts, hashes = w.windows(n)
    doc = w.doc()
    owner, short = doc[starts], w.counts < SHORT
    if short.any():
        for k in range(1, n):
            s, h = w.windows(k)
            own = short[doc[s]]
            owner, hashes = np.append(owner, doc[s][own]), np.append(hashes, h[own])
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], hashes[order]
    return hashes, np.searchsorted(owner, np.arange(len(w.first)))


def simhash(text: Column | str, bits: int = BITS) -> Column:
    """The fingerprint of a text column, as a string of ``bits`` / 4 hexadecimal digits."""
    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        found: list[str] = []
        for w in words(texts, BLANK_SPLIT, LOWER):
            hashes, first = terms(w)
            ones = 2 * votes(hashes, first, bits) > np.diff(first)[:, None]
            digits = np.packbits(ones, axis=1).tobytes().hex()
            found += [digits[i:i + bits // 4] for i in range(0, len(digits), bits // 4)]
        return pa.array(found, pa.string())

    return prints(text)


def distance(a: Column | str, b: Column | str, bits: int = BITS) -> Column:
    """The number of bits in which two fingerprints differ."""
    def numbers(c):
        return [F.conv(F.substring(c, i + 1, 8), 16, 10).cast("long") for i in range(0, bits // 4, 8)]
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(numbers(a), numbers(b), strict=True)), F.lit(0))


def likeness(a: Column | str, b: Column | str, bits: int = BITS) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - distance(a, b, bits) / bits


def find_near(queries: DataFrame, prints: DataFrame, radius: int = 8, bits: int = BITS) -> DataFrame:
    """All pairs (``query``, ``match``) of distinct fingerprints that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``.  Table i is keyed by the i-th of radius + 1 blocks of
    digits; a pair is taken from the first table in which it meets.
    """
    digits, blocks = bits // 4, radius + 1
    edges = [round(i * digits / blocks) for i in range(blocks + 1)]

    def block(c, i):
        return F.substring(c, edges[i] + 1, edges[i + 1] - edges[i])

    def tables(df, name):
        known = df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return known.select(name, F.posexplode(F.array(*[block(name, i) for i in range(blocks)])).alias("table", "block"))

    met = own_exchange(tables(prints, "match"), "block").join(own_exchange(tables(queries, "query"), "block"), ["table", "block"])
    first = F.array_position(F.array(*[block("query", i) == block("match", i) for i in range(blocks)]), True) - 1
    return met.where((F.col("table") == first) & (distance("query", "match", bits) <= radius)).select("query", "match")


def count_near(prints: DataFrame, asked: Column, radius: int = 8, bits: int = BITS) -> DataFrame:
    """``fingerprint`` and ``n_near`` for those of rows where ``asked`` holds: how many other rows differ in at most ``radius`` bits.

    Rows with equal fingerprints are searched for once.
    """
    known = stored(prints.groupBy("fingerprint").agg(F.count("*").alias("rows"), F.max(asked).alias("asked")), "fingerprints")
    pairs = find_near(known.where("asked"), known, radius, bits)
    near = pairs.join(known.select(F.col("fingerprint").alias("match"), "rows"), "match").groupBy("query").agg(F.sum("rows").alias("found"))
    return near.select(F.col("query").alias("fingerprint"), (F.col("found") - 1).alias("n_near"))
