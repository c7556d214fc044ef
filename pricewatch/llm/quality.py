"""Score text quality with random Fourier features.

Statistics of a document (lengths, shares of symbols, repetition) are mapped to
random cosine features, whose products approximate a Gaussian kernel.  Ridge
regression on them is solved from normal equations that are summed in each partition
and then across them, and isotonic calibration turns its output into a probability.

Statistics cover every text whole and are computed once.  The fit takes at most
``sample_rows`` labelled rows, drawn by a hash of the id.  Null and empty texts
have zero statistics and are scored like any other.  If one of the two labels
is absent, the score is the share of label 1 (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewatch.llm.tables import id_hash, map_arrow, stored, with_fields
from pricewatch.llm.words import BLANK_SPLIT, byte_table, mix, words

FEATURES = 384
SEED = 20
RIDGE = 1e-3
BINS = 1000
SPLITS = 16

UPPER = byte_table(bytes(range(0x41, 0x5B)))
DIGIT = byte_table(bytes(range(0x30, 0x3A)))
BEYOND = byte_table(bytes(range(0x80, 0x100)))
MARKS = byte_table(b".,;:'\"-()?")
SYMBOL = ~(UPPER | DIGIT | BEYOND | MARKS | byte_table(bytes([*range(0x61, 0x7B), *b" \t\n\r"])))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text."""
    out = []
    for w in words(texts, BLANK_SPLIT):
        n = len(w.first) - 1
        counts = w.counts
        some = np.maximum(counts, 1)
        length = w.end - w.start
        doc = w.doc()

        def per_word(values, doc=doc, n=n, some=some):
            return np.bincount(doc, values, n) / some

        def share(table, w=w, length=length, doc=doc, n=n):
            sums = np.concatenate([[0], np.cumsum(table[w.data])])
            return np.bincount(doc, sums[w.end] - sums[w.start], n) / np.maximum(np.bincount(doc, length, n), 1)

        first, last = w.data[w.start], w.data[w.end - 1]
        most, own = np.zeros(n), mix(doc.astype(np.uint64))
        _, one, size = np.unique(w.hash ^ own, return_index=True, return_counts=True)
        np.maximum.at(most, doc[one], size)
        again = np.zeros(len(doc))
        again[1:] = (w.hash[1:] == w.hash[:-1]) & (doc[1:] == doc[:-1])
        pair = np.unique((w.hash[:-1] * np.uint64(3) + w.hash[1:]) ^ own[:-1], return_index=True)[1]
        mean = per_word(length)
        out.append(np.stack([
            np.log1p(counts), mean, np.sqrt(np.maximum(per_word(length ** 2.0) - mean ** 2, 0)),
            share(UPPER), share(DIGIT), share(BEYOND), share(MARKS), share(SYMBOL),
            per_word(SYMBOL[last]), per_word((length == 1) & SYMBOL[first]), per_word(UPPER[first]), per_word(MARKS[last]),
            np.bincount(doc[one], minlength=n) / some, most / some, per_word(again),
            np.bincount(doc[pair], minlength=n) / some,
            per_word(length <= 2), per_word(length >= 12)], 1))
    return np.concatenate(out) if out else np.zeros((0, 18))


def isotonic(score: np.ndarray, total: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: rising points (score, probability) from bins in score order."""
    pools: list[list[float]] = []
    for s, n, k in zip(score, total, positive, strict=True):
        pools.append([s * n, n, k])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([s / n for s, n, _ in pools]), np.array([(k + 0.5) / (n + 1) for _, n, k in pools])


class QualityModel:
    """Standardisation, random features, ridge weights and calibration points."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.turn = rng.normal(size=(len(mean), FEATURES)) / np.sqrt(len(mean))
        self.phase = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.points: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -8, 8)
        cosines = np.cos(z @ self.turn + self.phase) * np.sqrt(2 / FEATURES)
        return np.concatenate([cosines, np.ones((len(z), 1))], 1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.points), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of what ``measure`` gives for all batches, as one matrix however many partitions there are."""
    schema = "line int, sums binary"

    def batch_of(sums):
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["line", "sums"])

    def within(batches):
        total = sum((measure(batch) for batch in batches if batch.num_rows), np.zeros(shape))
        if total.any():
            yield batch_of(dict(enumerate(total)))

    def across(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in zip(batch["line"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                sums[line] = sums.get(line, 0) + np.frombuffer(values)
        yield batch_of(sums)

    total = np.zeros(shape)
    for row in rows.mapInArrow(within, schema).repartition(SPLITS, "line").mapInArrow(across, schema).collect():
        total[row["line"]] = np.frombuffer(row["sums"])
    return total


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns of ``docs`` other than the text, with ``stats``; written once, as fitting and scoring both read it."""
    columns = [c for c in docs.columns if c not in (text_col, "stats")]
    schema = with_fields(docs.select(columns), "stats array<double>")

    def scan(batch):
        stats = pa.array(list(statistics(batch[text_col])), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], stats], names=schema.names)

    return stored(map_arrow(docs.select(*columns, text_col), scan, schema), "statistics")


def fit_quality(labelled: DataFrame, sample_rows: int = 200_000, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Fit on the rows of ``labelled`` (``stats`` and a label of 0 or 1); a fifth of them only calibrates."""
    rows = labelled.where(F.col(label_col).isin(0, 1))
    n, positive = rows.agg(F.count("*"), F.sum(label_col)).first()
    if not n or positive in (0, n):
        model = QualityModel(np.zeros(18), np.ones(18))
        model.points = (np.zeros(1), np.full(1, (positive / n) if n else 0.5))
        return model
    sample = (rows.where(id_hash(id_col) < int(min(1.0, sample_rows / n) * (1 << 31)))
              .select("stats", F.col(label_col).cast("double").alias("label"), (F.xxhash64(id_col, F.lit(1)) % 5 == 0).alias("check"))
              .repartition(SPLITS, F.xxhash64("stats")))

    def moments(batch):
        x = _matrix(batch["stats"])
        return np.stack([np.full(18, len(x)), x.sum(0), (x ** 2).sum(0)])

    sums = _summed(sample, moments, (3, 18))
    mean = sums[1] / sums[0]
    model = QualityModel(mean, np.sqrt(np.maximum(sums[2] / sums[0] - mean ** 2, 0)))

    def normal(batch):
        x = model.features(_matrix(batch["stats"]))
        return x.T @ np.column_stack([x, batch["label"].to_numpy()])

    both = _summed(sample.where("not check"), normal, (FEATURES + 1, FEATURES + 2))
    gram = both[:, :-1] + RIDGE * np.eye(FEATURES + 1) * max(both[-1, -2], 1) / FEATURES
    model.weights = np.linalg.solve(gram, both[:, -1])

    def bins(batch):
        raw = model.raw(_matrix(batch["stats"]))
        at = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.stack([np.bincount(at, w, BINS) for w in (np.ones(len(at)), batch["label"].to_numpy(), raw)])

    total, positives, raw = _summed(sample.where("check"), bins, (3, BINS))
    full = total > 0
    if full.any():
        model.points = isotonic(raw[full] / total[full], total[full], positives[full])
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Columns of ``stats`` with ``score`` (0 to 1, higher: label 1 likelier)."""
    columns = [c for c in stats.columns if c not in ("stats", "score")]
    schema = with_fields(stats.select(columns), "score double")

    def scan(batch):
        score = model.score(_matrix(batch["stats"])) if batch.num_rows else np.zeros(0)
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], pa.array(score)], names=schema.names)

    return map_arrow(stats, scan, schema)
