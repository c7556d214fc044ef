"""Identify languages by prediction by partial matching (PPM) over bytes.

Each language has frozen context trees of order 2, 1 and 0, learned from its
labelled texts.  A byte is coded in the longest known context that has seen it;
each shorter one costs an escape (method C: new symbols are as likely as distinct
symbols were frequent).  Every byte's code length is therefore fixed in advance
by the two bytes before it, and a text's exact code length is a sum over a table.
The language with the shortest code wins.

The trees are fitted on at most ``rows_per_language`` labelled texts of each
language, drawn by a hash of the id; every text is scored whole.  Null texts and
texts without a letter get ``und`` with score 0.  Without any labelled text,
every text is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricewatch.llm.tables import id_hash, map_arrow, with_fields
from pricewatch.llm.words import LOWER, slices

UNKNOWN = "und"


def _before(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols two and one bytes before each byte; texts start after symbol 0."""
    before = np.zeros((2, len(symbols)), np.int32)
    before[0, 1:] = symbols[:-1]
    before[1, 2:] = symbols[:-2]
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[:, starts] = 0
    second = starts[np.diff(np.append(starts, len(symbols))) > 1] + 1
    before[1, second] = 0
    return before[1], before[0]


def code_lengths(counts: np.ndarray, pairs: np.ndarray, others: int) -> np.ndarray:
    """Bits of every symbol after every context, one row per context.

    ``counts`` says how often each symbol came after each of ``pairs``, which hold the two symbols before it.  The
    first rows of the result are the contexts of one symbol, for pairs that were never seen; then come ``pairs``.
    """
    size = counts.shape[1]
    single = np.zeros((size, size))
    np.add.at(single, pairs[:, 1], counts)

    def refine(level, shorter):
        total = level.sum(-1, keepdims=True)
        kinds = (level > 0).sum(-1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        with np.errstate(divide="ignore"):
            own = -np.log2(level / whole)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / whole), 0.0)
        return np.where(level > 0, own, escape + shorter)

    after_one = refine(single, refine(single.sum(0), np.full(size, np.log2(size))))
    cost = np.concatenate([after_one, refine(counts, after_one[pairs[:, 1]])])
    cost[:, 0] += np.log2(max(others, 1))
    return cost.astype(np.float32)


class LanguageModel:
    """Code-length tables of the learned languages.

    ``symbols`` maps bytes to symbols (0: never seen), ``contexts`` two symbols to their row in every table.
    """

    def __init__(self, languages: list[str], symbols: np.ndarray, contexts: np.ndarray, tables: list[np.ndarray]):
        self.languages, self.symbols, self.contexts, self.tables = languages, symbols, contexts, tables

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language's number and its share of the likelihood, per text."""
        best, share = [], []
        for _, data, offsets in slices(texts):
            symbols = self.symbols[data]
            second, first = _before(symbols, offsets)
            codes = self.contexts[second, first] * len(self.contexts) + symbols
            bits = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(t.ravel()[codes], dtype=np.float64)])[offsets]) for t in self.tables])
            best.append(bits.argmin(0))
            share.append(1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0))
        return np.concatenate(best or [np.zeros(0, int)]), np.concatenate(share or [np.zeros(0)])


def fit_languages(labelled: DataFrame, rows_per_language: int = 2000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn a model from the rows of ``labelled`` that have a text and a language."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))]) if sizes else F.lit(None)
    number = F.create_map(*[F.lit(x) for k, v in enumerate(languages) for x in (v, k)]) if sizes else F.lit(None)
    if not languages:
        return LanguageModel([], np.zeros(256, np.int32), np.zeros((1, 1), np.int32), [])
    sample = (rows.where(id_hash(id_col) < share[F.col(lang_col)] * float(1 << 31))
              .select(number[F.col(lang_col)].alias("lang"), F.col(text_col).alias("text")))

    def count(batches, symbols=None):
        for batch in batches:
            for lang in set(batch["lang"].to_pylist()):
                own = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
                for _, data, offsets in slices(own):
                    values = LOWER[data].astype(np.int32)
                    if symbols is not None:
                        values = symbols[data]
                        second, first = _before(values, offsets)
                        values = (second << 16) + (first << 8) + values
                    code, n = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": np.full(len(code), lang, np.int32), "code": code.astype(np.int32), "n": n})

    schema = "lang int, code int, n long"
    # at most 256 rows: the bytes that occur; capitals have the symbol of their small letter
    seen = sorted(r["code"] for r in sample.mapInArrow(count, schema).select("code").distinct().collect())
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    symbols = symbols[LOWER]
    size = len(seen) + 1
    found = (sample.mapInArrow(lambda batches: count(batches, symbols), schema)
             .groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow())
    lang, code, n = (found[c].to_numpy() for c in ("lang", "code", "n"))
    pairs, row = np.unique(code >> 8, return_inverse=True)
    pairs = np.stack([pairs >> 8, pairs & 255], 1)
    contexts = np.tile(np.arange(size, dtype=np.int32), (size, 1))  # pairs never seen: the row of the last symbol
    contexts[pairs[:, 0], pairs[:, 1]] = size + np.arange(len(pairs))
    tables = []
    for k in range(len(languages)):
        counts = np.zeros((len(pairs), size))
        counts[row[lang == k], code[lang == k] & 255] = n[lang == k]
        tables.append(code_lengths(counts, pairs, 256 - len(seen)))
    return LanguageModel(languages, symbols, contexts, tables)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Columns of ``docs`` with ``lang_pred`` and ``lang_score``; columns of these names are replaced."""
    docs = docs.drop("lang_pred", "lang_score")
    columns = docs.columns
    schema = with_fields(docs, "lang_pred string, lang_score double")
    if not model.languages:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("lang_score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batch):
        best, share = shared.value.score(batch[text_col])
        named = np.append(np.array(shared.value.languages, object), UNKNOWN)
        known = batch["_letter"].to_numpy(zero_copy_only=False).astype(bool)
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in columns], pa.array(named[np.where(known, best, -1)], pa.string()),
             pa.array(np.where(known, share, 0.0))], names=schema.names)

    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return map_arrow(docs.withColumn("_letter", letter), scan, schema)
