"""Pack tokenised documents into sequences of a fixed length, best fit first.

Documents are cut only where they exceed a sequence.  The pieces are then placed
in synchronous rounds: the largest remaining size goes to the fullest sequences
that still have room for it (its successor among the gaps), pieces and gaps of
equal size are matched by rank, gaps shrink, and the next round follows.  Since
sizes are whole numbers up to the sequence length, a round works on counts, and
the whole plan needs one histogram of at most ``length`` numbers, whatever the
input.  Spark tokenises, ranks and places the pieces.

Null and empty texts make a piece of the end mark alone.  An empty table gives an
empty result.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricewatch.llm.tables import stored, with_fields
from pricewatch.llm.words import BLANK_SPLIT, Kept, Words, words

END = 0
_TOKENS: dict[str, "WordTokens"] = Kept()  # a Python worker keeps what it has learned for its next task


#: Tokenizers whose pattern ends so never join a run of letters with what stands beside it.
LETTERS_APART = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Letters with one plain lower-case form, and a mark that may follow them.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


def folds_plain_words(spec: dict) -> bool:
    """Whether a tokenizer lower-cases words and encodes runs of letters on their own, whatever follows."""
    normalizers = (spec.get("normalizer") or {}).get("normalizers", [])
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return ([n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"].get("Regex", "").endswith(LETTERS_APART) and not splits[1].get("use_regex")
            and not splits[1].get("add_prefix_space") and spec["model"]["type"] == "BPE")


class WordTokens:
    """Token ids of words seen so far, for tokenizers that treat words between blanks on their own.

    Where the tokenizer allows it, words that differ only in capitals or a mark at the end are
    encoded once.
    """

    LIMIT = 2_500_000  # words kept; then the memory starts anew
    PLAIN_LIMIT = 600_000  # the same for lower-case words
    MARK = "\ue000"  # stands between words that are encoded together

    def __init__(self, spec: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(spec)
        self.mark = self.encode_each([self.MARK])[0]
        self.folds = folds_plain_words(json.loads(spec))
        alone = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # letters as the model sees their bytes
        self.letters = str.maketrans({c: alone.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()})
        self.marks = {c: tuple(self.encode_each([c])[0].tolist()) for c in ".,;:!?"}
        self.plain: dict[str, tuple[int, ...]] = dict(self.marks)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode_each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_joined(self, new: list[str]) -> list[np.ndarray]:
        """Ids of each word; most are encoded in one go, as the library has a high cost per call."""
        out: list[np.ndarray] = []
        for i in range(0, len(new), 500):
            some = new[i:i + 500]
            ids = self.encode_each([f" {self.MARK} ".join(some)])[0]
            marks = np.ones(max(len(ids) - len(self.mark) + 1, 0), bool)
            for k, x in enumerate(self.mark):
                marks &= ids[k:k + len(marks)] == x
            at = np.flatnonzero(marks)
            if len(at) == len(some) - 1:
                edges = zip(np.append(0, at + len(self.mark)), np.append(at, len(ids)), strict=True)
                out += [ids[a:b] for a, b in edges]
            else:  # a word holds the mark itself
                out += self.encode_each(some)
        return out

    def encode_words(self, new: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words in a row, and each word's number of ids."""
        if not self.folds:
            coded = self.encode_joined(new)
            return np.concatenate(coded), [len(x) for x in coded]
        if len(self.plain) > self.PLAIN_LIMIT:
            self.plain = dict(self.marks)
        plain, tokenize, match = self.plain, self.tokenizer.model.tokenize, PLAIN_WORD.fullmatch
        coded: list[tuple[int, ...]] = []
        others = []
        for word in new:
            found = match(word)
            if found is None:
                others.append(len(coded))
                coded.append(())
                continue
            letters, mark = found.groups()
            letters = letters.lower()
            ids = plain.get(letters)
            if ids is None:
                ids = plain[letters] = tuple([token.id for token in tokenize(letters if letters.isascii() else letters.translate(self.letters))])
            coded.append(ids + plain[mark] if mark else ids)
        for i, ids in zip(others, self.encode_joined([new[i] for i in others]), strict=True):
            coded[i] = tuple(ids.tolist())
        return np.array(list(chain.from_iterable(coded)), np.uint32), list(map(len, coded))

    def encode(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and the number of ids of each word."""
        if len(self.hashes) > self.LIMIT:
            self.forget()
        unique, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, unique)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != unique) if len(self.hashes) else np.arange(len(unique))
        if len(new):
            text, at_new = w.data.tobytes(), first[new]
            coded, lengths = self.encode_words([text[a:b].decode() for a, b in zip(w.start[at_new].tolist(), w.end[at_new].tolist(), strict=True)])
            places = len(self.ends) - 1 + np.arange(len(new))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths))
            self.ids = np.append(self.ids, coded)
            self.hashes, self.places = np.insert(self.hashes, at[new], unique[new]), np.insert(self.places, at[new], places)
            at = np.searchsorted(self.hashes, unique)
        place = self.places[at][which]
        starts, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)], sizes


def pack_sizes(counts: np.ndarray) -> np.ndarray:
    """Rows (size, first rank, number, first sequence, offset): where the pieces of each size go.

    ``counts[s]`` is the number of pieces of size s; ranks and sequences count from 0.
    """
    length = len(counts) - 1
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room: ranges of sequences (first, number)
    rooms: list[int] = []
    rows, sequences = [], 0
    for size in range(length, 0, -1):
        rank, left = 0, int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):  # no gap fits: open as many sequences as hold the rest
                number = -(-left // (length // size))
                gaps[length], room = [(sequences, number)], length
                insort(rooms, length)
                sequences += number
            else:
                room = rooms[at]
            first, number = gaps[room].pop()
            used = min(number, left)
            if used < number:
                gaps[room].append((first + used, number - used))
            if not gaps[room]:
                del gaps[room]
                rooms.remove(room)
            rows.append((size, rank, used, first, length - room))
            if room > size:
                if room - size not in gaps:
                    gaps[room - size] = []
                    insort(rooms, room - size)
                gaps[room - size].append((first, used))
            rank, left = rank + used, left - used
    return np.array(rows, np.int64).reshape(-1, 5)


def tokenize_documents(docs: DataFrame, tokenizer: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    ``tokenizer`` is the JSON text of a tokenizer that splits at white space.  Each document ends with
    the id 0.  ``_part`` and ``_nth`` number the pieces of equal length.  The result is written once.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids", "_part", "_nth"]

    def scan(batches):
        import os

        from pyspark import TaskContext
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if spec.value not in _TOKENS:
            _TOKENS.clear()
            _TOKENS[spec.value] = WordTokens(spec.value)
        tokens, part = _TOKENS[spec.value], TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            for w in words(batch["text"], BLANK_SPLIT):
                flat, sizes = tokens.encode(w)
                n = len(w.first) - 1
                doc = np.repeat(w.doc(), sizes)
                ids = np.full(len(flat) + n, END, np.uint32)
                ids[np.arange(len(flat)) + doc] = flat
                total = np.bincount(doc, minlength=n) + 1
                pieces = -(-total // length)
                owner = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                size = np.minimum(total[owner] - start, length)
                order = np.argsort(size, kind="stable")
                ranked = size[order]
                nth = np.empty(len(size), np.int64)
                nth[order] = seen[ranked] + np.arange(len(size)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(size, minlength=length + 1)
                ends = np.append(0, np.cumsum(size)) * 4
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(w.rows.start, n).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), binary.cast(pa.binary()), pa.array(np.full(len(size), part), pa.int32()), pa.array(nth)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids binary, _part int, _nth long"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return stored(rows.mapInArrow(scan, schema), "pieces")


def place_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Columns of ``pieces`` (from :func:`tokenize_documents`) with ``sequence_id`` and ``offset``."""
    counts = pieces.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    histogram = np.zeros(length + 1, np.int64)
    for size, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        histogram[size] = n
    plan = pieces.sparkSession.sparkContext.broadcast(pack_sizes(histogram))
    ranked = pieces.join(counts.select("_part", "length", before.alias("_before")), ["_part", "length"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    columns = [c for c in pieces.columns if c[0] != "_"]
    schema = with_fields(pieces.select(columns), "sequence_id long, offset long")

    def scan(batches):
        rows = plan.value
        keys = (rows[:, 0] << 44) + rows[:, 1]  # sizes fall, ranks rise
        order = np.argsort(keys)
        for batch in batches:
            key = (batch["length"].to_numpy() << 44) + batch["_rank"].to_numpy()
            row = rows[order[np.searchsorted(keys[order], key, "right") - 1]] if batch.num_rows else rows[:0]
            sequence = row[:, 3] + batch["_rank"].to_numpy() - row[:, 1]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in columns], pa.array(sequence), pa.array(row[:, 4])], names=schema.names)

    return ranked.select(*columns, "_rank").mapInArrow(scan, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence with its joined ``ids``, ready for training; ``placed`` needs the column ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))
