"""Word bounds, hashes and windows against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from pricewatch.llm import words as module
from pricewatch.llm.words import ALNUM, BLANK_SPLIT, LOWER, words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab Z9\t\né漢-", max_size=40)), max_size=12)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def split(texts, *how):
    out = []
    for w in words(pa.array(texts, pa.string()), *how):
        for a, b in zip(w.first[:-1], w.first[1:], strict=True):
            out.append([w.data[s:e].tobytes().decode() for s, e in zip(w.start[a:b], w.end[a:b], strict=True)])
    return out


@given(TEXTS)
@settings(max_examples=200, deadline=None)
def test_words_match_patterns(texts):
    assert split(texts, BLANK_SPLIT) == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert split(texts, ALNUM, LOWER) == [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or "")) for t in texts]


def test_equal_windows_have_equal_hashes_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(module, "SLICE_BYTES", 30)  # several slices
    texts = ["x a b c", None, "a b c d e", "", "long word " + "y" * 500, "q " * 9 + "a b c"]
    seen = {}
    for w in words(pa.array(texts), BLANK_SPLIT):
        starts, hashes = w.windows(3)
        for s, h in zip(starts, hashes, strict=True):
            text = b" ".join(w.data[w.start[i]:w.end[i]].tobytes() for i in range(s, s + 3))
            assert seen.setdefault(text, h) == h
    assert len(set(seen.values())) == len(seen)
    assert b"a b c" in seen and b"c a b" not in seen  # windows stay within a text


def test_sliced_arrays_and_empty_input():
    whole = pa.array(["zero", "one two", None, "three"])
    counts = [c for w in words(whole.slice(1), BLANK_SPLIT) for c in np.diff(w.first)]
    assert counts == [2, 0, 1]
    assert list(words(pa.array([], pa.string()), BLANK_SPLIT)) == []
