"""Phrases, hard negatives and fingerprints against brute force (texts and vectors are made up)."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm.collocations import collocations
from pricewatch.llm.fingerprints import BITS, count_near, distance, find_near, likeness, simhash
from pricewatch.llm.negatives import hard_negatives


def _phrases(docs, least, longest, top, share):
    counts, words, out = defaultdict(Counter), Counter(), set()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            w = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= share * f[p[i:i + n]]}
        rows = []
        for p in often.keys() - inner:
            score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize(("longest", "share"), [(5, 100), (3, 60)])
def test_phrases_equal_brute_force(spark, longest, share):
    random.seed(longest)
    usual = ["new", "york", "city", "of", "the", "ночь", "a b"]
    docs = [(random.choice(["en", "ru", None]), "".join(random.choice(usual) + random.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(random.randint(0, 60))))
            for _ in range(200)]
    docs += [("en", None), ("en", ""), ("en", " .,"), ("en", "New York " * 3000)] + [("en", "one copy of many, one copy")] * 40
    df = spark.createDataFrame(docs, "lang string, text string").withColumns({"f": F.lit(1), "code": F.lit(2)}).repartition(5)
    got = {tuple(r) for r in collocations(df, least=20, longest=longest, top=50, share=share).collect()}
    assert got == _phrases(docs, 20, longest, 50, share) and len(got) > 60
    assert collocations(df.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), rng.integers(-9, 10, 6).astype(float).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, [5.0] * 6) for i in range(60)] + [(500, 0, [0.0] * 6), (510, 1, [2.0, 1.0])]
    odd = [(None, 1, [1.0] * 6), (600, None, [1.0] * 6), (610, 1, None), (620, 1, [1.0, None]), (630, 1, [float("inf")]), (640, 1, [float("nan")])]
    df = spark.createDataFrame(rows + odd + rows[:20], "id long, label int, vector array<double>").withColumn("cluster", F.lit(0))
    got = {tuple(r) for r in hard_negatives(df, F.col("id") % 10 == 0, positives=3, negatives=4).collect()}
    vectors = np.array([v + [0.0] * (6 - len(v)) for _, _, v in rows])
    expected = set()
    for a, (i, label, _) in enumerate(rows):
        if i % 10 == 0:
            ranked = sorted(((-float(vectors[a] @ vectors[b]), j, other) for b, (j, other, _) in enumerate(rows)))
            for s, p in [(-s, j) for s, j, other in ranked if other == label and j != i][:3]:
                fits = [(-t, j) for t, j, other in ranked if other != label and 30 * s <= -100 * t <= 90 * s][:4]
                expected |= {(i, p, r, j, s, t) for r, (t, j) in enumerate(fits, 1)}
    assert got == expected and len(got) > 300
    assert hard_negatives(df.limit(0), F.col("id") == 0).count() == 0 and hard_negatives(df, F.lit(False)).count() == 0


def test_fingerprints_tell_edited_from_other_texts(spark):
    random.seed(2)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(n)) for n in (20, 300, 3000)]
    rows = [(t, t[:len(t) * 9 // 10] + " " + word(), " ".join(word() for _ in t.split())) for t in texts] + [(None, "", " \n"), ("One word", "one  WORD", "x")]
    prints = spark.createDataFrame(rows, "a string, b string, c string").select(*[simhash(c).alias(c) for c in "abc"])
    found = prints.select("a", "b", "c", likeness("a", "b"), likeness("a", "c"), distance("a", "c")).collect()
    for r in found[:3]:
        assert r[3] > 0.8 and 0.35 < r[4] < 0.65 and r[5] == bin(int(r["a"], 16) ^ int(r["c"], 16)).count("1")
    assert found[3]["a"] == found[3]["b"] == found[3]["c"] == "0" * (BITS // 4) and found[4]["a"] == found[4]["b"]


def test_search_finds_every_near_fingerprint(spark):
    random.seed(6)
    base = [random.getrandbits(BITS) for _ in range(30)]
    values = [b ^ sum(1 << i for i in random.sample(range(BITS), random.randint(0, 12))) for b in base for _ in range(8)] + base[:3] * 5
    rows = [(i, f"{v:0{BITS // 4}x}") for i, v in enumerate(values)]
    prints = spark.createDataFrame(rows, "id long, fingerprint string")
    near = {(a, b) for _, a in rows for _, b in rows if bin(int(a, 16) ^ int(b, 16)).count("1") <= 8}
    assert sorted(tuple(r) for r in find_near(prints, prints, 8).collect()) == sorted(near)
    got = {r["fingerprint"]: r["n_near"] for r in count_near(prints, F.col("id") % 20 == 0).collect()}
    assert got == {f: sum((f, g) in near for _, g in rows) - 1 for i, f in rows if i % 20 == 0}
