"""Each corpus operator on small tables with odd rows, against brute force.

All texts, keys and vectors here are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pricewatch.llm import (decontaminate, language, licenses, near_copies, packing, quality, reshard, secrets,
                            substrings, tables, vectors)

DOCS = "doc_id long, text string, lang string, source string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng, text, edits):
    parts = text.split()
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = f"e{rng.randrange(1 << 30)}"
    return " ".join(parts)


@pytest.fixture(scope="module")
def corpus():
    """Unlike documents, exact and near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 300)) for _ in range(40)]
    base, passage = prose(rng, 200), prose(rng, 70)
    texts += [base] * 3 + [edited(rng, base, k % 7) for k in range(150)]
    texts += [prose(rng, 20) + " " + passage + " " + prose(rng, 20) for _ in range(10)]
    texts += [None, "", " \n\t", "one", "one two", "One TWO", "one two three", "y" * 5000, "", None, prose(rng, 30_000)]
    rows = [(i, t, "en" if i % 2 else None, None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def roots(nodes, links):
    parent = {i: i for i in nodes}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in nodes}


def test_remove_repeats_equals_brute_force(spark, corpus):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in corpus}
    first = {}
    for i in sorted(split):
        for a in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][a:a + 50]), i)
    docs = frame(spark, corpus).withColumn("removed", F.lit("a column with a clashing name"))
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    assert found.keys() == split.keys()
    for i, w in split.items():
        gone = {k for a in range(len(w) - 49) if first[tuple(w[a:a + 50])] < i for k in range(a, a + 50)}
        assert found[i]["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert {k for a, b in found[i]["removed"] for k in range(a, b)} == gone
        assert found[i]["n_words"] == len(w)


def test_repeats_with_equal_or_null_ids(spark):
    text = " ".join(map(str, range(60)))
    docs = frame(spark, [(1, text, None, None), (1, text, None, None), (1, "other", None, None), (None, text, None, None), (None, text, None, None)])
    kept = sorted((r["doc_id"] is None, r["kept_text"]) for r in substrings.remove_repeats(docs).collect())
    assert kept == [(False, text), (False, text), (False, "other"), (True, ""), (True, "")]


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, corpus, n, percent, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP_DOCS", 20)  # the copies fill several groups
    sets = {}
    for i, t, *_ in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[a:a + n]) for a in range(max(1, len(w) - n + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = near_copies.near_copy_groups(frame(spark, corpus), n, percent).collect()
    assert {r["id"]: r["component_id"] for r in found} == roots(sets, links)
    assert {r["id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_shared_parts_are_counted_in_more_tasks_where_there_are_more_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TASK_PARTS", 100)
    rng = random.Random(3)
    rows = [(i, [(rng.randrange(-600, 600), i % 5) for _ in range(i % 7)] + [(7777, 1)]) for i in range(300)]
    sets = spark.createDataFrame(rows, "id long, parts array<struct<part: long, need: int>>").repartition(4)
    counts = Counter(part for _, parts in rows for part, _ in parts)
    shared = near_copies._shared_parts(sets)
    assert shared.rdd.getNumPartitions() == sum(counts.values()) // 100 + 1
    assert sorted(r["part"] for r in shared.collect()) == sorted(p for p, c in counts.items() if c > 1)
    likely = near_copies._likely_parts(sets, shared).collect()
    assert sorted(map(tuple, likely)) == sorted((i, p, need) for i, parts in rows for p, need in parts if counts[p] > 1)


def test_texts_go_to_python_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    with tables.text_batches(spark):
        found = [r["n"] for r in spark.range(0, 5000, 1, 1).mapInArrow(rows, "n long").collect()]
    assert sum(found) == 5000 and max(found) <= tables.TEXT_ROWS
    assert spark.conf.get(key) == before


def test_search_finds_the_same_components_as_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 60, np.uint64)
    sets = [np.unique(np.append(rng.choice(base, 60 - k % 9, replace=False), rng.integers(0, 1 << 60, k % 4, np.uint64))) for k in range(80)]
    joined = list(range(len(sets)))
    links = near_copies.similar_pairs(sets, 90, joined)
    true = [(i, j) for i in range(80) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j]))]
    assert set(links) <= set(true)
    assert roots(range(80), links) == roots(range(80), true)


@pytest.mark.parametrize("often", [0, 0.3, 0.9])
def test_sets_at_the_threshold_share_enough_parts(often):
    rng = np.random.default_rng(11)
    for percent in (80, 90):
        parts = near_copies.Parts(percent)
        for size in (30, 150, 400, 3000):
            for _ in range(150):
                union = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
                common = rng.random(size) < often
                side = np.zeros(size, int)  # 0: in both sets, otherwise in one of them
                apart = rng.permutation(size)[:size * (100 - percent) // 100]
                side[apart] = rng.integers(1, 3, len(apart)) if rng.random() < 0.5 else 1
                (a, need_a), (b, need_b) = (parts.signatures(union[side != k], common[side != k]) for k in (1, 2))
                for values, needs, others in ((a, need_a, b), (b, need_b, a)):
                    assert (np.isin(values, others).sum() >= needs).any()


@pytest.mark.parametrize("often", [0, 0.3, 0.9])
def test_small_sets_at_the_threshold_meet_wherever_their_elements_lie(often):
    rng = np.random.default_rng(12)
    parts = near_copies.Parts(80)
    for size in range(5, 14):
        for _ in range(100):
            union = np.sort(rng.integers(0, 1 << 60, size, dtype=np.uint64))  # all in one sixteenth of the range
            common = rng.random(size) < often
            side = np.zeros(size, int)  # 0: in both sets, otherwise in one of them
            apart = rng.permutation(size)[:size // 5]
            side[apart] = rng.integers(1, 3, len(apart))
            (a, need_a), (b, need_b) = (parts.signatures(union[side != k], common[side != k]) for k in (1, 2))
            assert (np.isin(a, b).sum() >= need_a).any() and (np.isin(b, a).sum() >= need_b).any()


def test_packing_is_a_gapless_round_trip(spark, corpus):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    rows = [*corpus, (999, "It's 12 o'clock   café, é <|endoftext|> \U0001f600", None, None)]
    length = 256
    placed = packing.place_pieces(packing.tokenize_documents(frame(spark, rows), spec, length), length).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in placed:
        by_doc[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(by_doc[i]) == [(k, k * length, ids[k * length:(k + 1) * length]) for k in range(-(-len(ids) // length))]
        total += len(ids)
    for parts in by_sequence.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length
    assert len(by_sequence) <= 1.03 * total / length + 1


def test_sequences_join_their_pieces(spark):
    pieces = spark.createDataFrame([(0, 2, bytearray(b"cd")), (0, 0, bytearray(b"ab")), (1, 0, bytearray(b"x"))], "sequence_id long, offset long, ids binary")
    assert {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(pieces).collect()} == {0: b"abcd", 1: b"x"}


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 300)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 400)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.4])).tolist(), i % 2) for i in range(1200)]
    rows += [(5000 + i, centres[0].tolist(), 0) for i in range(90)]
    rows += [(9000, None, 0), (9001, [0.0] * 16, 0), (9002, [float("nan")] * 16, 1), (9003, [1.0, None] * 8, 1),
             (9004, rows[0][1], None), (9005, [], 0), (9006, [1e300] * 16, 1), (9007, [2e300] * 16, 1)]
    good = [(i, np.array(v) / np.abs(v).max(), k) for i, v, k in rows if i not in (9000, 9001, 9002, 9003, 9004, 9005)]
    unit = {i: v / np.linalg.norm(v) for i, v, _ in good}
    label = {i: k for i, _, k in good}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    counts = defaultdict(int)
    for pair in links:
        for i in pair:
            counts[i] += 1
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    found = {r["id"]: r for r in vectors.link_vectors(table).collect()}
    assert len(found) == len(rows)
    assert {i: r["n_links"] for i, r in found.items()} == {i: counts[i] for i in found}
    assert {i: r["component_id"] for i, r in found.items()} == roots(found, links)
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in found.values())


def test_many_equal_vectors_keep_all_links(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16))
    x[rng.permutation(1500)[:500]] = x[0]
    x[rng.permutation(1500)[:300]] = x[1] + rng.normal(size=(300, 16)) * 1e-6
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = {r["id"]: r["n_links"] for r in vectors.link_vectors(table).collect()}
    assert [found[i] for i in range(len(x))] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(8)
    items = [("7", prose(rng, 25)), ("a", "Short, item here"), ("b", "..."), ("c", None), ("d", prose(rng, 10)), ("7", "w1 w2")]
    rows = [(i, prose(rng, 50), None, None) for i in range(20)]
    rows += [(30, "x " + items[0][1].upper() + " y", None, None), (31, "a short item; HERE too", None, None),
             (32, items[4][1] + " " + items[4][1], None, None), (33, None, None, None), (34, "", None, None),
             (35, " ".join(items[0][1].split()[:9]), None, None)]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    grams = defaultdict(set)
    for i, t in items:
        w = pattern.findall((t or "").lower())
        n = min(10, len(w))
        for a in range(len(w) - n + 1 if w else 0):
            grams[tuple(w[a:a + n])].add(i)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes in (1 << 20, 60):  # one part and several
        found = decontaminate.find_passages(frame(spark, rows), benchmark, part_bytes=part_bytes).collect()
        assert len(found) == len(rows)
        for r in found:
            w = pattern.findall((r["text"] or "").lower())
            hits = [(a, a + len(g), grams[g]) for n in {len(g) for g in grams} for a in range(len(w) - n + 1) if (g := tuple(w[a:a + n])) in grams]
            assert {k for a, b in r["hit_spans"] for k in range(a, b)} == {k for a, b, _ in hits for k in range(a, b)}
            assert r["items"] == sorted(set().union(*(o for *_, o in hits)))
    clean = {r["doc_id"] for r in decontaminate.clean_documents(frame(spark, rows), benchmark).collect()}
    assert {33, 34, 35} <= clean and not {30, 31, 32} & clean


def test_secrets(spark):
    # all credentials are invented
    key, token = "AKIA" + "B7" * 8, "aB3dE6gH9jK2mN5pQ8sT1vW4"
    cases = {
        f"x {key} y": [("access", 2, 22)],
        "PassWord = 'hunter22' and token: abc": [("assign", 0, 20)],
        "é api_key:\"abcdef\"": [("assign", 2, 17)],
        "0123456789abcdef01234567": [("hex", 0, 24)],
        f"only {token} here": [],
        f"user=alice uses {token}": [("identifier", 0, 10), ("token", 16, 40)],
        f"user=alice {'and so on ' * 30} {token}": [],
        f"https://db.example/x login: bob {token}": [("endpoint", 0, 20), ("identifier", 21, 31), ("token", 32, 56)],
        "": [],
        "toKen=abcdefgh": [],
    }
    rows = [(i, t, None, None) for i, t in enumerate(cases)] + [(99, None, None, None)]
    found = {r["text"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(frame(spark, rows)).collect()}
    assert found == {**cases, None: []}
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(frame(spark, rows)).collect()}
    assert masked[0] == "x <access> y" and masked[99] is None and masked[4] == f"only {token} here"


def test_languages_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["str", "ung", "ch", "ein"], "cc": ["éou", "eau", "oi", "que"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(rng.randrange(3, 40))), k, None) for i in range(90) for k in syllables]
    rows = [(n, t, k, s) for n, (_, t, k, s) in enumerate(rows)]
    model = language.fit_languages(frame(spark, [r for r in rows if r[0] % 4]))
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "123 !!", None, None), (1003, "漢字", None, None)]
    found = {r["doc_id"]: r for r in language.identify_languages(frame(spark, rows + odd), model).collect()}
    assert np.mean([found[n]["lang_pred"] == k for n, _, k, _ in rows if n % 4 == 0]) > 0.98
    assert [found[1000 + i]["lang_pred"] for i in range(3)] == ["und"] * 3 and found[1003]["lang_pred"] in syllables
    assert all(0 <= r["lang_score"] <= 1 for r in found.values())
    nothing = language.identify_languages(frame(spark, rows), language.fit_languages(frame(spark, odd)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_languages_of_many_scripts(spark):
    """Related languages differ only in rare letters of their script; more than 63 different bytes occur."""
    rng = random.Random(5)
    scripts = {"latin": 0x61, "greek": 0x3B1, "cyrillic": 0x430, "hebrew": 0x5D0, "arabic": 0x628, "devanagari": 0x905, "thai": 0xE01, "han": 0x4E00}
    rows = []
    for script, first in scripts.items():
        letters = [chr(first + i) for i in range(20)]
        for variant, own in enumerate((letters[12:16], letters[16:20])):
            for _ in range(40):
                text = " ".join("".join(rng.choices(letters[:12] + own, k=6)) for _ in range(40))
                rows.append((len(rows), text, f"{script}{variant}", None))
    rng.shuffle(rows)
    assert len({b for _, t, _, _ in rows for b in t.encode()}) > 63
    model = language.fit_languages(frame(spark, [r for r in rows if r[0] % 4]))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(frame(spark, [r for r in rows if r[0] % 4 == 0]), model).collect()}
    assert np.mean([found[n] == k for n, _, k, _ in rows if n % 4 == 0]) > 0.98


def test_code_lengths_are_a_code():
    rng = np.random.default_rng(0)
    pairs = np.argwhere(rng.random((30, 30)) < 0.2)
    counts = rng.poisson(0.3, (len(pairs), 30))
    bits = language.code_lengths(counts, pairs, 1)
    assert bits.shape == (30 + len(pairs), 30)
    assert (2.0 ** -bits).sum(-1).max() <= 1 + 1e-4  # Kraft's inequality in every context


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randrange(5, 80)) if i % 3 else " | ".join(["Buy!!"] * rng.randrange(5, 80)), None, None) for i in range(600)]
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "x" * 10_000, None, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1001, None)], "doc_id long, quality int")
    stats = quality.document_statistics(frame(spark, rows))
    model = quality.fit_quality(stats.where("doc_id % 4 > 0").join(labels, "doc_id"))
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(stats, model).collect()}
    assert len(score) == len(rows) and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= 0.5) == (i % 3 > 0) for i in range(0, 600, 4)]) > 0.98
    assert quality.score_quality(stats, quality.fit_quality(stats.join(labels.limit(0), "doc_id"))).first()["score"] == 0.5


def test_isotonic_points_rise():
    score, share = quality.isotonic(np.arange(6.0), np.full(6, 10.0), np.array([1.0, 4, 2, 6, 5, 9]))
    assert (np.diff(share) > 0).all() and (np.diff(score) > 0).all() and len(score) == 4


def test_license_notices(spark):
    notice = licenses.TEMPLATES["MIT notice"]
    rows = [(0, "words before\nLicensed under the Apache License, Version 9.1. and after", None, None),
            (1, "released under the mit license. Released under the MIT License.", None, None),
            (2, "# " + notice.replace("hereby ", "").replace(", ", ",\n# "), None, None),
            (3, "the license of the house", None, None), (4, None, None, None), (5, "", None, None),
            (6, "This work is licensed under the GNU General Public License, version 2.", None, None)]
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in licenses.find_notices(frame(spark, rows)).collect()}
    assert found == {0: ["Apache"], 1: ["MIT", "MIT"], 2: ["MIT notice"], 3: [], 4: [], 5: [], 6: ["GPL"]}


def test_notices_of_other_licenses_are_not_mistaken(spark):
    texts = {"Released under the BSD License.": "MIT", "Licensed under CC BY 4.0.": "CC-BY-NC", "Licensed under the Quux License, Version 2.0.": "Apache",
             "Released under the Quux License. MIT students wrote it.": "MIT",
             "This work is licensed under the GNU Free Documentation License, version 3.": "GPL"}
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    for r in licenses.find_notices(frame(spark, rows)).collect():
        assert texts[r["text"]] not in [x["license"] for x in r["licenses"]]


def test_common_license_families_are_known(spark):
    texts = {
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 2 of the License, or\n# (at your option) any later version.": "GPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "LGPL",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this work.": "CC0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0": "EPL",
        "Released under the BSD License.": "BSD", "Licensed under CC BY 4.0.": "CC-BY", "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL",
        "Released under the GNU Affero General Public License.": "AGPL",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": "CC-BY-NC-ND"}
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    found = {r["text"]: [x["license"] for x in r["licenses"]] for r in licenses.find_notices(frame(spark, rows)).collect()}
    assert found == {t: [name] for t, name in texts.items()}


def test_patience_alignment():
    assert licenses.rising([3, 1, 2, 5, 4]) in ([1, 2, 3], [1, 2, 4])
    pairs = licenses.align([1, 2, 3, 2, 4], [9, 1, 2, 3, 7, 2, 4], 0, 5, 0, 7)
    assert pairs == [(0, 1), (1, 2), (2, 3), (3, 5), (4, 6)]


def test_reshard_is_even_gapless_and_moves_little(spark):
    rng = random.Random(9)
    rows = [(i, "x" * int(rng.paretovariate(1.2) * 50), None, None) for i in range(3000)] + [(5000, None, None, None), (5000, None, None, None)]
    old = F.when(F.col("doc_id") % 3 == 0, 0).otherwise(F.col("doc_id") % 6)
    placed = reshard.reshard(frame(spark, rows), old, 6).toPandas()
    size = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(size) == 6 and size.max() < 1.01 * size.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    before = placed.groupby("old_shard")["size"].sum()
    needed = (before - size.mean()).clip(lower=0).sum()
    assert placed[placed["shard"] != placed["old_shard"]]["size"].sum() < 1.15 * needed


def test_level_shards_stay_as_they_are():
    rng = random.Random(7)
    blocks = []
    for shard in range(4):
        sizes = [rng.randrange(1, 1000) for _ in range(200)]
        blocks += [(shard, size, 1) for size in [*sizes, 150_000 - sum(sizes)]]
    assert reshard.place_blocks(blocks, 4) == [shard for shard, *_ in blocks]


def test_transfers_move_the_fewest_bytes():
    flow = reshard.transfers([90, 10, 20], [40, 40, 40])
    assert flow == {(0, 0): 40, (1, 1): 10, (2, 2): 20, (0, 1): 30, (0, 2): 20}


def test_only_affected_shards_are_written(spark, tmp_path):
    placed = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (2, 2)], "old_shard int, shard int")
    assert {r["shard"] for r in reshard.rewrite_affected(placed, f"{tmp_path}/new").collect()} == {0, 1}
    assert spark.read.parquet(f"{tmp_path}/new").count() == 3


def test_resharding_rewrites_the_shards_that_change(spark):
    # shard 2 has its share already, 0 gives half of its rows to 1
    docs = frame(spark, [(i, "x" * 92, None, None) for i in range(600)])
    old = F.when(F.col("doc_id") < 400, 0).otherwise(2)
    done = reshard.reshard(docs, old, 3)
    rows = done.withColumn("file", F.input_file_name()).toPandas()
    assert sorted(rows["doc_id"]) == list(range(600)) and set(rows["text"]) == {"x" * 92}
    changed = rows[rows["shard"] != rows["old_shard"]]
    affected = {*changed["shard"], *changed["old_shard"]}
    assert {0, 1} <= affected
    for shard, file in zip(rows["shard"], rows["file"], strict=True):
        assert (f"/shard={shard}/" in file) == (shard in affected)


def test_empty_tables(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    stats = quality.document_statistics(docs)
    results = [
        substrings.remove_repeats(docs), near_copies.near_copy_groups(docs), licenses.find_notices(docs), secrets.find_secrets(docs),
        language.identify_languages(docs, language.fit_languages(docs)), reshard.reshard(docs, F.lit(0)),
        quality.score_quality(stats, quality.fit_quality(stats.join(labels, "doc_id"))),
        decontaminate.find_passages(docs, spark.createDataFrame([], "item_id long, text string")),
        vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))]
    assert [r.count() for r in results] == [0] * len(results)
