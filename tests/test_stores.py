"""Stored baselines and compaction of the history store (rows are made up)."""

import os
import random
from collections import Counter

import pytest

from pricewatch.operators.history import price_baseline
from pricewatch.schemas import HISTORY
from pricewatch.sources.baseline_store import BaselineStore
from pricewatch.sources.compacted_store import CompactedHistoryStore


def _rows(n, seed=1):
    random.seed(seed)
    return [(f"g{random.randint(1, 12)}", random.choice("ab"), random.choice(["t", "T", None]), random.choice([0, None, -5, 10, 20, 30]),
             random.choice(["u", "v"]), f"2026090{random.randint(1, 5)}", random.choice(["06:00", "14:00", None])) for _ in range(n)]


def _same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(a.columns).collect()))


def test_baseline_after_any_appends_and_repeats(spark, tmp_path):
    rows = _rows(120)
    store = BaselineStore(spark, str(tmp_path / "b"), buckets=4)
    assert store.read().count() == 0
    for number, at in enumerate([80, 0, 40, 100]):
        some = spark.createDataFrame(rows[at:{80: 100, 0: 40, 40: 80, 100: 120}[at]], HISTORY)
        assert store.merge(some, number)
        assert not BaselineStore(spark, str(tmp_path / "b")).merge(some, number)
    everything = spark.createDataFrame(rows, HISTORY)
    assert _same(store.read(), price_baseline(everything))
    some = everything.where("good_id in ('g1', 'g2') and market = 'a'")
    assert _same(store.read(some), price_baseline(everything).where("good_id in ('g1', 'g2') and market = 'a'"))


def test_failed_merge_changes_nothing(spark, tmp_path, monkeypatch):
    store = BaselineStore(spark, str(tmp_path), buckets=2)
    rows = spark.createDataFrame(_rows(60), HISTORY)
    store.merge(rows, 0)
    monkeypatch.setattr(store.versions, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.merge(rows, 1)
    monkeypatch.undo()
    assert _same(store.read(), price_baseline(rows))
    store.merge(rows, 1)
    assert _same(store.read(), price_baseline(rows.union(rows)))


def test_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    store = BaselineStore(spark, str(tmp_path), buckets=8)
    store.merge(spark.createDataFrame(_rows(200), HISTORY), 0)
    before = {tuple(p[:2]): p[2] for p in store.versions.latest()[1]["parts"]}
    store.merge(spark.createDataFrame([("g1", "a", "t", 5, "u", "20260909", "06:00")], HISTORY), 1)
    after = {tuple(p[:2]): p[2] for p in store.versions.latest()[1]["parts"]}
    assert before.keys() == after.keys() and sum(before[p] != after[p] for p in after) == 1


def test_compaction_keeps_every_row_once(spark, tmp_path, monkeypatch):
    store, rows = CompactedHistoryStore(spark, str(tmp_path)), []
    assert store.read().count() == 0 and store.compact() == 0

    def append(seed):
        rows.extend(_rows(15, seed))
        store.append(spark.createDataFrame(rows[-15:], HISTORY))

    def complete(df):
        return Counter(map(tuple, df.collect())) == Counter(rows)

    for seed in range(6):
        append(seed)
    early = store.read()
    publish = store.versions.publish

    def late(*args):
        append(50)  # arrives while compaction runs
        assert complete(store.read())
        publish(*args)

    monkeypatch.setattr(store.versions, "publish", late)
    assert store.compact() == 6
    monkeypatch.undo()
    assert complete(store.read()) and early.count() == 90 and len(store.covered()) == 6
    monkeypatch.setattr(store.versions, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.compact()
    monkeypatch.undo()
    assert complete(store.read())
    for seed in range(60, 70):
        append(seed)
        store.compact()
        assert complete(store.read())
    assert store.compact() == 0 and len(store.versions.latest()[1]["parts"]) <= 4
    assert len(store.read().inputFiles()) < len(os.listdir(tmp_path / "appends"))
