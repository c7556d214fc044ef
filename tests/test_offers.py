"""Offers matched across marketplaces against a comparison of all pairs (titles are made up)."""

import random

import pytest

from pricewatch.operators.offers import LONG, cross_market_offers, signatures, titled_goods
from pricewatch.schemas import HISTORY


def _history(spark, rows):
    return spark.createDataFrame([(good, market, title, price, "u", "20260901", "06:00") for market, good, title, price in rows], HISTORY)


def test_titles_match_whatever_their_case_order_and_punctuation(spark):
    rows = [("a", "1", "Kettle 1.5 L, steel", 100), ("b", "2", "STEEL kettle (1.5 l) steel", 90), ("b", "3", "kettle 1.5 L glass", 80),
            ("a", "4", None, 10), ("b", "5", "!!!", 10), ("b", "6", "kettle 1 5 l steel", 0), ("c", "7", "kettle-1-5-l-steel", 100)]
    got = {tuple(r) for r in cross_market_offers(_history(spark, rows)).collect()}
    assert got == {("a", "1", "b", "2", 1.0, 100, 90, "b"), ("a", "1", "c", "7", 1.0, 100, 100, None), ("b", "2", "c", "7", 1.0, 90, 100, "b")}
    assert titled_goods(_history(spark, [("a", "1", "Ёж №5 чёрный", 1)])).first()["words"] == ["5", "чёрный", "ёж"]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_matching_sets_share_a_signature(similarity):
    random.seed(7)
    for _ in range(4000):
        size = random.choice([1, 2, 3, 5, 8, 12, 20, 26, LONG, 33, 60])
        one = set(random.sample(range(10 ** 6), size))
        other = set(random.sample(sorted(one), random.randint(max(1, int(size * similarity)), size)))
        other |= set(random.sample(range(10 ** 6), random.randint(0, max(1, size // 5))))
        if len(one & other) / len(one | other) >= similarity:
            assert signatures(sorted(one), similarity) & signatures(sorted(other), similarity), (one, other)


def test_every_pair_is_found_also_among_common_words(spark):
    random.seed(3)
    usual = ["phone", "case", "black", "for", "new", "original", "gift"]
    rows = [(random.choice("abc"), str(i), " ".join(random.sample(usual, random.randint(3, 7)) + random.sample("tuvwxyz", random.randint(0, 2))), 5)
            for i in range(300)]
    spark.conf.set("pricewatch.skew.rowsPerTask", "20")
    try:
        got = {(r["good_id"], r["other_good_id"]): r["similarity"] for r in cross_market_offers(_history(spark, rows)).collect()}
    finally:
        spark.conf.unset("pricewatch.skew.rowsPerTask")
    sets = [(market, good, set(title.split())) for market, good, title, _ in rows]
    expected = {(g, h): len(a & b) / len(a | b) for m, g, a in sets for n, h, b in sets if m < n and len(a & b) / len(a | b) >= 0.8}
    assert got == expected and len(got) > 500
