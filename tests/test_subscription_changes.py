"""Changes between uneven snapshots of the saved-search folders (files are made up)."""

import random
from collections import defaultdict

from pricewatch.operators.subscriptions import subscription_changes
from pricewatch.plans.ingest import load_subscriptions
from pricewatch.schemas import MARKETS, REQUEST_FILES, REQUEST_SNAPSHOTS


def _file(chat, query, active=True):
    return '{"chatId": "%s", "isActive": %s, "url": "/?q=%s"}' % (chat, str(active).lower(), query)


def _markets(spark):
    return spark.createDataFrame([("a", "items", "A", "s", None, "UTC"), ("b", "items", "B", "s", None, "UTC")], MARKETS)


def test_each_kind_of_change(spark):
    days = {"20260901": [("1", _file(1, "x")), ("2", _file(2, "x", False)), ("3", _file(3, "x"))],
            "20260902": [("1", _file(1, "x", False)), ("2", _file(2, "x")), ("2b", _file(2, "x", False)), ("4", "{")],
            # nothing on the third; a file is renamed and laid out anew, another cut off
            "20260904": [("new", _file(2, "x").replace(" ", "\r\n ")), ("1", '{"chatId": "1"'), ("5", _file(5, "y"))],
            "20260905": [("5", _file(5, "y")), ("5", _file(5, "y"))]}
    rows = [("a", day, f"/r/A/{name}.json", text) for day, files in days.items() for name, text in files]
    rows += [("b", "20260901", "/r/A/1.json", _file(1, "x")), ("b", "20260903", "/r/B/1.json", _file(1, "x"))]
    got = [tuple(r) for r in subscription_changes(spark.createDataFrame(rows, REQUEST_SNAPSHOTS), _markets(spark)).orderBy("market", "snapshot_date").collect()]
    assert got == [("a", "20260902", 1, 0, 1, 1, 1), ("a", "20260904", 2, 1, 0, 0, 0), ("a", "20260905", 1, 0, 0, 0, 1), ("b", "20260903", 1, 1, 0, 0, 0)]


def test_law_over_random_days(spark):
    random.seed(5)
    states = {}
    for day in sorted(random.sample(range(100, 160), 25)):
        states[str(day)] = {(str(c), q): random.random() < 0.6 for c in range(12) for q in "xy" if random.random() < 0.7}
    rows = [("a", day, f"/r/A/{c}{q}.json", _file(c, q, on)) for day, found in states.items() for (c, q), on in found.items()]
    expected, before = {}, None
    for day, found in states.items():
        if before is not None:
            count = defaultdict(int)
            for search in found.keys() | before.keys():
                count[before.get(search), found.get(search)] += 1
            expected[day] = (sum(found.values()), count[None, True], count[False, True], count[True, False], count[True, None])
        before = found
    got = {r["snapshot_date"]: tuple(r)[2:] for r in subscription_changes(spark.createDataFrame(rows, REQUEST_SNAPSHOTS), _markets(spark)).collect()}
    assert got == expected
    active = sum(next(iter(states.values())).values())
    for day in sorted(got):
        active += got[day][1] + got[day][2] - got[day][3] - got[day][4]
        assert active == got[day][0]


def test_reload_after_the_last_search_is_switched_off(spark, tmp_path):
    def load(active):
        files = [("/r/A/1.json", "a", _file(1, "x", active)), ("/r/B/1.json", "b", _file(2, "x"))]
        return {r["market"] for r in load_subscriptions(spark.createDataFrame(files, REQUEST_FILES), _markets(spark), str(tmp_path)).collect()}
    assert load(True) == {"a", "b"}
    assert load(False) == {"b"}
