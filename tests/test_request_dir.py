"""Reading saved-search files straight from a folder (files made up for the test)."""

import os
import tempfile

from pricewatch.sources.request_files import read_request_dir


def test_reads_json_files_directly_in_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {"a.json": '{\n  "chatId": "1"\n}\n', "b.json": '{"chatId": "2"}', "c.JSON": "{}",
             "d.json.bak": "{}"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "e.json"), "w", encoding="utf-8") as f:
        f.write("{}")
    rows = read_request_dir(spark, folder, "market_a").collect()
    got = sorted((os.path.basename(r.path), r.market, r.text) for r in rows)
    assert got == [("a.json", "market_a", files["a.json"]), ("b.json", "market_a", files["b.json"])]
