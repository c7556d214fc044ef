"""The operators applied to whole tables: columns, one row per document, and digests recomputed in plain Python."""

import hashlib
import re
import zlib

import pytest
from pricewatch.llm import queries
from tests.conftest import tables_dir

COLUMNS = {
    "score_quality": "doc_id bigint, held_out boolean, score double, predicted int",
    "remove_repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "find_benchmark_passages": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    "find_secrets": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "predict_language": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "reshard_documents": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    docs = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def rows_of(spark, texts, name):
    df = getattr(queries, name)(spark, tables_dir("odd"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert types == COLUMNS[name]
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == texts.keys()
    return rows


@pytest.mark.parametrize("name,folds,out", [("score_quality", 3, 1), ("predict_language", 4, 2)])
def test_held_out_folds(spark, texts, name, folds, out):
    rows = rows_of(spark, texts, name)
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % folds == out) and 0 <= r.score <= 1 for k, r in rows.items())


def test_secret_digests(spark, texts):
    kinds = {"assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             "access": re.compile("(AKIA[A-Z0-9]+)"), "hex": re.compile("([0-9a-f]+)")}
    least = {"assign": 6, "access": 20, "hex": 24}
    for k, r in rows_of(spark, texts, "find_secrets").items():
        found = [(m.start(), i, kind, m.end()) for i, kind in enumerate(kinds) for m in kinds[kind].finditer(texts[k]) if len(m[1]) >= least[kind]]
        assert r.base_sha256 == sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(f[2] == kind for f in found) for kind in kinds)


def test_passage_digests(spark, texts):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t) for k, t in texts.items()}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 49):
            first.setdefault(tuple(words[k][i:i + 50]), k)
    for k, r in rows_of(spark, texts, "remove_repeated_passages").items():
        gone = {i + j for i in range(len(words[k]) - 49) if first[tuple(words[k][i:i + 50])] < k for j in range(50)}
        kept = " ".join(w for i, w in enumerate(words[k]) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words[k]), len(gone), sha256(kept))


def test_benchmark_columns(spark, texts):
    rows = rows_of(spark, texts, "find_benchmark_passages")
    assert all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) and r.n_hit <= r.n_words for r in rows.values())
    assert any(r.contaminated for r in rows.values())


def test_shards_are_even_and_gapless(spark, texts):
    rows = rows_of(spark, texts, "reshard_documents")
    slots = {}
    for k, r in rows.items():
        assert (r.size, r.text_crc32, r.law) == (len(texts[k].encode()) + 8, zlib.crc32(texts[k].encode()), "bytes")
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
