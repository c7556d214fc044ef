"""The operators of this package applied to whole tables of a folder of Parquet tables.

Every function takes (spark, folder) and returns one row per document or vector,
with ids, counts and digests that make results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewatch.llm import (collocations, decontaminate, language, licenses, near_copies, packing, quality, reshard, secrets,
                            substrings, vectors)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _digest(parts: F.Column) -> F.Column:
    return F.sha2(parts, 256)


def tokenizer_text(name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text quality of every document, learned from two of three folds of the labels."""
    stats = quality.document_statistics(_table(spark, folder, "documents").select("doc_id", "text"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit_quality(stats.where(_fold(3) != 1).join(labels, "doc_id"))
    return quality.score_quality(stats, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.tokenize_documents(_table(spark, folder, "documents"), tokenizer_text())
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 10-word passages of the benchmark."""
    found = decontaminate.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of those that stand alone."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _digest(joined(base)).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Even shards by size for documents that so far lie by source, moving as few bytes as possible."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    placed = reshard.reshard(docs, F.crc32("source") % 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    found = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), _digest(F.col("kept_text")).alias("kept_sha256"))


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of at least 0.93."""
    return vectors.link_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document: how many, which licenses, and where."""
    found = licenses.find_notices(_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda x: x["license"])))
    spans = F.transform("licenses", lambda x: F.concat_ws(":", x["license"], x["start"], x["end"]))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), F.array_join(names, ",").alias("licenses"),
                        F.array_join(spans, ",").alias("spans"), F.array_min(F.transform("licenses", lambda x: x["coverage"])).alias("least_coverage"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs have a Jaccard similarity of at least 0.9."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in every language."""
    return collocations.collocations(_table(spark, folder, "documents").select("lang", "text"))
