"""Test items without an id or of very few words (all texts are made up)."""

from pricewatch.llm.decontaminate import clean_documents, find_passages

PASSAGE = "which planet of the solar system has the largest number of known moons"


def test_items_without_id_and_short_items(spark):
    docs = spark.createDataFrame([(1, f"They asked {PASSAGE} today."), (2, "Yes, that is all.")], "doc_id long, text string")
    items = spark.createDataFrame([(None, PASSAGE), ("b", PASSAGE), ("c", "Yes"), ("d", None)], "item_id string, text string")
    found = {r["doc_id"]: (r["hit_spans"], r["items"]) for r in find_passages(docs, items).collect()}
    assert found == {1: ([[2, 15]], ["", "b"]), 2: ([[0, 1]], ["c"])}
    assert [r["doc_id"] for r in clean_documents(docs, items).collect()] == [2]
