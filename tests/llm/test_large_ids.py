"""Ids that a floating-point number can't hold, in one task with a missing id, and
input columns named like helpers of the operators."""

from __future__ import annotations

import os

import pytest

from tributary.llm.decontamination import find_items
from tributary.llm.mixing import mix
from tributary.llm.simhash import drop_near_duplicates
from tributary.llm.suffix_dedup import remove_repeats
from tributary.llm.token_store import tokenizer_definition, write_tokens
from tributary.llm.warc import write_warc

LARGE = 9_007_199_254_740_993
TEXT = "which river flows through the old town of the northern province and meets the sea beyond its last stone bridge"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(None, TEXT), (LARGE, TEXT), (LARGE + 2, "other words")], "doc_id long, text string").coalesce(1)


def test_ids_stay_exact(spark, docs, scratch_dir):
    ids = {None, LARGE, LARGE + 2}
    items = spark.createDataFrame([(1, TEXT, "stone bridge")], "item_id long, text string, answer string")
    assert {r.doc_id for r in find_items(docs, items).collect()} == {None, LARGE}
    assert {r.doc_id for r in remove_repeats(docs).collect()} == ids
    pages = docs.selectExpr("doc_id page_id", "'u' url", "text html")
    assert {r.page_id for r in write_warc(pages, f"{scratch_dir}/a").collect()} == ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_store_keeps_ids(spark, docs):
    store = write_tokens(docs, tokenizer_definition())
    keys = docs.selectExpr("doc_id", "0 copy")
    assert {r.doc_id for r in store.read(store.locate(keys)).collect()} == {None, LARGE, LARGE + 2}


def test_helper_names_are_free(docs):
    extra = {name: docs.doc_id for name in ("_copies", "_mix", "_zero", "_source", "row", "draws", "at_most", "copies", "zero", "_content", "content")}
    named = docs.selectExpr("*", "'a' source").withColumns(extra)
    assert mix(named, size=5.0).columns == [*named.columns, "copy"]
    assert all(r._zero == r.doc_id == r.row for r in mix(named, size=5.0).collect())
    kept = drop_near_duplicates(named)
    assert kept.columns == named.columns and {r._content for r in kept.collect()} == {LARGE, LARGE + 2}
