"""The encoder against the sentencepiece library, which must give the same ids."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tributary.llm import subwords
from tributary.llm.subwords import Vocabulary, decode_column, encode_column, encoded_documents, model_proto


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=model_proto())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(model_proto())


def lists(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def invented_texts():
    """Made-up strings of letters, marks, spaces and rare characters."""
    random.seed(1)
    pool = [chr(c) for c in [*range(0x250), 0x2581, 0x3000, 0x4E00, 0x1F600, 0xFFFD, 0x200D]]
    pool += [" "] * 60 + ["the", "aa", "a", "ing ", " in", "▁▁"] * 20
    texts = ["".join(random.choices(pool, k=random.randint(0, 60))) for _ in range(3000)]
    return texts + ["", " ", "a" * 3000, "=" * 5000, " " * 777, "漢字" * 3000, "<s> </s> <unk> <0x41>"]


def test_ids_and_texts_are_those_of_the_library(library, vocabulary):
    texts = invented_texts()
    want = library.encode(texts)
    ids, counts = vocabulary.encode(texts)
    assert lists(ids, counts) == want
    assert vocabulary.decode(ids, counts) == library.decode(want)


def test_windows_do_not_change_ids(library, vocabulary, monkeypatch):
    monkeypatch.setattr(subwords, "WINDOW", 7)
    texts = invented_texts()[:300]
    assert lists(*vocabulary.encode(texts)) == library.encode(texts)


def test_any_ids_can_be_decoded(library, vocabulary):
    random.seed(2)
    some = [0, 1, 2, 3, 130, 200, 229, 100, 28705, 259, 264]
    runs = [[random.choice([*some, random.randrange(32000)]) for _ in range(random.randint(0, 8))] for _ in range(3000)]
    texts = vocabulary.decode(np.array(sum(runs, [])), np.array([len(r) for r in runs]))
    assert texts == [library.decode(r) for r in runs]


def test_odd_rows(spark, odd_documents, no_documents, odd_rows, library):
    proto = model_proto()
    rows = odd_documents.select("text", encode_column("text", proto).alias("ids")).select("*", decode_column("ids", proto).alias("back"))
    found = sorted((r.text or "", r.ids, r.back) for r in rows.collect())
    assert found == sorted((t or "", library.encode(t or ""), t or "") for _, t, _ in odd_rows)
    assert no_documents.select(encode_column("text", proto)).count() == 0
    assert spark.range(1).select(decode_column(F.lit(None).cast("array<int>"), proto)).first()[0] == ""


def test_whole_table(spark, sf001, library):
    rows = encoded_documents(spark, sf001).select("doc_id", "n_tokens").collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, rows)) == sorted((d.doc_id, len(library.encode(d.text or ""))) for d in docs)
