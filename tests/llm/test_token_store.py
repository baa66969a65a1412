from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import token_store
from tributary.llm.token_store import build_hash, encode, slots, tokenizer_definition, tokens_of_documents, write_tokens


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


def test_ids_are_those_of_the_whole_text(definition, spark, sf001):
    whole = Tokenizer.from_str(definition)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts += ["á ́b it's I'LL\x1cno\xa0break \x85 <|endoftext|> ΣΑΣ ΣΑΣ. 12 345 !? x", "", None]
    for text in texts:
        want = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(encode(text, definition), "<u2").tolist() == want


def test_documents_round_trip(spark, sf01, definition):
    whole, start, want = Tokenizer.from_str(definition), 0, []
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    for row in docs:
        ids = np.array(whole.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in tokens_of_documents(spark, sf01).collect()) == want


def test_odd_rows_and_unknown_keys(spark, odd_documents, odd_rows, no_documents, definition, monkeypatch):
    monkeypatch.setattr(token_store, "KEYS_PER_PART", 4)
    store = write_tokens(odd_documents, definition)
    keys = [(i, c) for i in {r[0] for r in odd_rows} for c in range(3)] + [(99, 0), (-5, 0)]
    rows = store.read(store.locate(spark.createDataFrame(keys, "doc_id long, copy int"))).collect()
    texts = sorted((repr(r[0]), encode(r[1], definition)) for r in odd_rows)
    assert sorted((repr(r.doc_id), bytes(r.ids)) for r in rows) == texts
    places = sorted((r.start, r.n_tokens) for r in rows)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False))
    empty = write_tokens(no_documents, definition)
    assert empty.read(empty.locate(spark.createDataFrame(keys, "doc_id long, copy int"))).count() == 0


def test_hash_is_minimal_and_perfect():
    doc_id = np.arange(-20_000, 30_000)
    copy = np.zeros(len(doc_id), np.int64)
    sizes, words = build_hash(doc_id, copy)
    assert sorted(slots(sizes, words, doc_id, copy)) == list(range(len(doc_id)))


def test_letters_are_encoded_once_whatever_punctuation_follows(definition, monkeypatch):
    encoder, given = token_store._Encoder(definition), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts, *tokenizer: given.extend(texts) or ids(texts, *tokenizer))
    words = ["wonder", "wonder.", "wonder,", "wonder!!", "wonder.....", "don't."]
    encoder.learn([word.encode() for word in words[:4]])
    assert " ".join(given).split().count("wonder") == 1
    encoder.learn([word.encode() for word in words[4:]])
    tokenizer = Tokenizer.from_str(definition)
    for word in words:
        assert np.frombuffer(encoder.known[word.encode()], encoder.kind).tolist() == tokenizer.encode(word, add_special_tokens=False).ids
