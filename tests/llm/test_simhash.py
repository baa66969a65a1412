from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from tributary.llm.simhash import drop_near_duplicates, link_close, link_fingerprints, near_duplicates


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, distance=4):
    """Fingerprint to the smallest fingerprint that links lead to."""
    values, root = sorted(set(values)), {v: v for v in values}
    for v in values:
        seen, todo = {v}, [v]
        while todo:
            x = todo.pop()
            new = [y for y in values if y not in seen and (x ^ y).bit_count() <= distance]
            seen.update(new)
            todo += new
        root[v] = min(seen)
    return root


def check(docs, rows):
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    root = slow_components([f for _, f in prints])
    first = {}
    for i, f in prints:
        if i is not None:
            first[root[f]] = min(i, first.get(root[f], i))
    want = sorted([(i, f"{f:016x}", first.get(root[f])) for i, f in prints], key=repr)
    assert sorted([tuple(r) for r in near_duplicates(docs).collect()], key=repr) == want


def test_odd_rows(odd_documents, odd_rows, no_documents):
    check(odd_documents, [r[:2] for r in odd_rows])
    assert near_duplicates(no_documents).count() == 0


def test_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    check(docs, [tuple(r) for r in docs.select("doc_id", "text").collect()])


@pytest.mark.parametrize("subtree", [3, 100_000])
def test_links_of_dense_and_sparse_fingerprints(spark, monkeypatch, subtree):
    monkeypatch.setattr("tributary.llm.simhash.SUBTREE", subtree)
    random = np.random.default_rng(3)
    values = [int(x) for x in random.integers(0, 1 << 63, 60)]
    for centre in values[:25]:
        for bits in (1, 3, 4, 5, 7):
            values.append(centre ^ sum(1 << int(b) for b in random.choice(64, bits, replace=False)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = {r.fingerprint % (1 << 64): r.root for r in link_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()}
    root = slow_components(values)
    for a in values:
        for b in values:
            if a != b:
                assert (root[a] == root[b]) == (a in found and found.get(a) == found.get(b))


def test_a_dense_group_is_one_component():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 14, 9_000).astype(np.uint64) << np.uint64(30))
    assert len(set(link_close(values, 4, 21, 1))) == 1


def test_one_row_of_each_component_stays_whole(odd_documents, odd_rows, no_documents):
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    root = slow_components([slow_fingerprint(t) for _, t, _ in odd_rows])
    got = sorted((r.doc_id, root[slow_fingerprint(r.text)]) for r in kept.collect() if r.doc_id is not None)
    ids = {}
    for i, t, _ in odd_rows:
        if i is not None:
            ids[root[slow_fingerprint(t)]] = min(i, ids.get(root[slow_fingerprint(t)], i))
    assert got == sorted((i, r) for r, i in ids.items())
    assert kept.count() == len(set(root.values()))
    assert drop_near_duplicates(no_documents).count() == 0
