from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from tributary.llm.exact_dedup import deduplicate


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        keep = None if None in ids else keep
        found += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=repr)


def test_matches_grouping_by_text(spark, odd_documents, odd_rows, scratch_dir):
    odd_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = deduplicate(spark, f"{scratch_dir}/documents.parquet").collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows], key=repr) == expected(odd_rows)
    kept = [r for r in rows if r.kept]
    assert len(kept) == len({r.text_sha256 for r in rows})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_single_file_table(spark, sf001):
    rows = deduplicate(spark, f"{sf001}/documents.parquet").collect()
    source = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows], key=repr) == expected(source)


def test_later_run_adds_to_the_state(spark, scratch_dir):
    """Rows that arrive between two runs are compared with everything seen before."""
    path, run = f"{scratch_dir}/documents.parquet", scratch_dir.rsplit("/", 1)[-1]
    spark.createDataFrame([(5, "same"), (6, "other")], "doc_id long, text string").write.parquet(path)
    assert {r.doc_id for r in deduplicate(spark, path, run).collect() if r.kept} == {5, 6}
    spark.createDataFrame([(2, "same"), (7, "same")], "doc_id long, text string").write.mode("append").parquet(path)
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in deduplicate(spark, path, run).collect()}
    assert rows == {5: (2, 3, False), 2: (2, 3, True), 7: (2, 3, False), 6: (6, 1, True)}


def test_empty_table(spark, no_documents, scratch_dir):
    no_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    assert deduplicate(spark, f"{scratch_dir}/documents.parquet").count() == 0


def test_different_texts_behind_one_digest_stop_the_query(spark, scratch_dir):
    from tributary.llm import exact_dedup

    spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch_dir}/t")
    table = spark.read.parquet(f"{scratch_dir}/t")
    rows = table.selectExpr("doc_id", "_metadata.file_path file", "_metadata.row_index row", "'same' text_sha256")
    entries = rows.groupBy("text_sha256").agg({"*": "count"}).selectExpr(
        "text_sha256", "named_struct('doc_id', 1L, 'file', '', 'row', 0L) first", "`count(1)` group_size")
    with pytest.raises(Exception, match="different texts"):
        exact_dedup._resolve(rows, entries, table).collect()
