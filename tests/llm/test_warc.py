from __future__ import annotations

import gzip
import os
import re

import pytest

from tributary.llm import warc
from tributary.llm.warc import audit, write_warc


@pytest.fixture
def replicas(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "FANOUT", 4)
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html")
    odd = spark.createDataFrame([(None, None, None), (1, "a\r\nb", ""), (1, "a\r\nb", "")], pages.schema)
    pages = pages.union(odd).repartition(2)
    index = write_warc(pages, f"{scratch_dir}/a")
    os.mkdir(f"{scratch_dir}/b")
    for name in os.listdir(f"{scratch_dir}/a"):
        with open(f"{scratch_dir}/a/{name}", "rb") as source, open(f"{scratch_dir}/b/{name}", "wb") as copy:
            copy.write(source.read())
    return pages, index, scratch_dir


def test_files_hold_every_page(replicas):
    pages, index, folder = replicas
    found = []
    for r in index.collect():
        with open(f"{folder}/a/{r.file}", "rb") as file:
            file.seek(r.offset)
            head, _, body = gzip.decompress(file.read(r.length)).partition(b"\r\n\r\n")
        body = body.removesuffix(b"\r\n\r\n").decode()
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body.encode())
        found.append((r.page_id, body))
    assert sorted(found, key=repr) == sorted([(r.page_id, r.html or "") for r in pages.collect()], key=repr)


def test_damage_is_located(replicas):
    """Bytes are changed, a file is cut short and one is lost, on purpose."""
    _, index, folder = replicas
    assert audit(index, f"{folder}/a", f"{folder}/b").count() == 0
    rows = sorted(index.collect(), key=lambda r: (r.file, r.number))
    first = rows[0].file
    hit = [r for r in rows if r.file == first][3::17]
    with open(f"{folder}/b/{first}", "r+b") as file:
        for r in hit:
            file.seek(r.offset + r.length - 1)
            file.write(b"\x7f")
    cut = [r for r in rows if r.file != first and r.number >= 5]
    with open(f"{folder}/b/{cut[0].file}", "r+b") as file:
        file.truncate(cut[0].offset)
    found = {(r.file, r.number) for r in audit(index, f"{folder}/a", f"{folder}/b").collect()}
    assert found == {(r.file, r.number) for r in hit + cut}
    os.remove(f"{folder}/b/{first}")
    found = {(r.file, r.number) for r in audit(index, f"{folder}/a", f"{folder}/b").collect()}
    assert found == {(r.file, r.number) for r in rows if r.file == first} | {(r.file, r.number) for r in cut}


def test_added_data_is_found(replicas):
    """A replica's file gets more bytes, and a file is added, on purpose."""
    _, index, folder = replicas
    last = max(index.collect(), key=lambda r: (r.file, r.number))
    with open(f"{folder}/b/{last.file}", "ab") as file:
        file.write(b"x" * 400)
    with open(f"{folder}/b/extra.warc.gz", "wb") as file:
        file.write(b"y")
    found = {(r.page_id, r.file, r.offset, r.length) for r in audit(index, f"{folder}/a", f"{folder}/b").collect()}
    assert found == {(None, last.file, last.offset + last.length, None), (None, "extra.warc.gz", 0, None)}


def test_no_pages(spark, scratch_dir):
    index = write_warc(spark.createDataFrame([], "page_id long, url string, html string, file int"), f"{scratch_dir}/a")
    assert audit(index, f"{scratch_dir}/a", f"{scratch_dir}/b").count() == 0
