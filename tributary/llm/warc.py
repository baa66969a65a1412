"""WARC files and their fixity: finding damaged records by comparing Merkle trees.

Pages are written as WARC files, one gzip member per record, with an index of
the byte range of every record. To audit two replicas of the files, each range
is hashed on both sides and the hashes are combined upwards in offset order, up
to one root per file. What follows the last record of a file counts as a range
too, and so does a file that the index doesn't know. Only files whose roots differ are opened up again, level
by level and only below nodes that differ, down to the damaged ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored
from tributary.llm.files import create, names_in, open_store

# Children of a tree node.
FANOUT = 32
CHUNK = 1 << 22
INDEX = "page_id long, file string, number long, offset long, length long"


def record(page_id: int | None, url: str | None, html: str | None) -> bytes:
    """One WARC record as a gzip member of its own. Missing values are empty."""
    body = (html or "").encode("utf-8", "replace")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url}")
    target = " ".join((url or "").split())
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Target-URI: {target}\r\n"
            f"WARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    return gzip.compress(head.encode("utf-8", "replace") + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record below
    ``folder``; returns the index: page_id, file, number (of the record in its
    file), offset and length. An empty table gives an empty index."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        entries = []

        def fill(out) -> None:
            number = offset = 0
            for frame in frames:
                lengths = []
                for page_id, missing, url, html in zip(*(frame[c] for c in ("page_id", "missing", "url", "html")), strict=True):
                    data = record(None if missing else page_id, url, html)
                    out.write(data)
                    lengths.append(len(data))
                ends = offset + pd.Series(lengths, dtype="int64").cumsum()
                entries.append(pd.DataFrame({"page_id": frame["page_id"].to_numpy(), "missing": frame["missing"].to_numpy(), "file": file, "number": range(number, number + len(frame)),
                                             "offset": ends - lengths, "length": lengths}))
                number, offset = number + len(frame), offset + sum(lengths)

        create(f"{folder}/{file}", fill)
        yield from entries

    # Beside a null, pandas would turn ids into floating-point numbers.
    named = pages.select(F.coalesce("page_id", F.lit(0)).alias("page_id"), F.col("page_id").isNull().alias("missing"), "url", "html")
    index = named.mapInPandas(write, f"{INDEX}, missing boolean").withColumn("page_id", F.when(~F.col("missing"), F.col("page_id")))
    return stored(index.drop("missing"), "warc_index")


def _with_ends(index: DataFrame, *folders: str) -> DataFrame:
    """``index`` with a range of length -1, which has no end, after the last record
    of each file and for each other file of the ``folders``."""
    ends = index.groupBy("file").agg((F.max("number") + 1).alias("number"), F.max(F.col("offset") + F.col("length")).alias("offset"))
    names = [(name,) for name in sorted({name for folder in folders for name in names_in(folder)})]
    present = index.sparkSession.createDataFrame(names, "file string")
    unknown = present.join(ends, "file", "left_anti").select("file", F.lit(0).alias("number"), F.lit(0).alias("offset"))
    return index.unionByName(ends.union(unknown).withColumns({"page_id": F.lit(None).cast("long"), "length": F.lit(-1)}))


def _hash_from(source, at: int) -> str:
    """Hash of all that follows ``at``, read in chunks."""
    found, size = hashlib.sha256(), source.size()
    while at < size:
        found.update(data := source.read_at(min(CHUNK, size - at), at))
        at += len(data)
    return found.hexdigest()


def hash_ranges(index: DataFrame, folder: str) -> DataFrame:
    """file, number and hash of the bytes that ``folder`` holds in each range of
    ``index``; a range of length -1 goes to the end of the file. A missing file and
    a range beyond its end hash as empty."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes = []
            for file, rows in frame.groupby("file", sort=False):
                system, path = open_store(f"{folder}/{file}")
                if system.get_file_info(path).is_file:
                    with system.open_input_file(path) as source:
                        size = source.size()
                        found = [_hash_from(source, at) if n < 0 else hashlib.sha256(source.read_at(min(n, size - at), at) if at < size else b"").hexdigest()
                                 for at, n in zip(rows["offset"], rows["length"], strict=True)]
                        hashes.append(pd.Series(found, rows.index))
                else:
                    hashes.append(pd.Series(hashlib.sha256(b"").hexdigest(), rows.index))
            yield frame[["file", "number"]].assign(hash=pd.concat(hashes) if hashes else "")

    return index.select("file", "number", "offset", "length").mapInPandas(read, "file string, number long, hash string")


def merkle_tree(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Levels of the trees over ``leaves`` (file, number, hash), leaves first and
    one root per file last. A node hashes its children's hashes in order."""
    levels = [stored(leaves, "merkle_level")]
    for _ in range(height):
        children = F.sort_array(F.collect_list(F.struct("number", "hash")))
        nodes = (levels[-1].groupBy("file", F.floor(F.col("number") / FANOUT).alias("parent")).agg(children.alias("children"))
                 .select("file", F.col("parent").alias("number"), F.sha2(F.concat_ws(" ", "children.hash"), 256).alias("hash")))
        levels.append(stored(nodes, "merkle_level"))
    return levels


def audit(index: DataFrame, folder: str, replica: str) -> DataFrame:
    """The records of ``index`` whose bytes differ between two folders that hold
    the same WARC files: page_id, file, number, offset, length, and the hash on
    either side. Equal replicas give no rows.

    Bytes after the last record of a file, and files that the index doesn't know,
    are reported without page_id and length. An unknown empty file is no damage."""
    index = stored(_with_ends(index, folder, replica), "warc_ranges")
    longest = index.agg(F.max("number")).first()[0] or 0
    height = next(h for h in range(1, 64) if FANOUT**h > longest)
    trees = [merkle_tree(hash_ranges(index, place), height) for place in (folder, replica)]

    def differing(level: int, above: DataFrame | None) -> DataFrame:
        ours, theirs = trees[0][level], trees[1][level].withColumnRenamed("hash", "replica_hash")
        if above is not None:
            open_ = above.select("file", F.col("number").alias("parent"))
            ours = (ours.withColumn("parent", F.floor(F.col("number") / FANOUT))
                    .join(open_, ["file", "parent"], "left_semi").drop("parent"))
        return ours.join(theirs, ["file", "number"]).where("hash != replica_hash")

    damaged = reduce(lambda above, level: differing(level, above), range(height, -1, -1), None)
    return index.join(damaged, ["file", "number"]).select(
        "page_id", "file", "number", "offset", F.when(F.col("length") >= 0, F.col("length")).alias("length"), "hash", "replica_hash")
