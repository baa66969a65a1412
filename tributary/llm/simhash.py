"""Near-duplicate documents by SimHash and a binary trie self-join.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles. Fingerprints that differ in few bits are found by walking a
binary trie of all fingerprints against itself: node pairs descend together,
add up the bits in which they differ, and are dropped once over budget.

Three walks take the bits in different orders, each starting with another third
of them. Two fingerprints within ``distance`` bits have a third in which they
differ in at most ``distance // 3`` bits, so each walk keeps to that smaller
budget within its first third and still no pair is lost between the three.

The top levels of the trie are dealt out by Spark: one task takes one pair of
subtrees. It returns a spanning forest of the links it finds, not the links, so
a large group of near copies costs no more than its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table, stored
from tributary.llm.graph import connected_components

SHINGLE_WORDS = 4
DISTANCE = 4
# First bit of each third of a fingerprint.
THIRDS = (0, 21, 42, 64)
# Fingerprints a subtree holds on average: 8 bytes each, so a large one costs
# little memory, and fewer levels mean that fewer subtree pairs need each one.
SUBTREE = 500_000
# Node pairs that are expanded together, and pairs of leaves compared at once.
BLOCK = 1 << 18
LEAVES = 64


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``; 0 if it has no word.

    A-Z are lower-cased and words are split at ASCII white space. Repeated
    shingles count each time; a text with fewer words is one shingle."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    shingles = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[-n:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


class _Forest:
    """Connected components over the positions of a sorted array."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.changes = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        root = self.root
        while True:
            a, b = root[i], root[j]
            open_ = a != b
            if not open_.any():
                break
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (above := root[root]).tobytes() != root.tobytes():
                root = above
        self.root = root
        # Equal values at two positions: all positions between are of one component.
        self.changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])

    def joined(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Whether all of [a, a_end) and [b, b_end) are one component already."""
        c = self.changes
        return (c[a] == c[a_end - 1]) & (c[b] == c[b_end - 1]) & (self.root[a] == self.root[b])


def _pairs_of_leaves(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j), i < j, of the ranges in ``pairs``."""
    a, a_end, b, b_end = pairs[:4]
    width = b_end - b
    size = (a_end - a) * width
    which = np.repeat(np.arange(len(a)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    i, j = a[which] + place // width[which], b[which] + place % width[which]
    return i[i < j], j[i < j]


def link_close(values: np.ndarray, distance: int, first_bits: int, first_distance: int) -> np.ndarray:
    """Component (as the position of a member) of each of the sorted, distinct
    64-bit ``values``, where values link that differ in at most ``distance``
    bits, and in at most ``first_distance`` of their ``first_bits`` top bits.

    Narrow budgets go first: they join dense groups cheaply, and the wider ones
    then skip node pairs that are joined already."""
    forest = _Forest(len(values))
    for budget in sorted({min(1, distance), min(2, distance), distance}):
        # Columns: range of one node, range of the other, their depth, bits that differ so far.
        todo = [np.array([[0], [len(values)], [0], [len(values)], [0], [0]])]
        while todo:
            pairs = todo.pop()
            if pairs.shape[1] > BLOCK:
                todo += np.array_split(pairs, -(-pairs.shape[1] // BLOCK), axis=1)
                continue
            pairs = pairs[:, ~forest.joined(*pairs[:4])]
            small = ((pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAVES) | (pairs[4] == 64)
            i, j = _pairs_of_leaves(pairs[:, small])
            differ = values[i] ^ values[j]
            close = np.bitwise_count(differ) <= budget
            if first_bits:
                close &= np.bitwise_count(differ >> np.uint64(64 - first_bits)) <= first_distance
            if close.any():
                forest.link(i[close], j[close])
            a, a_end, b, b_end, depth, differ = pairs[:, ~small]
            if not len(a):
                continue
            bit = np.uint64(1) << (63 - depth).astype(np.uint64)
            middle = [np.searchsorted(values, (values[x] & ~(bit | (bit - np.uint64(1)))) | bit) for x in (a, b)]
            zero_a, one_a, zero_b, one_b = (a, middle[0]), (middle[0], a_end), (b, middle[1]), (middle[1], b_end)
            children = np.concatenate([
                np.stack([*x, *y, depth + 1, differ + more])[:, keep]
                for x, y, more, keep in (
                    (zero_a, zero_b, 0, slice(None)), (one_a, one_b, 0, slice(None)),
                    (zero_a, one_b, 1, slice(None)), (one_a, zero_b, 1, a != b))], axis=1)
            allowed = np.where(children[4] <= first_bits, min(first_distance, budget), budget)
            alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[5] <= allowed)
            todo.append(children[:, alive])
    return forest.root


def _rotated(values: np.ndarray, start: int) -> np.ndarray:
    """The bits from ``start`` on come first."""
    return values if start == 0 else (values << np.uint64(start)) | (values >> np.uint64(64 - start))


def link_fingerprints(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """fingerprint, root: the component of every distinct fingerprint that is
    within ``distance`` bits of another; the root is one of its fingerprints."""
    distinct = stored(fingerprints.select("fingerprint").distinct(), "simhash_fingerprints")
    depth = min(20, max(0, int(distinct.count() / SUBTREE).bit_length()))
    first_distance = distance // 3

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send each fingerprint to the pairs of subtrees it belongs to."""
        for frame in frames:
            values = frame["fingerprint"].to_numpy().view(np.uint64)
            for third in range(3):
                top = (_rotated(values, THIRDS[third]) >> np.uint64(64 - depth)).astype(np.int64) if depth else np.zeros(len(values), np.int64)
                if first_distance == 0:
                    others = [top]
                elif first_distance == 1 and depth:
                    others = [top ^ (1 << k) for k in range(depth)]
                else:
                    others = [top] if not depth else [top ^ x for x in range(1 << depth) if x and x.bit_count() <= first_distance]
                for other in others:
                    yield pd.DataFrame({"third": third, "low": np.minimum(top, other), "high": np.maximum(top, other),
                                        "fingerprint": frame["fingerprint"]})

    def join(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        start, end = THIRDS[key[0]], THIRDS[key[0] + 1]
        own = np.unique(frame["fingerprint"].to_numpy()).view(np.uint64)
        turned = _rotated(own, start)
        order = np.argsort(turned)
        own = own[order].view(np.int64)
        root = link_close(turned[order], distance, end - start, first_distance)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    dealt = distinct.mapInPandas(deal, "third int, low long, high long, fingerprint long")
    links = dealt.groupBy("third", "low", "high").applyInPandas(join, "a long, b long")
    return connected_components(links).select(F.col("node").alias("fingerprint"), "root")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links of at most ``distance`` bits lead to, for every row.

    Needs doc_id and text; a null text counts as empty, and all texts without
    words have fingerprint 0. component_id is null only where no row of the
    component has a doc_id. An empty table gives no rows."""
    prints = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")), "simhash_documents")
    return _components(prints, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with component_id and ``first``, the row that stands for the
    component's fingerprint of the smallest doc_id."""
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    groups = (smallest.join(link_fingerprints(prints, distance), "fingerprint", "left")
              .select("fingerprint", "doc", F.coalesce("root", "fingerprint").alias("root")))
    ids = groups.groupBy("root").agg(F.min("doc").alias("component_id"))
    found = groups.join(ids, "root").select("fingerprint", "component_id", "root")
    return prints.join(found, "fingerprint")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row
    with the smallest doc_id stays, whole. Rows without a doc_id stay only where
    their component has no other, one for each component."""
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("content"), simhash(F.col("text"), words).alias("fingerprint")),
                    "simhash_documents")
    kept = (_components(prints, distance).groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "content")).alias("kept"))
            .select(F.col("kept.doc_id").alias("_doc_id"), F.col("kept.content").alias("_content")))
    content = F.xxhash64(docs["text"])
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_doc_id"]) & (content == kept["_content"]), "left_semi")
    # Only exact repeats of a whole document can be left.
    return (rows.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("content"))
            .dropDuplicates(["doc_id", "content"]).select("row.*"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
