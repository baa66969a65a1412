"""The prefix trie of conversations: which beginnings conversations share.

A node is a distinct sequence of first turns. Most of them belong to a single
conversation, so few need to meet the others of their kind. A count-min sketch of
all prefixes never estimates too low: an estimate of one proves that no other
conversation has the prefix, and its node is made where the row lies. Only
prefixes that may be shared are shuffled and grouped exactly; an estimate that is
too high moves more rows but changes no result.

Sums over subtrees need no walk. Every node is counted once, at its smallest
conversation; that conversation passes the node's weight to its own prefixes, and
a node adds up what its conversations bring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import stored

# The sketch has as many rows; a row has as many cells as there are prefixes, within bounds.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
LEAST_BITS, MOST_BITS = 16, 24
SLICE = 1 << 16
# A cell counts no further: one, or more than one.
MANY = 2
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each prefix of each conversation, the empty one included: conv_id,
    depth, node, parent (128-bit digests of the prefix and of the one before it),
    size (bytes of the last text), last (whether the conversation ends here)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select("conv_id", F.lit(True).alias("said"), "turn", content.alias("content"),
                        F.octet_length(text).cast("long").alias("size"))
    ids = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    rows = rows.unionByName(ids.withColumn("said", F.lit(False)).withColumn("size", F.lit(0).cast("long")),
                            allowMissingColumns=True).where("conv_id IS NOT NULL")
    in_order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "content")
    rows = rows.withColumn("depth", F.row_number().over(in_order).cast("long") - 1).withColumn(
        "last", F.lead("said").over(in_order).isNull())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def digest(*keys: str) -> tuple[Column, Column]:
        own = F.when(F.col("said"), F.xxhash64(*keys)).otherwise(F.lit(0).cast("long"))
        both = F.bit_xor(own).over(so_far)
        return both, both.bitwiseXOR(own)

    (a, before_a), (b, before_b) = digest("depth", "content"), digest("content", "depth")
    return rows.select("conv_id", "depth", F.struct(a.alias("a"), b.alias("b")).alias("node"),
                       F.struct(before_a.alias("a"), before_b.alias("b")).alias("parent"), "size", "last")


def _places(digests: pd.Series, bits: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch."""
    keys = digests.to_numpy().astype(np.int64).view(np.uint64)
    return np.stack([(keys * np.uint64(f) >> np.uint64(64 - bits)).astype(np.int64) + (i << bits) for i, f in enumerate(FACTORS)])


def count_min(digests: DataFrame, bits: int) -> np.ndarray:
    """The sketch of a column ``a`` of 64-bit digests: one cell array for all rows."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(len(FACTORS) << bits, np.uint8)
        for frame in frames:
            place, n = np.unique(_places(frame["a"], bits), return_counts=True)
            cells[place] = np.minimum(cells[place] + n, MANY)
        parts = cells.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(axis=1))
        yield pd.DataFrame({"slice": used, "cells": [parts[i].tobytes() for i in used]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for i, cells in zip(frame["slice"], frame["cells"], strict=True):
                sums[i] = np.minimum(sums.get(i, 0) + np.frombuffer(cells, np.uint8), MANY).astype(np.uint8)
        yield pd.DataFrame({"slice": list(sums), "cells": [s.tobytes() for s in sums.values()]})

    schema = "slice int, cells binary"
    # At most 48 MB, whatever the input.
    merged = digests.select("a").mapInPandas(count, schema).repartition("slice").mapInPandas(add, schema).collect()
    sketch = np.zeros((len(FACTORS) << bits) // SLICE * SLICE, np.uint8).reshape(-1, SLICE)
    for row in merged:
        sketch[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return sketch.ravel()


def _ends(ended: DataFrame) -> DataFrame:
    """node, ends_sha256: a digest of the ascending ids of the conversations that
    end at each node, however many there are, as rows stream by in order."""
    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sha = None, None
        for frame in frames:
            done = []
            for (a, b), rows in frame.groupby(["a", "b"], sort=False)["conv_id"]:
                ids = ",".join(map(str, rows.tolist())).encode()
                if (a, b) == key:
                    sha.update(b"," + ids)
                    continue
                if key:
                    done.append((*key, sha.hexdigest()))
                key, sha = (a, b), hashlib.sha256(ids)
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, sha.hexdigest())], columns=["a", "b", "ends_sha256"])

    rows = ended.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return rows.mapInPandas(digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first, then by content; a null role
    or text is empty. ``conversations`` (conv_id) may name more conversations, which
    have no turns. Rows without a conv_id are left out; no rows give no nodes.

    For each node: conv_id, the smallest conversation that begins with it; depth,
    its number of turns; parent_conv_id, the same of its parent (null for the root);
    n_convs; n_children; n_leaves, the childless nodes at or below it; saved_tokens,
    the bytes of text that keeping each node once saves at and below it;
    ends_sha256, a digest of the ids of the conversations that end here."""
    spark = turns.sparkSession
    prefixes = stored(_prefixes(turns, turns if conversations is None else conversations), "conversation_prefixes")
    bits = min(max(prefixes.count().bit_length(), LEAST_BITS), MOST_BITS)
    sketch = spark.sparkContext.broadcast(count_min(prefixes.where("depth > 0").select("node.a"), bits))

    @F.pandas_udf("boolean")
    def seen_once(digests: pd.Series) -> pd.Series:
        return pd.Series(sketch.value[_places(digests, bits)].min(axis=0) == 1)

    told = prefixes.select("*", ((F.col("depth") > 0) & seen_once("node.a")).alias("alone"),
                           ((F.col("depth") > 1) & seen_once("parent.a")).alias("parent_alone"))
    told = stored(told, "conversation_prefixes")
    alone, maybe = told.where("alone"), told.where("NOT alone")

    nodes = maybe.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("size").alias("size"))
    nodes = stored(nodes, "conversation_nodes")
    heads = alone.where("NOT parent_alone")
    children = (nodes.where("depth > 0").select("parent").unionAll(heads.select("parent"))
                .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")))
    # A lone prefix that isn't the last has one child; that child may have been taken for a shared one.
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "conversation_nodes")

    weights = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                           (F.col("n_children") == 0).cast("long").alias("leaf"))
    tips = alone.where("last").select("conv_id", "depth", F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    brought = (maybe.select("conv_id", "depth", "node").join(weights, ["conv_id", "depth"], "left")
               .unionByName(tips, allowMissingColumns=True)
               .select("node", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"),
                       F.sum(F.coalesce("leaf", F.lit(0))).over(below).alias("leaves")))
    sums = brought.where("node IS NOT NULL").groupBy("node").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = (nodes.join(sums, "node").join(_ends(maybe.where("last")), "node", "left"))
    own_parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    ends = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256))
    lone = dict(n_convs=F.lit(1), n_children=(~F.col("last")).cast("long"), n_leaves=F.lit(1), saved_tokens=F.lit(0), ends_sha256=ends)
    below_shared = shared.select(*NODE[:2], "parent", *NODE[3:]).unionByName(heads.withColumns(lone).select(*NODE[:2], "parent", *NODE[3:]))
    # A parent that isn't among the shared nodes belongs to the same conversation.
    placed = below_shared.join(parents, "parent", "left").withColumn("parent_conv_id", own_parent)
    tails = alone.where("parent_alone").withColumns(lone | {"parent_conv_id": F.col("conv_id")})
    return placed.select(NODE).unionByName(tails.select(NODE)).fillna(NO_ENDS, ["ends_sha256"])
