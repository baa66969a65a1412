"""Removing repeated passages: every byte covered by a LENGTH-byte string that
also starts earlier in the corpus.

Suffixes are compared by a distributed merge sort that knows common prefixes.
Each task sorts its suffixes and sends them front-coded: only what differs from
the suffix before. The receiving task merges these runs with a loser tree whose
entries carry the prefix length they share with the last winner, so no known
prefix is compared, or even decoded, twice. Equal neighbours are repeats.

Most suffixes can't repeat and are never sent. Each LENGTH-byte string is named
by its anchor, the GRAM bytes with the smallest hash in it. Equal strings have
equal anchors, so only spans whose anchor occurs twice are sorted. Where spans of
one anchor differ, their strings are compared: in one task for each anchor, or by
the same merge sort if an anchor has very many different spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.config import shuffle_partitions
from tributary.llm.common import briefly_stored, no_old_shuffles, read_table, stored

LENGTH = 100
GRAM = 32
# Bytes of text in one sorted run, and spans drawn to set the ranges of the merge.
RUN_BYTES = 1 << 24
SAMPLED_SPANS = 20_000
# Different spans of one anchor whose strings one task holds; about 5 KB each.
TASK_SPANS = 20_000
# Rows of a frame that a task hands to Spark.
FRAME_ROWS = 1 << 16

SPANS = "anchor long, doc long, text_hash long, at long, data binary"


def _data(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def anchored_spans(data: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last start of each group of consecutive ``length``-byte
    strings of ``data`` that share one anchor position. ``gram`` is a power of 2."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, width = np.frombuffer(data, np.uint8).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < gram:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    # The smallest hash of each window, and the leftmost place of it.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - gram + 1, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if rest := window - width:
        least = np.minimum(least[:-rest], least[rest:])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return hashes[place].view(np.int64), first, np.append(first[1:], len(least)) - 1


def framed(pieces: Iterable[tuple[int, list]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of about FRAME_ROWS rows from small pieces: the rows of each, and per
    column an array or one value for all of them."""
    held: list[list] = [[] for _ in columns]
    sizes: list[int] = []

    def frame() -> pd.DataFrame:
        return pd.DataFrame({name: np.concatenate(values) if isinstance(values[0], np.ndarray) else np.repeat(values, sizes)
                             for name, values in zip(columns, held, strict=True)})

    rows = 0
    for size, values in pieces:
        if not size:
            continue
        sizes.append(size)
        rows += size
        for column, value in zip(held, values, strict=True):
            column.append(value)
        if rows >= FRAME_ROWS:
            yield frame()
            held, sizes, rows = [[] for _ in columns], [], 0
    if rows:
        yield frame()


def _shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_code(texts: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted ``texts``: the prefix length shared with the text before, and the rest."""
    shared = [0, *map(_shared, texts, texts[1:])]
    return shared, [t[n:] for t, n in zip(texts, shared, strict=False)]


def merge(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of (prefix shared with the entry before, rest, owner)
    into one of (prefix shared with the text before, whole text, owner)."""
    count = len(runs)
    shared, texts, owners = [0] * count, [b""] * count, [None] * count

    def advance(run: int) -> None:
        prefix, rest, owners[run] = next(runs[run], (-1, b"", None))
        shared[run], texts[run] = prefix, texts[run][: max(prefix, 0)] + rest

    def loses(a: int, b: int) -> bool:
        """Whether run ``a`` comes after ``b``. The run that shares more with the
        last winner comes first; only at a tie do bytes decide."""
        if shared[a] != shared[b]:
            return shared[a] < shared[b]
        if shared[a] < 0:
            return False
        prefix = _shared(texts[a], texts[b], shared[a])
        after = texts[a][prefix:] > texts[b][prefix:]
        shared[a if after else b] = prefix
        return after

    for run in range(count):
        advance(run)
    # Node i has the loser of the match between its children 2i and 2i + 1; run r sits at leaf count + r.
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if loses(a, b) else (a, b)
    winner = winners[1] if count > 1 else 0
    while count and shared[winner] >= 0:
        yield shared[winner], texts[winner], owners[winner]
        advance(winner)
        node = (count + winner) // 2
        while node:
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


@contextmanager
def first_occurrences(spans: DataFrame, cuts: list[bytes], each_string: bool = False) -> Iterator[DataFrame]:
    """For the body of a ``with`` statement: ``spans`` with ``repeated``: whether an equal ``data`` has an earlier owner
    (doc, text_hash, at). Of equal spans only the earliest of each task is sent,
    so a text copied any number of times takes one row per task. ``cuts`` are the
    bounds of the ranges that are merged apart. With ``each_string``, all LENGTH-byte
    strings of the spans are compared, not the spans, and only repeats returned."""
    columns = ["anchor", "doc", "text_hash", "at"]

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sorted front-coded runs by range, and the repeats within each run."""
        waiting: list[tuple] = []
        size = 0

        def runs() -> Iterable[pd.DataFrame]:
            waiting.sort()
            ranges: dict[int, list[tuple]] = {}
            repeats, last, part = [], None, 0
            for entry in waiting:
                if entry[0] == last:
                    repeats.append(entry)
                else:
                    last = entry[0]
                    while part < len(cuts) and cuts[part] <= last:
                        part += 1
                    ranges.setdefault(part, []).append(entry)
            for part, entries in ranges.items():
                shared, rests = front_code([e[0] for e in entries])
                owners = np.array([(e[4], *e[1:4]) for e in entries], "<i8")
                yield pd.DataFrame({"part": [part], "shared": [np.array(shared, "<i4").tobytes()], "rests": [b"".join(rests)],
                                    "lengths": [np.array(list(map(len, rests)), "<i4").tobytes()], "owners": [owners.tobytes()]})
            if repeats:
                owners = np.array([(e[4], *e[1:4]) for e in repeats], "<i8")
                yield pd.DataFrame({"part": [-1], "shared": [b""], "rests": [b""], "lengths": [np.array([len(e[0]) for e in repeats], "<i4").tobytes()],
                                    "owners": [owners.tobytes()]})

        for frame in frames:
            for anchor, doc, text_hash, at, data in zip(*(frame[c] for c in [*columns, "data"]), strict=True):
                if each_string:
                    waiting += [(data[i : i + LENGTH], doc, text_hash, at + i, anchor) for i in range(len(data) - LENGTH + 1)]
                    size += LENGTH * (len(data) - LENGTH + 1)
                else:
                    waiting.append((data, doc, text_hash, at, anchor))
                    size += len(data)
                if size > RUN_BYTES:
                    yield from runs()
                    waiting, size = [], 0
        yield from runs()

    def read(row: pd.Series) -> Iterator[tuple[int, bytes, tuple]]:
        ends = np.cumsum(np.frombuffer(row["lengths"], "<i4"), dtype=np.int64).tolist()
        owners = np.frombuffer(row["owners"], "<i8").reshape(-1, 4).tolist()
        for shared, start, end, owner in zip(np.frombuffer(row["shared"], "<i4").tolist(), [0, *ends], ends, owners, strict=False):
            yield shared, row["rests"][start:end], tuple(owner)

    def receive(frame: pd.DataFrame) -> pd.DataFrame:
        found, group = [], []
        for shared, text, owner in merge([read(row) for _, row in frame.iterrows()]):
            if group and not shared == len(text) == len(group[0][1]):
                found += close(group)
                group = []
            group.append((owner, text))
        found += close(group)
        return pd.DataFrame(found, columns=[*columns, "length", "repeated", "data"])

    def close(group: list[tuple]) -> list[tuple]:
        if each_string and len(group) < 2:
            return []
        group.sort(key=lambda g: g[0][1:])
        return [(*owner, len(text), i > 0, b"" if i else text) for i, (owner, text) in enumerate(group)][int(each_string) :]

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                owners = np.frombuffer(row["owners"], "<i8").reshape(-1, 4)
                yield pd.DataFrame(owners, columns=columns).assign(length=np.frombuffer(row["lengths"], "<i4"), repeated=True, data=b"")

    result = "anchor long, doc long, text_hash long, at long, length long, repeated boolean, data binary"
    sorted_runs = spans.mapInPandas(send, "part int, shared binary, rests binary, lengths binary, owners binary")
    with ExitStack() as kept:
        with briefly_stored(sorted_runs, "suffix_runs") as runs:
            order = (runs.where("part >= 0").groupBy("part").applyInPandas(receive, result)
                     .union(runs.where("part < 0").mapInPandas(unpack, result)))
            order = kept.enter_context(briefly_stored(order, "suffix_order"))
        yield order


def repeats_by_anchor(spans: DataFrame) -> DataFrame:
    """doc, text_hash, at and length of the passages of ``spans`` made of strings that
    an earlier span of the same anchor has too. One task holds the strings of an anchor."""
    order = ["anchor", "doc", "text_hash", "at"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first, seen = None, b"", set()
        for frame in frames:
            found = []
            for anchor, doc, text_hash, at, data in zip(*(frame[c].tolist() for c in [*order, "data"]), strict=True):
                if anchor != last:
                    last, first, seen = anchor, data, set()
                    continue
                if not seen:
                    seen.update(first[i : i + LENGTH] for i in range(len(first) - LENGTH + 1))
                start = None
                for i in range(len(data) - LENGTH + 1):
                    string = data[i : i + LENGTH]
                    if string in seen:
                        start = i if start is None else start
                        continue
                    seen.add(string)
                    if start is not None:
                        found.append((doc, text_hash, at + start, i - 1 - start + LENGTH))
                        start = None
                if start is not None:
                    found.append((doc, text_hash, at + start, len(data) - start))
            yield pd.DataFrame(found, columns=["doc", "text_hash", "at", "length"])

    return spans.select(*order, "data").repartition("anchor").sortWithinPartitions(*order).mapInPandas(
        compare, "doc long, text_hash long, at long, length long")


def _order(doc_id: Column) -> Column:
    """Rows without a doc_id come first."""
    return F.coalesce(doc_id, F.lit(-(1 << 63)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed,
    n_spans (of removed bytes) and kept_sha256 of the bytes that stay, with those
    bytes as ``kept``.

    A null text is empty. Earlier means a smaller doc_id, then an earlier place;
    rows with one doc_id are ordered by a hash of their text, and repeats of a
    whole row come after it. An empty table gives no rows."""
    texts = docs.select("doc_id", "text", _order(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("text_hash"),
                        F.col("doc_id").isNull().alias("missing"))
    with no_old_shuffles(docs.sparkSession):
        return _apply(texts.join(_removed(texts), ["doc", "text_hash"], "left"))


def _spans(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The spans of the ``wanted`` anchors of each text, as SPANS."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text_hash, text, anchors in zip(frame["doc"], frame["text_hash"], frame["text"], frame["anchors"], strict=True):
                data = _data(text)
                anchor, first, last = anchored_spans(data)
                again = np.isin(anchor, anchors)
                rows += [(a, doc, text_hash, start, data[start : end + LENGTH])
                         for a, start, end in zip(anchor[again].tolist(), first[again].tolist(), last[again].tolist(), strict=True)]
            yield pd.DataFrame(rows, columns=["anchor", "doc", "text_hash", "at", "data"])

    name = ["doc", "text_hash"]
    return texts.dropDuplicates(name).join(wanted, name).mapInPandas(cut, SPANS)


def _removed(texts: DataFrame) -> DataFrame:
    """For each text with repeats, the passages to remove: doc, text_hash, removed."""
    name = ["doc", "text_hash"]

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[tuple[int, list]]:
            for frame in frames:
                for doc, text_hash, text in zip(frame["doc"], frame["text_hash"], frame["text"], strict=True):
                    anchor = anchored_spans(_data(text))[0]
                    yield len(anchor), [anchor, doc, text_hash]

        return framed(found(), ["anchor", *name])

    marks = texts.mapInPandas(anchors, "anchor long, doc long, text_hash long")
    twice = marks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = marks.join(twice, "anchor", "left_semi").groupBy(*name).agg(F.collect_set("anchor").alias("anchors"))
    with ExitStack() as kept:
        with ExitStack() as cutting:
            with briefly_stored(wanted, "suffix_anchors") as wanted:
                spans = cutting.enter_context(briefly_stored(_spans(texts, wanted), "suffix_spans"))
            rows = spans.count()
            drawn = spans.sample(min(1.0, SAMPLED_SPANS / max(rows, 1)), seed=3).select(F.substring("data", 1, LENGTH).alias("d")).limit(2 * SAMPLED_SPANS)
            drawn = sorted(bytes(r.d) for r in drawn.collect())
            cuts = drawn[:: max(1, len(drawn) // (4 * shuffle_partitions(texts.sparkSession)))]
            whole = kept.enter_context(first_occurrences(spans, cuts))
        left = whole.where("not repeated")
        many = left.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TASK_SPANS).select("anchor")
        many = kept.enter_context(briefly_stored(many, "suffix_frequent"))
        removed = whole.where("repeated").select(*name, "at", "length").union(repeats_by_anchor(left.join(many, "anchor", "left_anti")))
        if not many.isEmpty():
            single = kept.enter_context(first_occurrences(left.join(many, "anchor", "left_semi"), cuts, each_string=True))
            removed = removed.union(single.where("repeated").select(*name, "at", "length"))
        return stored(removed.groupBy(*name).agg(F.collect_list(F.struct("at", "length")).alias("removed")), "suffix_repeats")


def _apply(texts: DataFrame) -> DataFrame:
    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, removed in zip(frame["text"], frame["removed"], strict=True):
                data = np.frombuffer(_data(text), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                for r in removed if removed is not None else ():
                    steps[r["at"]] += 1
                    steps[r["at"] + r["length"]] -= 1
                gone = np.cumsum(steps)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.concat([frame[["missing", "doc", "text_hash"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])], axis=1)

    # Beside a null, pandas would turn ids into floating-point numbers, so ``doc`` goes in place of doc_id.
    applied = texts.drop("doc_id").mapInPandas(apply, "missing boolean, doc long, text_hash long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return applied.select(F.when(~F.col("missing"), F.col("doc")).alias("doc_id"), *applied.columns[1:])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``remove_repeats`` with whole rows that repeat another removed as well."""
    found = remove_repeats(docs).drop("kept")
    copy = F.row_number().over(Window.partitionBy("doc", "text_hash").orderBy("doc_id")) > 1
    again = copy & (F.col("n_bytes") >= LENGTH)
    return found.withColumn("again", again).select(
        "doc_id", "n_bytes", F.when(F.col("again"), F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(F.col("again"), 1).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(F.col("again"), F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"))


def repeats_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return without_repeats(read_table(spark, tables_dir, "documents"))
