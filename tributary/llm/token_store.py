"""Token ids on disk with constant-time access by document.

A store is a folder of raw payload files (shards), each holding the ids of many
documents one after another in doc_id order, and an index. The index is a
minimal perfect hash: it maps every document to a slot of its own without
storing the keys. A fingerprint in the slot tells documents of the store from
others; the slot also names the shard, position and length of the ids.

A task that is retried writes a new file; the index names only the files of
tasks that finished.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from operator import add
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.config import job_dir
from tributary.llm.common import read_table, stored
from tributary.llm.files import create, open_store

TOKENIZER = "word_bpe_49k.json"
END = 1
# Documents in one part of the index, and words whose ids a task remembers.
KEYS_PER_PART = 1 << 14
REMEMBERED_WORDS = 1 << 17
# Texts whose new words are encoded together.
GROUP_BYTES = 1 << 20
# Characters that often follow a word, and how many of them are told from its letters.
MARKS, MOST_MARKS = b".,;:!?*#$%&", 4
# Normalisation steps that leave a lower-case word in composed form as it is.
PLAIN_STEPS = [{"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]


class _Encoder:
    """A tokenizer that remembers the ids of words.

    Most words are lower-case letters, perhaps with punctuation after them. If the
    vocabulary marks the ends of words, the letters of many of them are encoded in
    one call, without the normalisation that would not change them, and only once
    whatever punctuation follows."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        special = [(i, t.content) for i, t in added.items() if t.special]
        self.mark, self.marker = special[0] if special else (None, None)
        rules = json.loads(definition)
        steps = (rules["normalizer"] or {}).get("normalizers", [rules["normalizer"]])
        self.lowers, self.plain = {"type": "Lowercase"} in steps, None
        # An added token could take letters and the punctuation after them together.
        apart = not any(t.content[:1].isalpha() for t in added.values())
        self.endings: dict[bytes, bytes | None] = {b"": b""}
        if apart and (suffix := rules["model"].get("end_of_word_suffix")) and all(step in PLAIN_STEPS for step in steps):
            self.plain = Tokenizer.from_str(json.dumps(rules | {"normalizer": None}))
            self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.is_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ending(self, marks: bytes) -> bytes | None:
        """The ids of punctuation after letters, or None if the two aren't encoded apart."""
        if marks not in self.endings:
            if len(marks) > MOST_MARKS:
                return None
            alone, after, letter = self._ids([marks.decode(), "a" + marks.decode(), "a"], self.plain)
            self.endings[marks] = np.array(alone, self.kind).tobytes() if after == letter + alone else None
        return self.endings[marks]

    def learn(self, words: list[bytes]) -> None:
        plain, letters, endings, others = [], [], [], []
        for word in words:
            stem = word.rstrip(MARKS)
            if self.plain and ((stem.isalpha() and stem.islower()) or _is_plain(stem.decode())):
                ending = self.endings.get(marks := word[len(stem):]) or self._ending(marks)
                if ending is not None:
                    plain.append(word)
                    letters.append(stem)
                    endings.append(ending)
                    continue
            others.append(word)
        if plain:
            distinct = set(letters)
            found = {stem: self.known[stem] for stem in distinct.intersection(self.known)}
            new = list(distinct.difference(found))
            ids = np.array(self._ids([b" ".join(new).decode()], self.plain)[0], self.kind)
            ends = (np.flatnonzero(self.is_end[ids]) + 1).tolist()
            if len(ends) == len(new):
                found.update(self._cut(new, ids, [0, *ends], ends))
                self.known.update(zip(plain, map(add, map(found.__getitem__, letters), endings), strict=True))
            else:
                others += plain
        texts = [w.decode() for w in others]
        if self.marker and not any(self.marker in t for t in texts):
            ids = np.array(self._ids([f" {self.marker} ".join(texts)])[0], self.kind)
            ends = np.flatnonzero(ids == self.mark)
            self.known.update(self._cut(others, ids, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)]))
        else:
            self.known.update((w, np.array(i, self.kind).tobytes()) for w, i in zip(others, self._ids(texts), strict=True))

    def _cut(self, words: list[bytes], ids: np.ndarray, starts: list[int], ends: list[int]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its part of ``ids``."""
        raw, width = ids.tobytes(), self.kind.itemsize
        return ((word, raw[a * width : b * width]) for word, a, b in zip(words, starts, ends))

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[list[int]]:
        return [e.ids for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]


def _is_plain(text: str) -> bool:
    return text.isalpha() and text == text.lower() and is_normalized("NFC", text)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def encode_all(texts: Iterable[str | None], definition: str, end: int = END) -> Iterator[bytes]:
    """For each text the ids of all of it and ``end``, as little-endian integers of
    2 bytes, or 4 if the vocabulary needs them.

    The tokenizer never joins characters across white space, so each distinct
    word is encoded once, together with those of other texts, and remembered."""
    encoder = _encoder(definition)
    closing = np.array([end], encoder.kind).tobytes()

    def encoded(group: list[list[bytes]]) -> Iterator[bytes]:
        if len(encoder.known) > REMEMBERED_WORDS:
            # The words met first are mostly the frequent ones.
            encoder.known = dict(islice(encoder.known.items(), REMEMBERED_WORDS // 2))
        if new := list(set().union(*group).difference(encoder.known)):
            encoder.learn(new)
        for words in group:
            yield b"".join(map(encoder.known.__getitem__, words)) + closing

    group, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        # In lower case, text that resembles a special token could turn into one.
        group.append((raw.lower() if encoder.lowers and b"<" not in raw else raw).split())
        size += len(raw)
        if size > GROUP_BYTES:
            yield from encoded(group)
            group, size = [], 0
    yield from encoded(group)


def encode(text: str | None, definition: str, end: int = END) -> bytes:
    """``encode_all`` of one text."""
    return next(encode_all([text], definition, end))


# ---- the perfect hash

def _mix(doc_id: np.ndarray, copy: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key for each seed."""
    with np.errstate(over="ignore"):
        x = doc_id.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x ^= (copy.astype(np.uint64) + np.uint64(seed)) * np.uint64(0xC2B2AE3D27D4EB4F)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def build_hash(doc_id: np.ndarray, copy: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes in 64-bit words of the levels, and their words.

    A key marks its bit on the first level where no other key claims that bit;
    its slot is the number of marked bits before it."""
    sizes, words, level = [], [], 0
    while len(doc_id):
        size = len(doc_id) // 32 + 1
        place = (_mix(doc_id, copy, level << 32) % np.uint64(size * 64)).astype(np.int64)
        alone = np.bincount(place, minlength=size * 64)[place] == 1
        marks = np.zeros(size * 64, bool)
        marks[place[alone]] = True
        sizes.append(size)
        words.append(np.packbits(marks, bitorder="little").view("<u8"))
        doc_id, copy, level = doc_id[~alone], copy[~alone], level + 1
    return sizes, np.concatenate(words) if words else np.zeros(0, "<u8")


def slots(sizes: list[int], words: np.ndarray, doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    """The slot of each key; keys that weren't built in get any slot or -1."""
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    slot, open_, first = np.full(len(doc_id), -1), np.arange(len(doc_id)), 0
    for level, size in enumerate(sizes):
        place = (_mix(doc_id[open_], copy[open_], level << 32) % np.uint64(size * 64)).astype(np.int64)
        word, bit = words[first + place // 64], (place % 64).astype(np.uint64)
        marked = (word >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        slot[open_[marked]] = (before[first + place // 64] + below)[marked]
        open_, first = open_[~marked], first + size
    return slot


def _fingerprints(doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    return (_mix(doc_id, copy, 0xF1) >> np.uint64(32)).astype("<u4")


def _keys(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return frame["doc_id"].to_numpy().astype(np.int64), frame["copy"].to_numpy().astype(np.int64)


def _without_nulls(keys: DataFrame) -> DataFrame:
    """A missing doc_id becomes 0, told from a real one by a negative copy number:
    beside a null, pandas would turn ids into floating-point numbers."""
    missing, copy = F.col("doc_id").isNull(), F.col("copy")
    return keys.withColumns({"doc_id": F.coalesce("doc_id", F.lit(0)), "copy": F.when(missing, -1 - copy).otherwise(copy)})


def _with_nulls(keys: DataFrame) -> DataFrame:
    copy = F.col("copy")
    return keys.withColumns({"doc_id": F.when(copy >= 0, F.col("doc_id")), "copy": F.when(copy < 0, -1 - copy).otherwise(copy)})


# ---- the store

@dataclass
class TokenStore:
    """``shards``: shard, file, start (ids in earlier shards); ``index``: the
    perfect hash in ``parts`` parts."""

    folder: str
    width: int
    parts: int
    shards: DataFrame
    index: DataFrame

    def locate(self, keys: DataFrame) -> DataFrame:
        """doc_id, copy, shard, position, n_tokens of the ``keys`` (doc_id, copy)
        that the store holds."""
        def look_up(part: tuple, frame: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
            found = frame[["doc_id", "copy"]].assign(shard=0, position=0, n_tokens=0)
            if not len(index) or not len(frame):
                return found[:0]
            entry = index.iloc[0]
            doc_id, copy = _keys(frame)
            slot = slots(list(entry["sizes"]), np.frombuffer(entry["words"], "<u8"), doc_id, copy)
            held = (slot >= 0) & (np.frombuffer(entry["fingerprints"], "<u4")[slot] == _fingerprints(doc_id, copy))
            for name in ("shard", "position", "n_tokens"):
                found[name] = np.frombuffer(entry[name], "<i8")[slot]
            return found[held]

        parted = _without_nulls(keys.select("doc_id", "copy")).withColumn("part", _part(self.parts))
        return _with_nulls(parted.groupBy("part").cogroup(self.index.groupBy("part"))
                           .applyInPandas(look_up, "doc_id long, copy int, shard int, position long, n_tokens long"))

    def read(self, places: DataFrame) -> DataFrame:
        """``places`` (as ``locate`` returns them) with start, the number of ids
        before the document in the whole store, and ids, its raw bytes."""
        width = self.width

        def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                ids = []
                for file, rows in frame.groupby("file", sort=False):
                    system, path = open_store(file)
                    with system.open_input_file(path) as source:
                        ids += [pd.Series([source.read_at(n * width, p * width) for p, n in zip(rows["position"], rows["n_tokens"], strict=True)], rows.index)]
                yield frame.drop(columns="file").assign(ids=pd.concat(ids) if ids else [])

        placed = _without_nulls(places).join(self.shards, "shard").select(
            "doc_id", "copy", (F.col("start") + F.col("position")).alias("start"), "position", "n_tokens", "file")
        return _with_nulls(placed.repartition("file").sortWithinPartitions("file", "position")
                           .mapInPandas(fetch, "doc_id long, copy int, start long, position long, n_tokens long, ids binary"))


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts))


def write_tokens(docs: DataFrame, definition: str, end: int = END) -> TokenStore:
    """Encode every row of ``docs`` (doc_id, text) with the tokenizer whose JSON
    is ``definition`` and write the ids in doc_id order.

    A null text is empty and has only the ``end`` id. Rows that share a doc_id
    are told apart by ``copy`` (0, 1, ...); rows without one come first."""
    folder = job_dir(docs.sparkSession, "token_store")
    width = _encoder(definition).kind.itemsize

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        file = f"{folder}/ids/{shard:06d}-{uuid.uuid4().hex}.bin"
        written: list[pd.DataFrame] = []

        def fill(out) -> None:
            position, copy, last = 0, 0, None
            for frame in frames:
                rows = []
                for missing, doc_id, ids in zip(frame["missing"], frame["doc_id"], encode_all(frame["text"], definition, end), strict=True):
                    copy, last = copy + 1 if (missing, doc_id) == last else 0, (missing, doc_id)
                    out.write(ids)
                    rows.append((doc_id, -1 - copy if missing else copy, position, len(ids) // width))
                    position += len(ids) // width
                written.append(pd.DataFrame(rows, columns=["doc_id", "copy", "position", "n_tokens"]))

        create(file, fill)
        for frame in written:
            yield frame.assign(shard=shard, file=file)

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("missing"), "text"))
    entries = stored(ordered.mapInPandas(write, "doc_id long, copy int, position long, n_tokens long, shard int, file string"), "token_entries")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (entries.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n"))
              .select("shard", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    parts = entries.count() // KEYS_PER_PART + 1

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        doc_id, copy = _keys(frame)
        sizes, words = build_hash(doc_id, copy)
        order = np.argsort(slots(sizes, words, doc_id, copy))
        columns = {name: [frame[name].to_numpy().astype("<i8")[order].tobytes()] for name in ("shard", "position", "n_tokens")}
        return pd.DataFrame({"part": frame["part"].iloc[:1].to_numpy(), "sizes": [sizes], "words": [words.tobytes()],
                             "fingerprints": [_fingerprints(doc_id, copy)[order].tobytes()], **columns})

    index = (entries.withColumn("part", _part(parts)).groupBy("part")
             .applyInPandas(build, "part long, sizes array<int>, words binary, fingerprints binary, "
                                   "shard binary, position binary, n_tokens binary"))
    return TokenStore(folder, width, parts, stored(shards, "token_shards"), stored(index, "token_index"))


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON of a tokenizer file; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of the ``documents`` table, then read each document back by
    its key: doc_id, start, n_tokens, and ids_crc32 of its ids as 4-byte integers."""
    docs = read_table(spark, tables_dir, "documents")
    store = write_tokens(docs, tokenizer_definition())
    kind = f"<u{store.width}"

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.frombuffer(x, kind).astype("<u4").tobytes())).astype("int64")

    keys = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).select(
        "doc_id", F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("int"))).alias("copy"))
    return store.read(store.locate(keys)).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))
