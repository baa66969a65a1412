"""Scoring documents with a bigram language model held in Bloom filters.

A word pair seen n times is entered into the filter once for each level up to
log(n): a look-up asks for level 1, 2, ... until one is missing, and so finds
the count to within a constant factor. The filter needs about a byte per entry and
no keys. Pairs are dealt by their hash to parts of a fixed size, each with a
filter of its own. As many filters as fit every worker are broadcast together;
documents are scored against one such section after another.

The probability of word w after v mixes its share among the pairs of v with its
share of all words (Witten-Bell smoothing):

    P(w | v) = n(v, w) / d(v) + (1 - s(v) / d(v)) * P(w)

with s(v) the sum of n(v, .) as the filter has them and d(v) the number of
times v occurs plus its number of different followers. All pairs are counted;
words and pairs go by 64-bit hashes. Every worker holds the totals of the most
frequent words; those of rarer ones, which no worker could hold, come from a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import briefly_stored, no_old_shuffles, read_table, stored

# One document in this many is left out of training, by the hash of its id.
FOLDS = 10
# Stands for the end of a text, and for the start of the next; no word has white space.
END = b"\n"
# Words whose totals every worker holds.
FREQUENT_WORDS = 500_000
TOTALS = ["n", "followers", "kept"]
ADDED = 0.1
# Counts are kept to within this factor.
BASE = 2.0
# Filter: blocks of 4096 bytes, entries a block, bits set for an entry, blocks a section.
BLOCK_BITS, BLOCK_ENTRIES, PROBES, BLOCKS = 1 << 15, 3_000, 6, 1 << 14
FLUSH = 1 << 18
# Bytes of training text for each part of the pairs.
PART_BYTES = 1 << 24


def words_of(text: str | None) -> list[bytes]:
    """The tokens of a text: lower-cased words (A-Z only) and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of training. A missing id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def _groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows of ``frames`` with the hashes of their tokens and the number of each
    text's tokens. An end comes before the first text, so that every token has one
    before it."""
    def group() -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        return frame.iloc[start:stop], pd.util.hash_array(np.array(words, object), categorize=False).view(np.int64), np.array(lengths)

    for frame in frames:
        start, words, lengths = 0, [END], []
        for stop, text in enumerate(frame["text"], 1):
            words += (found := words_of(text))
            lengths.append(len(found))
            if len(words) > 4 * FLUSH or stop == len(frame):
                yield group()
                start, words, lengths = stop, [END], []


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of each word but the first with the one before it."""
    return words[:-1] * np.int64(0x56E8FEB86659FD93) + words[1:]


def _part(pair: np.ndarray, parts: int) -> np.ndarray:
    """The part of each pair; rises with the hash as an unsigned number."""
    return ((pair.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def count_pairs(docs: DataFrame, parts: int) -> DataFrame:
    """part, first, pair, n: packed arrays of the pairs in some of the texts of
    ``docs``, with the hashes of their first words and their counts there."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0

        def counted() -> pd.DataFrame:
            first, pair = (np.concatenate(x) for x in zip(*waiting, strict=True))
            pair, at, n = np.unique(pair.view(np.uint64), return_index=True, return_counts=True)
            part = _part(pair, parts)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            columns = {"first": first[at], "pair": pair, "n": n.astype(np.int32)}
            return pd.DataFrame({"part": part[starts], **{
                name: [values[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(part)], strict=True)] for name, values in columns.items()}})

        for _, words, _ in _groups(frames):
            waiting.append((words[:-1], _pairs(words)))
            size += len(words)
            if size > 16 * FLUSH:
                yield counted()
                waiting, size = [], 0
        if waiting:
            yield counted()

    return docs.select("text").mapInPandas(count, "part long, first binary, pair binary, n binary")


# ---- the filter

def _hash(pair: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = pair.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def _bits(pair: np.ndarray, level: int | np.ndarray) -> Iterator[np.ndarray]:
    """Places in the pair's block that stand for one entry."""
    x = _hash(pair, level)
    low, step = x & np.uint64(0xFFFFFFFF), (x >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield ((low + np.uint64(i) * step) & np.uint64(BLOCK_BITS - 1)).astype(np.int64)


def levels(n: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(n) / math.log(BASE) + 1e-9).astype(np.int64)


def value(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for; 0 for none."""
    return np.where(level > 0, (BASE ** (level - 1.0) + BASE**level - 1) / 2, 0.0)


def look_up(bits: np.ndarray, block: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Levels of each ``pair`` in its ``block`` of ``bits``. Never below the level entered."""
    level, open_ = np.zeros(len(pair), np.int64), np.arange(len(pair))
    while len(open_):
        found = np.ones(len(open_), bool)
        for bit in _bits(pair[open_], int(level[open_[0]]) + 1):
            place = block[open_] * BLOCK_BITS + bit
            found &= (bits[place >> 3] >> (place & 7) & 1).astype(bool)
        open_ = open_[found]
        level[open_] += 1
    return level


def _block(pair: np.ndarray, blocks: int | np.ndarray) -> np.ndarray:
    """The block of each pair among the ``blocks`` of its part."""
    return (_hash(pair, 0) % np.asarray(blocks, np.uint64)).astype(np.int64)


def fill_filters(counts: DataFrame) -> DataFrame:
    """From ``count_pairs``, for each part one row with its filter (blocks, bits) and
    one for each first word: word, n, followers (different ones), kept (sum of its
    pairs' counts as the filter has them). Every token is the first of one pair."""
    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        first, pair, n = (np.frombuffer(b"".join(frame[c]), kind) for c, kind in (("first", "<i8"), ("pair", "<i8"), ("n", "<i4")))
        order = np.argsort(pair)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(pair[order]) != 0]))
        first, pair, n = first[order[starts]], pair[order[starts]], np.add.reduceat(n[order].astype(np.int64), starts)

        level = levels(n)
        blocks = int(level.sum()) // BLOCK_ENTRIES + 1
        marks, place = np.zeros(blocks * BLOCK_BITS, bool), _block(pair, blocks) * BLOCK_BITS
        for entry in range(1, level.max() + 1):
            has = level >= entry
            for bit in _bits(pair[has], entry):
                marks[place[has] + bit] = True

        order = np.argsort(first)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(first[order]) != 0]))
        words = pd.DataFrame({
            "word": first[order[starts]], "n": np.add.reduceat(n[order], starts), "followers": np.diff(starts, append=len(order)),
            "kept": np.add.reduceat(value(level)[order], starts)}).astype({c: "Int64" for c in ("word", "n", "followers")})
        packed = pd.DataFrame({"blocks": [blocks], "bits": [np.packbits(marks, bitorder="little").tobytes()]})
        both = pd.concat([packed.astype({"blocks": "Int64"}), words]).assign(part=frame["part"].iloc[0])
        return both[["part", "blocks", "bits", "word", *TOTALS]]

    return counts.groupBy("part").applyInPandas(fill, "part long, blocks long, bits binary, word long, n long, followers long, kept double")


# ---- the scores

def score_documents(docs: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens (words
    and one end), n_known (those seen in training), train_tokens, base_score (log10
    probability from single words, with ADDED to every count) and score (log10
    probability from word pairs).

    ``train`` is by default all rows that aren't held out. A null text is empty.
    An empty table gives no rows; without training text all words are unseen."""
    with no_old_shuffles(docs.sparkSession):
        return _scored(docs, docs.where(~held_out(F.col("doc_id"))) if train is None else train)


def _scored(docs: DataFrame, train: DataFrame) -> DataFrame:
    size = train.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    # Names a row in every pass; equal rows share a name and their scores.
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text", F.xxhash64("doc_id", "text").alias("row"))
    with briefly_stored(fill_filters(count_pairs(train, parts)), "pair_filters") as filters:
        by_word = filters.where("word is not null").groupBy("word").agg(*(F.sum(c).alias(c) for c in TOTALS))
        with briefly_stored(by_word, "word_totals") as totals:
            total, distinct = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
            frequent = totals.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
            held = docs.sparkSession.sparkContext.broadcast((frequent["word"].to_numpy(np.int64), frequent[TOTALS].to_numpy(float)))
            with briefly_stored(_with_rarer_words(texts, totals, held), "texts_with_totals") as with_totals:
                scores = _scores(with_totals, filters.where("bits is not null"), parts, held, total + ADDED * (distinct + 1))
    return texts.drop("text").join(scores, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).alias("train_tokens"), "base_score", "score")


def _find(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``words`` are among the sorted ``known`` ones, and where."""
    at = np.searchsorted(known, words)
    found = at < len(known)
    found[found] = known[at[found]] == words[found]
    return found, at[found]


def _with_rarer_words(texts: DataFrame, totals: DataFrame, held) -> DataFrame:
    """row, text, and arrays of the text's words that not every worker holds, with their totals."""
    def rarer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, words, lengths in _groups(frames):
            rare = np.flatnonzero(~_find(words[1:], held.value[0])[0])
            rows = np.repeat(frame["row"].to_numpy(), lengths)[rare]
            yield pd.DataFrame({"row": rows, "word": words[1:][rare]}).drop_duplicates()

    found = texts.select("row", "text").mapInPandas(rarer, "row long, word long").join(totals, "word")
    lists = found.groupBy("row").agg(*(F.collect_list(c).alias(c) for c in ("word", *TOTALS)))
    return texts.select("row", "text").dropDuplicates(["row"]).join(lists, "row", "left")


def _scores(texts: DataFrame, filters: DataFrame, parts: int, held, scale: float) -> DataFrame:
    """row, n_tokens, n_known, base_score, score. One section of the filters at a
    time is held, by the driver and by every worker."""
    blocks = np.ones(parts, np.int64)
    for part, n in filters.select("part", "blocks").toLocalIterator():
        blocks[part] = n
    # Where each part's blocks begin, and the section it is in.
    begins = np.cumsum(blocks) - blocks
    section, passes = begins // BLOCKS, []
    for number in np.unique(section).tolist():
        first, last = np.flatnonzero(section == number)[[0, -1]].tolist()
        bits = np.zeros(int(blocks[first : last + 1].sum()) * BLOCK_BITS // 8, np.uint8)
        for part, data in filters.where(F.col("part").between(first, last)).select("part", "bits").toLocalIterator():
            at = int(begins[part] - begins[first]) * BLOCK_BITS // 8
            bits[at : at + len(data)] = np.frombuffer(data, np.uint8)
        shared = texts.sparkSession.sparkContext.broadcast((bits, blocks, begins - begins[first], first, last))
        passes.append(stored(_pass(texts, shared, held, scale), "language_scores"))
        shared.destroy()
    if len(passes) == 1:
        return passes[0].withColumn("score", F.col("score") + F.col("gain")).drop("gain")
    same = [F.max(c).alias(c) for c in ("n_tokens", "n_known", "base_score")]
    return reduce(DataFrame.union, passes).groupBy("row").agg(*same, (F.max("score") + F.sum("gain")).alias("score"))


def _pass(texts: DataFrame, filters, held, scale: float) -> DataFrame:
    """row, n_tokens, n_known, base_score, score (as if no pair were known), gain
    (what the pairs in the parts that ``filters`` holds add to it)."""
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, blocks, begins, from_part, to_part = filters.value
        for frame, words, lengths in _groups(frames):
            word, at = np.unique(words, return_inverse=True)
            n, followers, kept = totals = np.zeros((len(TOTALS), len(word)))
            found, place = _find(word, held.value[0])
            totals[:, found] = held.value[1][place].T
            if len(lists := frame[frame["word"].notna()]):
                rarer, first = np.unique(np.concatenate(lists["word"].to_list()), return_index=True)
                found, place = _find(word, rarer)
                totals[:, found] = [np.concatenate(lists[c].to_list())[first[place]] for c in TOTALS]
            # A word that training hasn't seen has no followers: what comes after it is scored alone.
            weight = np.where(n > 0, 1 / np.maximum(np.maximum(n, kept) + followers, 1), 0)
            rest, share = 1 - kept * weight, (n + ADDED) / scale

            pair, one, which = np.unique(_pairs(words), return_index=True, return_inverse=True)
            part = _part(pair, len(blocks))
            here = np.flatnonzero((part >= from_part) & (part <= to_part))
            part, looked_up = part[here], pair[here]
            v, w = at[one[here]], at[one[here] + 1]
            alone, gain = rest[v] * share[w], np.zeros(len(pair))
            level = look_up(bits, begins[part] + _block(looked_up, blocks[part]), looked_up)
            gain[here] = np.log10(1 + value(level) * weight[v] / alone)

            texts = np.cumsum(lengths) - lengths
            base = np.add.reduceat(np.log10(share)[at[1:]], texts)
            yield pd.DataFrame({
                "row": frame["row"].to_numpy(), "n_tokens": lengths, "n_known": np.add.reduceat((n > 0).astype(np.int64)[at[1:]], texts),
                "base_score": base, "score": base + np.add.reduceat(np.log10(rest)[at[:-1]], texts), "gain": np.add.reduceat(gain[which], texts)})

    return texts.mapInPandas(score, "row long, n_tokens long, n_known long, base_score double, score double, gain double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table; a tenth of it is held out."""
    return score_documents(read_table(spark, tables_dir, "documents"))
