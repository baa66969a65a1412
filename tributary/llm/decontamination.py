"""Finding benchmark items in documents, reworded ones included.

1. Documents are cut into overlapping passages, weighted by TF-IDF over the
   words of the benchmark, and projected onto a latent space that a randomised
   singular value decomposition of all passages and items has found. It has as
   many dimensions as it takes to keep nearly all of every item.
2. Passages whose direction is close to that of an item are candidates.
3. A candidate counts if the item and the passage share a long subsequence of
   words in the same order, and if the passage has the item's answer: the given
   one, or else most of the item's rarest words.

Documents never leave their task: what moves is one matrix of bounded size per
task, and the items found. Benchmark words and items are held by every worker,
in blocks of ITEMS with a latent space each, and every document is compared
with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table

# Words a step, and most steps a passage. An item is compared with passages of
# about its own length; of a longer one the beginning is looked for first.
STEP, STEPS = 12, 8
# Random sums of passages that the latent space is found from, and the share of
# its length that every item keeps there.
BUCKETS, KEPT = 512, 0.9
CLOSE = 0.6
# Shares of an item's words that must appear in order, and of its rarest words.
IN_ORDER, ANSWER, RAREST = 0.6, 0.5, 8
# Items compared in one pass over the documents, and words handled at once.
ITEMS = 1_000
CHUNK_WORDS = 1 << 17
PUNCTUATION = b".,;:!?\"'()[]"
REMEMBERED_WORDS = 1 << 18


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation around them."""
    return [w for w in (w.strip(PUNCTUATION) for w in _raw_words(text)) if w]


def _raw_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


class _Numbers(dict):
    """Numbers of words as they stand in a text; -1 if one is only punctuation."""

    def __init__(self, number: dict[bytes, int]):
        self.number = number

    def __missing__(self, raw: bytes) -> int:
        word = raw.strip(PUNCTUATION)
        found = self.number.get(word, len(self.number)) if word else -1
        if len(self) < REMEMBERED_WORDS:
            self[raw] = found
        return found


def _chunks(texts: pd.Series, numbers: _Numbers) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Groups of texts as (rows, first step of each, word numbers by step).

    A text starts on a new step and is followed by enough empty steps to keep
    its passages its own; unknown words have the last number."""
    unknown, rows, starts, parts, size = len(numbers.number), [], [], [], 0
    for row, text in enumerate(texts):
        raw = _raw_words(text)
        words = np.fromiter(map(numbers.__getitem__, raw), np.int32, len(raw))
        words = words[words >= 0]
        ids = np.full((-(-len(words) // STEP) + STEPS) * STEP, unknown, np.int32)
        ids[: len(words)] = words
        rows.append(row)
        starts.append(size // STEP)
        parts.append(ids)
        size += len(ids)
        if size > CHUNK_WORDS:
            yield rows, starts, np.concatenate(parts).reshape(-1, STEP)
            rows, starts, parts, size = [], [], [], 0
    if rows:
        yield rows, starts, np.concatenate(parts).reshape(-1, STEP)


@dataclass
class LatentSpace:
    """Benchmark words, their inverse document frequencies, and their places in
    the latent space (the last one stands for all other words)."""

    number: dict[bytes, int]
    idf: np.ndarray
    vectors: np.ndarray


def _random(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers that depend only on ``x``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def fit(docs: DataFrame, items: list[str], answers: list[str | None]) -> LatentSpace:
    """Decompose the TF-IDF matrix of ``items`` and all passages of ``docs`` in one pass.

    Every passage is added to one of BUCKETS random rows, with a random sign. The
    rows keep the leading directions of all passages, and their number doesn't
    grow with the passages. Row and sign depend on the document and the place in
    it, so the space is the same however the documents are partitioned."""
    number = {w: i for i, w in enumerate(sorted({w for t in [*items, *answers] for w in words_of(t)}))}
    size = len(number)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows, and after them how many passages have each word, and how many there are."""
        sums, numbers = np.zeros((BUCKETS + 1, size + 1), np.int32), _Numbers(number)
        for frame in frames:
            seeds = frame["seed"].to_numpy().view(np.uint64)
            for rows, starts, steps in _chunks(frame["text"], numbers):
                lengths = np.diff([*starts, len(steps)])
                place = np.arange(len(steps)) - np.repeat(starts, lengths)
                begins = place % STEPS == 0
                random = _random(np.repeat(seeds[rows], lengths)[begins] + place[begins].astype(np.uint64))
                bucket, sign = (random % np.uint64(BUCKETS)).astype(np.int64), 1 - 2 * (random >> np.uint64(63)).astype(np.int32)
                step, column = np.nonzero(steps < size)
                passage, word = (np.cumsum(begins) - 1)[step], steps[step, column]
                np.add.at(sums.reshape(-1), bucket[passage] * (size + 1) + word, sign[passage])
                held = np.zeros((len(bucket), size), bool)
                held[passage, word] = True
                sums[BUCKETS, :size] += np.count_nonzero(held, axis=0)
                sums[BUCKETS, size] += np.count_nonzero(np.bincount(passage))
        filled = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"bucket": filled, "sums": [row.tobytes() for row in sums[filled]]})

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for bucket, sums in zip(frame["bucket"], frame["sums"], strict=True):
                total[bucket] = total.get(bucket, 0) + np.frombuffer(sums, np.int32).astype(np.int64)
        yield pd.DataFrame({"bucket": list(total), "sums": [sums.tobytes() for sums in total.values()]})

    parts = docs.select("text", F.xxhash64("doc_id", "text").alias("seed")).mapInPandas(sketch, "bucket int, sums binary")
    matrix = np.zeros((BUCKETS + 1, size + 1))
    for bucket, sums in parts.repartition("bucket").mapInPandas(add_up, "bucket int, sums binary").collect():
        matrix[bucket] = np.frombuffer(sums, np.int64)
    idf = np.log((matrix[-1, size] + 1) / (matrix[-1, :size] + 1)) + 0.1
    rows = np.stack([np.bincount([number[w] for w in words_of(t)], minlength=size) for t in items]) * idf
    directions = _leading(matrix[:-1, :size] * idf, _direction(rows))
    return LatentSpace(number, idf, np.vstack([idf[:, None] * directions.T, np.zeros(len(directions))]).astype(np.float32))


def _leading(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of both matrices together, as many as it
    takes for every row of ``items`` (of length 1) to keep KEPT of its length."""
    strength = np.sqrt(max(np.linalg.eigvalsh(passages @ passages.T)[-1], 1e-9))
    both = np.vstack([passages / strength, items])
    square, left = np.linalg.eigh(both @ both.T)
    used = np.flatnonzero(square > 1e-9 * square[-1])[::-1]
    directions = left[:, used].T @ both / np.sqrt(square[used])[:, None]
    least = np.cumsum((items @ directions.T) ** 2, axis=1).min(axis=0)
    return directions[: np.count_nonzero(least < KEPT**2) + 1]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence: one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for w in b:
        if match := row & places.get(w, 0):
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _direction(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def _has_answer(words: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray, answers: list[np.ndarray]) -> np.ndarray:
    """Whether ``words[begin:end]`` has enough words of the answer to each ``item``."""
    enough = np.zeros(len(item), bool)
    if not len(item):
        return enough
    wanted = np.zeros(words.max() + 1, bool)
    asked = np.concatenate([answers[i] for i in np.unique(item)])
    wanted[asked[asked < len(wanted)]] = True
    at = np.flatnonzero(wanted[words])
    # One more place after all others, which no answer has.
    place = np.append(np.sort(words[at].astype(np.int64) * len(words) + at), np.iinfo(np.int64).max)
    order = np.argsort(item, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
        first = answers[item[same[0]]].astype(np.int64)[:, None] * len(words)
        # The next place of each answer word at or after the beginning.
        found = np.searchsorted(place, first + begin[same])
        enough[same] = (place[found] < first + end[same]).sum(axis=0) >= ANSWER * len(first)
    return enough


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, in_order (share of the item's words that the document has
    in order) for every benchmark item that a row of ``docs`` contains.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text, and may have
    ``answer``. Null and empty texts contain nothing and are never found; a
    repeated item is found under each of its ids, in each of the repeated rows."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = [r for r in benchmark.select("item_id", "text", answer.cast("string").alias("answer")).toLocalIterator() if words_of(r.text)]
    result = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, in_order double")
    for start in range(0, len(rows), ITEMS):
        block = rows[start : start + ITEMS]
        result = result.union(_search(docs, fit(docs, [r.text for r in block], [r.answer for r in block]), block))
    return result


def _search(docs: DataFrame, space: LatentSpace, rows: list) -> DataFrame:
    numbered = [np.array([space.number[w] for w in words_of(r.text)]) for r in rows]
    lengths = np.array([min(STEPS, -(-len(n) // STEP)) for n in numbered])
    directions = _direction(np.stack([space.vectors[n[: STEP * STEPS]].sum(axis=0) for n in numbered]))
    answers = [np.unique([space.number[w] for w in words_of(r.answer)] or n[np.argsort(-space.idf[n], kind="stable")[:RAREST]])
               for r, n in zip(rows, numbered, strict=True)]
    shared = docs.sparkSession.sparkContext.broadcast((space, lengths, directions, numbered, answers, [r.item_id for r in rows]))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, lengths, directions, items, answers, ids = shared.value
        numbers, words_in = _Numbers(space.number), np.array([len(n) for n in items])
        for frame in frames:
            found, columns = [], ["doc_id", "missing", "item_id", "in_order"]
            for members, starts, steps in _chunks(frame["text"], numbers):
                sums = np.zeros((len(steps), space.vectors.shape[1]), np.float32)
                for column in steps.T:
                    sums += space.vectors[column]
                close, passages = [], sums[: len(sums) - STEPS]
                for length in range(1, STEPS + 1):
                    if length > 1:
                        passages = passages + sums[length - 1 : len(passages) + length - 1]
                    if len(group := np.flatnonzero(lengths == length)):
                        step, item = np.nonzero(_direction(passages) @ directions[group].T >= CLOSE)
                        close.append(np.stack([step, group[item]], axis=1))
                step, item = np.concatenate(close).T
                owner = np.searchsorted(starts, step, side="right") - 1
                # A step more on either side: the passage may cut the item.
                bounds = np.append(starts, len(steps)) * STEP
                begin = np.maximum(bounds[owner], (step - 1) * STEP)
                end = np.minimum(bounds[owner + 1], (step + 2) * STEP + words_in[item])
                words = steps.reshape(-1)
                answered = np.flatnonzero(_has_answer(words, begin, end, item, answers))
                best: dict[tuple[int, int], float] = {}
                for i in answered.tolist():
                    key, wanted = (members[owner[i]], int(item[i])), items[item[i]].tolist()
                    if best.get(key, 0.0) < 1.0:
                        best[key] = max(best.get(key, 0.0), common_subsequence(wanted, words[begin[i] : end[i]].tolist()) / len(wanted))
                found += [(frame["doc_id"].iloc[row], frame["missing"].iloc[row], ids[item], share) for (row, item), share in best.items() if share >= IN_ORDER]
            yield pd.DataFrame(found, columns=columns)

    # Beside a null, pandas would turn ids into floating-point numbers.
    named = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("missing"), "text")
    return (named.mapInPandas(search, "doc_id long, missing boolean, item_id long, in_order double")
            .select(F.when(~F.col("missing"), F.col("doc_id")).alias("doc_id"), "item_id", "in_order"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item. Rows without a doc_id
    can't be named by a search and stay only if no such row has an item."""
    found = find_items(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found"]), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
