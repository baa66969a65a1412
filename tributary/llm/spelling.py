"""Spelling variants: rare words that are one typing slip away from a frequent word.

Two words are near if one inserted, deleted or replaced code point makes them
equal. One slip leaves the first or the last ``min_length // 2`` code points of
both words alike, so the vocabulary is sorted twice, by its words and by their
reversals, and only words with the same beginning are compared.

A task walks one sorted list. The edit matrix of a word against all other words
is kept as a stack of rows, one for each letter; the next word reuses the rows
of the prefix that it shares with the last one. A row has only the three cells
that one edit can reach, and only the words still within one edit of the prefix:
all others skip the whole range of words that begin with it.
"""

from __future__ import annotations

import os.path
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
# A form is at least so many times as frequent as its variant.
TIMES = 5
# Words that a task compares with as many others.
CELL = 5_000
PAIRS = "word string, n_near long, form_n long, form string"


def words_of(text: Column | str) -> Column:
    """The runs of Latin letters in a text, in order, with A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.regexp_extract_all(F.translate(text, upper, lower), F.lit(f"({LETTERS})"))


def near_pairs(listed: list[str], others: list[str], shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``others``, in ``listed``) of words one edit apart that begin
    with the same ``shared`` code points. Both lists are sorted and either equal
    or without a common word; all words are longer than ``shared``."""
    lengths = np.array([len(w) for w in others], np.int64)
    start = np.cumsum(lengths + 4) - lengths - 4
    letters = np.frombuffer("".join(w + "\0\0\0\0" for w in others).encode("utf-32-le"), "<u4")
    stack, last, beyond, found = [], "", None, []
    for i, word in enumerate(listed):
        common = len(os.path.commonprefix([last, word]))
        last = word
        if beyond is not None and common >= beyond:
            continue
        beyond = None
        if common < shared or not stack:
            prefix = word[:shared]
            near = np.arange(bisect_left(others, prefix), bisect_left(others, prefix + "\U0010ffff"))
            stack = [(near, np.tile(np.array([[1], [0], [1]], np.int8), len(near)))]
        del stack[max(common - shared, 0) + 1 :]
        for depth in range(shared + len(stack) - 1, len(word)):
            near, row = stack[-1]
            at, letter = start[near] + depth, ord(word[depth])
            shorter = np.minimum(row[1] + 1, row[0] + (letters[at - 1] != letter))
            equal = np.minimum(np.minimum(row[2], shorter) + 1, row[1] + (letters[at] != letter))
            longer = np.minimum(equal + 1, row[2] + (letters[at + 1] != letter))
            row = np.stack([shorter, equal, longer])
            within = row.min(axis=0) <= 1
            near, row = near[within], row[:, within]
            if len(near) == 0 or len(near) == 1 and others[near[0]] == word:
                beyond = depth + 1
                break
            stack.append((near, row))
        else:
            cell = lengths[near] - len(word) + 1
            ends = (cell >= 0) & (cell <= 2)
            near = near[ends][row[cell[ends], np.flatnonzero(ends)] == 1]
            found.append(np.stack([near, np.full(len(near), i)]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def _compare(shared: int):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        """For each word the number of near words and the most frequent of them."""
        back = bool(cell["back"].iloc[0])
        cell = cell.sort_values("ordered", key=lambda c: c.map(lambda w: w.encode("utf-32-be")))
        words, listed = cell[cell["is_word"]], cell[cell["is_listed"]]
        a, b = near_pairs(listed["ordered"].tolist(), words["ordered"].tolist(), shared)
        pairs = pd.DataFrame({"word": words["word"].to_numpy()[a], "form": listed["word"].to_numpy()[b],
                              "form_n": listed["n"].to_numpy()[b]})
        if back and len(pairs):
            # Pairs with the same beginning are found in the other list.
            pairs = pairs[pairs["word"].str[:shared] != pairs["form"].str[:shared]]
        pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
        best = pairs.drop_duplicates("word").set_index("word")
        best["n_near"] = pairs.groupby("word").size()
        return best.reset_index()[["word", "n_near", "form_n", "form"]]
    return compare


def near_words(counts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """word, n_near, form_n, form: how many words of ``counts`` (word, n; words
    once, none shorter than ``min_length``) are near each one that has any, and
    the most frequent of those (the smallest, if several are)."""
    shared = min_length // 2
    both = counts.select("word", "n", F.explode(F.array(
        F.struct(F.lit(False).alias("back"), F.col("word").alias("ordered")),
        F.struct(F.lit(True).alias("back"), F.reverse("word").alias("ordered")))).alias("_o")).select("word", "n", "_o.*")
    buckets = counts.count() // CELL + 1
    both = both.withColumn("bucket", F.pmod(F.xxhash64(F.substring("ordered", 1, shared)), F.lit(buckets)))
    # A bucket of many words is cut into parts, and each part compared with each.
    parts = both.groupBy("back", "bucket").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).cast("int").alias("parts"))
    own = F.pmod(F.hash("word"), F.col("parts"))
    cells = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.array(
        F.struct(own.alias("i"), k.alias("j")), F.struct(k.alias("i"), own.alias("j")))))
    dealt = (both.join(parts, ["back", "bucket"]).withColumn("_c", F.explode(F.array_distinct(cells)))
             .select("word", "n", "back", "ordered", "bucket", "_c.i", "_c.j",
                     (F.col("_c.i") == own).alias("is_listed"), (F.col("_c.j") == own).alias("is_word")))
    found = dealt.groupBy("back", "bucket", "i", "j").applyInPandas(_compare(shared), PAIRS)
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("_b"))
    return best.select("word", "n_near", (-F.col("_b.col1")).alias("form_n"), F.col("_b.form").alias("form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where the chain of ``forms`` (word, form) from each word ends.

    Each round doubles the steps taken. Forms grow in frequency by ``TIMES``, so
    chains are short."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
                         "spelling_roots")
        if further.where("next IS NOT NULL").isEmpty():
            return reached
        reached = further.drop("next")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The vocabulary of ``words`` (column word, a row for each occurrence) with
    the usual spelling of each word.

    word, form (the most frequent near word, if it is ``TIMES`` times as frequent
    as the word, else null), root (the form of the form and so on), n, n_near,
    form_n. Words shorter than ``min_length``, rarer than ``min_count`` or null
    are left out; ties go to the smallest word in code-point order."""
    counts = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= min_count), "vocabulary")
    near = counts.join(near_words(counts, min_length), "word", "left")
    usual = F.col("form_n") >= TIMES * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")),
                  "near_words")
    roots = last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
