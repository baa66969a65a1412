"""A document quality classifier: regularised quadratic discriminant analysis
over simple text statistics.

Each class is a normal distribution over transformed statistics, with its
covariance shrunk towards the common one and towards a sphere. The score
compares the two log densities; their Mahalanobis terms use Cholesky factors
that are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table

# Share of the common covariance, and of a sphere, in each class covariance.
TOWARDS_COMMON = 0.1
TOWARDS_SPHERE = 0.02
# One document in this many is left out of training, by the hash of its id.
FOLDS = 3
HELD_OUT = 1

# Kinds of bytes whose shares of the text are features.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b" ", b"\n\r\t",
              b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)))
_KIND_TABLE = np.array([[byte in kind for kind in BYTE_KINDS] for byte in range(256)], dtype=float)


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a text; a null one counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_TABLE / size
    repeats = sum(map(eq, words, words[1:])) / n
    return [np.log1p(len(words)), np.log(size / n), np.log((data.count(b"\n") + 1) / n), np.log(len(set(words)) + 1) - np.log(n + 1),
            np.sqrt(repeats), *np.sqrt(shares)]


FEATURES = len(statistics(""))


def text_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return compute(text)


@dataclass
class QualityModel:
    """``score`` gives the probability of label 1."""

    prior: float
    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray | None = None
    inverse_factors: np.ndarray | None = None
    log_determinants: np.ndarray | None = None

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), np.log(self.prior / (1 - self.prior)))
        if self.means is not None:
            z = (x - self.centre) / self.scale
            density = [-0.5 * (((z - m) @ f.T) ** 2).sum(axis=1) - 0.5 * d
                       for m, f, d in zip(self.means, self.inverse_factors, self.log_determinants, strict=True)]
            margin += density[1] - density[0]
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))

    def score(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            x = np.array([statistics(t) for t in texts]).reshape(-1, FEATURES)
            return pd.Series(self.probabilities(x))

        return scores(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on all labelled documents that aren't held out.

    Rows of ``labels`` without a doc_id or quality are ignored; a document with
    several labels counts once for each. Without documents of both classes, the
    model gives every text the share of label 1."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    rows = (docs.where(~held_out(F.col("doc_id"))).select("doc_id", text_statistics(F.col("text")).alias("x"))
            .join(known, "doc_id").withColumn("x", F.concat(F.array(F.lit(1.0)), "x")))
    # Entries of the moment matrix sum(x x') of each class; the leading 1 adds the count and the sums.
    entries = rows.select("label", F.posexplode("x").alias("i", "a"), "x").select("label", "i", F.posexplode("x").alias("j", "b"), "a")
    sums = entries.groupBy("label", "i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("total")).collect()
    moments = np.zeros((2, FEATURES + 1, FEATURES + 1))
    for label, i, j, total in sums:
        moments[label, i, j] = total
    return _from_moments(moments)


def _from_moments(moments: np.ndarray) -> QualityModel:
    counts = moments[:, 0, 0]
    prior = (counts[1] + 1) / (counts.sum() + 2)
    both = moments.sum(axis=0)
    if counts.min() < 2:
        return QualityModel(prior, np.zeros(FEATURES), np.ones(FEATURES))
    centre = both[0, 1:] / both[0, 0]
    scale = np.sqrt(np.maximum(np.diag(both)[1:] / both[0, 0] - centre**2, 1e-6))
    means = (moments[:, 0, 1:] / counts[:, None] - centre) / scale
    spread = np.array([(m[1:, 1:] / n - np.outer(m[0, 1:], m[0, 1:]) / n**2) / np.outer(scale, scale)
                       for m, n in zip(moments, counts, strict=True)])
    common = np.tensordot(counts / counts.sum(), spread, 1)
    spread = (1 - TOWARDS_COMMON) * spread + TOWARDS_COMMON * common
    sphere = np.trace(spread, axis1=1, axis2=2)[:, None, None] / FEATURES * np.eye(FEATURES)
    factors = np.linalg.cholesky((1 - TOWARDS_SPHERE) * spread + TOWARDS_SPHERE * sphere)
    return QualityModel(prior, centre, scale, means, np.linalg.inv(factors),
                        2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5)
    for every row of ``docs``, which needs doc_id and text."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), fit(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier doesn't reject."""
    return docs.where(fit(docs, labels).score(docs["text"]) >= 0.5)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, learned from ``labels``."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
