"""Score text quality from trusted good documents and web text of unknown quality.

Only good documents are labelled with confidence; bad ones come in endless kinds.
So the classifier learns from positives and unlabelled text: it first estimates
which share of the unlabelled text is good, then minimises the non-negative
unbiased risk, which writes the risk on bad text as the risk on unlabelled text
less the part that good text has in it, and never lets that difference go below 0.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources import read_table

TRAINING_ROWS = 10_000
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5

# Kinds of bytes; a text is described by how often each kind follows each other kind.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
         b".,;:?'\"()-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
KIND_OF = np.full(256, len(KINDS), "int16")
for _n, _kind in enumerate(KINDS):
    KIND_OF[list(_kind)] = _n
PAIRS = (len(KINDS) + 1) ** 2


def describe(text: str | None) -> np.ndarray:
    """Square roots of the shares of all kind pairs over the whole text, then two measures
    of its words: how many differ, and how many repeat the word before them."""
    data = (text or "").encode()
    kinds = KIND_OF[np.frombuffer(data, "uint8")]
    pairs = np.bincount(kinds[:-1] * (len(KINDS) + 1) + kinds[1:], minlength=PAIRS)
    words = data.split()
    fresh = len(set(words)) / len(words) ** 0.8 if words else 0.0
    again = sum(map(operator.eq, words, words[1:])) / max(1, len(words))
    return np.append(np.sqrt(pairs / max(1, len(data) - 1)), [fresh, np.sqrt(again)]).astype("float32")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class QualityModel:
    """A linear model over standardised descriptions; scores are probabilities of good text."""

    def __init__(self, good: np.ndarray, unknown: np.ndarray, steps: int = 600):
        both = np.concatenate([good, unknown])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-3
        good, unknown = self._prepare(good), self._prepare(unknown)
        self.prior = estimate_prior(good, unknown)
        self.weights = minimise_risk(good, unknown, self.prior, steps)

    def _prepare(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x - self.mean) / self.scale, np.ones(len(x), "float32")]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self._prepare(x) @ self.weights)


def minimise_risk(good: np.ndarray, unknown: np.ndarray, prior: float, steps: int,
                  decay: float = 1e-3, rate: float = 0.03) -> np.ndarray:
    """Weights that minimise the non-negative risk under logistic loss (full-batch Adam)."""
    w, m, v = (np.zeros(good.shape[1], "float32") for _ in range(3))
    for t in range(1, steps + 1):
        on_p, on_u = good @ w, unknown @ w
        p, u = sigmoid(on_p), sigmoid(on_u)
        bad_risk = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        on_bad = unknown.T @ u / len(u) - prior * (good.T @ p) / len(p)
        on_good = prior * (good.T @ (p - 1)) / len(p)
        gradient = (on_good + on_bad if bad_risk >= 0 else -on_bad) + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unknown: np.ndarray, steps: int = 300) -> float:
    """The share of good text among the unlabelled.

    A model told to separate the two sets is trained on one half of each. Where it
    is surest of good text, hardly any bad text is left, so there the other halves'
    densities differ by just that share: the smallest ratio, with a margin for
    chance, estimates it.
    """
    w = minimise_risk(good[::2], np.concatenate([good[::2], unknown[::2]]), 0.5, steps)
    p, u = np.sort(good[1::2] @ w), np.sort(unknown[1::2] @ w)
    cuts = np.quantile(p, np.linspace(0, 0.9, 91))
    above_p = 1 - np.searchsorted(p, cuts) / len(p)
    above_u = 1 - np.searchsorted(u, cuts) / len(u)
    margin = np.sqrt(1 / len(p)) + np.sqrt(1 / len(u))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


def held_out(key: Column, folds: int = HELD_OUT_FOLDS) -> Column:
    """Every fifth document by the checksum of its key; its label is never learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == 0


def fit_quality(df: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the model on at most ``rows`` trusted good and ``rows`` unlabelled documents.

    ``labels`` holds the key and ``quality``; only rows with quality 1 are used. Both
    samples are chosen by a hash of the key, outside the held-out fold. With fewer
    than 20 documents of either sort nothing can be learned, and the model is None.
    """
    good = labels.groupBy(key).agg(F.max("quality").alias("quality"))
    keys = (df.select(key).distinct().where(~held_out(F.col(key)))
            .join(good, key, "left").select(key, "quality"))
    mix = F.xxhash64(F.lit("training"), key)
    sample = (keys.where("quality = 1").orderBy(mix, key).limit(rows)
              .union(keys.where("quality IS NULL").orderBy(mix, key).limit(rows)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["quality"].notna(),
                                "x": [describe(own).tolist() for own in batch["text"]]})

    found = (df.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key)
             .select("quality", "text").mapInPandas(measure, "good boolean, x array<float>").toPandas())
    if found["good"].sum() < 20 or (~found["good"]).sum() < 20:
        return None
    x, known = np.array(found["x"].tolist(), "float32"), found["good"].to_numpy(bool)
    return QualityModel(x[known], x[~known])


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability that a text is good, 0.5 without a model. Missing counts as empty."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([describe(own) for own in texts], "float32").reshape(len(texts), -1)
            yield pd.Series(model.score(x) if len(x) else [], dtype="float64")

    return score(text)


def score_documents(df: DataFrame, model: QualityModel | None, *, key: str = "doc_id",
                    text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``key, held_out, score, predicted`` for every row; repeated rows stay repeated."""
    scored = df.select(key, held_out(F.col(key)).alias("held_out"),
                       quality_score(F.col(text), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(df: DataFrame, model: QualityModel | None, *, text: str = "text",
              threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df``, all columns, whose text is not rejected."""
    return df.where(quality_score(F.col(text), model) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled good ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, fit_quality(documents, read_table(spark, data_dir, "labels")))
