"""Find toxic documents with a chain of linear models, one for each category.

People label documents as toxic or not. The words that set toxic documents apart are
learned from those labels, in any language, and grade the toxic documents further:
``abusive`` ones hold such a word, ``severe`` ones several. The models predict the
categories in this order, and then the label itself; each also sees the probabilities
of the categories before it. While training, those come from models that have not
seen the document, so that later models learn how far to trust them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources import read_table

CATEGORIES = ("abusive", "severe", "toxic")
SEVERE_WORDS = 3
TRAINING_ROWS = 20_000
VOCABULARY = 300
FOLDS = 3
STEMS = (4, 5)
THRESHOLD = 0.5

letters = re.compile(r"[^\W\d_]+").findall


def words_of(text: str | None) -> set[str]:
    """The text's words, and the beginnings of longer ones, which inflected forms share."""
    words = set(letters((text or "").lower()))
    return words | {word[:n] + "-" for n in STEMS for word in words if len(word) > n}


def fit_linear(x: np.ndarray, y: np.ndarray, count: np.ndarray, steps: int = 1_000,
               decay: float = 0.03) -> np.ndarray:
    """Weights of a logistic regression over rows that stand for ``count`` documents each,
    with a free intercept (accelerated gradient)."""
    x = np.c_[x, np.ones(len(x), "float32")]
    share = (count / count.sum()).astype("float32")
    keep = np.append(np.full(x.shape[1] - 1, decay / count.sum(), "float32"), np.float32(0))
    rate = 4 / (np.square(x).sum(1) @ share + 4 * keep[0])
    w = ahead = np.zeros(x.shape[1], "float32")
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        after = ahead - rate * (x.T @ (share * (p - y)) + keep * ahead)
        w, ahead = after, after + t / (t + 3) * (after - w)
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


class ToxicityChain:
    """``words`` in columns, and one weight vector for each category."""

    def __init__(self, words: list[str], x: np.ndarray, labels: np.ndarray):
        self.columns = {word: n for n, word in enumerate(words)}
        rows, count = np.unique(np.c_[x, labels].astype("float32"), axis=0, return_counts=True)
        x, labels = rows[:, :-1], rows[:, -1] == 1
        held = x.sum(1)
        fold = np.arange(len(x)) % FOLDS
        self.weights = []
        for y in (labels & (held >= 1), labels & (held >= SEVERE_WORDS), labels):
            y = y.astype("float32")
            self.weights.append(fit_linear(x, y, count))
            unseen = np.zeros(len(x), "float32")
            for n in range(FOLDS):
                unseen[fold == n] = predict(x[fold == n], fit_linear(
                    x[fold != n], y[fold != n], count[fold != n]))
            x = np.c_[x, unseen]

    def score(self, texts: pd.Series) -> pd.DataFrame:
        x = np.zeros((len(texts), len(self.columns)), "float32")
        for row, text in enumerate(texts):
            for word in words_of(text) & self.columns.keys():
                x[row, self.columns[word]] = 1
        for w in self.weights:
            x = np.c_[x, predict(x, w)]
        return pd.DataFrame(x[:, len(self.columns):].astype("float64"), columns=list(CATEGORIES))


def fit_chain(df: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
              rows: int = TRAINING_ROWS, vocabulary: int = VOCABULARY) -> ToxicityChain | None:
    """Fit the chain on at most ``rows`` labelled documents, chosen by a hash of the key.

    ``labels`` holds the key and ``toxic``; rows without a label are left out, and
    copies of a text count once. Without both toxic and clean documents the chain is
    None.
    """
    known = labels.where("toxic IS NOT NULL").groupBy(key).agg(F.max("toxic").alias("toxic"))
    chosen = (known.join(df.select(key).distinct(), key, "left_semi")
              .orderBy(F.xxhash64(F.lit("training"), key), key).limit(rows))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["words"] = [sorted(words_of(own)) for own in batch["text"]]
            yield batch[["id", "toxic", "words"]]

    sample = (df.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
              .groupBy(F.xxhash64("text").alias("id")).agg(
                  F.max(F.col("toxic").cast("int")).alias("toxic"), F.first("text").alias("text"))
              .mapInPandas(split, "id long, toxic int, words array<string>").checkpoint())
    size = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not size.get(0) or not size.get(1):
        return None
    expected = F.col("toxic_n") + F.col("clean_n") + 1
    marked = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("toxic_n"), F.sum(1 - F.col("toxic")).alias("clean_n"))
              .where("toxic_n >= 3")
              .withColumn("excess", (F.col("toxic_n") - size[1] / size[0] * (F.col("clean_n") + 0.5))
                          / F.sqrt(expected))
              .where("excess > 1.5").orderBy(F.desc("excess"), "word").limit(vocabulary))
    words = [r.word for r in marked.select("word").collect()]
    held = sample.select("toxic", F.array_intersect("words", F.array(*map(F.lit, words))
                                                    .cast("array<string>")).alias("words")).toPandas()
    columns = {word: n for n, word in enumerate(words)}
    x = np.zeros((len(held), len(words)), "float32")
    for row, own in enumerate(held["words"]):
        x[row, [columns[word] for word in own]] = 1
    return ToxicityChain(words, x, held["toxic"].to_numpy() == 1)


def toxicity(text: Column, chain: ToxicityChain | None) -> Column:
    """A struct with the probability of each category; all 0 without a chain."""
    if chain is None:
        return F.struct(*[F.lit(0.0).alias(name) for name in CATEGORIES])

    @F.pandas_udf(", ".join(f"{name} double" for name in CATEGORIES))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield chain.score(texts)

    return score(text)


def score_toxicity(df: DataFrame, chain: ToxicityChain | None, *, key: str = "doc_id",
                   text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``key``, the probability of each category, and whether the document is toxic.

    One row for every input row; missing and empty texts hold no words and are clean.
    """
    scored = df.select(key, toxicity(F.col(text), chain).alias("p"))
    return scored.select(key, *[F.col(f"p.{name}").alias(f"{name}_probability") for name in CATEGORIES],
                         (F.col("p.toxic") >= threshold).alias("toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_chain(documents, read_table(spark, data_dir, "labels")))
