"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact, encode.

Every stage takes the documents that the stage before it kept and returns documents
with the same columns; the last returns their encodings. Between stages the documents
are written as Parquet and read again, so each stage starts from files.
"""

from __future__ import annotations

from collections.abc import Callable

from larkspur.llm import decontamination, near_duplicates, personal_data, quality, segmentation
from larkspur.llm.storage import stored
from larkspur.sources import read_table
from pyspark.sql import DataFrame, SparkSession

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two different segmentations of every document."""
    return segmentation.sample_encodings(docs, segmentation.read_model())


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("personal_data", redact_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
