"""Fixtures of the corpus operators: the tokenizer folder and small documents."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, numbered from 0, with a few columns besides."""
    def make(texts: list[str | None]):
        return spark.createDataFrame(
            [(i, t, None, "web", 0) for i, t in enumerate(texts)],
            "doc_id long, text string, lang string, source string, n_chars long")
    return make
