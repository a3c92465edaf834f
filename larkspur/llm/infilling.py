"""Rearrange documents so that a model learns to fill in a missing middle.

A document is a piece table: a list of descriptors (a start and an end) over an
immutable text. Cutting splits descriptors, a form of rearrangement permutes them, and
the inverse permutation gives the document back. No text is copied until the result is
written out; checksums read the pieces one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources import read_table

# What stands before the prefix, the middle and the suffix.
SENTINELS = ("<P>", "<M>", "<S>")
# The order of prefix (0), middle (1) and suffix (2) in each form.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
ARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1
HASHED_AT_ONCE = 1_000_000


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` of one of the table's buffers."""

    buffer: str
    start: int
    end: int


class PieceTable(NamedTuple):
    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, *texts: str) -> PieceTable:
        return cls(tuple(Piece(text, 0, len(text)) for text in texts))

    def cut(self, *places: int) -> PieceTable:
        """Split the descriptors at ascending places of the document, into one piece more than places."""
        left, done = list(self.pieces), []
        passed = 0
        for place in places:
            buffer, start, end = left.pop(0)
            middle = start + place - passed
            done.append(Piece(buffer, start, middle))
            left.insert(0, Piece(buffer, middle, end))
            passed = place
        return PieceTable((*done, *left))

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(tuple(self.pieces[i] for i in order))

    def restored(self, order: tuple[int, ...]) -> PieceTable:
        """Undo ``arranged`` with the same order."""
        return self.arranged(tuple(order.index(i) for i in range(len(order))))

    def marked(self, sentinels: tuple[str, ...]) -> PieceTable:
        """A sentinel before each piece."""
        return PieceTable(tuple(p for mark, piece in zip(PieceTable.of(*sentinels).pieces, self.pieces)
                                for p in (mark, piece)))

    def text(self) -> str:
        return "".join([buffer[start:end] for buffer, start, end in self.pieces])

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for buffer, start, end in self.pieces:
            for at in range(start, end, HASHED_AT_ONCE):
                digest.update(buffer[at:min(end, at + HASHED_AT_ONCE)].encode())
        return digest.hexdigest()


def draws(key: str, seed: int = SEED) -> list[int]:
    """Four numbers below 2 ** 32 that only the key and the seed decide."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(key: str, text: str, seed: int = SEED) -> tuple[str, int | None, int | None, PieceTable]:
    """The form, the lengths of prefix and middle, and the rearranged document."""
    one, two, whether, which = draws(key, seed)
    if not text or whether % 100 >= ARRANGED_PERCENT or any(mark in text for mark in SENTINELS):
        return PLAIN, None, None, PieceTable.of(text)
    form = "spm" if which % 100 < SUFFIX_FIRST_PERCENT else "psm"
    first, last = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    order = FORMS[form]
    table = PieceTable.of(text).cut(first, last).arranged(order)
    return form, first, last - first, table.marked(tuple(SENTINELS[i] for i in order))


def restore(output: str, form: str) -> PieceTable:
    """The original document, as pieces of a rearranged one."""
    if form == PLAIN:
        return PieceTable.of(output)
    order = FORMS[form]
    marks = [SENTINELS[i] for i in order]
    starts = [output.index(mark) for mark in marks]
    ends = [*starts[1:], len(output)]
    return PieceTable(tuple(Piece(output, start + len(mark), end)
                            for start, end, mark in zip(starts, ends, marks))).restored(order)


def infilling(key: Column, text: Column, seed: int = SEED) -> Column:
    """A struct of ``n, form, prefix_chars, middle_chars, output`` for each document.

    ``output`` is the text to train on, with sentinels before its parts; ``n`` counts
    the characters of the original. A document stays as it is (form ``plain``) if it is
    missing, empty or holds a sentinel, and one in ten others does too. The cuts depend
    on the key and the seed alone; documents without a key share one draw.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def make(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, texts in batches:
            rows = [(len(t), *rearrange(k, t, seed)) for k, t in zip(keys, texts)]
            made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            made["output"] = [table.text() for table in made["output"]]
            yield made.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return make(F.coalesce(key.cast("string"), F.lit("")), F.coalesce(text, F.lit("")))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of each rearranged document."""
    @F.pandas_udf("string")
    def make(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for outputs, forms in batches:
            yield pd.Series([restore(o, f).text() for o, f in zip(outputs, forms)], dtype="object")

    return make(output, form)


def restored_sha256(output: Column, form: Column) -> Column:
    """The checksum of each original text, read from the pieces of the rearranged one."""
    @F.pandas_udf("string")
    def make(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for outputs, forms in batches:
            yield pd.Series([restore(o, f).sha256() for o, f in zip(outputs, forms)], dtype="object")

    return make(output, form)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with checksums of the result and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents")
    made = docs.select("doc_id", infilling(F.col("doc_id"), F.col("text")).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       restored_sha256(F.col("output"), F.col("form")).alias("restored_sha256"))
