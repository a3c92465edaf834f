"""Count the tokens of texts with a transducer that is compiled from a tokenizer.

The transducer reads a text character by character. Its state is the word read so
far (white space, then letters or marks). The transition that ends a word is annotated
with the number of tokens that the word gives; it is compiled from the tokenizer
when it is first taken, and a bounded number of them is kept.

A long text is cut into chunks at fixed places. Each chunk gives a map from the
word that is open before it to the tokens emitted and the word open after it.
These maps compose associatively, so chunks are read independently and composed
in pairs, pairs of pairs, and so on.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.pieces import PieceMemory, cut, in_portions, read_tokenizer
from larkspur.sources import read_table

CHUNK = 16_384
TOKEN_LIMIT = 512


class ChunkMap(NamedTuple):
    """What a chunk does to the word open before it.

    ``first`` continues that word; ``emitted`` counts the tokens of the words that
    begin and end inside the chunk; ``last`` stays open. A chunk that ends no word
    has only ``first``, and ``emitted`` is None.
    """

    first: str
    emitted: int | None
    last: str


class Transducer:
    def __init__(self, model: str):
        self.words = PieceMemory(model, len)

    def chunk_maps(self, chunks: list[str]) -> list[ChunkMap]:
        words = [cut(chunk) for chunk in chunks]
        emits = self.words.learn({word for own in words for word in own[1:-1]})
        return [ChunkMap(own[0], sum([emits[word] for word in own[1:-1]]), own[-1])
                if len(own) > 1 else ChunkMap("".join(own), None, "") for own in words]

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read one after the other."""
        between = cut((a.first if a.emitted is None else a.last) + b.first)
        first = a.first if a.emitted is not None else between.pop(0) if between else ""
        last = b.last if b.emitted is not None else between.pop() if between else None
        if last is None:
            return ChunkMap(first, a.emitted, "")
        return ChunkMap(first, (a.emitted or 0) + (b.emitted or 0) + self.count_words(between), last)

    def count_words(self, words: list[str]) -> int:
        emits = self.words.learn(words)
        return sum(emits[word] for word in words)

    def count(self, texts: list[str], chunk: int = CHUNK) -> list[int]:
        """The number of tokens of each text."""
        chunks = [[text[i:i + chunk] for i in range(0, len(text), chunk)] or [""] for text in texts]
        maps = iter(self.chunk_maps([part for own in chunks for part in own]))
        whole = []
        for own in chunks:
            level = [next(maps) for _ in own]
            while len(level) > 1:
                pairs = [self.compose(a, b) for a, b in zip(level[::2], level[1::2])]
                level = pairs + level[len(pairs) * 2:]
            whole.append(level[0])
        ends = self.words.learn({word for m in whole for word in (m.first, m.last)})
        return [ends[m.first] + (m.emitted or 0) + ends[m.last] for m in whole]


@functools.cache
def transducer(model: str) -> Transducer:
    return Transducer(model)


def token_count(text: Column, model: str) -> Column:
    """Tokens of each text under the tokenizer whose JSON is ``model``.

    No begin, end or padding tokens are added; special strings inside a text count
    as the tokenizer treats them by default. A missing or empty text has none.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = transducer(model)
        for texts in batches:
            yield pd.Series([n for some in in_portions(texts) for n in reader.count(some)],
                            dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(df: DataFrame, model: str, *, key: str = "doc_id", text: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``key, n_bytes, n_tokens, over_limit`` for every row; repeated rows stay repeated."""
    counted = df.select(F.col(key), F.octet_length(F.coalesce(F.col(text), F.lit("")))
                        .cast("long").alias("n_bytes"), token_count(F.col(text), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the byte-level BPE, and which exceed 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))
