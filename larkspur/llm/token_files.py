"""Store token ids so that any short document can be read without its neighbours.

A token table is a Parquet table of blocks, so that it lies in any store Spark
reaches and its writes survive lost executors. A block holds documents in
ascending key order: their keys, where each one's bytes start (the offset index),
and the bytes themselves, each document compressed by itself. Documents this short
compress well only because they share a zstandard dictionary, trained on serialized
id arrays. Every block names its dictionary by hash, and the table keeps it.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.pieces import encode_texts, read_tokenizer
from larkspur.session import checkpoint_root, new_run_folder
from larkspur.sources import read_table

END_ID = 2
# Stands for a missing key inside the files.
NO_KEY = -2 ** 63
ROWS_AT_ONCE = 1_000
IDS = "<u4"
DICTIONARY_BYTES = 32 * 1024
TRAINING_DOCUMENTS = 500
BLOCK_BYTES = 4 * 1024 * 1024
BLOCK = ("part int, block int, keys array<long>, offsets array<long>, tokens long, "
         "dictionary string, payload binary")


def train_dictionary(df: DataFrame, model: str, text: str = "text") -> bytes:
    """A zstandard dictionary from the ids of at most 500 documents.

    It only affects the size of the files. Too few or too plain documents give no
    dictionary (no bytes), and blocks are then compressed without one.
    """
    some = df.select(F.substring(text, 1, 20_000).alias("text")).where("text != ''")
    texts = [row.text for row in some.limit(TRAINING_DOCUMENTS).collect()]
    try:
        samples = [ids[:8_000] for ids in encode_texts(model, texts)]
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


@functools.cache
def _codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return (zstandard.ZstdCompressor(level=3, dict_data=shared, write_dict_id=False),
            zstandard.ZstdDecompressor(dict_data=shared))


def write_tokens(df: DataFrame, model: str, folder: str, *, key: str = "doc_id",
                 text: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` and write the table to ``folder``.

    A missing text counts as empty. Keys must be integers; rows with equal keys lie
    next to each other, ordered by their bytes. Rows without a key come first.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dictionary = train_dictionary(df, model, text)
    name = hashlib.sha256(dictionary).hexdigest()
    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    steps = F.array(*[F.lit(i / parts) for i in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    bounds = rows.select(F.percentile_approx("key", steps)).first()[0] or []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = _codec(dictionary)[0].compress
        end = np.array([end_id], IDS).tobytes()
        for batch in batches:
            # Few texts at a time become Python strings.
            for some in (batch.slice(start, ROWS_AT_ONCE) for start in range(0, batch.num_rows, ROWS_AT_ONCE)):
                packed = [(len(ids) // 4 + 1, compress(ids + end))
                          for ids in encode_texts(model, some["text"].to_pylist())]
                part = np.searchsorted(bounds, some["key"].to_numpy()).astype("int32")
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(part), "key": some["key"], "tokens": pa.array([n for n, _ in packed], "int64"),
                    "data": pa.array([data for _, data in packed], "binary")})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, rows, size = None, 0, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if rows and (row.part != part or size >= BLOCK_BYTES):
                    yield _block(part, block, rows, name)
                    block = block + 1 if row.part == part else 0
                    rows, size = [], 0
                part = row.part
                rows.append(row)
                size += len(row.data)
        if rows:
            yield _block(part, block, rows, name)

    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary") \
        .write.parquet(f"{folder}/dictionaries")
    (rows.mapInArrow(encode, "part int, key long, tokens long, data binary")
     .repartition(parts, "part").sortWithinPartitions("part", "key", "data")
     .mapInPandas(pack, BLOCK).write.parquet(f"{folder}/blocks"))


def _block(part: int, block: int, rows: list, dictionary: str) -> pd.DataFrame:
    ends = np.cumsum([0, *(len(row.data) for row in rows)])
    return pd.DataFrame({
        "part": [part], "block": [block], "keys": [[row.key for row in rows]], "offsets": [ends],
        "tokens": [sum(row.tokens for row in rows)], "dictionary": [dictionary],
        "payload": [b"".join(row.data for row in rows)]})


def _dictionaries(spark: SparkSession, folder: str) -> dict[str, bytes]:
    """The table's dictionaries: one for each write, 32 KiB at most."""
    return {row.dictionary: bytes(row.content)
            for row in spark.read.parquet(f"{folder}/dictionaries").collect()}


def read_tokens(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """``part, block, key, before, ids`` of all documents, or of those with the given keys.

    ``ids`` are little-endian unsigned 32-bit integers; ``before`` counts the ids of
    the documents before it in its block. With ``keys``, only their own bytes are
    decompressed, and ``before`` is NULL.
    """
    dictionaries = _dictionaries(spark, folder)
    wanted = None if keys is None else set(keys)
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    if keys is not None:
        blocks = blocks.where(F.arrays_overlap("keys", F.array(*map(F.lit, keys)).cast("array<long>")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, found in _documents(batches, dictionaries, wanted):
            sizes = np.array([len(ids) // 4 for _, ids in found], "int64")
            yield pd.DataFrame({
                "part": row.part, "block": row.block, "key": [key for key, _ in found],
                "before": np.cumsum(sizes) - sizes if wanted is None else None,
                "ids": [ids for _, ids in found]})

    return (blocks.select("part", "block", "keys", "offsets", "dictionary", "payload")
            .mapInPandas(read, "part int, block int, key long, before long, ids binary")
            .withColumn("key", F.nullif("key", F.lit(NO_KEY))))


def _documents(batches: Iterator[pd.DataFrame], dictionaries: dict[str, bytes],
               wanted: set[int] | None = None) -> Iterator[tuple]:
    """Each block with the keys and ids of its documents, or of the wanted ones."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            decompress = _codec(dictionaries[row.dictionary])[1].decompress
            yield row, [(key, decompress(row.payload[start:end])) for key, start, end in
                        zip(row.keys, row.offsets, row.offsets[1:]) if wanted is None or key in wanted]


def token_index(spark: SparkSession, folder: str, *, key: str = "doc_id") -> DataFrame:
    """Where each document's ids start in the whole table, how many, and their checksum."""
    dictionaries = _dictionaries(spark, folder)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, found in _documents(batches, dictionaries):
            sizes = np.array([len(ids) // 4 for _, ids in found], "int64")
            yield pd.DataFrame({
                "part": row.part, "block": row.block, "key": [k for k, _ in found], "before": np.cumsum(sizes) - sizes,
                "n_tokens": sizes, "ids_crc32": [zlib.crc32(ids) for _, ids in found]})

    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", F.expr("sum(tokens) OVER (ORDER BY part) - tokens").alias("before_part"))
    starts = blocks.select("part", "block", "tokens").join(parts, "part").select("part", "block", (
        F.col("before_part") + F.expr("sum(tokens) OVER (PARTITION BY part ORDER BY block) - tokens")).alias("before_block"))
    documents = blocks.select("part", "block", "keys", "offsets", "dictionary", "payload").mapInPandas(
        measure, "part int, block int, key long, before long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["part", "block"]).select(
        F.nullif("key", F.lit(NO_KEY)).alias(key), (F.col("before_block") + F.col("before")).alias("start"),
        "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids as a token table in the shared folder, and index it from there."""
    folder = new_run_folder(checkpoint_root(spark), "document-tokens")
    write_tokens(read_table(spark, data_dir, "documents"), read_tokenizer("word_bpe_49k.json"), folder)
    return token_index(spark, folder)
