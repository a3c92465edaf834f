"""Group documents whose SimHash fingerprints differ in at most three bits.

Fingerprints are compared by multi-index hashing. Each is cut into two segments of 32
bits. Of two that differ in three bits, one segment differs in one bit at most, so every
fingerprint is filed under both its segments, and looks up each segment together with
its ball, the segments one bit away. What it meets there is then compared in full. Of two
segments one bit apart only the one that has the bit asks, which halves the balls.

Where more than ``CROWDED`` fingerprints have one segment, as large groups of near copies
do, they are also told apart by the other half: it has two quarters, one of which differs in
one bit at most. That fixes 48 of 64 bits, so a fingerprint meets 65,536 others at the very
most, however large the table is. Equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.components import components
from larkspur.llm.storage import stored
from larkspur.operators.joins import broadcast_if_small
from larkspur.sources import read_table

WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
CROWDED = 1_000
HASHED_AT_ONCE = 50_000
TO_BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def fingerprint(text: str, words: int = WORDS) -> int:
    """The SimHash of all runs of ``words`` words, repeats included; A-Z count as a-z.

    A text with fewer words has one run, the whole text. Without words it is zero.
    """
    raw = np.frombuffer(text.encode().lower().translate(TO_BLANKS), "uint8")
    blank = raw == 32
    # One blank between words and none around them.
    line = raw[~(blank & np.concatenate([[True], blank[:-1]]))].tobytes().rstrip()
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, "uint8") == 32)
    runs = max(1, len(gaps) + 2 - words)
    starts = np.concatenate([[0], gaps + 1])[:runs]
    ends = np.concatenate([gaps, [len(line)]])[-runs:]
    ones = np.zeros(64, "int64")
    for at in range(0, runs, HASHED_AT_ONCE):
        places = zip(starts[at:at + HASHED_AT_ONCE].tolist(), ends[at:at + HASHED_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in places], "<u8")
        ones += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int32")
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of each text as a signed integer; a missing text counts as empty."""
    @F.pandas_udf("long")
    def make(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text) for text in texts], dtype="int64")

    return make(F.coalesce(text, F.lit("")))


def _bits(width: int) -> Column:
    return F.array(*[F.lit(1 << i).cast("long") for i in range(width)])


def _part(value: Column, width: int, number: int) -> Column:
    """``width`` bits of a fingerprint, counted from its lowest ones."""
    return F.shiftrightunsigned(value, width * number).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def close_pairs(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``a, b`` for all pairs of the distinct ``print`` values that differ in at most three bits."""
    def halves(keys) -> Column:
        """Filed or asked segments, with the half of the fingerprint that they leave out."""
        def half(side: int) -> Column:
            return F.transform(keys(_part(F.col("print"), 32, side)), lambda k: F.struct(
                (k * 2 + side).alias("segment"), _part(F.col("print"), 32, 1 - side).alias("rest")))
        return F.concat(half(0), half(1))

    def alone(segment: Column) -> Column:
        return F.array(segment)

    def with_ball(segment: Column) -> Column:
        held = F.filter(_bits(32), lambda bit: segment.bitwiseAND(bit) != 0)
        return F.concat(F.array(segment), F.transform(held, lambda bit: segment - bit))

    def quarters(keys) -> Column:
        def quarter(side: int) -> Column:
            return F.transform(keys(_part(F.col("rest"), 16, side)), lambda k: k * 2 + side)
        return F.concat(quarter(0), quarter(1))

    filed = prints.select("print", F.inline(halves(alone)))
    asked = prints.select("print", F.inline(halves(with_ball)))
    full = broadcast_if_small(filed.groupBy("segment").agg(F.count("*").alias("n")).where(F.col("n") > crowded)
                              .select("segment", F.lit(True).alias("full")))

    def told_apart(rows: DataFrame, keys) -> DataFrame:
        finer = F.when(F.col("full"), quarters(keys)).otherwise(F.array(F.lit(-1).cast("long")))
        return (rows.join(full, "segment", "left")
                .select("segment", F.explode(finer).alias("quarter"), "print"))

    one = told_apart(filed, alone).withColumnRenamed("print", "a")
    two = told_apart(asked, lambda quarter: F.concat(F.array(quarter), F.transform(
        _bits(16), lambda bit: quarter.bitwiseXOR(bit)))).withColumnRenamed("print", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # What is asked is many times larger than the files it comes from, by whose size Spark would broadcast it.
    return (one.join(two.hint("merge"), ["segment", "quarter"]).where(apart.between(1, MAX_BITS))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def near_copies(df: DataFrame, *, key: str = "doc_id", text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """``key, fingerprint, component_id`` for every row.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest key that
    a chain of links reaches, the row's own included; it is missing if all of them are.
    Missing texts, and all others without words, have fingerprint zero and are linked
    like any other.
    """
    rows = stored(df.select(F.col(key).alias("key"), fingerprint_of(F.col(text)).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("key").alias("least")), "distinct-fingerprints")
    linked = components(close_pairs(prints.select("print"), crowded)).withColumnRenamed("node", "print")
    grouped = prints.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = grouped.select("print", "component").join(least, "component").select("print", "component_id")
    return rows.join(groups, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and its group of near copies."""
    return near_copies(read_table(spark, data_dir, "documents"))
