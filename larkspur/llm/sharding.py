"""Place rows into shards by a weighted hash tree of regions, racks and shards.

A row descends the tree from the root. At every node each child draws
``-ln(u) / weight``, with ``u`` hashed from the row's key and the child's name,
and the smallest draw wins; a child is thus chosen in proportion to its weight.
Another child's draw does not depend on a weight that changes, so a change moves
rows only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources import read_table

LEVELS = 3
SETTLED_SHARDS, SHARDS_PER_RACK, RACKS_PER_REGION = 24, 4, 3
BYTES_PER_ROW = 8


class Leaf(NamedTuple):
    """One shard: its place in the tree and its weight (capacity)."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def standard_tree(shards: int) -> list[Leaf]:
    """The first 24 shards fill racks of four and regions of three racks.

    Every later shard opens a region of its own: no older subtree changes its
    weight, so adding one takes rows only into itself.
    """
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    regions = SETTLED_SHARDS // per_region
    return [Leaf(s // per_region, s // SHARDS_PER_RACK, s) if s < SETTLED_SHARDS
            else Leaf(regions + s - SETTLED_SHARDS, s, s) for s in range(shards)]


def shard_of(key: Column, tree: Sequence[Leaf]) -> Column:
    """The shard of each key. NULL keys count as one key and share a shard."""
    if not tree or any(leaf.weight <= 0 for leaf in tree):
        raise ValueError("a tree needs shards, and every weight must be positive")
    children: dict[str, dict[str, float]] = {}
    for leaf in tree:
        node = ""
        for part in (leaf.region, leaf.rack, leaf.shard):
            below = children.setdefault(node, {})
            node = f"{node}/{part}"
            below[node] = below.get(node, 0.0) + leaf.weight
    nodes = F.create_map(*[column for node, below in children.items() for column in (
        F.lit(node), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight"))
                               for name, weight in below.items()]))])

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        even = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(even) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(LEVELS):
        node = F.array_min(F.transform(F.element_at(nodes, node), draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def number_in_shards(df: DataFrame, key: str, cells: int) -> DataFrame:
    """Add ``slot``, counting 0, 1, 2, ... within each ``shard``.

    A shard may hold a large part of all rows, so it is numbered in ``cells``
    hash cells: each cell by itself, after the rows of the cells before it.
    Rows with equal keys get their slots in an arbitrary order.
    """
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(F.lit("cell"), key), F.lit(cells)))
    before = (celled.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_cell", F.expr(
                  "sum(_n) OVER (PARTITION BY shard ORDER BY _cell) - _n").alias("_before")))
    within = celled.withColumn("_row", F.expr(
        f"row_number() OVER (PARTITION BY shard, _cell ORDER BY `{key}`)"))
    return (within.join(before, ["shard", "_cell"])
            .withColumn("slot", F.col("_before") + F.col("_row") - 1)
            .drop("_cell", "_row", "_before"))


def shard_rows(df: DataFrame, tree: Sequence[Leaf], grown: Sequence[Leaf] | None = None, *,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row with its size, text checksum, shard and slot.

    ``grown`` is a tree to compare with; ``grown_shard`` tells where the row
    would go (NULL without one). A missing text has the size and checksum of no
    text. Columns other than the key are not carried along; an empty table gives
    an empty result.
    """
    cells = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit(""))
    placed = df.select(
        F.col(key), (F.octet_length(body) + BYTES_PER_ROW).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col(key), tree).alias("shard"),
        (shard_of(F.col(key), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return number_in_shards(placed, key, cells).select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(df: DataFrame, tree: Sequence[Leaf], folder: str, *, key: str = "doc_id") -> None:
    """Write whole rows to ``folder``, one ``shard=<n>`` folder for each shard."""
    (df.withColumn("shard", shard_of(F.col(key), tree))
     .repartition("shard", F.pmod(F.xxhash64(key), F.lit(64)))
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards, and where a 25th shard would put them."""
    return shard_rows(read_table(spark, data_dir, "documents"), standard_tree(SETTLED_SHARDS),
                      standard_tree(SETTLED_SHARDS + 1))
