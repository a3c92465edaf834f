"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Shingles are ordered by their hash, and the order is cut into fragments. Each fragment
is counted by itself: a task sees all documents' shingles in its range, drops those that
only one document has, and returns the rest with the number of documents that share
them. A document needs three quarters of its shingles shared to have any partner; most
end here, and the others' overlaps depend on the returned shingles alone.

Two linked documents share one of their rarest shingles (each has only a quarter to
spare), so only documents that do are compared. Most gather in clusters around a document
that stands for many of their shingles, and a task compares all documents of a cluster.
Where a shingle still has documents that are neither connected nor compared by then, all its
documents gather once more, in blocks that a task can hold. Documents with equal sets are
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.components import components
from larkspur.llm.storage import stored
from larkspur.sources import read_table

WORDS = 5
PERCENT = 75
TURNS = 3
CLUSTER = 2048
COLUMNS = 4096
SLICE_CHARACTERS = 4_000_000
SLICE_DOCUMENTS = 2 ** 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; A-Z count as a-z.

    A text with fewer words has one shingle, the whole text; one without words has none.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").encode().lower().split()], "uint64")
    n = max(1, len(hashes) - words + 1) if len(hashes) else 0
    runs = np.full(n, len(hashes) if len(hashes) < words else words, "uint64")
    for k in range(min(words, len(hashes))):
        runs = (runs ^ hashes[k:k + n]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def least_shared(size: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Shingles that a set must share with any set it is linked to."""
    return -(-size * percent // 100)


def _pack(hashes: np.ndarray) -> bytes:
    """The lower six bytes of each number."""
    return hashes.astype("<u8").view("uint8").reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), "uint8")
    whole[:, :6] = np.frombuffer(data, "uint8").reshape(-1, 6)
    return whole.view("<u8").ravel()


def _fragments(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Cut each slice of documents by hash range: its shingles, and the documents they are of.

    A first row with a negative fragment lists the slice's documents: the hash of each
    one's set, and its size, key, whether the key is missing, and digest. Within a
    fragment, shingles are told apart by the 48 bits after those that name it.
    """
    task, serial = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = np.cumsum([len(t or "") for t in batch["text"]]) // SLICE_CHARACTERS
        # A slice numbers its documents in 16 bits.
        for _, own in batch.groupby([ends, np.arange(len(batch)) // SLICE_DOCUMENTS], sort=True):
            sets = [shingles(text) for text in own["text"]]
            sizes = np.array([len(s) for s in sets])
            head = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], "uint64")
            every = np.concatenate(sets)
            del sets
            order = np.argsort(every, kind="stable")
            every, owner = every[order], np.repeat(np.arange(len(sizes), dtype="uint16"), sizes)[order]
            cuts = np.searchsorted(every >> np.uint64(64 - bits), np.arange(1, 2 ** bits))
            every = (every << np.uint64(bits)) >> np.uint64(16)
            name = (task << 24) + serial
            serial += 1
            about = np.stack([sizes, *(own[c].to_numpy("int64") for c in ("key", "nameless", "digest"))])
            parts = [(-1 - name, head.tobytes(), about.astype("int64").tobytes(), None)]
            parts += [(n, _pack(h), o.tobytes(), None) for n, (h, o) in
                      enumerate(zip(np.split(every, cuts), np.split(owner, cuts))) if len(h)]
            yield pd.DataFrame(parts, columns=["fragment", "hashes", "owners", "shared_by"]).assign(slice=name)


def _count_fragment(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one hash range, the shingles that several documents have, with their number."""
    if rows["fragment"].iloc[0] < 0:
        return rows
    each = [_unpack(h) for h in rows["hashes"]]
    _, place, count = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
    count = np.split(np.minimum(count, 65_535).astype("uint16")[place], np.cumsum([len(h) for h in each])[:-1])
    kept = [(_pack(h[n > 1]), np.frombuffer(o, "uint16")[n > 1].tobytes(), n[n > 1].tobytes())
            for h, o, n in zip(each, rows["owners"], count)]
    rows[["hashes", "owners", "shared_by"]] = pd.DataFrame(kept, index=rows.index)
    return rows


def _gather_slice(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A row for each document of a slice. Those with enough shared shingles keep them,
    rarest first, and ``reach`` tells how many of them a partner must share one of."""
    listed = rows["fragment"] < 0
    head, rest = rows[listed].iloc[0], rows[~listed]
    sizes, keys, nameless, digests = np.frombuffer(head["owners"], "int64").reshape(4, -1)
    # Rows are numbered here, since keys may be missing or repeat; a slice has fewer than 65,536.
    ids = (head["slice"] << 16) + np.arange(len(sizes))
    every = _unpack(b"".join(rest["hashes"])).view("int64") | (
        np.repeat(rest["fragment"].to_numpy("int64"), rest["owners"].map(len) // 2) << 48)
    owner, count = (np.frombuffer(b"".join(rest[c]), "uint16") for c in ("owners", "shared_by"))
    shared = np.bincount(owner, minlength=len(ids))
    reach = np.where(sizes > 0, shared - least_shared(sizes, percent) + 1, 0)
    order = np.lexsort((every, count, owner))
    own = np.split(every[order], np.cumsum(shared)[:-1])
    return pd.DataFrame({
        "id": ids, "key": keys, "nameless": nameless > 0, "digest": digests, "size": sizes, "same": np.frombuffer(head["hashes"], "int64"),
        "reach": np.maximum(reach, 0), "shared": [s if r > 0 else None for s, r in zip(own, reach)]})


def _could_link(one: Column, two: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(one, two) >= percent * F.greatest(one, two)


def _compare_all(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect what is linked among some documents, after comparing all of them.

    Overlaps are counted for one range of the shingles' order after another, and summed.
    """
    n, sizes = len(rows), rows["size"].to_numpy("int64")
    every = np.concatenate(rows["shared"].to_list())
    owner = np.repeat(np.arange(n), rows["shared"].map(len))
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.r_[True, every[1:] != every[:-1]]
    several = ~(new & np.r_[new[1:], True])
    column, owner = np.cumsum(new[several]) - 1, owner[several]
    overlap = np.zeros((n, n), "float32")
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        start, end = np.searchsorted(column, [low, low + COLUMNS])
        has = np.zeros((n, int(column[end - 1]) - low + 1), "float32")
        has[owner[start:end], column[start:end] - low] = 1
        overlap += has @ has.T
    # A few rows at a time, since whole numbers take more memory than the overlaps.
    few = [slice(i, i + 128) for i in range(0, n, 128)]
    linked = [(100 + percent) * overlap[i].astype("int64") >= percent * (sizes[i, None] + sizes) for i in few]
    del overlap
    first, before = np.arange(n), None
    while before is None or (first != before).any():
        before, first = first, np.minimum(first, np.concatenate([np.where(own, first, n).min(1) for own in linked]))
        first = first[first]
    ids = rows["id"].to_numpy("int64")
    return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(n)]


def _judge(together: DataFrame, by: list[str], sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` among the documents ``id`` of ``together`` that have equal values in ``by``."""
    return together.join(sets.select("id", "size", "shared"), "id").groupBy(by).applyInPandas(
        lambda rows: _compare_all(rows, percent), "a long, b long")


def _open_shingles(rare: DataFrame, known: DataFrame | None) -> DataFrame:
    """The rare shingles of documents that were not all connected or compared with each other.

    ``teams`` lists what a document belongs to: its group first, then its clusters.
    """
    own = rare.withColumn("teams", F.array("id")) if known is None else rare.join(known, "id", "left").withColumn(
        "teams", F.coalesce("teams", F.array("id")))
    ends = [f(F.element_at("teams", n)) for n in (1, -1) for f in (F.min, F.max)]
    several = own.groupBy("shingle").agg(*(e.alias(f"end{n}") for n, e in enumerate(ends))).where(
        "end0 < end1 AND end2 < end3")
    return stored(own.join(several.select("shingle"), "shingle"), "open-shingles")


def _clusters(shingles: DataFrame, turn: int, percent: int) -> DataFrame:
    """``id, cluster`` of documents that gather around one that stands for most of their shingles.

    A cluster has about ``CLUSTER`` documents at most; more are dealt out anew every turn.
    Its number is negative and tells the turn, so that it differs from all groups and other clusters.
    """
    hubs = shingles.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "size")).alias("hub"))
    votes = shingles.join(hubs, "shingle").where(_could_link(F.col("size"), F.col("hub.size"), percent)).groupBy(
        "id", F.col("hub.id").alias("hub")).count()
    chosen = votes.groupBy("id").agg(F.max(F.struct("count", "hub")).getField("hub").alias("hub"))
    # A document that others chose stays with them.
    settled = chosen.select("id", (F.col("id") == F.col("hub")).alias("stays"), "hub").union(
        chosen.where("id <> hub").select("hub", F.lit(True), "hub")).groupBy("id").agg(
        F.max(F.struct("stays", F.when(F.col("stays"), F.col("id")).otherwise(F.col("hub")).alias("hub"))).getField("hub").alias("hub"))
    around, dealt = Window.partitionBy("hub"), Window.partitionBy("hub", "deal")
    return (settled.withColumn("deal", F.pmod(F.xxhash64("id", F.lit(turn)), F.ceil(F.count("*").over(around) / CLUSTER)))
            .select("id", (-1 - turn - TURNS * F.min("id").over(dealt)).alias("cluster"), F.count("*").over(dealt).alias("members"))
            .where("members > 1").drop("members"))


def _gatherings(shingles: DataFrame) -> DataFrame:
    """``id, hub, one, two``: documents with equal ``hub, one, two`` are to be compared.

    All documents of a shingle gather around the same one of them, the hub, and those with
    several hubs take part in several gatherings. The members of a gathering's largest team
    need no comparison with each other. They and the others are dealt into blocks, and each
    block of the others meets every block, so a comparison has about ``CLUSTER`` documents at most.
    """
    hubs = shingles.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("id"), "id")).getField("id").alias("hub"))
    own = stored(shingles.join(hubs, "shingle").groupBy("hub", "id").agg(F.first("teams").alias("teams")), "gatherings")
    teams = own.select("hub", F.explode("teams").alias("team")).groupBy("hub", "team").count()
    sizes = teams.groupBy("hub").agg(F.max(F.struct("count", "team")).alias("largest")).join(
        own.groupBy("hub").agg(F.count("*").alias("all")), "hub").where("largest.count < all")
    blocks = (F.ceil(n * 2 / CLUSTER) for n in (F.col("all") - F.col("largest.count"), F.col("largest.count")))
    others, inside = (n.cast("int") for n in blocks)
    dealt = own.join(sizes.select("hub", "largest.team", others.alias("others"), inside.alias("inside")), "hub").withColumn(
        "block", F.when(F.array_contains("teams", F.col("team")), F.col("others") + F.pmod(F.xxhash64("id"), "inside"))
        .otherwise(F.pmod(F.xxhash64("id"), "others")))
    last = F.when(F.col("block") < F.col("others"), F.col("others") + F.col("inside")).otherwise(F.col("others")) - 1
    return dealt.withColumn("met", F.explode(F.sequence(F.lit(0), last.cast("int")))).where("met <> block").select(
        "id", "hub", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("two"))


def _connected(sets: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of all linked documents among ``id, size, reach, shared``, if listed in ``firsts``."""
    rare = stored(sets.select("id", "size", F.slice("shared", 1, F.col("reach")).alias("rarest"))
                  .join(firsts, "id", "left_semi").select("id", "size", F.explode("rarest").alias("shingle")),
                  "rare-shingles")
    shingles = _open_shingles(rare, None)
    clusters, links = None, None
    for turn in range(TURNS):
        own = stored(_clusters(shingles, turn, percent), "clusters")
        found = _judge(own, ["cluster"], sets, percent)
        clusters, links = (own, found) if turn == 0 else (clusters.union(own), links.union(found))
        teams = clusters.groupBy("id").agg(F.collect_list("cluster").alias("teams"))
        if turn + 1 < TURNS:
            shingles = _open_shingles(rare, teams)
            if shingles.groupBy("shingle").count().where(F.col("count") > CLUSTER).isEmpty():
                break
    linked = components(links)
    shingles = _open_shingles(rare, teams.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.concat(F.array(F.coalesce("component", "id")), "teams").alias("teams")))
    found = stored(_judge(_gatherings(shingles), ["hub", "one", "two"], sets, percent), "remaining-links")
    return linked if found.isEmpty() else components(found.union(linked.toDF("a", "b")))


def _identified(key: str, text: str) -> list[Column]:
    """What tells rows apart: whether the key is missing, the key without NULLs, and a digest of the text."""
    missing = F.col(key).isNull()
    return [missing.alias("nameless"), F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("key"),
            F.xxhash64(F.col(text), F.col(text).isNull()).alias("digest")]


def _groups(df: DataFrame, key: str, text: str, percent: int) -> tuple[DataFrame, DataFrame]:
    """All rows, and all distinct sets with the ``best`` row of their group: the one with the smallest key."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(4, (4 * parts - 1).bit_length())
    layout = "fragment long, slice long, hashes binary, owners binary, shared_by binary"
    sets = stored(
        df.select(*_identified(key, text), F.col(text).alias("text"))
        .mapInPandas(lambda batches: _fragments(batches, bits), layout)
        .groupBy("fragment").applyInPandas(_count_fragment, layout)
        .groupBy("slice").applyInPandas(lambda rows: _gather_slice(rows, percent),
                                        "id long, key long, nameless boolean, digest long, size long, same long, "
                                        "reach int, shared array<long>"),
        "shingle-sets")

    classes = sets.where("size > 0").groupBy("same", "size").agg(
        F.min("id").alias("first"), F.max("reach").alias("reach"),
        F.min(F.struct("nameless", "key", "digest")).alias("best"))
    linked = _connected(sets.where("reach > 0").select("id", "size", "reach", "shared"),
                        classes.where("reach > 0").select(F.col("first").alias("id")), percent)
    classes = stored(classes.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        "same", "size", "best", F.coalesce("component", "first").alias("group")), "equal-sets")
    best = classes.groupBy("group").agg(F.min("best").alias("best"))
    return (sets.select("key", "nameless", "digest", "same", "size"),
            classes.drop("best").join(best, "group").select("same", "size", "best"))


def near_duplicates(df: DataFrame, *, key: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest key that a chain of links reaches, the row's own
    included; it is missing if all of them are. Texts without words are linked with
    nothing. Keys must be integers or missing; every row is a document of its own.
    """
    rows, sets = _groups(df, key, text, percent)
    own = F.when(~F.col("nameless"), F.col("key"))
    return rows.join(sets, ["same", "size"], "left").select(
        own.alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("best").isNull(), own).when(~F.col("best.nameless"), F.col("best.key")).alias("component_id"))


def keep_one_of_each(df: DataFrame, *, key: str = "doc_id", text: str = "text",
                     percent: int = PERCENT) -> DataFrame:
    """One row of ``df`` for each group of near-duplicates: one with the group's smallest key.

    Rows without words stay; those that repeat a key stay once.
    """
    rows, sets = _groups(df, key, text, percent)
    identity = ["nameless", "key", "digest"]
    first = sets.select("best.*", F.lit(False).alias("wordless")).union(
        rows.where("size = 0").select(*identity, F.lit(True))).distinct().select(
        F.struct(*identity).alias("_row"), (F.col("wordless") & F.col("nameless")).alias("_every"))
    copies = Window.partitionBy("_row").orderBy("_row")
    return (df.withColumn("_row", F.struct(*_identified(key, text))).join(first, "_row")
            .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1 OR _every").select(df.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
