"""Find nearest vectors with partitions learned from a neighbour graph.

On a sample of the vectors, the graph of nearest neighbours is cut into parts of
equal size with few edges between them. A small classifier learns which part a vector
belongs to. It places every vector of the table in its most probable part, and sends
each query to its several most probable parts, where all vectors are compared with it.

Equal vectors are searched once: of those at one distance only the ones with the
smallest ids can be among the nearest, so a vector that fills a third of the table
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.sources import read_table

SAMPLE_ROWS = 8_000
PARTS = 16
PROBES = 13
NEIGHBOURS = 10
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 20_000


def neighbour_graph(x: np.ndarray, degree: int = NEIGHBOURS) -> np.ndarray:
    """For each row of ``x`` the rows of its nearest other vectors."""
    norms = np.square(x).sum(1)
    graph = []
    for start in range(0, len(x), 200):
        far = norms - 2 * x[start:start + 200] @ x.T
        far[np.arange(len(far)), np.arange(start, start + len(far))] = np.inf
        graph.append(np.argpartition(far, min(degree, len(x) - 1) - 1, 1)[:, :degree])
    return np.concatenate(graph)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into parts of at most 1.1 times the mean size.

    Rows start in equal slices along repeated halvings of the space, then move to the
    part where most of their neighbours are, strongest wish first, while it has room.
    """
    part = np.zeros(len(x), "int64")
    for step in range(int(np.log2(parts))):
        halves = np.zeros(len(x), "int64")
        for own in range(2 ** step):
            rows = np.flatnonzero(part == own)
            centred = x[rows] - x[rows].mean(0) if len(rows) else x[rows]
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[rows[np.argsort(centred @ axis, kind="stable")[len(rows) // 2:]]] = 1
        part = part * 2 + halves
    room = int(np.ceil(1.1 * len(x) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), "int32")
        np.add.at(votes, (np.arange(len(x))[:, None], part[graph]), 1)
        np.add.at(votes, (graph, part[:, None]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable"):
            if gain[row] <= 0:
                break
            if size[best[row]] < room:
                size[part[row]] -= 1
                size[best[row]] += 1
                part[row], moved = best[row], moved + 1
        if not moved:
            break
    return part


class Router:
    """A softmax classifier from vectors to parts."""

    def __init__(self, x: np.ndarray, parts: int = PARTS, steps: int = 300):
        x = np.asarray(x, "float64")
        self.parts = parts = min(parts, 2 ** int(np.log2(max(1, len(x) // 50)))) if len(x) >= 50 else 1
        self.mean, self.scale = (x.mean(0), x.std() + 1e-12) if len(x) else (0.0, 1.0)
        if parts == 1:
            return
        x = self._prepare(x)
        own = balanced_parts(x[:, :-1], neighbour_graph(x[:, :-1]), parts)
        target = np.eye(parts)[own]
        self.weights = ahead = np.zeros((x.shape[1], parts))
        rate = 2 / np.linalg.eigvalsh(x.T @ x / len(x))[-1]
        for t in range(steps):
            after = ahead - rate * (x.T @ (self._softmax(x @ ahead) - target) / len(x) + 1e-5 * ahead)
            self.weights, ahead = after, after + t / (t + 3) * (after - self.weights)

    def _prepare(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x - self.mean) / self.scale, np.ones(len(x))]

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def route(self, x: np.ndarray, probes: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        if self.parts == 1:
            return np.zeros((len(x), 1), "int64")
        return np.argsort(-(self._prepare(x) @ self.weights), 1, kind="stable")[:, :probes]


def usable(vector: Column) -> Column:
    """Vectors with a length and only finite components."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) \
        & F.exists(vector, lambda v: v != 0)


def nearest(df: DataFrame, queries: Column, *, key: str = "vec_id", vector: str = "embedding",
            neighbours: int = NEIGHBOURS, parts: int = PARTS, probes: int = PROBES,
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id, rank, key, score`` of each query's nearest rows, nearest first.

    Rows for which ``queries`` holds are searched against all rows but those with
    their own key. ``score`` is the Euclidean distance in double precision; ties go to
    the smaller key. Vectors that are missing, zero or not finite take no part, nor do
    those without the most frequent length and rows without a key; rows that repeat a key and its vector count once. The router is
    fitted on at most ``sample_rows`` distinct vectors; every row is indexed.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("id"), queries.alias("asks"),
                     F.col(vector).cast("array<double>").alias("x")).where(usable(F.col("x")) & F.col("id").isNotNull())
    # A query's own row may be among them, hence one more than asked for.
    least = neighbours + 1
    ranked = rows.select("id", "x", F.xxhash64("x").alias("same")).distinct()
    alone = (ranked.groupBy("same", "x", F.pmod("id", F.lit(64)).alias("salt"))
             .agg(F.expr(f"slice(array_sort(collect_set(id)), 1, {least})").alias("ids"))
             .groupBy("same", "x").agg(F.expr(
                 f"slice(array_sort(flatten(collect_list(ids))), 1, {least})").alias("ids")))
    distinct = stored(alone, "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    distinct, rows = (part.where(F.size("x") == length["size"]) for part in (distinct, rows))
    sample = distinct.orderBy(F.xxhash64(F.lit("sample"), "same"), "same").select("x").limit(sample_rows).toPandas()
    router = Router(np.array(sample["x"].tolist(), "float64").reshape(len(sample), -1), parts)

    def place(batches: Iterator[pd.DataFrame], wanted: int) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = router.route(np.array(batch["x"].tolist(), "float64"), wanted)
                yield batch.assign(part=[p.tolist() for p in own])

    placed = stored(distinct.mapInPandas(
        lambda b: place(b, 1), "same long, x array<double>, ids array<long>, part array<int>")
        .withColumn("part", F.col("part")[0]), "placed-vectors")
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = stored(rows.where("asks").select("id", "x").distinct()
                   .mapInPandas(lambda b: place(b, probes), "id long, x array<double>, part array<int>"), "queries")
    # Blocks of vectors meet blocks of queries, so that no task holds a whole part of either.
    asking = F.lit(-(-asked.count() // BLOCK_QUERIES) or 1)
    index = (placed.join(F.broadcast(blocks), "part")
             .withColumn("block", F.pmod("same", F.col("blocks")).cast("int"))
             .withColumn("asking", F.explode(F.sequence(F.lit(0), asking - 1))))
    asked = (asked.select("id", "x", F.explode("part").alias("part")).join(F.broadcast(blocks), "part")
             .select("part", "id", "x", F.pmod(F.xxhash64("id"), asking).cast("int").alias("asking"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))

    def search(ask: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ask) and len(there):
            x, ids = np.array(there["x"].tolist()), there["ids"].tolist()
            for query, q in zip(ask["id"], ask["x"]):
                far = np.sqrt(np.square(x - q).sum(1))
                within = np.partition(far, least - 1)[least - 1] if len(far) > least else np.inf
                near = sorted((far[n], i) for n in np.flatnonzero(far <= within) for i in ids[n] if i != query)
                found += [(query, i, d) for d, i in near[:neighbours]]
        return pd.DataFrame(found, columns=["query_id", key, "score"])

    candidates = (asked.groupBy("part", "block", "asking").cogroup(index.groupBy("part", "block", "asking"))
                  .applyInPandas(search, f"query_id long, `{key}` long, score double"))
    return (candidates.groupBy("query_id", key).agg(F.min("score").alias("score"))
            .withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY query_id ORDER BY score, `{key}`)"))
            .where(F.col("rank") <= neighbours).select("query_id", "rank", key, "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding among all embeddings."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
