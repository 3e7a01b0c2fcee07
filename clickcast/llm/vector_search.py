"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample of vectors is cut into parts of equal size with
few neighbours apart, and a small network learns to tell a vector's part. It
files every vector under its most probable part and sends each query to its
several most probable ones, where exact distances rank the vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from clickcast.llm.tables import read_table, stored

SAMPLE_ROWS = 10_000     # vectors whose graph is cut and that train the network, at most
PARTS = 32
GRAPH_NEIGHBOURS = 10
HIDDEN_UNITS = 128
TARGET_RECALL = 0.95     # share of a sampled vector's neighbours in the parts it is sent to
BLOCK_ROWS = 10_000      # vectors or queries of a part that one task holds, on average
NEIGHBOURS = 10
QUERY_STEP = 100         # the report queries vectors whose id is divisible by it

Network = list[np.ndarray]


def nearest(vectors: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    """Indices of the ``count`` vectors with the largest dot product with each query, half the squared length taken off."""
    half = (vectors ** 2).sum(1) / 2
    found = [np.argpartition(half - some @ vectors.T, count - 1)[:, :count].copy()
             for some in np.array_split(queries, -(-len(queries) // 200))]
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node, of nearly equal sizes, with few edges between parts.

    Starts from halves along random directions and then moves nodes, largest
    gain first, to the part that most of their neighbours are in, as long as
    that part has room.
    """
    n, room = len(graph), -(-len(graph) * 21 // (20 * parts))
    rng, part, pieces = np.random.default_rng(6), np.zeros(n, np.int64), [np.arange(n)]
    while len(pieces) < parts:
        pieces.sort(key=len)
        largest = pieces.pop()
        a, b = vectors[rng.choice(largest, 2)]
        largest = largest[np.argsort(vectors[largest] @ (a - b), kind="stable")]
        pieces += [largest[:len(largest) // 2], largest[len(largest) // 2:]]
    for k, piece in enumerate(pieces):
        part[piece] = k
    size = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        near = np.zeros((n, parts), np.int32)
        np.add.at(near, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(near, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        gain = near.max(1) - near[np.arange(n), part]
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            to = near[i].argmax()
            if size[to] < room:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
    return part


def part_probabilities(network: Network, vectors: np.ndarray) -> np.ndarray:
    inner, inner_bias, outer, outer_bias = network
    scores = np.maximum(vectors.astype(np.float32) @ inner + inner_bias, 0) @ outer + outer_bias
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def fit_network(vectors: np.ndarray, wanted: np.ndarray, steps: int = 1500) -> Network:
    """One hidden layer, trained by Adam towards the share of each vector's neighbours in each part."""
    rng = np.random.default_rng(7)
    scale = 1 / (np.sqrt((vectors ** 2).sum(1).mean()) + 1e-12)
    shapes = [(vectors.shape[1], HIDDEN_UNITS), (1, HIDDEN_UNITS), (HIDDEN_UNITS, wanted.shape[1]), (1, wanted.shape[1])]
    network = [(rng.standard_normal(s) * (s[0] > 1) * k).astype(np.float32) for s, k in zip(shapes, (scale, 0, 0.1, 0))]
    mean, square = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(vectors), 256)
        x = vectors[rows].astype(np.float32)
        inner = np.maximum(x @ network[0] + network[1], 0)
        error = (part_probabilities(network, x) - wanted[rows]) / len(rows)
        back = (error @ network[2].T) * (inner > 0)
        for k, slope in enumerate((x.T @ back, back.sum(0, keepdims=True), inner.T @ error, error.sum(0, keepdims=True))):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope ** 2
            rate = 0.01 * (scale if k == 0 else 1) * (1 - step / (steps + 1))
            network[k] -= (rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-9)).astype("f4")
    return network


def fit_partition(vectors: np.ndarray, parts: int = PARTS) -> tuple[Network, int]:
    """The network, and how many parts a query must visit to meet TARGET_RECALL of its neighbours.

    The number comes from the tenth of the vectors that the network didn't see.
    """
    count = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    graph = nearest(vectors, vectors, count + 1)
    part = balanced_parts(graph, vectors, parts)
    wanted = np.zeros((len(vectors), parts), np.float32)
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), count + 1), part[graph].ravel()), 1 / (count + 1))
    unseen = np.arange(len(vectors)) % 10 == 9
    network = fit_network(vectors[~unseen], wanted[~unseen])
    likely = part_probabilities(network, vectors)
    filed = likely.argmax(1)
    rank = (-likely[unseen]).argsort(1, kind="stable").argsort(1)
    needed = np.take_along_axis(rank, filed[graph[unseen]], 1).ravel() + 1
    return network, int(np.quantile(needed, TARGET_RECALL, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _nearest_in_block(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The nearest rows of a block to each query, by exact distance; of equal ones the smaller id comes first."""
    found = []
    if len(rows) and len(queries):
        rows = rows.sort_values("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
        squares = (vectors ** 2).sum(1)
        for query_id, query in zip(queries["query_id"], queries["vector"]):
            query = query.astype(np.float64)
            rough = squares - 2 * (vectors @ query)
            rough[ids == query_id] = np.inf
            count = min(NEIGHBOURS, len(rows))
            slack = 1e-9 * (query @ query + squares.max())
            close = np.flatnonzero((rough <= np.partition(rough, count - 1)[count - 1] + slack) & np.isfinite(rough))
            distance = np.sqrt(((vectors[close] - query) ** 2).sum(1))
            first = np.argsort(distance, kind="stable")[:NEIGHBOURS]
            found += zip([query_id] * len(first), ids[close[first]], distance[first])
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest ``vectors`` found for each of ``queries`` (both vec_id, vector).

    ``score`` is the Euclidean distance. Vectors that are null, zero, hold a
    null or non-finite component, or have another length than most take no
    part; a query never finds its own id, and of queries with equal ids one
    counts. Parts are dealt into blocks of rows and of queries, so frequent
    vectors never meet in one task.
    """
    vectors, queries = (df.select(F.col("vec_id").cast("long").alias("vec_id"),
                                  F.col("vector").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
                        for df in (vectors, queries))
    common = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (df.where(F.size("vector") == common["n"]) for df in (vectors, queries))
    ids = vectors.select("vec_id").distinct().orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
    drawn = (vectors.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector"))
             .toArrow().sort_by("vec_id")["vector"].combine_chunks())
    network, visits = (fit_partition(_matrix(drawn)) if len(drawn) > PARTS * GRAPH_NEIGHBOURS else (None, 1))

    def parts_of(count: int) -> Column:
        @F.arrow_udf(ArrayType(IntegerType()))
        def parts(column: pa.Array) -> pa.Array:
            order = np.zeros((len(column), 1), np.int32)  # few vectors are one part
            if network and len(column):
                order = (-part_probabilities(network, _matrix(column))).argsort(1, kind="stable")[:, :count]
            return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))
        return parts("vector")

    filed = stored(vectors.withColumn("part", parts_of(1)[0]), "vectors")
    sent = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
                  .select(F.col("vec_id").alias("query_id"), "vector", F.explode(parts_of(visits)).alias("part")), "queries")
    blocks = {name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
              for name, df in (("row_blocks", filed), ("query_blocks", sent))}
    sizes = F.broadcast(blocks["row_blocks"].join(blocks["query_blocks"], "part"))  # a row for each part
    deal = "explode(sequence(0, {} - 1)) AS {}"
    filed = (filed.join(sizes, "part").withColumn("row_block", F.pmod(F.xxhash64("vec_id", "vector"), F.col("row_blocks")))
             .selectExpr("*", deal.format("query_blocks", "query_block")))
    sent = (sent.join(sizes, "part").withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.col("query_blocks")))
            .selectExpr("*", deal.format("row_blocks", "row_block")))
    keys = [F.col(k).cast("long").alias(k) for k in ("part", "row_block", "query_block")]
    found = (filed.select("vec_id", "vector", *keys).groupBy("part", "row_block", "query_block")
             .cogroup(sent.select("query_id", "vector", *keys).groupBy("part", "row_block", "query_block"))
             .applyInPandas(_nearest_in_block, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every hundredth embedding, searched among all others."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
