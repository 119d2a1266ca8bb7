"""Exact nearest neighbours by cosine, from matrix products of all queries with all vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskdesk.llm.common import checkpoint, python_ready

#: Queries that meet a part of the vectors together, and how many of them are multiplied at a time.
QUERY_BLOCK, COMPARED = 16_384, 256
#: Parts into which the vectors are dealt at least, and vectors of a part on average at most.
LEAST_PARTS, LARGEST_PART = 64, 50_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Columns (vec_id, vec) of the vectors that have a direction.

    Null vectors, zero vectors and those with a null or non-finite component are left out, and so are
    vectors of another length than most have.
    """
    sound = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = (vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vec"))
            .where(sound & F.exists("vec", lambda x: x != 0)))
    lengths = kept.groupBy(F.size("vec").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size("vec") == (lengths.length if lengths else 0))


def cosine(a: Column, b: Column) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Columns (node, vec, copies): each different vector once, with its smallest ids in order.

    Very common vectors are cut down before they are shuffled, since only that many ids are kept.
    """
    rank = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    return (vectors.withColumn("n", rank).where(F.col("n") <= copies)
            .groupBy("vec").agg(F.sort_array(F.collect_list("vec_id")).alias("copies"))
            .select(F.col("copies")[0].alias("node"), "vec", "copies"))


def _unit(vectors: pa.ChunkedArray) -> np.ndarray:
    block = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    block = block / np.abs(block).max(axis=1, keepdims=True)
    return block / np.linalg.norm(block, axis=1, keepdims=True)


def best_others(near: np.ndarray, nodes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the highest scores in each row; of equal ones, those with the smallest nodes."""
    if near.shape[1] <= count:
        return np.nonzero(near > -2)
    least = np.partition(near, -count, axis=1)[:, -count][:, None]
    chosen = near >= least
    for row in np.flatnonzero(chosen.sum(axis=1) > count):
        equal = np.flatnonzero(near[row] == least[row])
        spare = chosen[row].sum() - count
        chosen[row, equal[np.argsort(nodes[equal], kind="stable")[-spare:]]] = False
    return np.nonzero(chosen & (near > -2))


def search_all(queries: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """For each query (query, vec) that is a node itself: the nearest other nodes, as (query, node, score).

    Every query is compared with every node. Blocks of queries meet parts of the nodes, each pair
    of them as one matrix product, and the best of each part are ranked together.
    """
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    parts = max(LEAST_PARTS, -(-nodes.count() // LARGEST_PART))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = queries.select(dealt("query", blocks).alias("block"), numbers(parts).alias("part"), "query", "vec")
    offered = nodes.select(numbers(blocks).alias("block"), dealt("vec", parts).alias("part"), "node", "vec")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(left) and len(right):
            query, node, own, other = left["query"].to_numpy(), right["node"].to_numpy(), _unit(left["vec"]), _unit(right["vec"])
            for start in range(0, len(query), COMPARED):
                ids = query[start:start + COMPARED]
                near = (own[start:start + COMPARED] @ other.T).round(12)
                near[ids[:, None] == node] = -2
                row, column = best_others(near, node, count)
                found.append((ids[row], node[column], near[row, column]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query", "node", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return (asked.groupBy("block", "part").cogroup(offered.groupBy("block", "part")).applyInArrow(compare, "query long, node long, score double")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= count).drop("n"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The nearest vectors for each query row, by cosine in double precision, best first.

    vectors has columns vec_id and embedding. Every usable row is compared; a query is not its own neighbour.
    Equal scores go to the smaller vec_id. Rows with equal vectors are found together, so very common vectors are no burden;
    rows that repeat a vec_id count once for each different vector. Rows without an id take no part, nor do vectors
    without a direction (see usable_vectors). With fewer others than count, all are returned. Other columns are ignored.
    """
    python_ready()
    usable = checkpoint(usable_vectors(vectors).distinct())
    nodes = checkpoint(distinct_vectors(usable, count + 1))

    asked = checkpoint(usable.where(is_query).join(nodes.select("vec", F.col("node").alias("query")), "vec")
                       .select(F.col("vec_id").alias("query_id"), "query", F.col("vec").alias("own")))
    searched = checkpoint(asked.groupBy("query").agg(F.first("own").alias("vec")))
    near = search_all(searched, nodes.select("node", "vec"), count).select("query", "node")
    near = near.unionByName(searched.select("query", F.col("query").alias("node")))
    found = (asked.join(near, "query").join(nodes.select("node", "vec", "copies"), "node")
             .select("query_id", F.explode("copies").alias("vec_id"), cosine(F.col("own"), F.col("vec")).alias("score"))
             .where("vec_id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
