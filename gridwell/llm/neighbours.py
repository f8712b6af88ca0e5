"""Nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is assigned to a leaf. A search visits leaves
best bin first, from a priority queue over the tree's nodes. How many leaves it visits is widened
until calibration queries, searched exhaustively over all vectors, reach the wanted recall.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.llm.common import staged
from gridwell.sources.tables import read_table

SAMPLE, LEAF, BRANCH = 20_000, 100, 8
CALIBRATION_QUERIES, RECALL = 200, 0.97
#: Rows of a leaf, and queries that visit it, that one task compares at once.
BLOCK = 20_000


@dataclass
class Tree:
    """Centres of all nodes; a node has either children or the number of its leaf."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]
    reach: float  # largest norm, which turns inner products into distances

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with a further component that gives all of them the same norm."""
        rest = np.sqrt(np.maximum(self.reach**2 - (vectors**2).sum(1), 0))
        return np.hstack([vectors, rest[:, None]])

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        lifted, at = self.lift(vectors), np.zeros(len(vectors), int)
        for node, children in enumerate(self.children):  # parents come before their children
            if children and len(rows := np.flatnonzero(at == node)):
                at[rows] = np.array(children)[_nearest(lifted[rows], self.centres[children])]
        return np.array(self.leaf)[at]

    def visit(self, query: np.ndarray, wanted: int, rows: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``wanted`` leaves, best bin first, and more until they hold ``least`` of the ``rows``."""
        distance = ((self.centres - np.append(query, 0.0)) ** 2).sum(1)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < wanted or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(self.leaf[node])
                held += 0 if rows is None else int(rows[self.leaf[node]])
            for child in self.children[node]:
                heapq.heappush(queue, (distance[child], child))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def build_tree(vectors: np.ndarray, reach: float, leaf: int = LEAF, branch: int = BRANCH, seed: int = 3) -> Tree:
    """Split the sample by k-means until a node holds ``leaf`` vectors or only equal ones."""
    tree, random = Tree(np.empty(0), [], [], reach), np.random.default_rng(seed)
    lifted = tree.lift(vectors)
    centres, todo, leaves = [lifted.mean(0)], [(0, lifted)], 0
    tree.children.append([])
    tree.leaf.append(-1)
    for node, rows in todo:
        distinct = np.unique(rows, axis=0) if len(rows) > leaf else rows[:1]
        if len(distinct) < 2:
            tree.leaf[node], leaves = leaves, leaves + 1
            continue
        means = distinct[random.choice(len(distinct), min(branch, len(distinct)), replace=False)]
        for _ in range(8):
            at = _nearest(rows, means)
            means = np.array([rows[at == k].mean(0) if (at == k).any() else means[k] for k in range(len(means))])
        at = _nearest(rows, means)
        parts = [k for k in range(len(means)) if (at == k).any()]
        if len(parts) < 2:
            tree.leaf[node], leaves = leaves, leaves + 1
            continue
        for k in parts:
            tree.children[node].append(len(centres))
            todo.append((len(centres), rows[at == k]))
            centres.append(means[k])
            tree.children.append([])
            tree.leaf.append(-1)
    tree.centres = np.array(centres)
    return tree


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def best_in_block(query_ids, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best candidates of each query, itself excluded; ties go to smaller ids.

    A matrix product finds the candidates; their scores are summed anew so that equal vectors get
    exactly equal scores wherever they stand.
    """
    out_query, out_id, out_score = [], [], []
    for start in range(0, len(queries), 256):
        rough = queries[start : start + 256] @ vectors.T
        for row, query_id, query in zip(rough, query_ids[start : start + 256], queries[start : start + 256], strict=True):
            row[ids == query_id] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            score = (vectors[near] * query).sum(1)
            order = np.lexsort((ids[near], -score))[:k]
            out_query += [query_id] * len(order)
            out_id += ids[near][order].tolist()
            out_score += score[order].tolist()
    return pa.table({"query_id": pa.array(out_query, pa.int64()), "vec_id": pa.array(out_id, pa.int64()), "score": pa.array(out_score, pa.float64())})


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_all(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Exhaustive search of a bounded set of queries over all rows of ``vectors``."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def search(batches):
        for batch in batches:
            if len(batch):
                yield from best_in_block(*shared.value, batch["vec_id"].to_numpy(), _matrix(batch["embedding"]), k).to_batches()

    return _ranked(vectors.select("vec_id", "embedding").mapInArrow(search, FOUND), k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query.

    Nearness is the inner product in double precision; ties go to the smaller ``vec_id``. Vectors
    that are null, zero, of an uncommon length, or hold nulls or non-finite values take no part.
    Other columns are not looked at. With fewer candidates, all are returned.
    """
    spark = vectors.sparkSession
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(embedding, lambda x: x != 0))
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"), is_query.alias("is_query"))
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == common["n"])
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    reach = float(usable.agg(F.max(norm)).first()[0]) ** 0.5
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "embedding").toArrow()
    tree = build_tree(_matrix(sample["embedding"]), reach)
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches):
        for batch in batches:
            leaf = shared.value.assign(_matrix(batch["embedding"])) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    indexed = staged(usable.mapInArrow(assign, "vec_id long, embedding array<double>, is_query boolean, leaf int"), "vectors")
    visits = calibrate(indexed, tree, k, recall)
    held = np.zeros(tree.leaves, int)
    for leaf, n in indexed.groupBy("leaf").count().collect():  # the sample bounds the number of leaves
        held[leaf] = n

    def visit(batches):
        for batch in batches:
            leaves = [shared.value.visit(q, visits, held, k + 1) for q in _matrix(batch["embedding"])] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(leaves, pa.list_(pa.int32()))], ["query_id", "query", "leaves"])

    queries = indexed.where("is_query").select("vec_id", "embedding").mapInArrow(visit, "query_id long, query array<double>, leaves array<int>")
    queries = queries.select("query_id", "query", F.explode("leaves").alias("leaf"))
    # A large leaf, or one that many queries visit, is compared block by block.
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(staged(blocks(indexed, "rows").join(blocks(queries, "visitors"), "leaf"), "leaves"))
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(sizes, "leaf").withColumn("b", spread("query_id", "visitors")).withColumn("a", every("rows"))
    right = indexed.join(sizes, "leaf").withColumn("a", spread("vec_id", "rows")).withColumn("b", every("visitors"))
    left = left.select("leaf", "a", "b", "query_id", "query").groupBy("leaf", "a", "b")
    right = right.select(F.col("leaf").alias("l"), F.col("a").alias("c"), F.col("b").alias("d"), "vec_id", "embedding").groupBy("l", "c", "d")

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return best_in_block([], np.empty((0, 1)), np.empty(0, int), np.empty((0, 1)), k)
        return best_in_block(asked["query_id"].to_pylist(), _matrix(asked["query"]), held["vec_id"].to_numpy(), _matrix(held["embedding"]), k)

    return _ranked(left.cogroup(right).applyInArrow(compare, FOUND), k)


def calibrate(indexed: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The fewest leaves whose visit finds ``recall`` of the true neighbours of sample queries."""
    chosen = indexed.where("is_query").orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION_QUERIES)
    chosen = chosen.select("vec_id", "embedding").toArrow()
    if not len(chosen):
        return 1
    queries = _matrix(chosen["embedding"])
    true = search_all(indexed, np.array(chosen["vec_id"].to_pylist()), queries, k)
    true = true.join(indexed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    place = {i: {leaf: n for n, leaf in enumerate(tree.visit(q, tree.leaves))} for i, q in zip(chosen["vec_id"].to_pylist(), queries, strict=True)}
    needed = sorted(place[r["query_id"]][r["leaf"]] + 1 for r in true)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
