"""Exact nearest vectors by inner product, with cover trees on both sides.

Every task builds a cover tree over each block of its vectors; the queries
have one of their own.  A pair of nodes is pruned when their centres and
covering radii show that no vector under the one can beat the worst kth score
among the queries under the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.session import ship_package
from hourbook.sources.tables import table_path

# Queries sent to the tasks at one time, and vectors in one tree.
QUERY_BLOCK = 50_000
TREE_VECTORS = 8192
LEAF = 64
# More mutually distant groups than this aren't worth telling apart.
MOST_CHILDREN = 48


@dataclass
class Node:
    """Vectors within ``radius`` of ``center``."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Nodes whose children's centres lie over half the radius apart and cover the rest within it."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    center = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    distances = np.sqrt(((own - center) ** 2).sum(axis=1))
    node = Node(rows, center, float(distances.max()))
    if len(rows) <= LEAF or not node.radius:
        return node
    nearest, owner, centers = distances, np.zeros(len(rows), dtype=np.int64), 1
    while nearest.max() > node.radius / 2:
        if centers == MOST_CHILDREN:
            return node
        other = np.sqrt(((own - own[np.argmax(nearest)]) ** 2).sum(axis=1))
        owner[other < nearest] = centers
        nearest = np.minimum(nearest, other)
        centers += 1
    node.children = [cover_tree(vectors, rows[owner == i]) for i in range(centers) if (owner == i).any()]
    return node


class Search:
    """The best ``k`` candidates of every query so far; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.tree = cover_tree(queries) if len(queries) else None
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.vector_ids = vectors, ids
        if len(vectors) and self.tree:
            self._visit(self.tree, cover_tree(vectors))

    def _bound(self, query: Node, node: Node) -> float:
        """No inner product between the two nodes is larger."""
        lengths = np.linalg.norm(query.center), np.linalg.norm(node.center)
        at_most = query.center @ node.center + lengths[0] * node.radius + lengths[1] * query.radius + query.radius * node.radius
        return at_most + 1e-6 * abs(at_most) + 1e-6

    def _visit(self, query: Node, node: Node) -> None:
        if self._bound(query, node) < self.scores[query.rows, -1].min():
            return
        if query.children and (query.radius >= node.radius or not node.children):
            for child in query.children:
                self._visit(child, node)
        elif node.children:
            for child in sorted(node.children, key=lambda x: -self._bound(query, x)):
                self._visit(query, child)
        else:
            self._compare(query.rows, node.rows)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        for first in range(0, len(queries), 512):
            part = queries[first : first + 512]
            scores = self.queries[part] @ self.vectors[rows].T
            ids = np.broadcast_to(self.vector_ids[rows], scores.shape)
            scores = np.where(ids == self.query_ids[part][:, None], -np.inf, scores)
            # Candidates below the kth score are out; equal ones can still win by their id.
            some = np.flatnonzero((scores >= self.scores[part, -1:]).any(axis=1))
            for i in some:
                better = scores[i] >= self.scores[part[i], -1]
                both = np.concatenate([self.scores[part[i]], scores[i][better]])
                names = np.concatenate([self.ids[part[i]], ids[i][better]])
                best = np.lexsort((names, -both))[: self.k]
                self.scores[part[i]], self.ids[part[i]] = both[best], names[best]

    def found(self) -> pa.RecordBatch:
        real = np.isfinite(self.scores)
        owners = np.broadcast_to(self.query_ids[:, None], real.shape)
        columns = [owners[real], self.ids[real], self.scores[real].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query_id", "vec_id", "score"])


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, lists = np.asarray(batch.column(0)), batch.column(1)
    return ids, np.asarray(lists.flatten(), dtype=np.float64).reshape(len(ids), -1) if len(ids) else np.zeros((0, 0))


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has a unique ``vec_id`` and ``vector``, an array of integers
    stored as doubles; components that a shorter vector lacks count as zero.
    A query is not its own candidate, and equal scores go to the smaller id.
    Queries are taken in blocks of bounded size that every task receives; the
    vectors are never shuffled.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    width, count = vectors.agg(F.max(F.size("vector")), F.count_if(is_query)).first()
    padding = F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector"))
    vectors = vectors.select("vec_id", F.concat("vector", padding).alias("vector"))
    queries = vectors.where(is_query)
    blocks = -(-count // QUERY_BLOCK)
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(own):
            continue
        sent = spark.sparkContext.broadcast(_matrix(own.to_batches()[0]))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, matrix = sent.value
            state = Search(matrix, ids, k)
            for batch in batches:
                for first in range(0, len(batch), TREE_VECTORS):
                    candidate_ids, candidates = _matrix(batch.slice(first, TREE_VECTORS))
                    state.add(candidates, candidate_ids)
            yield state.found()

        part = vectors.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return found.selectExpr(
        "query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score"
    ).where(F.col("rank") <= k)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one, on components in steps of 1/256."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    real = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = rows.where(real).select("vec_id", steps.alias("vector"))
    return search(vectors, F.col("vec_id") % 50 == 0)
