"""Exact top-k search by inner product with two cover trees.

Vectors are kept in blocks. A block's cover tree groups its vectors around some
of them; every node knows its centre and the radius that covers its members.
Queries have trees of the same kind. Two nodes with centres a and b and radii r
and s hold no pair whose product exceeds a.b + |a| s + |b| r + r s, so the pair
of nodes is skipped when that lies below the worst kth score of its queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.llm.common import map_batches, quoted, stored

BLOCK = 8192         # vectors per data block
QUERY_BLOCK = 1024
LEAF = 256
FANOUT = 16
_BLOCK_SCHEMA = "block long, n int, ids binary, vectors binary"


@dataclass
class CoverNode:
    """Members are rows ``start`` to ``stop`` of the tree's matrix."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    children: list["CoverNode"] = field(default_factory=list)

    @property
    def reach(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


class CoverTree:
    """A cover tree over the rows of ``vectors``; rows are reordered so that every node is a range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(ids))
        self._vectors, self._leaf = vectors, leaf
        self.root = self._build(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _build(self, start: int, stop: int) -> CoverNode:
        rows = self.order[start:stop]
        points = self._vectors[rows]
        middle = points.mean(axis=0)
        centre = points[int(np.argmin(((points - middle) ** 2).sum(axis=1)))]
        nearest = np.sqrt(((points - centre) ** 2).sum(axis=1))
        node = CoverNode(start, stop, centre, float(nearest.max()))
        if len(rows) <= self._leaf or node.radius == 0:
            return node
        # The farthest point becomes the next centre until all lie within half the radius.
        owner = np.zeros(len(rows), dtype=np.int64)
        for number in range(1, FANOUT):
            if nearest.max() <= node.radius / 2:
                break
            gap = np.sqrt(((points - points[int(np.argmax(nearest))]) ** 2).sum(axis=1))
            closer = gap < nearest
            owner[closer], nearest[closer] = number, gap[closer]
        arranged = np.argsort(owner, kind="stable")
        self.order[start:stop] = rows[arranged]
        for size in np.bincount(owner):
            if size:
                node.children.append(self._build(start, start + int(size)))
                start += int(size)
        return node


class BestMatches:
    """The ``k`` best scores of each query so far, ties to smaller ids."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def worst(self, start: int, stop: int) -> float:
        return float(self.scores[start:stop, -1].min())

    def offer(self, start: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a block of scores, one row per query from ``start`` on."""
        scores = np.where(self.ids[start:start + len(scores), None] == ids, -np.inf, scores)
        rows = np.flatnonzero(scores.max(axis=1) >= self.scores[start:start + len(scores), -1])
        for row in rows:
            at = start + row
            better = np.flatnonzero(scores[row] >= self.scores[at, -1])
            every = np.concatenate((self.scores[at], scores[row, better]))
            names = np.concatenate((self.found[at], ids[better]))
            top = np.lexsort((names, -every))[:self.k]
            self.scores[at], self.found[at] = every[top], names[top]


def search_trees(queries: CoverTree, data: CoverTree, best: BestMatches) -> None:
    """Descend both trees together, most promising pairs first."""
    waiting = [(np.inf, queries.root, data.root)]
    while waiting:
        bound, ours, theirs = waiting.pop()
        if bound < best.worst(ours.start, ours.stop):
            continue
        if not ours.children and not theirs.children:
            scores = queries.vectors[ours.start:ours.stop] @ data.vectors[theirs.start:theirs.stop].T
            best.offer(ours.start, data.ids[theirs.start:theirs.stop], scores)
            continue
        pairs = [(q, d) for q in ours.children or [ours] for d in theirs.children or [theirs]]
        bounds = [float(q.centre @ d.centre) + q.reach * d.radius + d.reach * q.radius + q.radius * d.radius
                  for q, d in pairs]
        # A hair of slack keeps rounding from hiding a tie.
        ranked = sorted(zip((b + 1e-6 * (1 + abs(b)) for b in bounds), range(len(pairs))), key=lambda e: e[0])
        waiting += [(b, *pairs[i]) for b, i in ranked]


def quantised(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))


def usable(vector: Column) -> Column:
    """False for NULL vectors and those with NULL or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))),
                      F.lit(False))


def _blocks(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Pack rows into blocks of at most ``size`` vectors of ``width`` components, named for their first id."""
    def pack(batches):
        ids, vectors = [], []

        def block():
            matrix = np.zeros((len(ids), width))
            for row, vector in enumerate(vectors):
                matrix[row, :len(vector)] = vector
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[0]], pa.int64()), pa.array([len(ids)], pa.int32()),
                 pa.array([np.array(ids, dtype=np.int64).tobytes()], pa.binary()),
                 pa.array([matrix.tobytes()], pa.binary())], names=["block", "n", "ids", "vectors"])

        for batch in batches:
            for row, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(row)
                vectors.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == size:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return map_batches(rows.select("id", "vector"), pack, _BLOCK_SCHEMA)


def _tree(n: int, ids: bytes, vectors: bytes, leaf: int) -> CoverTree:
    return CoverTree(np.frombuffer(ids, dtype=np.int64), np.frombuffer(vectors).reshape(n, -1), leaf)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best matches of every query row among all other rows.

    Returns ``query_id``, ``rank`` from 1, the match's id and ``score``, the
    product of the vectors with components floor(scale * x). Equal scores go to
    the smaller id. Rows without id, NULL vectors and those holding NULL or
    non-finite components take no part; a query with fewer than ``k`` others
    gets them all. Rows that repeat an id count once, with the smallest of
    their vectors. Shorter vectors count as padded with zeros. Scores are exact
    up to 2^53.
    """
    valid = (vectors.filter(quoted(id_col).isNotNull() & usable(quoted(vector_col)))
             .select(quoted(id_col).cast("long").alias("id"), quantised(quoted(vector_col), scale).alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("asks"))
             .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    valid = stored(valid, "vectors")
    width = valid.agg(F.max(F.size("vector"))).first()[0] or 0
    asked = stored(_blocks(valid.filter("asks"), QUERY_BLOCK, width), "queries").toDF("q", "qn", "qids", "qvectors")

    def search(batches):
        asking: dict[int, tuple[CoverTree, BestMatches]] = {}
        name, data = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column(0)[row].as_py() != name:
                    name, *block = (batch.column(c)[row].as_py() for c in range(4))
                    data = _tree(*block, LEAF)
                query = batch.column(4)[row].as_py()
                if query not in asking:
                    tree = _tree(*(batch.column(c)[row].as_py() for c in range(5, 8)), LEAF // 4)
                    asking[query] = tree, BestMatches(tree.ids, k)
                search_trees(asking[query][0], data, asking[query][1])
        for _, best in asking.values():
            got = np.isfinite(best.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(best.ids, got.sum(axis=1))), pa.array(best.found[got]),
                 pa.array(best.scores[got].astype(np.int64))], names=["query_id", "found", "score"])

    # Every block of queries meets every block of data; Spark sends the queries to all tasks only if they are small.
    met = _blocks(valid, BLOCK, width).crossJoin(asked)
    found = map_batches(met, search, "query_id long, found long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(id_col), "score"))
