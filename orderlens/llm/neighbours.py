"""Find the vectors with the largest inner products through a few stable projections.

Vectors are lengthened by one component so that the largest inner product is the smallest distance, and
projected on a few Gaussian directions.  A projected squared distance over the true one follows a chi-square
distribution, whatever the data.  The projections are indexed by a kd-tree.  A query first reads the cells
nearest to it, and then only those that may still hold a vector nearer than those found; in all others it
would almost surely have been met nearer by.  The queries that read a cell are compared with it together, exactly.

The table is cut into blocks of bounded size, each with a tree of its own, and queries into chunks; every
chunk meets every block in a task, and each query's best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.vectors import comparable, matrix

NEIGHBOURS = "query_id long, rank int, vec_id long, score double"
DIRECTIONS = 8
_LEAF = 128
_FIRST_CELLS = 2


def chi_square(value: np.ndarray | float, degrees: int = DIRECTIONS) -> np.ndarray | float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half = value / 2
    return 1 - np.exp(-half) * sum(half ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_limit(surely: float) -> float:
    """The value under which a chi-square variable stays with a given chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < surely else (low, middle)
    return high


class ProjectedTree:
    """The cells of a kd-tree: which points each holds, and its bounds."""

    def __init__(self, points: np.ndarray):
        self.cells: list[np.ndarray] = []
        waiting = [np.arange(len(points))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= _LEAF:
                self.cells.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            order = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
            waiting += [order[:len(rows) // 2], order[len(rows) // 2:]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.cells])
        self.high = np.array([points[rows].max(axis=0) for rows in self.cells])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each cell (column) from each point (row)."""
        return sum(np.maximum(np.maximum(low - at[:, None], at[:, None] - high), 0) ** 2
                   for at, low, high in zip(points.T, self.low.T, self.high.T, strict=True))


class Best:
    """The ``k`` largest scores of each query so far, largest first; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.scores = np.full((queries, k), -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add scores of queries, given by their number."""
        changed, k = np.unique(query), self.ids.shape[1]
        query = np.concatenate([np.repeat(changed, k), query])
        ids, scores = np.concatenate([self.ids[changed].ravel(), ids]), np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < k
        self.ids[query[kept], rank[kept]] = ids[order][kept]
        self.scores[query[kept], rank[kept]] = scores[order][kept]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           surely: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """query_id, vec_id and score of about the ``k`` best of one block for each query, but for itself."""
    squares = (vectors ** 2).sum(axis=1)
    longer = np.hstack([vectors, np.sqrt(squares.max() - squares)[:, None]])
    directions = np.random.default_rng(5).standard_normal((longer.shape[1], DIRECTIONS))
    tree = ProjectedTree(longer @ directions)
    away = tree.distances(queries @ directions[:-1])
    own_squares = (queries ** 2).sum(axis=1)
    # A product of matrices rounds equal vectors differently, so it only shows which pairs to score one by one.
    rounding = 1e-12 * np.sqrt(own_squares * squares.max())
    best, limit = Best(len(queries), k), chi_square_limit(surely)

    def read(cell: int, asking: np.ndarray) -> None:
        rows = tree.cells[cell]
        near = queries[asking] @ vectors[rows].T >= (best.scores[asking, -1] - rounding[asking])[:, None]
        query, row = np.nonzero(near & (query_ids[asking][:, None] != ids[rows]))
        if len(query):
            query, row = asking[query], rows[row]
            best.add(query, ids[row], (queries[query] * vectors[row]).sum(axis=1))

    first = np.zeros(away.shape, bool)
    np.put_along_axis(first, np.argsort(away, axis=1)[:, :_FIRST_CELLS], True, axis=1)
    for cell in range(len(tree.cells)):
        read(cell, np.flatnonzero(first[:, cell]))
    for cell in range(len(tree.cells)):
        farthest = np.maximum(squares.max() + own_squares - 2 * best.scores[:, -1], 1e-300)
        read(cell, np.flatnonzero(~first[:, cell] & (away[:, cell] < limit * farthest)))
    query, rank = np.nonzero(best.scores > -np.inf)
    return query_ids[query], best.ids[query, rank], best.scores[query, rank]


def nearest(table: DataFrame, is_query: Column, k: int = 20, surely: float = 0.98, block_rows: int = 16_384,
            chunk_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query row (columns :data:`NEIGHBOURS`).

    Rank 1 is the largest; ties go to the smaller id.  Scores are exact.  Rows without an id and vectors
    that are null, zero or hold null or non-finite components take no part.  Repeated ids count once.
    ``surely`` is the chance with which a nearer vector would have been met before a search stops.
    """
    usable = table.where(comparable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).dropDuplicates(["id"])
    rows, asking = usable.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    blocks, chunks = max(1, -(-rows // block_rows)), max(1, -(-asking // chunk_rows))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    held = usable.select("id", "vector", dealt(blocks).alias("block"), numbers(chunks).alias("chunk"))
    asked = usable.where("asks").select("id", "vector", dealt(chunks).alias("chunk"), numbers(blocks).alias("block"))

    def meet(block: pa.Table, chunk: pa.Table) -> pa.Table:
        found = search(block["id"].to_numpy(), matrix(block["vector"]), chunk["id"].to_numpy(), matrix(chunk["vector"]), k, surely) \
            if block.num_rows and chunk.num_rows else ([], [], [])
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(
            ("query_id", "vec_id", "score"), found, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    best = held.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk")).applyInArrow(
        meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
