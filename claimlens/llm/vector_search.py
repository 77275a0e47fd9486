"""Exact nearest vectors by inner product, from an index ordered by impact.

An index holds the components of its vectors as postings in segments of equal
quantised impact: the number of bits of the component. Queries read the segments
from the highest impact down and add up scores as they go. What the unread
segments can still change is bounded by the lengths of the query and of the
unread rest of each vector. Reading stops once this bound proves that few vectors
can be among the best, and these are scored again exactly.

Vectors and queries are dealt into a grid. Each of its cells holds about
CELL_ROWS of either, so the memory of a task is fixed, and every query meets
every vector in exactly one cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import list_arrays

CELL_ROWS = 2048
SCALE = 256
# Reading more segments costs less than exact scores for more than this share of the vectors.
RESCORED = 0.05

_BEST = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, vector: str) -> DataFrame:
    """vec_id and ``components`` as integers; rows without an id or with a missing or non-finite component go."""
    whole = lambda x: F.floor(SCALE * x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & F.forall(vector, finite)
    return vectors.where(usable).select("vec_id", F.transform(vector, whole).alias("components"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for row, values in zip(out, list_arrays(column), strict=True):
        row[: len(values)] = values
    return out


class ImpactIndex:
    """Vectors of integers whose components are read by falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that ties go to the smaller id
        self.ids, self.vectors = ids[order], vectors[order]
        impact = np.frexp(np.abs(self.vectors).astype(float))[1]
        self.segments = []
        rest = self.vectors.astype(float)
        for level in np.unique(impact[impact > 0])[::-1]:
            segment = np.where(impact == level, rest, 0)
            rest = rest - segment
            self.segments.append((segment, np.linalg.norm(rest, axis=1)))

    def candidates(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query, the vectors that may be among its ``k`` best, all of which are marked."""
        own = ids[:, None] == self.ids
        weights = queries.astype(float)
        length = np.linalg.norm(weights, axis=1)[:, None]
        scores = np.zeros(own.shape)
        possible = ~own
        for segment, rest in self.segments:
            scores += weights @ segment.T
            # The second term covers the rounding of floating point.
            slack = length * (rest + 1e-9 * np.linalg.norm(self.vectors, axis=1))
            least = np.where(own, -np.inf, scores - slack)
            bar = np.partition(least, -k, axis=1)[:, -k] if k < len(self.ids) else np.full(len(ids), -np.inf)
            possible = ~own & (scores + slack >= bar[:, None])
            if possible.mean() <= RESCORED:
                break
        return possible

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids and exact scores of each query's ``k`` best vectors but its own."""
        out = []
        for query, possible in zip(queries, self.candidates(ids, queries, k), strict=True):
            at = np.flatnonzero(possible)
            scores = self.vectors[at] @ query
            best = np.argsort(-scores, kind="stable")[:k]
            out.append((self.ids[at[best]], scores[best]))
        return out


def _search_cell(k: int):
    def run(cell: pa.Table) -> pa.Table:
        width = max(map(len, list_arrays(cell["components"])), default=0)
        ids, vectors = cell["vec_id"].to_numpy(), _matrix(cell["components"], width)
        asked = cell["asked"].to_numpy()
        found = ImpactIndex(ids[~asked], vectors[~asked]).search(ids[asked], vectors[asked], k)
        sizes = [len(i) for i, _ in found]
        columns = [np.repeat(ids[asked], sizes), *(np.concatenate([[], *c]).astype(np.int64) for c in (zip(*found, strict=True) if found else ([], [])))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 5, vector: str = "embedding", cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id and score.

    ``asked`` is a condition on ``vec_id`` that chooses the queries. Components
    count as floor(256 * x), so scores are integers, which must fit 64 bits. Equal
    scores go to the smaller vec_id.

    Rows whose vector is null or has a null, NaN or infinite component are neither
    queries nor results, and so are rows without an id. A shorter vector counts as
    ending in zeros. Rows that repeat the query's id are its own and are left out;
    those that repeat another id are results of their own.
    """
    rows = quantised(vectors, vector)
    n, n_asked = rows.agg(F.count("*"), F.count_if(asked)).first()
    index_cells, query_cells = n // cell_rows + 1, n_asked // cell_rows + 1
    place = lambda cells: F.pmod(F.xxhash64("vec_id"), F.lit(cells))
    every = lambda cells: F.explode(F.sequence(F.lit(0), F.lit(cells - 1)).cast("array<long>"))
    dealt = rows.select(F.lit(False).alias("asked"), "*", place(index_cells).alias("row"), every(query_cells).alias("column")).union(
        rows.where(asked).select(F.lit(True), "*", every(index_cells), place(query_cells))
    )
    best = dealt.groupBy("row", "column").applyInArrow(_search_cell(k), _BEST)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
