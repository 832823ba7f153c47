"""Exact top-k inner-product search over a pivot-distance index.

Vectors are keyed by their nearest pivot and the distance to it, and cut into
annuli of near-equal distance.  The triangle inequality bounds how close a
query can come to any vector of an annulus, and with the vectors' lengths this
bounds their inner product.  A query opens annuli from the best bound down and
stops when no unopened one can reach its k-th best score.

Vectors and queries meet in a grid of cells: a row of cells holds one slice of
the vectors, a column one slice of the queries.  Slices have a fixed size, so a
cell fits in memory at any table size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
RING = 64
VECTOR_SLICE = 8192
QUERY_SLICE = 4096


def _top_scores(query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, rings: dict, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score, id) of one query over the indexed vectors, best first, ties to the smaller id."""
    norm = float(query @ query)
    away = np.sqrt(np.maximum(norm - 2 * (rings["pivots"] @ query) + rings["pivot_norms"], 0))[rings["pivot"]]
    closest = np.maximum(np.maximum(away - rings["outer"], rings["inner"] - away), 0)
    bound = (norm + rings["longest"] - closest ** 2) / 2 + 1  # one unit covers rounding in the distances
    order = np.argsort(-bound, kind="stable")
    best, best_ids = np.zeros(0), np.zeros(0, np.int64)
    opened, step = 0, 4
    while opened < len(order) and (len(best) < k or bound[order[opened]] >= best[-1]):
        rows = np.concatenate([np.arange(rings["start"][r], rings["end"][r]) for r in order[opened:opened + step]])
        rows = rows[ids[rows] != query_id]
        scores = np.concatenate([best, vectors[rows] @ query])
        names = np.concatenate([best_ids, ids[rows]])
        kept = np.lexsort((names, -scores))[:k]
        best, best_ids = scores[kept], names[kept]
        opened, step = opened + step, step * 2
    return best, best_ids


def _index(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
    """Sort vectors by pivot and distance and describe their annuli."""
    pivots = vectors[np.argsort(ids, kind="stable")[np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)]]
    pivot_norms = (pivots ** 2).sum(1)
    squares = (vectors ** 2).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] - 2 * vectors @ pivots.T + pivot_norms, 0))
    nearest = apart.argmin(1)
    distance = apart[np.arange(len(ids)), nearest]
    order = np.lexsort((distance, nearest))
    nearest, distance, squares = nearest[order], distance[order], squares[order]
    start = np.concatenate([np.arange(a, b, RING) for a, b in
                            zip(np.searchsorted(nearest, np.arange(len(pivots))), np.searchsorted(nearest, np.arange(len(pivots)), "right"))])
    end = np.append(start[1:], len(ids))
    rings = {"pivots": pivots, "pivot_norms": pivot_norms, "pivot": nearest[start], "start": start, "end": end,
             "inner": distance[start], "outer": distance[end - 1], "longest": np.maximum.reduceat(squares, start)}
    return vectors[order], ids[order], rings


def _cell(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """Best candidates of each query of a cell among its vectors."""
        found = []
        widths = rows["vector"].str.len()
        for width in widths.unique():  # vectors of another length cannot be compared
            own = rows[widths == width]
            queries, others = own[own["is_query"]], own[~own["is_query"]]
            if not len(queries) or not len(others):
                continue
            vectors, ids, rings = _index(np.stack(others["vector"]).astype(float), others["id"].to_numpy())
            for query_id, query in zip(queries["id"], queries["vector"]):
                scores, names = _top_scores(query.astype(float), query_id, ids, vectors, rings, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": names, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k best rows of ``vectors`` for each of ``queries``.

    Both have columns id and vector (array of whole numbers, exact up to
    products of 2**53).  Scores are inner products, ties go to the smaller id,
    and a query never finds its own id.  Null or empty vectors and null ids
    take no part; vectors meet only those of their own length.  A repeated row
    counts once per copy.
    """
    usable = "id IS NOT NULL AND size(vector) > 0"
    vectors, queries = vectors.where(usable), queries.where(usable)
    rows, columns = (max(1, -(-frame.count() // most)) for frame, most in ((vectors, VECTOR_SLICE), (queries, QUERY_SLICE)))

    def spread(frame: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        return frame.select("id", "vector", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(own)).cast("int").alias(own_name),
                            F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name))

    cells = spread(vectors, rows, columns, "row", "column").withColumn("is_query", F.lit(False)).unionByName(
        spread(queries, columns, rows, "column", "row").withColumn("is_query", F.lit(True)))
    found = cells.groupBy("row", "column").applyInPandas(_cell(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
