"""Near-equal vectors by product quantisation.

Vectors of length one fall into coarse lists by their nearest centroid.  What
the centroid leaves over is coded piecewise: each stretch of components is
replaced by the nearest entry of a small codebook.  A vector visits its own
list and every other list that could hold a partner, reads approximate
distances to the coded vectors there from lookup tables, and settles the close
ones by exact cosine.

Both steps before the exact one only rule out what cannot be a link: a partner
lies at most ``reach`` away, so its list's border is no further off, and an
approximate distance errs by at most the coded vector's own coding error.
The fit of centroids and codebooks affects speed only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.storage import store

TRAIN_VECTORS = 8192  # centroids and codebooks are fitted on at most this many vectors
LISTS = 32
STRETCHES = 8
CODES = 64
CELL_ROWS = 2048


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centroids, started from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(centres))
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1), 0)


def fit(sample: np.ndarray) -> dict:
    """Coarse centroids and, for each stretch of components, a codebook of what they leave over."""
    centres = _centres(sample, LISTS)
    rest = sample - centres[_squares(sample, centres).argmin(1)]
    stretches = np.array_split(np.arange(sample.shape[1]), min(STRETCHES, sample.shape[1]))
    return {"centres": centres, "stretches": stretches, "books": [_centres(rest[:, s], CODES) for s in stretches]}


def _units(column: pa.Array, width: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _visits(model: dict, width: int, reach: float):
    centres = model["centres"]
    between = np.sqrt(_squares(centres, centres))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (id, copies, label, vector) to a row for each list that the vector owns a place in or visits."""
        for batch in batches:
            if not batch.num_rows:
                continue
            squares = _squares(_units(batch.column(3), width), centres)
            own = squares.argmin(1)
            beyond = squares - squares[np.arange(len(own)), own][:, None]
            row, visited = np.nonzero(beyond <= 2 * reach * between[own] + 1e-9)
            owner = np.concatenate([np.ones(len(own), bool), np.zeros(len(row), bool)])
            row, visited = np.concatenate([np.arange(len(own)), row]), np.concatenate([own, visited])
            for first in range(0, len(row), 8192):
                part = slice(first, first + 8192)
                taken = batch.take(pa.array(row[part]))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(visited[part].astype(np.int32)), pa.array(owner[part])],
                                                 names=["id", "copies", "label", "vector", "list", "owner"])

    return visits


def _local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``count`` members reaches over the links a-b."""
    roots = np.arange(count)
    while True:
        lower = roots.copy()
        np.minimum.at(lower, a, roots[b])
        np.minimum.at(lower, b, roots[a])
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _links(model: dict, width: int, least_cosine: float, reach: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Per visitor of a cell: partners found there, and a root that ties linked members together."""
        owner = rows["owner"].to_numpy()
        units = np.stack(rows["vector"]).astype(float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        coded, visitors = units[owner], units[~owner]
        if not len(coded) or not len(visitors):
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        centre = model["centres"][rows["list"].iloc[0]]
        codes, error = [], np.zeros(len(coded))
        for stretch, book in zip(model["stretches"], model["books"]):
            squares = _squares(coded[:, stretch] - centre[stretch], book)
            codes.append(squares.argmin(1))
            error += squares.min(1)
        error = np.sqrt(error)
        found_visitor, found_owner = [], []
        for first in range(0, len(visitors), 256):
            some = visitors[first:first + 256]
            squares = sum(_squares(some[:, stretch] - centre[stretch], book)[:, code]
                          for stretch, book, code in zip(model["stretches"], model["books"], codes))
            a, b = np.nonzero(np.sqrt(squares) <= reach + error + 1e-6)
            for piece in range(0, len(a), 1 << 17):
                x, y = a[piece:piece + (1 << 17)], b[piece:piece + (1 << 17)]
                true = np.einsum("ij,ij->i", some[x], coded[y]) >= least_cosine
                found_visitor.append(x[true] + first)
                found_owner.append(y[true])
        a, b = np.concatenate(found_visitor or [[]]).astype(int), np.concatenate(found_owner or [[]]).astype(int)
        visitor_ids, owner_ids = ids[~owner], ids[owner]
        other = visitor_ids[a] != owner_ids[b]
        a, b = a[other], b[other]
        counts = np.bincount(a, copies[owner][b], len(visitors)).astype(np.int64)
        everyone = np.concatenate([visitor_ids, owner_ids])
        roots = everyone[_local_roots(len(everyone), a, b + len(visitors))]
        linked = np.zeros(len(everyone), bool)
        linked[a] = linked[b + len(visitors)] = True
        counts = np.concatenate([counts, np.zeros(len(coded), np.int64)])
        return pd.DataFrame({"id": everyone, "links": counts, "root": roots})[linked]

    return links


def _in_cells(visits: DataFrame) -> DataFrame:
    """Cut large lists into a grid of cells: each visitor meets each owner in just one of them."""
    sizes = store(visits.groupBy("label", "list").agg(F.count_if("owner").alias("owners"), F.count_if(~F.col("owner")).alias("visitors")), "list_sizes")
    sizes = sizes.select("label", "list", *(F.ceil(F.col(c) / F.lit(CELL_ROWS)).cast("int").alias(c) for c in ("owners", "visitors")))
    own, other = (F.when(F.col("owner"), F.col(a)).otherwise(F.col(b)) for a, b in (("owners", "visitors"), ("visitors", "owners")))
    spread = visits.join(sizes, ["label", "list"]).select(
        "label", "list", "owner", "id", "copies", "vector", F.pmod(F.xxhash64("id"), own).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), other - 1)).alias("other"))
    return (spread.withColumn("row", F.when(F.col("owner"), F.col("own")).otherwise(F.col("other")))
            .withColumn("column", F.when(F.col("owner"), F.col("other")).otherwise(F.col("own"))).drop("own", "other"))


def near_equal_vectors(vectors: DataFrame, least_cosine: float = 0.98, id_column: str = "vec_id",
                       vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least
    ``least_cosine``.  A vector or label that is null, a zero vector, and one
    with a null or non-finite component link with nothing; so do vectors of
    different lengths.  Equal vectors are compared once and counted as often as
    they occur; rows with the same id are one vector.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = store(rows.where(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
                   .groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count_distinct("id").alias("copies")), "distinct_vectors")
    reach = float(np.sqrt(2 - 2 * least_cosine))
    found = None
    for (width,) in usable.select(F.size("vector")).distinct().collect():
        own = usable.where(F.size("vector") == width)
        sample = own.orderBy(F.xxhash64("first_id")).limit(TRAIN_VECTORS).select("vector").toPandas()["vector"]
        sample = np.stack(sample)
        model = fit(sample / np.linalg.norm(sample, axis=1, keepdims=True))
        visits = store(own.select(F.col("first_id").alias("id"), "copies", "label", "vector").mapInArrow(
            _visits(model, width, reach),
            f"id long, copies long, label {usable.schema['label'].dataType.simpleString()}, vector array<double>, list int, owner boolean"), "visits")
        cells = _in_cells(visits).groupBy("label", "list", "row", "column").applyInPandas(
            _links(model, width, least_cosine, reach), "id long, links long, root long")
        found = cells if found is None else found.unionByName(cells)
    copies = rows.join(usable.select("label", "vector", "first_id", "copies"), ["label", "vector"], "left").select("id", "first_id", "copies")
    if found is None:
        linked = copies.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    else:
        found = store(found, "vector_links")
        roots = store(connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))), "components")
        counts = found.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links"))
        linked = (copies.join(counts, "first_id", "left").join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
                  .select("id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                          F.coalesce("component", "first_id", "id").alias("component_id")))
    return linked.select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
