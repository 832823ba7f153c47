"""Exact ranked search over whole texts, steered by hashed sketches of the greatest term impacts.

What a term adds to a document's score is its impact.  Every document folds
its impacts into a short row of numbers: a term's hash picks the place, and
each place keeps the greatest impact that fell there.  Reading the places of a
query's terms and adding them up can only overstate the document's score.
Documents are then scored exactly in order of this bound, until no bound left
could change the best ones.  Each task does so for its own documents, and the
best of all tasks are ranked once more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import store
from tickwise.llm.words import gather, text_slices, word_hashes, word_spans

SKETCH_PLACES = 1024
ROWS_AT_ONCE = 2048
RESCORED_AT_ONCE = 32
TERMS_AT_ONCE = 500_000  # queries with more terms in all are answered in several passes

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
_TERM_BYTES = np.zeros(256, bool)
_TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, end row, term hashes, number of terms before each text)."""
    for first, end, data, offsets in text_slices(texts):
        starts, ends, before = word_spans(data, offsets, _TERM_BYTES)
        yield first, end, word_hashes(data, starts, ends, letters=_TERM_BYTES).view(np.int64), before


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text) to a row for each term."""
    for batch in batches:
        for first, end, terms, before in _terms(batch.column(1)):
            owner = np.repeat(np.arange(first, end), np.diff(before))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(terms)], names=["id", "term"])


def _postings(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (id, text) to the number of terms, and the places in ``vocabulary`` of those found there, with their counts."""
        for batch in batches:
            for first, end, terms, before in _terms(batch.column(1)):
                place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                asked = np.flatnonzero(vocabulary[place] == terms)
                owner = np.searchsorted(before, asked, "right") - 1
                pairs, counts = np.unique(owner * len(vocabulary) + place[asked], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(end - first + 1) * len(vocabulary))
                found, counts = (pairs % len(vocabulary)).astype(np.int32), counts.astype(np.int32)
                packed = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - first, [None, pa.py_buffer(cuts * 4), pa.py_buffer(x)])
                          .cast(pa.binary()) for x in (found, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(np.diff(before)), *packed],
                                                 names=["id", "n_terms", "places", "counts"])

    return count


def _documents_with(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From the places found in each document to the number of documents that hold each."""
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held[places])], names=["place", "documents"])

    return count


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class _Best:
    """The ``k`` best (score, id) of one query so far; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]

    def may_enter(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which documents could still be among the best, given that no score exceeds its bound."""
        if len(self.scores) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int):
    """Best documents of one task for each query, a query being the places of its terms in the vocabulary."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        asked = np.zeros(len(weights), bool)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids, lengths = part.column(0).to_numpy(), part.column(1).to_numpy()
                packed = part.column(2).to_pylist()
                sizes = np.array([len(x) // 4 for x in packed])
                before = np.cumsum(sizes) - sizes
                places = np.frombuffer(b"".join(packed), np.int32)
                counts = np.frombuffer(b"".join(part.column(3).to_pylist()), np.int32).astype(np.int64)
                owner = np.repeat(np.arange(len(ids)), sizes)
                damping = 10 + 90 * lengths * documents // all_terms
                impacts = weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[owner]))
                sketch = np.zeros((SKETCH_PLACES, len(ids)), np.int64)
                np.maximum.at(sketch.reshape(-1), places % SKETCH_PLACES * len(ids) + owner, impacts)
                for terms, found in zip(queries, best):
                    bounds = sketch[terms % SKETCH_PLACES].sum(0)
                    left = np.flatnonzero(found.may_enter(bounds, ids))
                    left = left[np.lexsort([ids[left], -bounds[left]])]
                    asked[terms] = True
                    while len(left):
                        now, left = left[:RESCORED_AT_ONCE], left[RESCORED_AT_ONCE:]
                        own, cuts = gather(np.arange(len(places)), before[now], sizes[now])
                        found.add(np.add.reduceat(impacts[own] * asked[places[own]], cuts[:-1]), ids[now])
                        left = left[found.may_enter(bounds[left], ids[left])]
                    asked[terms] = False
        numbers = np.repeat(np.arange(len(queries)), [len(found.ids) for found in best])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x]))
                                                               for x in ([b.ids for b in best], [b.scores for b in best]))],
                                         names=["query", "id", "score"])

    return search


def _answer(texts: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents for the queries in ``terms``, a table of (id, term) small enough for every task to hold."""
    spark = texts.sparkSession
    asked = terms.toArrow()
    vocabulary, place = np.unique(asked["term"].to_numpy(), return_inverse=True)
    ids = asked["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    order, names = ids.indices.to_numpy(), ids.dictionary.to_pylist()
    queries = np.split(place[np.argsort(order, kind="stable")], np.cumsum(np.bincount(order, minlength=len(names)))[:-1])
    postings = store(texts.mapInArrow(_postings(vocabulary), "id long, n_terms long, places binary, counts binary"), "postings")
    documents, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found = postings.select("places").mapInArrow(_documents_with(len(vocabulary)), "place long, documents long")
    holding = np.zeros(len(vocabulary), np.int64)
    counted = found.groupBy("place").agg(F.sum("documents").alias("documents")).toArrow()
    holding[counted["place"].to_numpy()] = counted["documents"].to_numpy()
    weights = np.array([term_weight(documents, h) for h in holding.tolist()], np.int64)
    best = postings.where("id IS NOT NULL AND length(places) > 0").mapInArrow(
        _search(queries, weights, documents, max(all_terms, 1), k), "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    named = spark.createDataFrame(list(enumerate(names)), f"query long, name {terms.schema['id'].dataType.simpleString()}")
    return best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(named), "query").select("name", "rank", "id", "score")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                     query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """Return (item_id, rank, doc_id, score): for each query its ``k`` highest-scoring documents.

    Ranks start at 1 and equal scores go to the smaller ``doc_id``.  Only
    documents that share a term with the query are listed, so a null or empty
    text neither finds nor is found.  Query rows with the same id, also a null
    one, make one query.  Repeated documents are listed each; a document
    without an id counts in the statistics and is not listed.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(query_text_column).alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    terms = store(asked.mapInArrow(_query_terms, f"id {kind}, term long").distinct(), "query_terms")
    passes = -(-terms.count() // TERMS_AT_ONCE)
    answers = [_answer(texts, terms.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn), k) for turn in range(passes)]
    result = answers[0] if answers else terms.where("false").selectExpr("id AS name", "0 AS rank", "0L AS id", "0L AS score")
    for more in answers[1:]:
        result = result.unionByName(more)
    return result.select(F.col("name").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")
