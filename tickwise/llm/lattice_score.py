"""Text likelihood under a subword lattice.

A tokenizer's pieces span a lattice over each word: every way to cut the word
into pieces is a path, and the word's probability is the sum over all paths.
The tokenizer's own scores give the first weights.  Passes over all distinct
words of the training texts then replace them by how often each piece is
expected to be used.  Words of the training texts are paths of their own, whose
weights follow their counts, less a discount that pays for spelled words.  A
text's probability is that of its words and its end.

Words are scored once each, not once per occurrence: distinct words are counted
in Spark, scored in parallel and joined back to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.pieces import PieceModel
from tickwise.llm.storage import store
from tickwise.llm.words import text_slices, word_hashes, word_spans

PASSES = 3
DISCOUNT = 0.75  # taken off each word's count and given to words spelled piece by piece
BLOCK_WORDS = 1_500_000
SLICE_WORDS = 50_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Lattice:
    """A byte trie of the pieces with their log weights; single bytes are always pieces, so every word has a path."""

    def __init__(self, pieces: list[bytes]):
        nodes: dict[tuple[int, int], int] = {}
        ends = {}
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            if piece:
                ends.setdefault(node, number)
        self.step = np.zeros((len(nodes) + 1, 256), np.int32)
        for (node, byte), after in nodes.items():
            self.step[node, byte] = after
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.count = len(pieces)

    def arcs(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the words: first byte, byte after the last, piece.  ``stop`` holds each byte's word end."""
        at, node, length = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        found = []
        while len(at):
            node = self.step[node, data[at + length]]
            length += 1
            on = node > 0
            at, node = at[on], node[on]
            known = self.piece[node] >= 0
            found.append((at[known], at[known] + length, self.piece[node[known]]))
            on = at + length < stop[at]
            at, node = at[on], node[on]
        return tuple(np.concatenate(column) for column in zip(*found))

    def score(self, words: list[bytes], weights: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word, and the expected use of each piece when the words occur ``counts`` times."""
        usage = np.zeros(self.count)
        lengths = np.array([len(word) + 1 for word in words])
        if not len(words):
            return np.zeros(0), usage
        data = _LOWER[np.frombuffer(b" " + b" ".join(words), np.uint8)]
        firsts = np.cumsum(lengths) - lengths
        start, end, piece = self.arcs(data, np.repeat(firsts + lengths, lengths))
        place = end - np.repeat(firsts, lengths)[start]
        order = np.lexsort((end, place))
        start, end, piece, place = start[order], end[order], piece[order], place[order]
        # A word's k-th boundary has its own cell, so that words laid end to end do not share one.
        shift = np.repeat(np.arange(len(words)), lengths)[start]
        start, end = start + shift, end + shift
        reached = np.zeros(len(data) + len(words))
        steps = np.searchsorted(place, np.arange(1, place[-1] + 2))
        arc = np.empty(len(start))
        for a, b in zip(steps[:-1], steps[1:]):
            value = reached[start[a:b]] + weights[piece[a:b]]
            groups = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            best = np.maximum.reduceat(value, groups)
            sizes = np.diff(np.append(groups, b - a))
            total = best + np.log(np.add.reduceat(np.exp(value - np.repeat(best, sizes)), groups))
            reached[end[a:b][groups]] = total
            arc[a:b] = value - np.repeat(total, sizes)
        last = firsts + lengths + np.arange(len(words))
        if counts is not None:
            mass = np.zeros(len(reached))
            mass[last] = counts
            for a, b in zip(steps[-2::-1], steps[:0:-1]):
                arc[a:b] = np.exp(arc[a:b]) * mass[end[a:b]]
                np.add.at(mass, start[a:b], arc[a:b])
            usage = np.bincount(piece, arc, self.count)
        return reached[last], usage


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray, list]]:
    """Blocks of whole documents: (ids, training flags, document of each word, word hashes, word texts by slice)."""
    held, words = [], 0
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(2)):
            starts, ends, before = word_spans(data, offsets)
            held.append((batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first).to_numpy(zero_copy_only=False),
                         np.diff(before), word_hashes(data, starts, ends), data, starts, ends))
            words += len(starts)
            if words >= BLOCK_WORDS:
                yield held
                held, words = [], 0
    if held:
        yield held


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, training, text) to (word, hash, times in training texts), once per distinct word and slice."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(2)):
            starts, ends, before = word_spans(data, offsets)
            hashes = word_hashes(data, starts, ends)
            training = np.repeat(batch.column(1).slice(first, end - first).to_numpy(zero_copy_only=False).astype(bool), np.diff(before))
            distinct, at, place = np.unique(hashes, return_index=True, return_inverse=True)
            raw = _LOWER[data].tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(distinct.view(np.int64)), pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.binary()),
                pa.array(np.bincount(place, training, len(distinct)).astype(np.int64))], names=["hash", "word", "times"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (row, training, text) to a row per distinct word and block: the documents that hold it, and how often."""
    for held in _blocks(batches):
        rows = np.concatenate([part[0].to_numpy() for part in held])
        document = np.repeat(np.arange(len(rows)), np.concatenate([part[2] for part in held]))
        hashes = np.concatenate([part[3] for part in held])
        distinct, word = np.unique(hashes, return_inverse=True)
        pairs, times = np.unique(word * len(rows) + document, return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(len(distinct) + 1) * len(rows)).astype(np.int32)
        documents = rows[pairs % max(len(rows), 1)]
        for a in range(0, len(distinct), SLICE_WORDS):
            b = min(a + SLICE_WORDS, len(distinct))
            inside = slice(cuts[a], cuts[b])
            yield pa.RecordBatch.from_arrays([
                pa.array(distinct[a:b].view(np.int64)), pa.ListArray.from_arrays(cuts[a:b + 1] - cuts[a], documents[inside]),
                pa.ListArray.from_arrays(cuts[a:b + 1] - cuts[a], times[inside].astype(np.int32))], names=["hash", "documents", "times"])


def fit_weights(words: DataFrame, ends: int, model_path: str, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Log weights of all pieces, and of the end of a text, from (hash, word, times) and the number of texts."""
    model = PieceModel(model_path)
    pieces, count = model.piece_bytes, len(model.piece_bytes)
    rank = np.arange(count) + 100.0  # pieces stand in the order of their scores
    weights, end_weight = -np.log(rank) - np.log((1 / rank).sum()), 0.0
    for _ in range(passes):

        def expected(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            lattice, usage = Lattice(pieces), np.zeros(count)
            for batch in batches:
                for first in range(0, batch.num_rows, SLICE_WORDS):
                    part = batch.slice(first, SLICE_WORDS)
                    usage += lattice.score(part.column(0).to_pylist(), weights, part.column(1).to_numpy())[1]
            used = np.flatnonzero(usage)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(usage[used])], names=["piece", "usage"])

        sums = (words.where("times > 0").select("word", "times").mapInArrow(expected, "piece int, usage double")
                .groupBy("piece").agg(F.sum("usage").alias("usage")).toPandas())  # one row per piece of the vocabulary
        usage = np.full(count, 0.1)
        usage[sums["piece"]] += sums["usage"]
        total = np.log(usage.sum() + ends + 0.1)
        weights, end_weight = np.log(usage) - total, float(np.log(ends + 0.1) - total)
    return weights, end_weight


def score_texts(documents: DataFrame, training: Column, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``training`` tells which rows to learn from.  Tokens are the words, A-Z in
    lower case, and one end per text.  ``score`` is the log10 probability of
    the text under the lattice; ``base_score`` that of a word model with one
    added to every count.  A null text counts as empty.  Rows with the same id
    are taken as parts of one document, and each gets the sums of all.  With no
    training rows every weight is that of an unseen word.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                            F.col(text_column).alias("text"))
    counted = rows.mapInArrow(_count_words, "hash long, word binary, times long")
    words = store(counted.groupBy("hash").agg(F.first("word").alias("word"), F.sum("times").alias("times")), "words")
    ends = rows.where("training").count()
    known = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)).first()
    total, distinct = known[0] + ends, known[1] + (ends > 0)
    weights, end_weight = fit_weights(words, ends, model_path)
    pieces = PieceModel(model_path).piece_bytes
    if ends:
        end_weight = float(np.log((ends - DISCOUNT) / total))
    spelled = np.log(DISCOUNT * distinct / total) if ends else 0.0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_WORDS):
                part = batch.slice(first, SLICE_WORDS)
                times = part.column(2).to_numpy()
                score = lattice.score(part.column(1).to_pylist(), weights)[0] + spelled
                seen = times > 0
                score[seen] = np.logaddexp(score[seen], np.log((times[seen] - DISCOUNT) / total))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(seen), pa.array(np.log10((times + 1) / (total + distinct + 1))),
                    pa.array(score / np.log(10))], names=["hash", "known", "base", "score"])

    scores = words.select("hash", "word", "times").mapInArrow(scored, "hash long, known boolean, base double, score double")
    places = rows.where("id IS NOT NULL").mapInArrow(_places, "hash long, documents array<long>, times array<int>")
    sums = (places.join(scores, "hash").select("known", "base", "score", F.inline(F.arrays_zip("documents", "times")))
            .groupBy(F.col("documents").alias("id")).agg(
                F.sum("times").alias("words"), F.sum(F.when(F.col("known"), F.col("times")).otherwise(0)).alias("known"),
                F.sum(F.col("times") * F.col("base")).alias("base"), F.sum(F.col("times") * F.col("score")).alias("score")))
    end_base = float(np.log10((ends + 1) / (total + distinct + 1)))
    zero = F.lit(0)
    return rows.select("id").join(sums, "id", "left").select(
        F.col("id").alias(id_column), (F.coalesce("words", zero) + 1).alias("n_tokens"),
        (F.coalesce("known", zero) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.coalesce("base", F.lit(0.0)) + end_base).alias("base_score"),
        (F.coalesce("score", F.lit(0.0)) + end_weight / float(np.log(10))).alias("score"))
