"""SentencePiece encoding and decoding of whole texts with vectorised merges.

Works on byte-pair models with byte fallback and without text normalisation.
All distinct words of a batch lie in one flat array of symbols.  Each round
finds the best-scored pair of every word at once, merges it and closes the
gaps, until no word has a pair left that the model knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import SpanCodes, gather, span_hashes, text_slices

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
NO_RANK = np.iinfo(np.int32).max


class PieceModel:
    """Pieces, merge ranks and byte pieces of a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as source:
            model.ParseFromString(source.read())
        kinds = {piece.type for piece in model.pieces}
        if (model.trainer_spec.model_type != 2 or model.normalizer_spec.name != "identity" or not kinds <= {1, 2, 3, 6}
                or model.normalizer_spec.remove_extra_whitespaces or not model.normalizer_spec.add_dummy_prefix):
            raise ValueError("only byte-pair models that keep the text as it is are supported")
        self.piece_bytes = []
        self.byte_ids = np.zeros(256, np.int32)
        symbols: dict[str, int] = {}
        for number, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                self.byte_ids[int(piece.piece[1:-1], 16)] = number
                self.piece_bytes.append(bytes([int(piece.piece[1:-1], 16)]))
            elif piece.type == NORMAL:
                symbols[piece.piece] = number
                self.piece_bytes.append(piece.piece.replace(SPACE, " ").encode())
            else:
                self.piece_bytes.append(model.trainer_spec.unk_surface.encode() if piece.type == UNKNOWN else b"")
        self.count = len(model.pieces)
        known = dict(symbols)
        for piece in known:  # letters that occur in pieces but are none themselves
            for letter in piece:
                symbols.setdefault(letter, len(symbols) + self.count)
        self.width = max(symbols.values()) + 1
        scores = sorted({-model.pieces[number].score for number in known.values()})
        ranks = {score: rank for rank, score in enumerate(scores)}
        pairs = [(symbols[piece[:k]] * self.width + symbols[piece[k:]], ranks[-model.pieces[number].score], number)
                 for piece, number in known.items() for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols]
        pairs.sort()
        self.pair_keys, self.pair_ranks, self.pair_ids = (np.array(column, np.int64) for column in zip(*pairs))
        self.letters = {ord(piece): number for piece, number in symbols.items() if len(piece) == 1}
        self.letter_ids = np.full(1 << 16, -1, np.int64)
        for letter, number in self.letters.items():
            if letter < 1 << 16:
                self.letter_ids[letter] = number
        self.joints = np.unique(np.array([ord(a) << 21 | ord(b) for piece in known for a, b in zip(piece, piece[1:])], np.int64))
        lengths = np.array([len(piece) for piece in self.piece_bytes])
        self.bytes_flat = np.frombuffer(b"".join(self.piece_bytes), np.uint8)
        self.bytes_first, self.bytes_length = np.cumsum(lengths) - lengths, lengths

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; pairs that the model lacks get the last rank."""
        keys = left * self.width + right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[place] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[place], NO_RANK), self.pair_ids[place]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no word has a known pair; ``word`` numbers the word of each symbol."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        order = np.arange(len(symbols))
        while len(symbols) > 1:
            rank, merged = self._pairs(symbols[:-1], symbols[1:])
            rank[word[1:] != word[:-1]] = NO_RANK
            rank = np.append(rank, NO_RANK)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(firsts, len(word)))
            best = np.minimum.reduceat(rank, firsts)
            active = np.repeat(best < NO_RANK, lengths)
            if not active.all():
                done.append((order[~active], symbols[~active], word[~active]))
                order, symbols, word, rank, merged = order[active], symbols[active], word[active], rank[active], np.append(merged, 0)[active]
                lengths, best = lengths[best < NO_RANK], best[best < NO_RANK]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            hits = hits[self._at_once(hits, symbols, word, rank, merged)]
            symbols[hits] = merged[hits]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            order, symbols, word = order[kept], symbols[kept], word[kept]
        done.append((order, symbols, word))
        order, symbols, word = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(order, kind="stable")
        return symbols[order], word[order]

    def _at_once(self, hits: np.ndarray, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Which of the best pairs to merge now.

        A word's leftmost best pair always merges.  The others follow in the
        same round unless they overlap a merge, or a merge makes a new pair
        that is as good: that one would come first.
        """
        owner = word[hits]
        leftmost = np.diff(owner, prepend=-1) != 0
        if leftmost.all():
            return leftmost
        new = merged[hits]
        before = np.where((hits > 0) & (word[hits - 1] == owner), symbols[hits - 1], -1)
        after = np.minimum(hits + 2, len(word) - 1)
        behind = np.where((hits + 2 < len(word)) & (word[after] == owner), symbols[after], -1)
        made = np.minimum.reduce([self._pairs(before, new)[0], self._pairs(new, behind)[0], self._pairs(new, new)[0]])
        groups = np.flatnonzero(leftmost)
        spans = np.diff(np.append(groups, len(hits)))
        calm = np.repeat(np.minimum.reduceat(made, groups) > rank[hits[groups]], spans)
        same = np.repeat(np.minimum.reduceat(new, groups) == np.maximum.reduceat(new, groups), spans)
        chain = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        step = np.arange(len(hits)) - np.repeat(chain, np.diff(np.append(chain, len(hits))))
        return leftmost | (calm & same & (step % 2 == 0))

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Piece ids of each word; a space stands for itself and none is added."""
        letters = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        if not len(letters):
            return [np.zeros(0, np.int32) for _ in words]
        lengths = np.array([len(word) for word in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        symbols = self.letter_ids[np.minimum(letters, 0xFFFF)]
        for k in np.flatnonzero(letters > 0xFFFF).tolist():
            symbols[k] = self.letters.get(int(letters[k]), -1)
        symbols[symbols < 0] = -1 - letters[symbols < 0]
        joint = letters[:-1] << 21 | letters[1:]
        place = np.minimum(np.searchsorted(self.joints, joint), len(self.joints) - 1)
        part = np.cumsum(np.append(True, (self.joints[place] != joint) | (owner[1:] != owner[:-1])))
        part_owner = owner[np.flatnonzero(np.diff(part, prepend=0))]
        symbols, part = self._merge(symbols, part)
        owner = part_owner[part - 1]
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.count))
        if len(odd):
            named = {number: chr(letter) for letter, number in self.letters.items() if number >= self.count}
            spelled = [self.byte_ids[list((named[s] if s >= 0 else chr(-1 - s)).encode())] for s in symbols[odd].tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[odd] = [len(x) for x in spelled]
            owner, starts = np.repeat(owner, counts), np.cumsum(counts) - counts
            longer = np.repeat(symbols, counts)
            for start, ids in zip(starts[odd].tolist(), spelled):
                longer[start:start + len(ids)] = ids
            symbols = longer
        return np.split(symbols.astype(np.int32), np.searchsorted(owner, np.arange(1, len(words))))

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, without the space that encoding puts in front."""
        data = gather(self.bytes_flat, self.bytes_first[ids], self.bytes_length[ids])[0].tobytes()
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def word_codes(model_path: str) -> SpanCodes:
    """The encoder of this Python process, shared by the tasks that run in it."""
    return SpanCodes(PieceModel(model_path).encode_words)


def _with_front_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a space before every text that is not empty."""
    filled = offsets[1:] > offsets[:-1]
    return (np.insert(data, offsets[:-1][filled], 0x20), offsets + np.concatenate([[0], np.cumsum(filled)]))


def encode_texts(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, ids) with the piece ids of every whole text; a null or empty text has none.

    Rows may repeat and ids may be null; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(model_path)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                data, offsets = _with_front_space(data, offsets)
                space = data == 0x20
                breaks = space.copy()
                breaks[1:] &= ~space[:-1]  # no piece has a space after another letter
                breaks[offsets[:-1][offsets[:-1] < len(data)]] = True
                starts = np.flatnonzero(breaks)
                ends = np.append(starts[1:], len(data)) if len(starts) else starts
                ids, before = codes(data, starts, ends, span_hashes(data, ends - starts, fold_case=False))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.ListArray.from_arrays(before[np.searchsorted(starts, offsets)].astype(np.int32), ids)], names=["id", "ids"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Return (doc_id, ids, text) for (doc_id, ids); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                lists = part.column(1).fill_null([]) if part.column(1).null_count else part.column(1)
                flat, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
                texts = [model.decode(flat[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["id", "ids", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_column)
