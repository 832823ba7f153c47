"""Words and word shingles of whole texts, as flat numpy arrays over Arrow buffers.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
Equal words always hash alike;
two different words collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CASED_CODES = _BYTE_CODES.copy()
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_PLACE_CODES = mix(np.arange(1 << 32, (1 << 32) + 1024, dtype=np.uint64)) | np.uint64(1)


def place_codes(count: int) -> np.ndarray:
    """An odd multiplier for each of the first ``count`` places."""
    if count <= len(_PLACE_CODES):
        return _PLACE_CODES
    return mix(np.arange(1 << 32, (1 << 32) + count, dtype=np.uint64)) | np.uint64(1)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield runs of whole texts as (first row, end row, bytes, offsets into the bytes).

    A run holds at most ``max_bytes``, or one text if that alone is longer.
    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    count = len(texts)
    if not count:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + count + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), count)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (plus the total).

    ``letters`` tells for each byte value whether it belongs to words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = inside[text_starts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[text_starts[1:] - 1] = inside[text_starts[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def span_hashes(spans: np.ndarray, lengths: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash for each of the byte runs laid end to end in ``spans``."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(spans)) - np.repeat(firsts, lengths)
    codes = (_BYTE_CODES if fold_case else _CASED_CODES)[spans] * place_codes(int(lengths.max()))[places]
    return mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True, letters: np.ndarray = _IS_WORD) -> np.ndarray:
    """A 64-bit hash for each word; A-Z count as a-z unless ``fold_case`` is off."""
    return span_hashes(data[letters[data]], ends - starts, fold_case)


class SpanCodes:
    """Token ids of texts cut into spans, where each distinct span is encoded once.

    ``encode`` maps a list of strings to a list of id arrays.  What it returned
    is kept for later texts, up to ``most`` spans at a time, in flat arrays
    ordered by the hash of the span.
    """

    def __init__(self, encode, most: int = 800_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.names, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.firsts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, names: np.ndarray, places: np.ndarray, spans: list[str]) -> None:
        """Encode ``spans`` and keep them under ``names`` at ``places`` of the ordered names."""
        ids = [np.asarray(found, np.int32) for found in self.encode(spans)]
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        firsts = len(self.flat) + np.cumsum(lengths, dtype=np.int64) - lengths
        self.names = np.insert(self.names, places, names)
        self.firsts, self.lengths = np.insert(self.firsts, places, firsts), np.insert(self.lengths, places, lengths)
        self.flat = np.concatenate([self.flat, *ids])

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and for each span the number of ids before it (plus the total)."""
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.names) > self.most:
            self._forget()
        at = np.searchsorted(self.names, distinct)
        fresh = np.flatnonzero(np.append(self.names, np.uint64(0))[at] != distinct) if len(self.names) else np.arange(len(distinct))
        if len(fresh):
            raw = data.tobytes()
            cuts = zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist())
            self._learn(distinct[fresh], at[fresh], [raw[a:b].decode("utf-8", "replace") for a, b in cuts])
            at = np.searchsorted(self.names, distinct)
        at = at[place]
        return gather(self.flat, self.firsts[at], self.lengths[at])


def gather(flat: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``flat[first:first + length]``; also return where each begins (plus the total)."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return flat[np.arange(offsets[-1]) + np.repeat(firsts - offsets[:-1], lengths)], offsets


def shingle_sets(hashes: np.ndarray, word_offsets: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text, its distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    codes = place_codes(width)
    joined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        joined += hashes[k:k + len(joined)] * codes[k]
    joined = mix(joined)
    sets = []
    for start, end in zip(word_offsets[:-1].tolist(), word_offsets[1:].tolist()):
        if end - start >= width:
            ordered = np.sort(joined[start:end - width + 1])
            fresh = np.ones(len(ordered), bool)
            np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
            sets.append(ordered[fresh])
        elif end > start:
            whole = (hashes[start:end] * codes[:end - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole + np.uint64(end - start)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
