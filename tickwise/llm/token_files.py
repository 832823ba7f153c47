"""Token-id files: one zstandard frame per document, a seek table and checksums.

A file is a sequence of independent zstandard frames.  Frame k holds the token
ids of document k; one more frame holds the document ids.  The file ends with
the seek table of the public seekable format, a skippable frame that lists
every frame's sizes and checksum, so any zstandard tool can unpack the whole
file and a reader can fetch single documents.  Documents lie in ascending
order within and across files.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import store
from tickwise.llm.words import SpanCodes, gather, span_hashes, text_slices, word_hashes, word_spans

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = -(1 << 63)
IDS_PER_FILE = 1 << 27


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class FrameWriter:
    """Write documents to one file; ``close`` adds the document ids and the seek table."""

    def __init__(self, sink, width: int):
        self.sink, self.kind, self.packer = sink, np.dtype(f"<u{width}"), zstandard.ZstdCompressor(level=3)
        self.table: list[bytes] = []
        self.documents: list[int] = []
        self.tokens = 0

    def _frame(self, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.sink.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(plain), _checksum(plain)))

    def add(self, document: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype(self.kind).tobytes())
        self.documents.append(NO_ID if document is None else document)
        self.tokens += len(ids)

    def close(self) -> None:
        self._frame(np.array([self.kind.itemsize, *self.documents], "<i8").tobytes())
        body = b"".join(self.table) + struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)
        self.sink.close()


class FrameReader:
    """Read single documents of a file, or all in order; a damaged frame raises ValueError."""

    def __init__(self, source):
        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        size = source.size()
        count, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        self.table = np.frombuffer(self._at(size - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        width, *self.documents = np.frombuffer(self._frame(count - 1), "<i8").tolist()
        self.kind = np.dtype(f"<u{width}")

    def _at(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def _frame(self, number: int) -> bytes:
        plain = self.unpacker.decompress(self._at(int(self.starts[number]), int(self.table[number, 0])))
        if len(plain) != self.table[number, 1] or _checksum(plain) != self.table[number, 2]:
            raise ValueError(f"frame {number} does not match its checksum")
        return plain

    def ids(self, number: int) -> np.ndarray:
        """Token ids of the document at place ``number``."""
        return np.frombuffer(self._frame(number), self.kind)


def _open(path: str, way: str):
    files, inner = pyarrow.fs.FileSystem.from_uri(path)
    if way == "r":
        return files.open_input_file(inner)
    files.create_dir(inner.rpartition("/")[0], recursive=True)
    return files.open_output_stream(inner, compression=None)  # the frames are compressed already


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b",.;:!?")] = True


class WordEncoder:
    """Token ids of whole texts for a tokenizer that treats words and their punctuation apart.

    Each distinct word is encoded once and remembered for the texts after it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.codes = SpanCodes(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.lower_cases = tokenizer.encode("A").ids == tokenizer.encode("a").ids

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and for each text the number of ids before it (plus the total)."""
        starts, ends, _ = word_spans(data, offsets)
        stops = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        stops = stops[~np.isin(stops, offsets)]
        starts, ends = np.sort(np.concatenate([starts, stops])), np.sort(np.concatenate([ends, stops]))
        fold = self.lower_cases and b"<|" not in data.tobytes()  # special tokens count only as written
        hashes = word_hashes(data, starts, ends, fold_case=fold)
        wide = np.unique(np.searchsorted(starts, np.flatnonzero(data > 127), "right") - 1) if fold else []
        if len(wide):  # the tokenizer joins letters and marks before it lower-cases, so case can matter here
            lengths = (ends - starts)[wide]
            hashes[wide] = span_hashes(gather(data, starts[wide], lengths)[0], lengths, fold_case=False)
        ids, before = self.codes(data, starts, ends, hashes)
        return ids, before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, shared by the tasks that run in it."""
    return WordEncoder(path)


def _write(folder: str, tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From sorted (id, text) rows to a row for each file written."""
        encoder = word_encoder(tokenizer_path)
        writer, path = None, ""

        def finished() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([writer.documents[0]], pa.int64()), "tokens": [writer.tokens]})

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, cuts = encoder(data, offsets)
                for k in range(end - first):
                    if writer is None:
                        path = f"{folder}/{uuid.uuid4().hex}.ids.zst"
                        writer = FrameWriter(_open(path, "w"), encoder.width)
                    writer.add(names[first + k], np.append(ids[cuts[k]:cuts[k + 1]], end_id))
                    if writer.tokens >= IDS_PER_FILE and first + k + 1 < len(names) and names[first + k + 1] != names[first + k]:
                        yield finished()
                        writer = None
        if writer is not None:
            yield finished()

    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts into token files below ``folder``; return (path, first_id, tokens, start) per file.

    ``folder`` must be one that all executors reach.  ``end_id`` closes every
    document, also an empty or null text.  Rows without an id come first, and
    repeated rows are all written.  ``start`` counts the ids in earlier files.
    A task that is run again writes new files, and the returned list names only
    the files of the run that counted.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    files = store(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _write(folder, tokenizer_path, end_id), "path string, first_id long, tokens long"), "token_files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return (doc_id, start, ids) for every document of the listed files; ids as little-endian 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with _open(path, "r") as source:
                    reader = FrameReader(source)
                    for first in range(0, len(reader.documents), 256):
                        names = reader.documents[first:first + 256]
                        ids = [reader.ids(first + k).astype("<u4") for k in range(len(names))]
                        lengths = np.array([len(x) for x in ids])
                        yield pa.RecordBatch.from_arrays([
                            pa.array([None if x == NO_ID else x for x in names], pa.int64()),
                            pa.array(start + np.cumsum(lengths) - lengths), pa.array([x.tobytes() for x in ids], pa.binary())],
                            names=[id_column, "start", "ids"])
                        start += int(lengths.sum())

    # A row here is a whole file: with a stated number Spark doesn't merge these short partitions into one task.
    apart = files.select("path", "start").repartition(max(1, files.count()))
    return apart.mapInArrow(read, f"{id_column} long, start long, ids binary")
