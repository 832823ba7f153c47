"""Fill-in-the-middle training texts: the middle of a text moves to its end, behind marks that tell the parts apart.

Cuts fall between lines, at places that depend only on the row's id.  The text
gets its marks in a byte buffer, and one exchange of neighbouring segments
brings the parts into their new order: reverse either segment, then both
together.  The same exchange undoes the move, so every text can be restored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import text_slices

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """What stands before each part.  No mark may begin another, and their first letters occur nowhere else in them."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def encoded(self) -> Marks:
        """The marks as bytes, once it is sure that none can arise where a text and a mark meet."""
        firsts = {mark[:1] for mark in self}
        if "" in firsts or any(letter in mark[1:] for letter in firsts for mark in self):
            raise ValueError("the first letter of a mark must not occur later in any mark")
        if any(a != b and self[a].startswith(self[b]) for a in range(3) for b in range(3)):
            raise ValueError("no mark may begin with another")
        return Marks(*(mark.encode() for mark in self))


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring segments start:middle and middle:end in place, by three reversals."""
    for first, last in ((start, middle), (middle, end), (start, end)):
        buffer[first:last] = buffer[first:last][::-1]


def move_middle(text: bytes, prefix_end: int, middle_end: int, form: str, marks: Marks) -> bytes:
    """Mark the three parts of ``text`` and put the middle last."""
    buffer = bytearray(text)
    for place, mark in ((middle_end, marks.suffix), (prefix_end, marks.middle), (0, marks.prefix)):
        buffer[place:place] = mark
    suffix = middle_end + sum(map(len, marks)) - len(marks.suffix)
    exchange(buffer, prefix_end + len(marks.prefix) if form == PREFIX_FIRST else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(moved: bytes, form: str, marks: Marks) -> bytes:
    """The text that ``move_middle`` was given."""
    if form == PLAIN:
        return moved
    buffer = bytearray(moved)
    if form == PREFIX_FIRST:
        exchange(buffer, buffer.find(marks.suffix), buffer.find(marks.middle), len(buffer))
    else:
        exchange(buffer, 0, buffer.find(marks.prefix), len(buffer))
    for mark in marks:
        place = buffer.find(mark)
        del buffer[place:place + len(mark)]
    return bytes(buffer)


def _numbers(seed: int, name) -> list[int]:
    """Four 32-bit numbers that depend only on seed and id."""
    digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def move_middles(documents: DataFrame, seed: int, percent: int = 100, suffix_first_percent: int = 50, marks: Marks = Marks(),
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, n_lines, form, prefix_chars, middle_chars, output) for every row.

    About ``percent`` of all texts are rearranged, ``suffix_first_percent`` of
    these with the suffix in front.  A text that is null, empty or holds a mark
    stays ``plain``, with null part lengths; a null text counts as empty.  Rows
    with equal ids get equal random numbers, and rows without an id share
    theirs.  Other columns are ignored.
    """
    signs = marks.encoded()

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in text_slices(batch.column(1)):
                breaks = np.flatnonzero(data == 0x0A) + 1
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                before = np.searchsorted(breaks, offsets, "right")
                rows = []
                for k, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    text = data[start:stop].tobytes()
                    cuts = breaks[before[k]:before[k + 1]]
                    lines = len(cuts) + (text[-1:] not in (b"", b"\n"))
                    one, two, chance, order = _numbers(seed, names[first + k])
                    if not text or chance % 100 >= percent or any(sign in text for sign in signs):
                        rows.append((lines, PLAIN, None, None, text))
                        continue
                    low, high = (start if unit == 0 else stop if unit > len(cuts) else int(cuts[unit - 1])
                                 for unit in sorted((one % (lines + 1), two % (lines + 1))))
                    form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
                    rows.append((lines, form, letters[low] - letters[start], letters[high] - letters[low],
                                 move_middle(text, low - start, high - start, form, signs)))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))],
                    names=["id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(move, f"id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("id", id_column)


def restore_texts(moved: DataFrame, marks: Marks = Marks(), output_column: str = "output", text_column: str = "text") -> DataFrame:
    """Replace the rearranged texts by the original ones, as ``text_column``; all other columns stay.

    Only the output and its form are used.  A null output gives a null text.
    """
    signs = marks.encoded()

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [None if text is None else restore(text, form, signs)
                         for text, form in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["carried", "text"])

    others = [name for name in moved.columns if name != output_column]
    rows = moved.select(F.struct(*others).alias("carried"), F.col(output_column).alias("moved"), F.col("form").alias("moved_form"))
    found = rows.mapInArrow(back, f"carried {rows.schema['carried'].dataType.simpleString()}, text string")
    return found.select("carried.*", F.col("text").alias(text_column))
