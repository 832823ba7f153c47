"""Fingerprints of whole texts that change only as far as the text does.

A walk reads a text with random strides: at each step a throw, which depends
on the step and the character read, tells how many characters it moves on, if
any.  All texts share the throws.  Two walks over edited copies therefore part
at an edit and mostly meet again after it, so that a small edit distance
becomes a small number of steps that read something else.

A fingerprint keeps what the walks read at some of their steps.  Each of its
slots watches one walk and is overwritten at random steps, the same for all
texts and ever rarer, so that it ends up holding any step of the walk with
equal chance, whatever the length of the text.  The share of equal slots
estimates how much of two texts agrees.

To find similar texts, fingerprints meet under keys made of a few slots each,
and the share of equal slots decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickwise.llm.components import connected_components
from tickwise.llm.groups import group_starts, link_batch, placed_by_group, reach, whole_groups
from tickwise.llm.storage import in_blocks, store
from tickwise.llm.words import mix, text_slices

WALKS = 4
SLOTS = 128  # a byte each, dealt in turn to the walks
MOST_MOVE = 2  # characters in one step
READ_CHARS = 2  # a slot keeps a hash of this many characters from the walk's place on
BANDS, BAND_SLOTS = 32, 8
BLOCK_ROWS = 2048
SLICE_BYTES = 8 << 20

_THROW_ROWS = 1021
_THROWS = (mix(np.arange(_THROW_ROWS * WALKS * 256, dtype=np.uint64)) % np.uint64(MOST_MOVE + 1)).astype(np.int64).reshape(_THROW_ROWS, -1)
_KINDS = (1 + mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(255)).astype(np.uint8)  # of characters; 0 is the end of a text
_THROWS[:, ::256] = 0  # a walk stays at the end of its text


def _overwriting_steps(longest: int = 1 << 40) -> list[tuple[int, np.ndarray]]:
    """(step, slots overwritten at this step) up to a walk of ``longest`` steps.

    A slot last written at step r is next written at step r / u, where u is
    uniform in (0, 1]: this is how often a new smallest value turns up in a row of random ones.
    """
    found: dict[int, list[int]] = {}
    for slot in range(SLOTS):
        step = turn = 1
        while step <= longest:
            found.setdefault(step, []).append(slot)
            chance = (int(mix(np.array([slot << 32 | turn], np.uint64))[0] >> np.uint64(11)) + 1) / (1 << 53)
            step, turn = int(step / chance) + 1, turn + 1
    return [(step, np.array(found[step])) for step in sorted(found)]


_STEPS = _overwriting_steps()


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``SLOTS`` bytes for each text; an empty one has only zeros."""
    letters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    apart = np.insert(_KINDS[letters & 0xFFFF], np.repeat(before[1:], MOST_MOVE), 0)
    firsts = before[:-1] + MOST_MOVE * np.arange(len(offsets) - 1)
    seen = np.full((SLOTS, len(firsts)), -1)  # where in the text a slot was last written
    texts, places = np.tile(np.arange(len(firsts)), WALKS), np.tile(firsts, WALKS)
    throws = np.repeat(np.arange(WALKS) * 256, len(firsts))
    done = 1
    for step, slots in _STEPS:
        for now in range(done, step):
            places += _THROWS[now % _THROW_ROWS].take(apart.take(places) + throws)
        done = step
        going = apart.take(places) > 0
        if not going.all():
            texts, places, throws = texts[going], places[going], throws[going]
            if not len(texts):
                break
        ends = np.searchsorted(throws, np.arange(WALKS + 1) * 256).tolist()
        for slot in slots.tolist():
            own = slice(ends[slot % WALKS], ends[slot % WALKS + 1])
            seen[slot, texts[own]] = places[own]
    read = np.zeros(seen.shape, np.uint64)
    for k in range(READ_CHARS):
        read = read << np.uint64(8) | apart.take(seen + k, mode="clip")
    return np.where(seen < 0, 0, 1 + mix(read) % np.uint64(255)).astype(np.uint8).T.copy()


def fingerprint_texts(rows: DataFrame, columns: list[str] = ("text",)) -> DataFrame:
    """Replace each text in ``columns`` by its fingerprint of ``SLOTS`` bytes; all other columns stay.

    Equal texts have equal fingerprints.  A null text has a null one, an empty text one of zeros.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [batch.column(0)]
            for texts in batch.columns[1:]:
                made = [fingerprints(data, offsets) for _, _, data, offsets in text_slices(texts, SLICE_BYTES)]
                flat = pa.py_buffer(np.concatenate([np.zeros((0, SLOTS), np.uint8), *made]))
                plain = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SLOTS), len(texts), [None, flat]).cast(pa.binary())
                found.append(pc.if_else(texts.is_valid(), plain, None))
            yield pa.RecordBatch.from_arrays(found, names=batch.schema.names)

    others = [name for name in rows.columns if name not in columns]
    given = rows.select(F.struct(*others).alias("carried"), *(F.col(name).alias(f"text_{k}") for k, name in enumerate(columns)))
    schema = f"carried {given.schema['carried'].dataType.simpleString()}" + "".join(f", text_{k} binary" for k in range(len(columns)))
    return given.mapInArrow(convert, schema).select("carried.*", *(F.col(f"text_{k}").alias(name) for k, name in enumerate(columns)))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal slots of two fingerprints, from 0 to 1; null if either is null."""
    known = (a.notna() & b.notna()).to_numpy()
    slots = [np.frombuffer(b"".join(column[known]), np.uint8).reshape(-1, SLOTS) for column in (a, b)]
    shares = np.full(len(a), np.nan)
    shares[known] = (slots[0] == slots[1]).mean(1)
    return pd.Series(shares).astype("Float64")


_BAND_SLOTS = np.argsort(mix(np.arange(BANDS * SLOTS, dtype=np.uint64)).reshape(BANDS, SLOTS), 1)[:, :BAND_SLOTS]


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, fingerprint) to the same with a key for each band, a hash of the slots drawn for it."""
    for batch in batches:
        slots = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, SLOTS)
        drawn = np.ascontiguousarray(slots[:, _BAND_SLOTS]).view(np.uint64)[:, :, 0]
        keys = mix(drawn + mix(np.arange(BANDS, dtype=np.uint64))).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel())],
                                         names=["id", "fingerprint", "keys"])


def _links(least_share: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows sorted by (key, low, high) to a spanning set of the pairs that are alike."""
        for table in whole_groups(batches, 3):
            starts, ids = group_starts(table, 3), table.column("id").to_numpy()
            slots = np.frombuffer(b"".join(table.column("fingerprint").to_pylist()), np.uint8).reshape(-1, SLOTS)
            edges = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                own, group = slots[start:end], ids[start:end]

                def near(member, others):
                    return (own[others] == own[member]).sum(1) >= least_share * SLOTS

                edges += [(np.full(len(reached), group[member]), group[reached]) for member, reached in reach(end - start, near)]
            yield link_batch(edges)

    return links


def similar_texts(rows: DataFrame, least_share: float = 0.8, id_column: str = "doc_id", fingerprint_column: str = "fingerprint") -> DataFrame:
    """Return (doc_id, component_id) for every row: the smallest id reachable over fingerprints that are alike.

    Fingerprints with at least ``least_share`` equal slots are linked when they
    share a key.  They do with a chance of over 99 % from a share of 0.8 on,
    and equal ones always.  A null fingerprint, or that of an empty text, is linked with
    nothing; a row without an id has no component.  Other columns are ignored.
    """
    given = store(rows.select(F.col(id_column).cast("long").alias("id"), F.col(fingerprint_column).alias("fingerprint")), "fingerprints")
    filled = given.where((F.col("fingerprint") != F.lit(bytes(SLOTS))) & F.col("id").isNotNull())
    classes = store(filled.groupBy("fingerprint").agg(F.min("id").alias("id")).select("id", "fingerprint"), "classes")
    keyed = classes.mapInArrow(_band_keys, "id long, fingerprint binary, keys array<long>").select("id", F.explode("keys").alias("key"))
    met = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"), "key")
    met = in_blocks(met, "key", "met", "id", BLOCK_ROWS).join(classes, "id")
    links = placed_by_group(met, "key", "id", "fingerprint").mapInArrow(_links(least_share), "a long, b long")
    joined = store(connected_components(links), "components")
    named = classes.join(joined, classes["id"] == joined["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return given.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
