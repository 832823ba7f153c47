"""Similarity join of documents on word shingles, by parity sketches.

Each document is a set of distinct shingles of five words.  Two sets with a
Jaccard similarity of at least 0.8 differ in few shingles: at most a ninth of
their summed sizes.  The join uses this bound three times.

1. Shingles fall by hash into a few more parts than the size band allows
   differences, so some part of a linked pair is untouched.  The XOR of the
   hashes in a part is its key; documents with a common key meet.
2. Every shingle flips one bit of a sketch.  The Hamming distance of two
   sketches never exceeds the number of shingles in which the sets differ,
   so pairs further apart than the bound are no links.  What remains joins
   into families.
3. Inside a family the shingle sets themselves decide.

Sets that are equal are merged first, and a family or key shared by many
documents is split into pairs of blocks, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.groups import group_starts, link_batch, placed_by_group, reach, whole_groups
from tickwise.llm.storage import in_blocks, store
from tickwise.llm.words import mix, shingle_sets, text_slices, word_hashes, word_spans

# Sets longer than this many parts use the first ones only.  Each part of a linked pair is untouched
# with a chance of at least 0.37, so that a link is missed with a chance below 1e-12.
PARTS = 64
SEEDS = 8
BLOCK_ROWS = 2048

_BANDS = [1, 2, 3]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(max(_BANDS[-1] + 1, _BANDS[-1] * 17 // 10))
_BANDS = np.array(_BANDS)


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys under which a set meets every set linked with it.

    A pair differs in at most a quarter of either size.  When a set has no
    more filled parts than that, its untouched parts might all be empty, so it
    adds keys from another division into parts.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, np.uint64)
    most_different = size // 4
    first_band = np.searchsorted(_BANDS, -(-size * 4 // 5), "right") - 1
    last_band = np.searchsorted(_BANDS, size, "right") - 1
    found = []
    for band in range(first_band, last_band + 1):
        different = int(_BANDS[band + 1] - 1) // 4
        parts = different + 1 + (2 + different // 16 if different else 0)
        for seed in range(SEEDS):
            codes = shingles if not seed else np.sort(mix(shingles + np.uint64(seed)))
            part = ((codes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            if parts > PARTS:
                codes = codes[:np.searchsorted(part, PARTS)]
                part = part[:len(codes)]
            firsts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            salt = np.uint64((band * SEEDS + seed) << 32)
            if len(firsts):
                found.append(mix(np.bitwise_xor.reduceat(mix(codes), firsts) + mix(part[firsts] + salt)))
            if len(firsts) > min(most_different, PARTS // 2):
                break
        else:
            found.append(mix(np.array([band], np.uint64)))
    return np.concatenate(found)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """A bit per hash value, flipped by every shingle with that value; at least twice as many bits as shingles."""
    bits = 64 << max(0, (len(shingles) - 1).bit_length() - 5)
    places = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits).astype(np.uint8) & 1).tobytes()


def _fold(sketch: bytes, size: int) -> bytes:
    """Shorten a sketch to ``size`` bytes: halves combine by XOR, as if made with fewer bits."""
    bits = np.frombuffer(sketch, np.uint8)
    while len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits.tobytes()


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for first, end, data, offsets in text_slices(texts):
        starts, ends, word_offsets = word_spans(data, offsets)
        yield first, end, shingle_sets(word_hashes(data, starts, ends), word_offsets)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text) to size, two set digests, part keys and sketch."""
    for batch in batches:
        for first, end, sets in _sets(batch.column(1)):
            filled = [len(s) > 0 for s in sets]
            keys = [part_keys(s).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, end - first),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) if f else None for s, f in zip(sets, filled)], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if f else None for s, f in zip(sets, filled)], pa.int64()),
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32),
                                         np.concatenate(keys) if keys else np.zeros(0, np.int64)),
                pa.array([parity_sketch(s) if f else None for s, f in zip(sets, filled)], pa.binary()),
            ], names=["id", "n_shingles", "total", "parity", "keys", "sketch"])


def _possible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (key, low, high) to a spanning set of the pairs whose sketches allow a link."""
    for table in whole_groups(batches, 3):
        starts = group_starts(table, 3)
        ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
        sketches = table.column("sketch").to_pylist()
        edges = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
            own = sketches[start:end]
            shortest = min(map(len, own))
            bits = np.frombuffer(b"".join(_fold(s, shortest) for s in own), np.uint64).reshape(len(own), -1)
            count, group = sizes[start:end], ids[start:end]

            def near(member, others):
                apart = np.bitwise_count(bits[others] ^ bits[member]).sum(1, dtype=np.int64)
                return apart * 9 <= count[others] + count[member]

            edges += [(np.full(len(reached), group[member]), group[reached]) for member, reached in reach(end - start, near)]
        yield link_batch(edges)


def _true_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (family, low, high, id, set) rows to a spanning set of the real links."""
        for table in whole_groups(batches, 3):
            starts = group_starts(table, 3)
            ids, packed = table.column("id").to_numpy(), table.column("shingles").to_pylist()
            edges = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                sets = [np.frombuffer(s, np.uint64) for s in packed[start:end]]
                count, group = np.array([len(s) for s in sets]), ids[start:end]
                firsts = np.cumsum(count) - count
                values, codes = np.unique(np.concatenate(sets), return_inverse=True)
                held = np.zeros(len(values), np.int64)

                def near(member, others):
                    own = codes[firsts[member]:firsts[member] + count[member]]
                    held[own] = 1
                    if len(others) * 2 > len(count):
                        common = np.add.reduceat(held[codes], firsts)[others]
                    else:
                        common = np.array([held[codes[firsts[o]:firsts[o] + count[o]]].sum() for o in others])
                    held[own] = 0
                    return 100 * common >= percent * (count[others] + count[member] - common)

                edges += [(np.full(len(reached), group[member]), group[reached]) for member, reached in reach(end - start, near)]
            yield link_batch(edges)

    return links


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (family, size, id, text) to the same with the packed shingle set for the text."""
    for batch in batches:
        for first, end, sets in _sets(batch.column(3)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).slice(first, end - first) for k in range(3)] + [pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["family", "family_size", "id", "shingles"])


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  A null or empty text, or one without words, has no shingles and
    links with nothing.  Repeated rows link with each other.  A row without an
    id keeps its shingle count and has no component.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    features = store(texts.mapInArrow(
        _features, "id long, n_shingles long, total long, parity long, keys array<long>, sketch binary"), "shingle_features")
    same_set = ["n_shingles", "total", "parity"]
    classes = store(features.where("n_shingles > 0 AND id IS NOT NULL").groupBy(same_set).agg(F.min("id").alias("first_id")), "classes")
    first = features.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")

    met = (first.select("id", F.explode(F.array_distinct("keys")).alias("key"))
           .withColumn("met", F.count("*").over(Window.partitionBy("key"))).where("met > 1"))
    met = in_blocks(met, "key", "met", "id", BLOCK_ROWS).join(first.select("id", "n_shingles", "sketch"), "id")
    possible = placed_by_group(met, "key", "id", "n_shingles", "sketch").mapInArrow(_possible_links, "a long, b long")
    families = connected_components(possible)

    sized = families.join(families.groupBy("component").agg(F.count("*").alias("family_size")), "component")
    sized = store(sized.select(F.col("component").alias("family"), "family_size", F.col("node").alias("id")), "families")
    members = (texts.join(sized, "id").select("family", "family_size", "id", "text")
               .mapInArrow(_packed_sets, "family long, family_size long, id long, shingles binary"))
    members = in_blocks(members, "family", "family_size", "id", BLOCK_ROWS // 4)
    links = placed_by_group(members, "family", "id", "shingles").mapInArrow(_true_links(80), "a long, b long")
    joined = store(connected_components(links), "components")

    linked = classes.join(joined, classes["first_id"] == joined["node"], "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component"))
    return (features.select("id", *same_set).join(linked, same_set, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
