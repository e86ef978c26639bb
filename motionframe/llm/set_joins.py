"""Documents linked by the overlap of their shingles, by an exact set-similarity join.

A document's set has its distinct runs of five words, A-Z in lower case; with fewer words, all of them as
one. Two documents link when their sets share at least 80% of their union.

Hashing deals all shingles into segments, more of them for larger sets. What a set holds in one
segment is a subset. A shingle in only one of two sets spoils one subset, and similar sets differ in
few, so some subset stays equal (pigeonhole). Not all subsets need an index: with ``d`` differences at
most, the ``d + 1`` that cost least are enough, as both sets rank them alike: subsets that unusually many
sets share come last, and large ones, which few share by chance, first. Sets of up to nine shingles can differ in one alone. They are
looked up whole and with each one shingle left out.

Sets that share such a key are compared in full, but only until their groups are settled.

Null texts, empty texts and texts without words have no set and are linked with nothing. Texts count
whole. Repeated rows and texts with equal sets are linked with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import fingerprint, saved, small_batches
from motionframe.llm.groups import bodies_of, linked_groups, profile
from motionframe.llm.word_hashes import mixed, word_hashes

SHINGLE = 5
PERCENT = 80
#: Sets of up to so many shingles have a segment for each; beyond, empty segments can't add up to a miss.
OWN_SEGMENTS = 63
#: The last bits of a key hold the size of its subset, up to 7.
LARGE = np.uint64(7)
#: Counters that tell subsets that many sets share, and how many of them travel together.
SLOTS, CELL = 1 << 20, 1 << 12
#: Keys for each part of the index.
PART_KEYS = 1 << 19


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the distinct shingles, in order."""
    codes = word_hashes(text.lower())  # of bytes, so only A-Z change
    if not len(codes):
        return codes
    n = max(1, len(codes) - SHINGLE + 1)
    runs = np.full(n, min(SHINGLE, len(codes)), np.uint64)
    for i in range(min(SHINGLE, len(codes))):
        runs = mixed(runs + codes[i : i + n])
    runs.sort()
    new = np.ones(n, bool)
    np.not_equal(runs[1:], runs[:-1], out=new[1:])
    return runs[new]


def differences(a: int, b: int) -> int:
    """The most shingles that only one of two similar sets of these sizes has."""
    return (a + b) * (100 - PERCENT) // (100 + PERCENT)


def _largest_partner(n: int) -> int:
    return 100 * n // PERCENT


def subsets(items: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Keys of the set's subsets for each size band that it belongs to, and how many of them suffice.

    A pair belongs to the band of its smaller set, so large sets of a band also join the one below.
    """
    n = len(items)
    largest, smallest, own = _largest_partner(n), -(-n * PERCENT // 100), n.bit_length()
    found = []
    if differences(n, largest) >= 1 >= differences(n, smallest):
        whole = mixed(items).sum(dtype=np.uint64)
        found.append((mixed(np.append(whole - mixed(items), whole)), n + 1))
    if differences(n, largest) > 1:
        bands = [(own, differences(n, largest))]
        if smallest.bit_length() < own:
            bands.append((own - 1, differences(n, (1 << own - 1) - 1)))
        found += [(_band_keys(items, band), most + 1) for band, most in bands]
    return found


def _band_keys(items: np.ndarray, band: int) -> np.ndarray:
    top, seed = (1 << band) - 1, np.uint64(band) * np.uint64(0xC2B2AE3D27D4EB4F & (1 << 56) - 1)
    keys = mixed(items + seed)
    if top > OWN_SEGMENTS:
        n_segments = top // 2 if top < 256 else top * 9 // 25  # so many that sets never have too few subsets
        segment = ((keys >> np.uint64(32)) % np.uint64(n_segments)).astype(np.int64)
        # Sums of 32-bit halves: doubles hold them exactly.
        low, high = (np.bincount(segment, half).astype(np.uint64) for half in (keys & np.uint64(0xFFFFFFFF), mixed(keys) >> np.uint64(32)))
        sizes = np.bincount(segment)
        keys, sizes = (low + (high << np.uint64(32)))[sizes > 0], sizes[sizes > 0]
        return mixed(keys) & ~LARGE | np.minimum(sizes, 7).astype(np.uint64)
    return mixed(keys) & ~LARGE | np.uint64(1)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(3) & np.uint64(SLOTS - 1)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in batch["text"].cast(pa.binary()))


def _node(items: np.ndarray) -> bytes | None:
    return blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None


class _Seen(set):
    """Whether a set came before in this task, as far as it remembers."""

    def new(self, node: bytes | None) -> bool:
        if node is None or node in self:
            return False
        if len(self) > 100_000:
            self.clear()
        self.add(node)
        return True


SKETCHED = "doc_id long, mark binary, node binary, size long, profile binary, cell int, counts binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document; then counts of all subsets by slot, cut into cells."""
    kinds = {"node": pa.binary(), "size": pa.int64(), "profile": pa.binary(), "cell": pa.int32(), "counts": pa.binary()}
    names = ["doc_id", "mark", *kinds]

    def rows(doc_ids: pa.Array, marks: pa.Array, *columns: list) -> pa.RecordBatch:
        made = [pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)]
        return pa.RecordBatch.from_arrays([doc_ids, marks, *made], names)

    seen, counts = _Seen(), np.zeros(SLOTS, np.int64)
    for batch in batches:
        nodes, sizes, profiles, keys = [], [], [], [np.zeros(0, np.uint64)]
        for text in _texts(batch):
            items = shingles(text)
            nodes.append(_node(items))
            sizes.append(len(items))
            profiles.append(profile(items))
            if seen.new(nodes[-1]):
                keys += [k for k, _ in subsets(items)]
        np.add.at(counts, _slots(np.concatenate(keys)), 1)
        none = [None] * len(nodes)
        yield rows(batch["doc_id"], batch["mark"], nodes, sizes, profiles, none, none)
    cells = counts.reshape(-1, CELL)
    none = [None] * len(cells)
    yield rows(pa.array(none, pa.int64()), pa.array(none, pa.binary()), none, none, none, range(len(cells)), [c.tobytes() for c in cells])


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the counts of each cell over all tasks, as their number of bits."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for cell, counts in zip(batch["cell"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            sums[cell] = sums.get(cell, 0) + np.frombuffer(counts, np.int64)
    levels = [np.frexp(s.astype(float))[1].astype(np.uint8).tobytes() for s in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(levels, pa.binary())], ["cell", "levels"])


def _index(levels: bytes, part_bits: int) -> Callable:
    """The keys of each set that fewest others share, in order of the parts of the index."""
    level = np.frombuffer(levels, np.uint8).astype(np.int64)
    level = np.maximum(level - int(np.median(level)) - 1, 0).astype(np.uint64)  # 0 for all but unusually full slots

    def cheapest(keys: np.ndarray, enough: int) -> np.ndarray:
        if enough >= len(keys):
            return keys
        ranked = level[_slots(keys)] << np.uint64(58) | (LARGE - (keys & LARGE)) << np.uint64(55) | keys >> np.uint64(9)
        return keys[np.argpartition(ranked, enough - 1)[:enough]]

    def parts(keys: list[np.ndarray], nodes: list[bytes]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(nodes)), [len(k) for k in keys])
        flat = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(flat)
        flat, owner = flat[order], np.frombuffer(b"".join(nodes), "V16")[owner[order]]
        part = (flat >> np.uint64(32)) >> np.uint64(32 - part_bits)
        found, starts = np.unique(part, return_index=True)
        short = (flat >> np.uint64(32 - part_bits)).astype(np.uint32)
        cuts = list(zip(starts, np.append(starts[1:], len(flat)), strict=True))
        return pa.RecordBatch.from_arrays([
            pa.array(found.astype(np.int64)),
            pa.array([short[a:b].tobytes() for a, b in cuts], pa.binary()),
            pa.array([owner[a:b].tobytes() for a, b in cuts], pa.binary()),
        ], ["part", "keys", "nodes"])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys, nodes, size = _Seen(), [], [], 0
        for batch in batches:
            for text in _texts(batch):
                items = shingles(text)
                node = _node(items)
                if seen.new(node) and (own := [cheapest(*band) for band in subsets(items)]):
                    keys.append(np.concatenate(own))
                    nodes.append(node)
                    size += len(keys[-1])
                    if size > PART_KEYS:
                        yield parts(keys, nodes)
                        keys, nodes, size = [], [], 0
        if nodes:
            yield parts(keys, nodes)

    return indexed


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that several sets have, with these sets. Parts of the index come in order."""

    def runs(keys: np.ndarray) -> np.ndarray:
        """How often each of the keys comes, which are in order."""
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(np.append(starts, len(keys)))
        return np.repeat(lengths, lengths)

    def once(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort([nodes[:, 1], nodes[:, 0], keys])
        keys, nodes = keys[order], nodes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]).any(axis=1)
        return keys[new], nodes[new]

    def result() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        keys, nodes = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.argsort(keys)
        several = order[runs(keys[order]) > 1]
        keys, nodes = once(keys[several], nodes[several])
        if not len(keys):
            return
        counts = runs(keys)
        several = counts > 1
        whole = keys[several].astype(np.int64) | place << 32
        names = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), int(several.sum()), [None, pa.py_buffer(nodes[several].tobytes())])
        yield pa.RecordBatch.from_arrays([pa.array(whole), names.cast(pa.binary()), pa.array(counts[several])], ["key", "node", "n"])

    held, size, place = [], 0, None
    for batch in batches:
        for part, keys, nodes in zip(*(batch[c].to_pylist() for c in ("part", "keys", "nodes")), strict=True):
            if part != place:
                yield from result()
                held, size, place = [], 0, part
            held.append((np.frombuffer(keys, np.uint32), np.frombuffer(nodes, np.uint64).reshape(-1, 2)))
            size += len(held[-1][0])
            if size > 4 * PART_KEYS and size > 2 * len(held[0][0]):  # copies of a set that many tasks saw
                held = [once(*(np.concatenate(c) for c in zip(*held, strict=True)))]
                size = len(held[0][0])
    yield from result()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([shingles(t).tobytes() for t in _texts(batch)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["node"], found], ["node", "body"])


def _could_link(a: np.ndarray, b: np.ndarray, more: np.ndarray, less: np.ndarray) -> np.ndarray:
    return more + less <= (a + b) * (100 - PERCENT) // (100 + PERCENT)


def linked(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Whether each two sets share enough of their union."""
    both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True)], np.int64)
    sizes = np.array([len(x) + len(y) for x, y in zip(a, b, strict=True)], np.int64)
    return 100 * both >= PERCENT * (sizes - both)


def linked_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id reachable by links) of every row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text")).alias("mark"), "text")
    with small_batches(docs.sparkSession):  # of whole texts
        sketched = saved(texts.mapInArrow(_sketch, SKETCHED), "shingle-sets")
    cells = sketched.where("cell is not null").select("cell", "counts").repartition("cell").mapInArrow(_levels, "cell int, levels binary")
    found = dict(cells.collect())  # one byte per slot
    levels = b"".join(bytes(found.get(i, bytes(CELL))) for i in range(SLOTS // CELL))
    rows = sketched.where("cell is null").select("doc_id", "mark", "node", "size", "profile")
    n_keys = (rows.agg(F.sum("size")).first()[0] or 0) // 3
    part_bits = min(31, (n_keys // PART_KEYS).bit_length())

    index = texts.select("text").mapInArrow(_index(levels, part_bits), "part long, keys binary, nodes binary")
    with small_batches(docs.sparkSession, 50):  # a row of the index has thousands of keys
        shared = saved(
            index.repartition("part").sortWithinPartitions("part").mapInArrow(_shared, "key long, node binary, n long"), "shared-subsets"
        )
    items = saved(rows.join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "distinct-sets")
    with small_batches(docs.sparkSession):
        roots = linked_groups(shared, items, partial(bodies_of, texts, items, _sets), _could_link, linked, np.uint64)

    placed = saved(rows.join(roots, "node", "left").select("doc_id", "size", F.coalesce("root", "node").alias("root")), "linked-documents")
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )
