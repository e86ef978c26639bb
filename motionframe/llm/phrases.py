"""Phrases whose words stand together more often than chance, mined with counting quotient filters.

Texts are cut at punctuation and line ends; phrases are runs of words within a piece, A-Z in lower
case. Every word that is frequent enough gets a number, so that a phrase packs into a few bits.
An invertible permutation spreads these bits evenly. Their upper part, the quotient, says where an
entry stands and only the rest, the remainder, is stored, beside a counter. Nothing is lost:
quotient and remainder give back the words, so counts are exact. Tasks count the phrases of their
own texts in such filters, cut them at the same quotients, and merge each part with those of others.

Pairs are counted first. Of longer phrases only those are counted whose pairs may all be frequent, by
a bitmap of fixed size; as counts can only fall with length, this leaves nothing out.

Languages are counted apart; a null language is ``und``. Null and empty texts have no words. Repeated
rows count as often as they come.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionframe.llm.common import saved

LEAST = 100
LONGEST = 5
TOP = 2000
#: Texts are numbered in chunks of about so many bytes, each with a word list of its own.
CHUNK_BYTES = 8 << 20
#: Positions for each part of the merged filters.
PART_WORDS = 1 << 21
#: Bits of a part that go into its quotients.
QUOTIENT_BITS = 10
#: Bits of the map of frequent pairs.
MAP_BITS = 24
#: Odd numbers: multiplying by one can be undone.
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

BREAK = b"\xff"  # in no UTF-8 text
#: Lower-cases A-Z, marks where pieces end, and turns tabs into spaces.
TABLE = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())


class _Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def numbered(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words of all texts as numbers from 1, with 0 between pieces, and the word of each number."""
    tokens = BREAK.join(texts).translate(TABLE).replace(BREAK, b" \xff ").split()
    known = _Numbers({BREAK: 0})
    return np.fromiter(map(known.__getitem__, tokens), np.uint32, len(tokens)), list(known)[1:]


def _number_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            ids, words = numbered(texts)
            counts = np.bincount(ids, minlength=len(words) + 1)[1:]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang], pa.string()),
                pa.array([ids.tobytes()], pa.binary()),
                pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                pa.array([counts], pa.list_(pa.int64())),
            ], ["lang", "ids", "words", "counts"])
        held.clear()

    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"].cast(pa.binary()), strict=True):
            body = text.as_py() or b""
            held[lang.as_py()].append(body)
            size += len(body)
            if size >= CHUNK_BYTES:
                yield from rows()
                size = 0
    yield from rows()


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a chunk's own word numbers by those of the vocabulary; other words become 0."""
    for batch in batches:
        for i in range(len(batch)):
            ids = np.frombuffer(batch["ids"][i].as_py(), np.uint32)
            own, numbers = batch["numbers"][i].values.flatten()
            to = np.zeros(len(own) + 1, np.uint32)
            to[own.to_numpy()] = numbers.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([to[ids].tobytes()], pa.binary())], ["ids"])


@dataclass(frozen=True)
class Packing:
    """Packs phrases of ``size`` words of ``bits`` bits each into rows of 64-bit numbers, and back.

    The first row is permuted, mixed with the others, so that its upper bits are even.
    """

    size: int
    bits: int

    @property
    def per_row(self) -> int:
        return min(self.size, 64 // self.bits)

    @property
    def width(self) -> int:
        """Bits of the first row."""
        return self.per_row * self.bits

    @property
    def mask(self) -> np.uint64:
        return np.uint64((1 << self.width) - 1)

    def _others(self, rows: np.ndarray) -> np.ndarray:
        mixed = np.zeros(rows.shape[1], np.uint64)
        for row in rows[1:]:
            mixed = (mixed ^ row) * np.uint64(MIX[1])
            mixed ^= mixed >> np.uint64(29)
        return mixed & self.mask

    def pack(self, words: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((-(-self.size // self.per_row), len(words[0])), np.uint64)
        for i, word in enumerate(words):
            rows[i // self.per_row] |= word.astype(np.uint64) << np.uint64(i % self.per_row * self.bits)
        first, half = rows[0] ^ self._others(rows), np.uint64(self.width + 1 >> 1)
        for factor in MIX:
            first = first * np.uint64(factor) & self.mask
            first ^= first >> half
        rows[0] = first
        return rows

    def unpack(self, rows: np.ndarray) -> list[np.ndarray]:
        first, half = rows[0], np.uint64(self.width + 1 >> 1)
        for factor in reversed(MIX):
            first = first ^ first >> half
            first = first * np.uint64(pow(factor, -1, 1 << 64)) & self.mask
        rows = np.vstack([first ^ self._others(rows), rows[1:]])
        word = np.uint64((1 << self.bits) - 1)
        return [rows[i // self.per_row] >> np.uint64(i % self.per_row * self.bits) & word for i in range(self.size)]


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal columns of ``rows`` as one, in order, with the sum of their counts."""
    order = np.lexsort(rows[::-1]) if len(rows) > 1 else np.argsort(rows[0])
    rows = rows[:, order]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return rows[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


@dataclass
class QuotientFilter:
    """Counters of the phrases whose first ``part_bits`` bits are ``part``, in order.

    ``runs`` has the number of entries for each quotient, ``remainders`` what is left of them.
    """

    packing: Packing
    part_bits: int
    part: int
    rows: np.ndarray
    counts: np.ndarray

    @property
    def quotient_bits(self) -> int:
        return min(QUOTIENT_BITS, self.packing.width - self.part_bits)

    def to_bytes(self) -> bytes:
        left = self.packing.width - self.part_bits - self.quotient_bits
        quotients = (self.rows[0] >> np.uint64(left)).astype(np.int64) & (1 << self.quotient_bits) - 1
        runs = np.bincount(quotients, minlength=1 << self.quotient_bits).astype(np.uint32)
        columns = [self.rows[0] & np.uint64((1 << left) - 1), *self.rows[1:], self.counts.astype(np.uint64), runs.astype(np.uint64)]
        sizes = [(int(c.max(initial=0)).bit_length() + 7) // 8 for c in columns]  # bytes that hold all values
        cut = [c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes() for c, size in zip(columns, sizes, strict=True)]
        return struct.pack(f"<I{len(sizes)}B", len(self.counts), *sizes) + b"".join(cut)

    @classmethod
    def from_bytes(cls, data: bytes, packing: Packing, part_bits: int, part: int) -> QuotientFilter:
        made = cls(packing, part_bits, part, np.zeros((0, 0), np.uint64), np.zeros(0, np.int64))
        n_columns = -(-packing.size // packing.per_row) + 2
        n, *sizes = struct.unpack_from(f"<I{n_columns}B", data)
        at, columns = 4 + n_columns, []
        for i, size in enumerate(sizes):
            length = 1 << made.quotient_bits if i == n_columns - 1 else n
            whole = np.zeros((length, 8), np.uint8)
            whole[:, :size] = np.frombuffer(data, np.uint8, length * size, at).reshape(length, size)
            columns.append(whole.view("<u8").ravel())
            at += length * size
        left = packing.width - part_bits - made.quotient_bits
        quotients = np.repeat(np.arange(1 << made.quotient_bits, dtype=np.uint64), columns[-1].astype(np.int64))
        top = np.uint64(part << made.quotient_bits) | quotients
        first = columns[0] | (top << np.uint64(left) if left < 64 else np.uint64(0))
        made.rows, made.counts = np.vstack([first, *columns[1:-2]]), columns[-2].astype(np.int64)
        return made


def _filters(sizes: tuple[int, ...], bits: int, part_bits: int, frequent: bytes | None) -> Callable:
    """Counts the phrases of each chunk, in a filter for each size and part."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(frequent, np.uint8) if frequent is not None else None
        for batch in batches:
            for chunk in batch["ids"]:
                ids = np.frombuffer(chunk.as_py(), np.uint32)
                pairs = (ids[:-1] > 0) & (ids[1:] > 0)
                if known is not None:
                    at = np.flatnonzero(pairs)
                    slots = Packing(2, bits).pack([ids[at], ids[at + 1]])[0] & np.uint64((1 << MAP_BITS) - 1)
                    pairs[at] = known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
                for size in sizes:
                    fits = pairs[: max(0, len(pairs) - size + 2)].copy()
                    for ahead in range(1, size - 1):
                        fits &= pairs[ahead : ahead + len(fits)]
                    at = np.flatnonzero(fits)
                    if not len(at):
                        continue
                    packing = Packing(size, bits)
                    rows, counts = summed(packing.pack([ids[at + i] for i in range(size)]), np.ones(len(at), np.int64))
                    own_bits = min(part_bits, packing.width)
                    parts = (rows[0] >> np.uint64(packing.width - own_bits)).astype(np.int64) if own_bits else np.zeros(len(counts), np.int64)
                    found, starts = np.unique(parts, return_index=True)
                    ends = np.append(starts[1:], len(parts))
                    blobs = [
                        QuotientFilter(packing, own_bits, p, rows[:, a:b], counts[a:b]).to_bytes()
                        for p, a, b in zip(found.tolist(), starts, ends, strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size] * len(found), pa.int32()), pa.array(found, pa.int64()), pa.array(blobs, pa.binary())],
                        ["size", "part", "filter"],
                    )

    return counted


def _merge(bits: int, part_bits: int, least: int) -> Callable:
    """Merges the filters of each size and part, which come in order, and gives the frequent phrases."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fold() -> None:
            nonlocal held, waiting
            whole = summed(np.hstack([f.rows for f in held]), np.concatenate([f.counts for f in held]))
            held = [QuotientFilter(held[0].packing, held[0].part_bits, held[0].part, *whole)]
            waiting = 0

        def result() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            fold()
            enough = held[0].counts >= least
            rows, packing = held[0].rows[:, enough], held[0].packing
            words = np.stack(packing.unpack(rows), axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[0].view(np.int64)),
                pa.array(list(words), pa.list_(pa.int64())),
                pa.array(held[0].counts[enough]),
            ], ["key", "numbers", "a"])

        held: list[QuotientFilter] = []
        waiting, place = 0, None
        for batch in batches:
            for size, part, data in zip(*(batch[c] for c in ("size", "part", "filter")), strict=True):
                if place != (now := (size.as_py(), part.as_py())):
                    yield from result()
                    held, waiting, place = [], 0, now
                packing = Packing(now[0], bits)
                held.append(QuotientFilter.from_bytes(data.as_py(), packing, min(part_bits, packing.width), now[1]))
                waiting += len(held[-1].counts)
                if waiting > max(1 << 20, 2 * len(held[0].counts)):
                    fold()
        yield from result()

    return merged


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All runs of up to ``longest`` words that come at least ``least`` times, and the number of all words.

    The first table has lang, words (array) and a (how often), the second lang and n.
    """
    langs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = saved(
        langs.mapInArrow(_number_texts, "lang string, ids binary, words array<string>, counts array<long>")
        .withColumn("chunk", F.monotonically_increasing_id()),
        "numbered-texts",
    )
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "chunk", "lang", (F.col("at") + 1).alias("own"), F.col("w.words").alias("word"), F.col("w.counts").alias("n")
    )
    # Numbers are given within 256 groups of words and interleaved, so no task sees all words.
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(256))
    vocabulary = saved(
        listed.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least).withColumn("group", group)
        .withColumn("number", F.row_number().over(Window.partitionBy("group").orderBy("lang", "word")) * 256 + F.col("group"))
        .select("lang", "word", "a", "number"),
        "vocabulary",
    )
    totals = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    totals = saved(totals, "words-of-langs")
    bits = int(vocabulary.agg(F.max("number")).first()[0] or 1).bit_length()
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    part_bits = max(0, (n_words // PART_WORDS).bit_length())

    # A chunk gets a number for each of its words, 0 for rare ones, so this grows as the texts do.
    numbers = listed.join(vocabulary.drop("a"), ["lang", "word"], "left").groupBy("chunk").agg(
        F.collect_list(F.struct("own", F.coalesce("number", F.lit(0)).alias("number"))).alias("numbers")
    )
    texts = saved(chunks.select("chunk", "ids").join(numbers, "chunk").select("ids", "numbers").mapInArrow(_renumber, "ids binary"), "word-numbers")

    def phrases(sizes: tuple[int, ...], frequent: bytes | None) -> DataFrame:
        filters = texts.mapInArrow(_filters(sizes, bits, part_bits, frequent), "size int, part long, filter binary")
        parts = filters.repartition("size", "part").sortWithinPartitions("size", "part")
        return saved(parts.mapInArrow(_merge(bits, part_bits, least), "key long, numbers array<long>, a long"), "phrases")

    found = phrases((2,), None)
    if longest > 2:
        found = found.union(phrases(tuple(range(3, longest + 1)), _bitmap(found)))
    ids = found.select(F.monotonically_increasing_id().alias("id"), "numbers", "a")
    named = (
        ids.select("id", "a", F.posexplode("numbers").alias("at", "number")).join(vocabulary.drop("a"), "number")
        .groupBy("id").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"), F.first("a").alias("a"))
        .select("lang", F.col("words.word").alias("words"), "a")
    )
    return vocabulary.select("lang", F.array("word").alias("words"), "a").union(named), totals


def _bitmap(pairs: DataFrame) -> bytes:
    """A bit for each slot that a pair falls into; its size is fixed."""
    slot = F.col("key").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    cells = pairs.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).collect()
    bits = np.zeros(1 << MAP_BITS - 6, np.int64)
    for cell, value in cells:
        bits[cell] = value
    return bits.astype("<i8").tobytes()


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``top`` phrases of each language.

    A phrase that comes ``a`` times is cut in two where its parts, which come ``l`` and ``r`` times, say
    least for it: the score is 1000 a n / (l r), rounded down, with ``n`` words in the language. Equal
    cuts go to the first. A phrase that is as frequent as a longer one around it is left out.
    Ties of score go to the more frequent, then to the phrase that comes first in byte order.
    """
    found, totals = frequent_phrases(docs, least, longest)
    known = saved(found.select("lang", F.array_join("words", " ").alias("phrase"), "words", "a"), "known-phrases")
    longer = known.where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inner = longer.where(F.size("words") > 2).select(
        "lang", "a", F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase")
    )
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = longer.join(covered, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("a")))
    counts = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (
        alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
        .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words")).alias("right"))
        .join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]).join(totals, "lang")
        .withColumn("above", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("below", exact("l") * exact("r"))
        .withColumn("score", F.expr("above div below"))
    )
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
