"""Near copies of documents by Order MinHash and banded alignment.

Texts are sequences of lower-cased words. Runs of five words, labelled with how often they
occurred before in the text, are hashed in many ways; of each way, the two least are kept in
the order in which they stand in the text. Texts that agree on such a pair are candidates:
unlike a plain MinHash, the pair is sensitive to order, as edit distance is. A banded
alignment then decides: two texts are near copies when at most a fifth of the longer one's
words must be edited to get from one to the other. Groups are the connected sets of these
links and of equal texts.

Each text counts whole, however long. A null text is a copy of nothing. Empty texts are copies of
each other. Repeated rows are equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import fingerprint, saved, small_batches
from motionframe.llm.groups import bodies_of, linked_groups, profile
from motionframe.llm.word_hashes import MIX, mixed, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: So many find nine of ten pairs even where a fifth of all words differ.
SKETCHES = 60
#: Each way orders shingles by (hash ^ number) * odd number.
WAYS = np.random.default_rng(3).integers(0, 1 << 32, (2, SKETCHES, 1), np.uint32) | np.array([0, 1], np.uint32)[:, None, None]
ROWS, LAST = np.arange(SKETCHES, dtype=np.uint64), np.uint32((1 << 32) - 1)


def words_of(text: str) -> np.ndarray:
    """A hash for each lower-cased word."""
    return word_hashes(text.lower().encode("utf-8", "surrogatepass"))


def sketches(words: np.ndarray) -> np.ndarray:
    """One hash per way of the two least labelled shingles, in text order."""
    if not len(words):
        return np.zeros(0, np.uint64)
    n = max(1, len(words) - SHINGLE + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        runs = mixed(runs + words[i : i + n])
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.zeros(n, np.int64)  # where each run of equal shingles starts
    np.multiply(np.arange(1, n), ranked[1:] != ranked[:-1], out=first[1:])
    seen = np.empty(n, np.uint64)
    seen[order] = np.arange(n) - np.maximum.accumulate(first)
    labelled = mixed(runs + seen * MIX)
    short = (labelled >> np.uint64(32)).astype(np.uint32)
    least = np.empty((2, SKETCHES), np.int64)
    step = max(1, 20_000 // n)  # ways at once, within some memory
    for at in range(0, SKETCHES, step):
        values = (short ^ WAYS[0, at : at + step]) * WAYS[1, at : at + step]
        least[0, at : at + step] = found = values.argmin(axis=1)
        values[np.arange(len(values)), found] = LAST
        least[1, at : at + step] = values.argmin(axis=1)
    least.sort(axis=0)  # text order
    return mixed(labelled[least[0]] * np.uint64(3) + labelled[least[1]] + ROWS)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [words_of(t or "") for t in batch["text"].to_pylist()]
        found = [sketches(w) for w in words]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
        sizes, profiles = pa.array(map(len, words), pa.int32()), pa.array(map(profile, words), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["node"], lists, sizes, profiles], ["doc_id", "node", "sketches", "size", "profile"]
        )


def banded_distance(a: list[np.ndarray], b: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distance of each a[i] to b[i] over paths within ``band`` of the diagonal.

    Never below the true distance, and equal to it where that is at most ``band``.
    All pairs advance together, a row of the band at a time.
    """
    far = np.int32(1 << 29)
    la, lb = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    height, width = int(la.max(initial=0)), 2 * band + 1
    left = np.zeros((len(a), height), np.int64)
    right = np.full((len(a), height + width), -1, np.int64)
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        left[i, : len(x)] = x
        y = y[: height + band]
        right[i, band : band + len(y)] = y
    steps = np.arange(width, dtype=np.int32)
    row = np.where(steps >= band, steps - band, far) + np.zeros((len(a), 1), np.int32)
    at = lb - la + band
    out = np.full(len(a), far)
    inside = (at >= 0) & (at < width)
    done = inside & (la == 0)
    out[done] = row[done, at[done]]
    for i in range(1, height + 1):
        change = row + (right[:, i - 1 : i - 1 + width] != left[:, i - 1 : i])
        if i <= band:  # the column before the first word of b
            change[:, band - i] = i
            change[:, : band - i] = far
        np.minimum(change[:, :-1], row[:, 1:] + 1, out=change[:, :-1])
        row = np.minimum.accumulate(change - steps, axis=1) + steps
        done = inside & (la == i)
        if done.any():
            out[done] = row[done, at[done]]
    return out


def near(a: list[np.ndarray], b: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """Whether each pair of word sequences is at least so similar.

    A narrow band accepts most copies at once. Pairs that it does not settle get wider
    ones, up to the largest distance allowed, unless their words alone differ too much.
    """
    longest = np.array([max(len(x), len(y)) for x, y in zip(a, b, strict=True)])
    allowed = np.floor(longest * (1 - similarity) + 1e-9).astype(int)
    result = np.zeros(len(a), bool)
    left = [i for i in range(len(a)) if abs(len(a[i]) - len(b[i])) <= allowed[i]]
    left = [i for i in left if _words_apart(a[i], b[i]) <= allowed[i]]
    band = 16
    while left:
        left.sort(key=lambda i: longest[i])
        start = 0
        while start < len(left):  # as many pairs at once as fit into a few MB
            end = start + 1
            while end < len(left) and (end - start) * (longest[left[end]] + band) < 300_000:
                end += 1
            part = left[start:end]
            enough = min(band, int(allowed[part].max()))
            result[part] = banded_distance([a[i] for i in part], [b[i] for i in part], enough) <= allowed[part]
            start = end
        left = [i for i in left if not result[i] and band < allowed[i]]
        band *= 4
    return result


def _words_apart(a: np.ndarray, b: np.ndarray) -> int:
    """The least number of edits that the two bags of words allow."""
    both, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    more = np.bincount(where[: len(a)], minlength=len(both)) - np.bincount(where[len(a) :], minlength=len(both))
    return int(max(more[more > 0].sum(), -more[more < 0].sum()))


def _could_be_near(a: np.ndarray, b: np.ndarray, more: np.ndarray, less: np.ndarray) -> np.ndarray:
    return np.maximum(more, less) <= np.floor(np.maximum(a, b) * (1 - SIMILARITY) + 1e-9)


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words_of(t.as_py()).astype(np.uint32).tobytes() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.binary())], ["node", "body"])


def copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, node (fingerprint of the text) and root: rows of equal root are near copies.

    ``docs`` has doc_id and text. One row comes back per row that went in.
    """
    texts = docs.select("doc_id", fingerprint(F.col("text")).alias("mark"), "text")
    with small_batches(docs.sparkSession):  # of whole texts
        sketched = saved(
            texts.withColumnRenamed("mark", "node")
            .mapInArrow(_sketch_batches, "doc_id long, node binary, sketches array<long>, size int, profile binary"),
            "sketches",
        )
        once = saved(sketched.where("size > 0").dropDuplicates(["node"]).withColumn("mark", F.col("node")), "distinct-texts")
        members = once.select(F.explode("sketches").alias("key"), "node")
        keys = saved(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-sketches")
        shared = saved(members.join(keys, "key").select("key", "node", "n"), "shared")
        items = saved(once.drop("sketches").join(shared.select("node").distinct(), "node", "left_semi"), "sketched-alike")
        roots = linked_groups(shared, items, partial(bodies_of, texts, items, _word_hashes), _could_be_near, near, np.uint32)
    return sketched.select("doc_id", "node").join(roots, "node", "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("root")
    )


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """doc_id, class_id (the least doc_id of its group) and kept (whether it is that one)."""
    rows = saved(copy_groups(docs), "copy-groups")
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id",
        F.coalesce("least", "doc_id").alias("class_id"),
        F.coalesce(F.col("least") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` of each group of near copies, with the columns it came with.

    The row with the least doc_id stays; a row without one stays only where no row of its
    group has one. Of rows equal in doc_id and text any one stays. Null texts all stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    groups = copy_groups(docs.select("doc_id", "text")).where("root is not null")
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node")).alias("first")
    )
    staying = first.select("first.node", F.coalesce("first.doc_id", F.lit(-1)).alias("id"))
    rows = docs.select(
        fingerprint(F.col("text")).alias("node"),
        F.coalesce("doc_id", F.lit(-1)).alias("id"),
        F.struct(*columns).alias("row"),
    )
    kept = rows.join(staying, ["node", "id"], "left_semi").dropDuplicates(["node", "id"])
    return kept.select("row.*").union(docs.where("text is null").select(*columns))
