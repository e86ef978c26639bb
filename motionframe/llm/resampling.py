"""Draws documents that resemble a target corpus, by importance resampling.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Features
are runs of one or more consecutive words, kept only as a bucket of their CRC-32. A bucket that is
more usual in the target than in the documents gains weight, and a document weighs the mean of
its features' gains. Noise that the document's number decides is added to the weight, so that the
highest scores are a random draw without replacement in which heavier documents come up more often.

Words are found in UTF-8 bytes: one table lower-cases them and blanks all separators. The CRC-32
of a longer run goes on from that of the run before it, so no run is ever put together.

Null and empty texts have no features and the weight 0. Rows without a doc_id draw their noise as
if it were empty. Repeated rows score alike, and each of them may be drawn.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionframe.llm.common import free_name, saved

BUCKETS = 10_000
LONGEST = 2
FEWEST_WORDS = 20
PERCENT = 25
SEED = 7

_KEPT = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
#: Lower-cases A-Z and turns every byte that belongs to no word into a space.
TABLE = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())


def features(text: bytes, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of up to ``longest`` words."""
    words = text.translate(TABLE).split()
    hashes = found = list(map(crc32, words))
    for ahead in range(1, min(longest, len(words))):
        hashes = list(map(crc32, words[ahead:], map(crc32, repeat(b" "), hashes)))
        found = found + hashes
    return len(words), np.array(found, np.int64) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in batch["text"].cast(pa.binary()))


def bucket_counts(docs: DataFrame, longest: int = LONGEST) -> dict[int, int]:
    """How many features of all texts fall into each bucket; there are never more than ``BUCKETS``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in _texts(batch):
                counts.update(features(text, longest)[1].tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(counts.keys(), pa.int32()), "n": pa.array(counts.values(), pa.int64())})

    return dict(docs.select("text").mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect())


def gains(source: dict[int, int], target: dict[int, int]) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in the target over that in the source, rounded down."""
    of_source, of_target = sum(source.values()) + BUCKETS, sum(target.values()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((target.get(b, 0) + 1) * of_source / ((source.get(b, 0) + 1) * of_target)))
        for b in range(BUCKETS)
    ])


def _noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def scores(docs: DataFrame, target: DataFrame, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score (weight and noise) of every row of ``docs``."""
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                n, found = features(text, longest)
                rows.append((n, len(found), int(gain[found].sum()) // max(1, len(found))))
            n_words, n_features, weight = (pa.array([r[i] for r in rows], pa.int64()) for i in range(3))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n_words, n_features, weight], ["doc_id", "n_words", "n_features", "weight"])

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    )


def drawn_documents(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS, seed: int = SEED
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``; rank is null if it isn't drawn.

    The draw takes ``percent`` of the documents with at least ``fewest_words`` words. Equal scores
    go to the smaller doc_id first.
    """
    scored = saved(scores(docs, target, seed=seed), "importance-scores")
    able = scored.where(F.col("n_words") >= fewest_words)
    # Scores are whole numbers within some ten thousands, so this table stays small at any size.
    levels = able.groupBy("score").agg(F.count("*").alias("n")).toPandas().sort_values("score", ascending=False)
    levels["before"] = levels["n"].cumsum() - levels["n"]
    wanted = int(levels["n"].sum()) * percent // 100
    rows = levels[levels["before"] < wanted][["score", "before"]].astype("int64").values.tolist()
    reached = docs.sparkSession.createDataFrame(rows, "level long, before long")
    able_level = F.when(F.col("n_words") >= fewest_words, F.col("score"))
    joined = scored.join(F.broadcast(reached), able_level == F.col("level"), "left")
    columns = ["doc_id", "n_features", "weight", "score"]
    place = F.row_number().over(Window.partitionBy("level").orderBy("doc_id")) + F.col("before")
    high = joined.where("level is not null").select(*columns, F.when(place <= wanted, place).alias("rank"))
    return high.union(joined.where("level is null").select(*columns, F.lit(None).cast("long")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The drawn rows of ``docs``, with the columns they came with. doc_id must be unique."""
    taken = free_name(docs, "taken")
    ids = drawn_documents(docs.select("doc_id", "text"), target, percent).where("rank is not null").select(F.col("doc_id").alias(taken))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids[taken]), "left_semi")
