"""Scores documents with random-indexing word vectors and a small neural network.

Words (runs of letters or digits, and runs of other signs) fall into a fixed number of hash
buckets. Each bucket has a random index vector; its word vector is the sum of the index vectors
of its neighbours over all documents. A document is the average of its words' vectors together
with the average of their index vectors. A network of two layers learns the label from these,
and a temperature fitted on rows that it has not seen makes its scores probabilities.

Word vectors come from every text. Only the network is fitted on a bounded sample: the
``most_rows`` labelled documents with the least hash, which the driver can hold.

Null and empty texts have a vector of zeros and get the score that the network gives it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import saved

BUCKETS = 1 << 13
WIDTH = 32
REACH = 2
TOKEN = re.compile(r"\w+|[^\w\s]+")


class Buckets(dict):
    """Bucket of each word, kept for the next time; starts anew when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = TOKEN.findall(text) if text else []
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def index_vectors() -> np.ndarray:
    """Sparse random signs: a few of each bucket's places are 1 or -1."""
    return np.random.default_rng(7).choice([-1.0, 0, 0, 0, 0, 0, 0, 1.0], (BUCKETS, WIDTH)).astype(np.float32)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buckets, index = Buckets(), index_vectors()
    total, seen = np.zeros((BUCKETS, WIDTH)), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            words = buckets.of(text)
            if not len(words):
                continue
            sums = np.zeros((len(words) + 1, WIDTH), np.float32)
            np.cumsum(index[words], axis=0, out=sums[1:])
            at = np.arange(len(words))
            near = sums[np.minimum(at + REACH + 1, len(words))] - sums[np.maximum(at - REACH, 0)] - index[words]
            order = np.argsort(words, kind="stable")
            own, starts, counts = np.unique(words[order], return_index=True, return_counts=True)
            total[own] += np.add.reduceat(near[order], starts, axis=0)
            seen[own] += counts
    own = np.flatnonzero(seen)
    flat = pa.array(total[own].reshape(-1))
    vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * WIDTH), flat)
    yield pa.RecordBatch.from_arrays([pa.array(own), vectors], ["bucket", "vector"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector per bucket, summed over all texts. Its size is fixed."""
    parts = docs.select("text").mapInArrow(_contexts, "bucket long, vector array<double>")
    sums = parts.groupBy("bucket").agg(F.array(*(F.sum(F.col("vector")[i]) for i in range(WIDTH))).alias("vector"))
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    for bucket, vector in sums.collect():
        vectors[bucket] = vector
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pool(vectors: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, joint = Buckets(), np.concatenate([vectors, index_vectors()], axis=1)
        for batch in batches:
            rows = [buckets.of(t) for t in batch["text"].to_pylist()]
            pooled = [(joint[r].mean(axis=0) if len(r) else np.zeros(2 * WIDTH)).astype("<f4").tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(pooled, pa.binary())], ["doc_id", "vector"])

    return run


class Network:
    """Two layers with a logistic output, trained by Adam on the cross-entropy."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0):
        luck = np.random.default_rng(seed)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.mean) / self.spread
        held = luck.random(len(x)) < 0.2
        self.layers = [luck.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), luck.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers]
        fit_x, fit_y, step = x[~held], y[~held], 0
        for _ in range(epochs):
            order = luck.permutation(len(fit_x))
            for start in range(0, len(order), 256):
                part = order[start : start + 256]
                inner = np.maximum(fit_x[part] @ self.layers[0] + self.layers[1], 0)
                error = (1 / (1 + np.exp(-(inner @ self.layers[2] + self.layers[3]))) - fit_y[part]) / len(part)
                back = np.outer(error, self.layers[2]) * (inner > 0)
                slopes = [fit_x[part].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
                step += 1
                for w, g, m, v in zip(self.layers, slopes, first, second, strict=True):
                    g = g + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.temperature = self._calibrated(self._raw(x[held]), y[held]) if held.any() else 1.0

    def _raw(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.layers[0] + self.layers[1], 0) @ self.layers[2] + self.layers[3]

    @staticmethod
    def _calibrated(raw: np.ndarray, y: np.ndarray) -> float:
        """The temperature with the least cross-entropy on unseen rows."""
        tried = np.geomspace(0.25, 16, 61)
        loss = [np.logaddexp(0, np.where(y == 1, -raw, raw) / t).mean() for t in tried]
        return float(tried[int(np.argmin(loss))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw((x - self.mean) / self.spread) / self.temperature, -30, 30)))


def _score(network: Network) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["vector"].to_pylist()), "<f4").reshape(len(batch), 2 * WIDTH)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(network.score(x))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """doc_id, held_out, score (that quality is 1) and predicted for every document.

    Documents whose crc32(doc_id as text) leaves 1 when divided by 3 are held out: their labels
    are never read. Without labels to learn from, every score is 0.5. A document with both labels
    is learned from twice, once with each.
    """
    pooled = saved(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pool(word_vectors(docs)), "doc_id long, vector binary"),
        "document-vectors",
    )
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    known = labels.where("quality in (0, 1)").where(~held_out).select("doc_id", "quality").distinct()
    # Rows with the least hashes are learned from. Most others are left out before any are sorted.
    share = min(1.0, 1.2 * most_rows / max(1, known.count()))
    low = F.xxhash64("doc_id") <= F.lit(min(int(share * 2**64), 2**64 - 1) - 2**63)
    sample = (
        pooled.join(known.where(low), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "vector")
        .limit(most_rows).select("vector", "quality").collect()
    )
    if sample:
        x = np.frombuffer(b"".join(bytes(r[0]) for r in sample), "<f4").reshape(len(sample), 2 * WIDTH).astype(np.float64)
        network = Network(x, np.array([r[1] for r in sample], np.float64))
        scored = pooled.mapInArrow(_score(network), "doc_id long, score double")
    else:
        scored = pooled.select("doc_id", F.lit(0.5).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
