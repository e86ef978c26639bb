"""Token ids of documents in compact binary files: canonical length-limited Huffman codes.

A token table is a folder with two Parquet tables that Spark writes and reads:

- ``code``: one row with the code length in bits of every id, from which the canonical code
  follows. Frequent ids get short codes; the lengths come from counts over all documents.
- ``blocks``: documents in ascending order of doc_id, about a million ids to a block. A block
  has its place (``part``, ``block``), the documents' ids and token counts, the number of ids,
  and ``payload``: a bit stream, most significant bit first. ``checkpoints`` holds the bit
  offset of every 256th id.

Every block can be read alone. Within a block, decoding starts at all checkpoints at once and
takes each next id from a table indexed by the next bits.

Null texts count as empty. Each document ends with an end id. Rows with equal doc_id stay
separate documents, in order of their texts; rows without doc_id come first.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from motionframe.llm.common import saved
from motionframe.session import new_run_dir

STRIDE = 256
BLOCK_TOKENS = 1_000_000
END_ID = 0
#: A block of plain ids.
IDS = pa.schema(
    {
        "part": pa.int32(), "block": pa.int32(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()),
        "n_tokens": pa.int64(), "wide": pa.bool_(), "ids": pa.binary(),
    }
)
#: Unicode white space as the tokenizer's split pattern sees it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: No token of a byte-level vocabulary spans two of these runs, so each is encoded once. A word
#: is a run of its own where punctuation follows; an apostrophe may belong to the word.
RUN = re.compile(
    rf" ?[^\W_]++(?=[!-&(-/:-@\[-`{{-~{SPACE}]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


#: A space that doesn't begin a run with the character behind it.
WIDE_GAP = re.compile(rf" (?:[{SPACE}]|\Z)")
#: Bytes of known runs that a worker keeps, and the longest that is worth keeping.
MOST_KNOWN, LONGEST_KNOWN = 150_000_000, 40
#: Runs that the tokenizer gets as the lines of one text.
AT_ONCE = 500


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, run by run.

    Texts are cut at spaces, and each different word is cut into runs once for all of them. Runs
    seen before come from a dictionary, which shrinks to those in use when it has grown large.
    Texts that hold a special token, which may span runs, go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self._encode(["\n"])[0]
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(x)}I", *x.ids) for x in found]

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        """Ids of runs without white space but a first space, many to a text."""
        out = []
        for ids in self._encode(["\n".join(runs[i : i + AT_ONCE]) for i in range(0, len(runs), AT_ONCE)]):
            ends = (np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_end, "<u4")) * 4).tolist()
            out += [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)], strict=True)]
        return out

    def _learn(self, runs: set[str], whole: set[str]) -> list[str]:
        """Makes all ``runs`` known; gives those that are too long to be kept."""
        if self.size > MOST_KNOWN:
            self.known = {r: self.known[r] for r in runs if r in self.known}
            self.size = sum(150 + 5 * len(r) for r in self.known)
        new = [r for r in runs if r not in self.known]
        alone = [r for r in new if r in whole or r.isspace()]
        joined = [r for r in new if not (r in whole or r.isspace())]
        self.known.update(zip(alone, self._encode(alone), strict=True))
        self.known.update(zip(joined, self._encode_runs(joined), strict=True))
        self.size += sum(150 + 5 * len(r) for r in new if len(r) <= LONGEST_KNOWN)  # bytes, about
        return [r for r in new if len(r) > LONGEST_KNOWN]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        whole = {t for t in texts if any(s in t for s in self.special)}
        uncut = [t in whole or WIDE_GAP.search(t) is not None for t in texts]
        # A text's first word has no space before it. In its place stands all of a text that isn't cut.
        first = [t if u else t.partition(" ")[0] for t, u in zip(texts, uncut, strict=True)]
        words = pc.split_pattern(pa.array([t[len(f) :] for t, f in zip(texts, first, strict=True)], pa.large_string()), " ")
        different = words.values.dictionary_encode()
        first_runs = [[t] if t in whole else RUN.findall(t) for t in first]
        runs = RUN.findall("".join(f" {w or '-'}" for w in different.dictionary.to_numpy(zero_copy_only=False)))
        starts = np.flatnonzero(np.fromiter((r[0] == " " for r in runs), bool, len(runs)))
        runs.extend(chain.from_iterable(first_runs))
        ends = np.append(starts[1:], len(runs) - sum(map(len, first_runs)))
        ends = np.concatenate([ends, ends[-1] + np.cumsum([len(r) for r in first_runs])])

        too_long = self._learn(set(runs), whole)
        found = list(map(self.known.__getitem__, runs))
        for run in too_long:
            del self.known[run]
        before = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
        starts, ends = before[np.append(0, ends[:-1])], before[ends]  # of each word's ids

        borders, which = words.offsets.to_numpy(), different.indices.to_numpy().copy()
        which[borders[:-1]] = np.arange(len(starts) - len(first), len(starts))
        n = (ends - starts)[which]
        until = np.cumsum(n)
        places = np.repeat(starts[which] - until + n, n)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        stops = until[borders[1:] - 1].tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *stops[:-1]], stops, strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a worker process, which thus share the runs it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)


def _tokenize(tokenizer_json: str, block_tokens: int) -> Callable:
    """Blocks of ids as little-endian 16-bit integers, or 32-bit ones where a block needs them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = _encoder(tokenizer_json), np.array([END_ID], "<u4").tobytes(), TaskContext.get().partitionId()
        block, docs, texts, held = 0, [], [], 0

        def flush() -> pa.RecordBatch:
            sizes = [len(t) // 4 for t in texts]
            ids = np.frombuffer(b"".join(texts), "<u4")
            wide = bool(ids.max() >> 16)
            values = [part, block, docs, sizes, len(ids), wide, ids.astype("<u4" if wide else "<u2").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, IDS.types, strict=True)], schema=IDS)

        for whole in batches:
            for start in range(0, len(whole), 5000):  # words repeat, so more texts at once take less time
                batch = whole.slice(start, 5000)
                encoded = encoder.encode([t or "" for t in batch["text"].to_pylist()])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                    docs.append(doc_id)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= block_tokens:
                        yield flush()
                        block, docs, texts, held = block + 1, [], [], 0
        if docs:
            yield flush()

    return run


def _ids(batch: pa.RecordBatch, i: int) -> np.ndarray:
    return np.frombuffer(batch["ids"][i].as_buffer(), "<u4" if batch["wide"][i].as_py() else "<u2")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for i in range(len(batch)):
            found = np.bincount(_ids(batch, i), minlength=len(total))
            found[: len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits for each id in the best prefix code with no code over ``longest``; 0 where unused.

    Package-merge: on each level the ids' counts are merged with pairs from the level before.
    The cheapest 2n - 2 entries of the last level are then followed back down.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, own = leaves, []
    for _ in range(longest):
        own.append(level is leaves or is_leaf)
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        joint = np.concatenate([leaves, pairs])
        rank = np.argsort(joint, kind="stable")
        level, is_leaf = joint[rank], rank < len(leaves)
    take = 2 * len(used) - 2
    for flags in reversed(own):
        n = take if flags is True else int(flags[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        self.order = used[np.argsort(lengths[used], kind="stable")]
        room = 1 << (self.longest - self.lengths[self.order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (np.cumsum(room) - room) >> (self.longest - self.lengths[self.order])
        self.table = np.repeat(self.order, room)
        self.table = np.append(self.table, np.zeros((1 << self.longest) - len(self.table), np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` and the bit offset of every 256th."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        word = starts >> 5
        placed = self.codes[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
        size = int(ends[-1] >> 5) + 2 if len(ids) else 0
        # Codes don't overlap, so sums of their 32-bit halves are exact in doubles.
        packed = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), size)
        packed += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return packed.astype(">u4").tobytes(), starts[::STRIDE]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit stream, read from all checkpoints side by side."""
        packed = np.append(np.frombuffer(payload, ">u4"), [0, 0]).astype(np.uint64)
        at = np.array(checkpoints, np.int64)
        out = np.zeros((STRIDE, len(at)), np.uint32)
        drop = np.uint64(64 - self.longest)
        for step in range(STRIDE):
            if step == n - (len(at) - 1) * STRIDE:  # the last lane has ended
                at = at[:-1]
            word = at >> 5
            window = (packed[word] << np.uint64(32) | packed[word + 1]) << (at & 31).astype(np.uint64)
            ids = self.table[window >> drop]
            out[step, : len(at)] = ids
            at = at + self.lengths[ids]
        return out.T.reshape(-1)[:n]


def _pack(lengths: bytes) -> Callable:
    """Each block's ids replaced by their bit stream and its checkpoints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(np.frombuffer(lengths, np.uint8))
        for batch in batches:
            for i in range(len(batch)):
                payload, checkpoints = code.encode(_ids(batch, i))
                packed = [pa.array([payload]), pa.array([checkpoints], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:5], *packed], [*IDS.names[:5], "payload", "checkpoints"])

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encodes every text of ``docs`` (doc_id, text) into a new token table at ``folder``.

    Texts are sorted and tokenized once, into blocks of plain ids. Counts come from these, and
    each block is then packed where it lies.
    """
    place = "part int, block int, doc_ids array<long>, sizes array<long>, n_tokens long"
    texts = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = saved(texts.mapInArrow(_tokenize(tokenizer_json, block_tokens), f"{place}, wide boolean, ids binary"), "ids", "zstd")
    counted = blocks.select("wide", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in counted), default=0) + 1, np.int64)  # a vocabulary at most
    for token, n in counted:
        counts[token] = n
    lengths = code_lengths(counts, max(16, int(len(counts)).bit_length() + 2)).tobytes()
    docs.sparkSession.createDataFrame([(bytearray(lengths),)], "lengths binary").coalesce(1).write.parquet(os.path.join(folder, "code"))
    blocks.mapInArrow(_pack(lengths), f"{place}, payload binary, checkpoints array<long>").write.parquet(os.path.join(folder, "blocks"))


def _decode_blocks(lengths: bytes, give: Callable[[np.ndarray], object], kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(np.frombuffer(lengths, np.uint8))
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                sizes = row["sizes"][0].values.to_numpy()
                ids = code.decode(row["payload"][0].as_py(), row["checkpoints"][0].values.to_numpy(), int(sizes.sum()))
                ends = np.cumsum(sizes)
                found = [give(ids[e - n : e]) for e, n in zip(ends, sizes, strict=True)]
                place = [pa.array(np.full(len(sizes), row[c][0].as_py(), np.int32)) for c in ("part", "block")]
                yield pa.RecordBatch.from_arrays(
                    [*place, row["doc_ids"][0].values, pa.array(ends - sizes), pa.array(sizes), pa.array(found, kind)],
                    ["part", "block", "doc_id", "before", "n_tokens", "value"],
                )

    return run


def _read(spark: SparkSession, folder: str, give: Callable, kind: pa.DataType, sql_kind: str) -> DataFrame:
    """doc_id, start, n_tokens and value (``give`` of its ids) of every document."""
    lengths = bytes(spark.read.parquet(os.path.join(folder, "code")).first()[0])
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first")
    )
    starts = saved(
        blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("offset"))
        .join(parts, "part").select("part", "block", (F.col("first") + F.col("offset")).alias("first")),
        "block-starts",
    )
    schema = f"part int, block int, doc_id long, before long, n_tokens long, value {sql_kind}"
    return (
        blocks.mapInArrow(_decode_blocks(lengths, give, kind), schema)
        .join(starts, ["part", "block"])
        .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "value")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document."""
    return _read(spark, folder, lambda ids: ids.astype(np.int32), pa.list_(pa.int32()), "array<int>").withColumnRenamed("value", "ids")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_tokens``, with the CRC-32 of each document's ids instead of the ids."""
    crc = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    return _read(spark, folder, crc, pa.int64(), "long").withColumnRenamed("value", "ids_crc32")


def written_and_read(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the token table of ``docs`` and gives the digests read back from it.

    ``tokenizer`` is the path of a byte-level tokenizer in the ``tokenizers`` JSON format that
    the driver can read; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_json)
    return token_digests(docs.sparkSession, folder)
