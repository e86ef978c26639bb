"""Benchmark items found in documents, even when edited, by pigeonhole pieces.

Texts are sequences of lower-cased words without punctuation. An item of m words may differ
from a passage by a fifth of m edited words. It is split into one piece more than that: however
the edits fall, one piece stays whole. Exact hits of pieces are looked up in one pass over each
document, and Myers' bit-parallel algorithm measures the edit distance around every hit.

Items are searched in blocks of bounded size, each against all documents, so a benchmark of any
size works. Items of under eight words count only as exact copies, and those of under four words,
which any text may hold by chance, only where they are the whole document. In scripts without
spaces each letter is a word. Null and empty texts hold no item, and items without words are in none.
Repeated rows are each searched; documents count whole, however long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import fingerprint, saved

ERROR_SHARE = 0.2
#: Shorter items must be copied exactly, and the shortest be the whole text.
EXACT_BELOW, WHOLE_BELOW = 8, 4
BLOCK_ITEMS = 50_000
#: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")
STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def budget(n_words: int) -> int:
    return int(n_words * ERROR_SHARE + 1e-9) if n_words >= EXACT_BELOW else 0


def best_match(item: list[int], passage: list[int]) -> tuple[int, int]:
    """Least edit distance of the item to any part of the passage, and where that part ends.

    Myers' algorithm: the bits of two integers hold a column of the distance table as
    differences between neighbours, and a few operations advance all of it by one word.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for at, word in enumerate(passage, 1):
        equal = masks.get(word, 0)
        flat = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(flat | up)), up & flat
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        vertical = equal | down
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if score < best:
            best, end = score, at
    return best, end


class Pieces:
    """The pieces of a block of items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items, found = [], {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if not ids:
                continue
            cuts = np.linspace(0, len(ids), budget(len(ids)) + 2).astype(int)
            for start, end in zip(cuts, cuts[1:], strict=False):
                key = self.keys(np.array(ids[start:end], np.uint64), end - start)[0]
                found.setdefault(int(end - start), {}).setdefault(int(key), []).append((len(self.items), int(start)))
            self.items.append((item_id, ids))
        self.found = {size: (np.array(sorted(keys), np.uint64), keys) for size, keys in found.items()}

    @staticmethod
    def keys(ids: np.ndarray, size: int) -> np.ndarray:
        n = len(ids) - size + 1
        out = np.zeros(n, np.uint64)
        for i in range(size):
            out = (out ^ ids[i : i + n]) * STEP
            out ^= out >> np.uint64(32)
        return out

    def search(self, words: list[str]) -> dict[int, tuple[int, int, int]]:
        """item_id -> distance, first word and end of the best passage within the budget."""
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        places = set()
        for size, (sorted_keys, where) in self.found.items():
            if len(ids) < size:
                continue
            keys = self.keys(ids, size)
            at = np.searchsorted(sorted_keys, keys)
            at[at == len(sorted_keys)] = 0
            for hit in np.flatnonzero(sorted_keys[at] == keys):
                places.update((item, int(hit) - start) for item, start in where[int(keys[hit])])
        found: dict[int, tuple[int, int, int]] = {}
        reached: dict[int, int] = {}
        for item, start in sorted(places):
            item_id, own = self.items[item]
            if len(own) < WHOLE_BELOW and len(own) != len(ids):
                continue
            slack = budget(len(own))
            if start + slack <= reached.get(item, -1):
                continue  # the window before held all that this one would show
            first, end = max(0, start - slack), start + len(own) + 2 * slack
            reached[item] = start + slack
            window = ids[first:end].tolist()
            distance, stop = best_match(own, window)
            if distance <= slack and distance < found.get(item_id, (slack + 1,))[0]:
                _, back = best_match(own[::-1], window[:stop][::-1])
                found[item_id] = (distance, first + stop - back, first + stop)
        return found


def _search_with(pieces: Pieces):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, node, item_id, *match)
                for doc_id, node, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "node", "text")), strict=True)
                for item_id, match in pieces.search(words_of(text)).items()
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.binary(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                ["doc_id", "node", "item_id", "distance", "first_word", "end_word"],
            )

    return search


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: edit distance and the words it spans.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``node`` is the fingerprint
    of the document's text, which tells rows with equal or no doc_id apart. Words count from 0.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    found = None
    texts = docs.select("doc_id", fingerprint(F.col("text")).alias("node"), "text")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = texts.mapInArrow(
            _search_with(Pieces([tuple(r) for r in own])),
            "doc_id long, node binary, item_id long, distance long, first_word long, end_word long",
        )
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found, with the columns they came with."""
    leaking = saved(leaks(docs.select("doc_id", "text"), benchmark).select("node").distinct(), "leaks")
    rows = docs.select(fingerprint(F.col("text")).alias("node"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(leaking, "node", "left_anti").select("row.*")
