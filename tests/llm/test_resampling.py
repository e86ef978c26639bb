"""Importance resampling against a plain version, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from motionframe.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain(docs, target):
    source, wanted = (Counter(b for t in texts for b in buckets(t)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    rows = []
    for doc_id, text in docs:
        n, found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: 25 * len(able) // 100], 1)}
    return [(r[0], *r[2:], ranks.get(r[0])) for r in rows]


@pytest.fixture(scope="module")
def texts():
    luck = random.Random(8)
    pool = "The cat_sat on Ünder 中文 mat 42 été a'b \x00 x-ray".split(" ")
    rows = [(i, " ".join(luck.choices(pool, k=luck.randint(0, 60)))) for i in range(400)]
    return rows + [(400, None), (401, ""), (402, "one " * 50_000), (403, rows[3][1]), (-5, rows[4][1])]


def test_draw_equals_plain_version(spark, texts):
    target = [texts[7][1], None, "the cat sat on the mat " * 30]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, rank int, level string")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.drawn_documents(docs, items)
    assert sorted(map(tuple, got.collect())) == sorted(plain(texts, target))
    drawn = {r.doc_id for r in got.where("rank is not null").collect()}
    taken = resampling.resampled(docs, items)
    assert taken.columns == docs.columns and {r.doc_id for r in taken.collect()} == drawn


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.drawn_documents(docs, docs.select("text")).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    rows = resampling.drawn_documents(odd, docs.select("text")).collect()
    assert len(rows) == 3 and all(r.rank is None for r in rows)
