"""Phrase mining against plain counting, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from motionframe.llm import phrases


def plain(rows, least, longest, top):
    """The stated result, by counting every phrase as a tuple of words."""
    counts, totals, result = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    around = Counter()
    for (lang, *words), a in found.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    part = (lang, *words[i:j])
                    around[part] = max(around[part], a)
    for (lang, *words), a in found.items():
        if around[lang, *words] < a:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            result.append((lang, " ".join(words), a, left, right, totals[lang], score))
    result.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    for lang, *rest in result:
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield (lang, ranks[lang], *rest)


@pytest.fixture(scope="module")
def rows():
    luck = random.Random(3)
    pool = "New york City of the and café 中文 a-b x\x00y   ﬁ Ünder".split(" ") + ["\x1c"]
    texts = ["".join(luck.choice(pool) + luck.choice([" ", " ", " ", "\t", ". ", "\r\n", ","]) for _ in range(luck.randint(0, 90))) for _ in range(120)]
    found = [(luck.choice(["en", "de", None]), t) for t in texts]
    return found + [found[0]] * 9 + [("en", None), ("en", ""), (None, " \t.")]


@pytest.mark.parametrize("chunk, words", [(8 << 20, 1 << 21), (300, 64)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, chunk, words):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(phrases, "PART_WORDS", words)
    table = [(lang, text, "other") for lang, text in rows]
    df = spark.createDataFrame(table, "lang string, text string, phrase string")
    got = phrases.collocations(df, least=4, top=150).collect()
    want = list(plain(rows, 4, 5, 150))
    assert len(want) > 150
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_texts_no_phrases(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(df).count() == 0


@pytest.mark.parametrize("size, bits", [(2, 1), (2, 17), (3, 17), (5, 17), (5, 25), (2, 32), (4, 32)])
def test_filters_give_back_what_went_in(size, bits):
    luck = np.random.default_rng(size * bits)
    packing = phrases.Packing(size, bits)
    words = [luck.integers(0, 1 << bits, 3000, np.uint64) for _ in range(size)]
    rows, counts = phrases.summed(packing.pack(words), luck.integers(1, 1 << 40, 3000))
    part_bits = min(3, packing.width)
    parts = (rows[0] >> np.uint64(packing.width - part_bits)).astype(int)
    back = []
    for part in sorted(set(parts)):
        mine = parts == part
        data = phrases.QuotientFilter(packing, part_bits, part, rows[:, mine], counts[mine]).to_bytes()
        again = phrases.QuotientFilter.from_bytes(data, packing, part_bits, part)
        assert (again.rows == rows[:, mine]).all() and (again.counts == counts[mine]).all()
        back += zip(*(w.tolist() for w in packing.unpack(again.rows)))
    assert sorted(back) == sorted(set(zip(*(w.tolist() for w in words))))
