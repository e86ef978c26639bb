"""The exact set-similarity join against all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from motionframe.llm import groups, set_joins, word_hashes


def plain(rows):
    """n_shingles and the least doc_id reachable, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    find = lambda i: i if group[i] == i else find(group[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(luck, words, changes):
    words = list(words)
    for _ in range(changes):
        at = luck.randrange(len(words) + 1)
        words[at : at + luck.randint(0, 1)] = [f"w{luck.randrange(10**6)}"] * luck.randint(0, 1)
    return words


@pytest.fixture(scope="module")
def rows():
    luck = random.Random(11)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for size in [1, 2, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14, 16, 19, 22, 27, 40, 70, 130, 260, 300, 520, 700, 1100]:
        first = [f"w{luck.randrange(10**6)}" for _ in range(size)]
        for _ in range(9):
            texts.append(edited(luck, first, luck.randint(0, max(1, size // 30))))
            first = texts[-1] if luck.random() < 0.5 else first
    texts += [passage + [f"w{luck.randrange(10**6)}" for _ in range(luck.randint(0, 60))] for _ in range(40)]
    made = [" ".join(t) for t in texts] + [None, "", " \t\n", "A b\nC d e F", "a B c d  e f", "  x", "É b c d e", "é b c d e", "long " * 30_000]
    found = list(enumerate(made, 5))
    luck.shuffle(found)
    return found + [found[0], found[0], (-1, found[3][1])]


@pytest.mark.parametrize("block, keys", [(1000, 1 << 20), (7, 500)])
def test_components_equal_all_pairs(spark, rows, monkeypatch, block, keys):
    monkeypatch.setattr(groups, "BLOCK", block)
    monkeypatch.setattr(set_joins, "PART_KEYS", keys)
    table = [(i, t, b"x", 1) for i, t in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, node binary, size int")
    assert sorted(map(tuple, set_joins.linked_documents(docs).collect())) == plain(rows)


def test_similar_sets_share_a_key_among_the_cheapest():
    """Sets that are just similar enough, of all sizes; keys ranked at random."""
    luck = np.random.default_rng(2)
    for n in [*range(4, 60), 127, 128, 200, 255, 256, 300, 511, 512, 640, 1023, 1030, 5000]:
        for m in {n, n + 1, n * 9 // 8, 100 * n // 80}:
            apart = set_joins.differences(n, m)
            both = (n + m - apart) // 2
            if 100 * both < 80 * (n + m - both):
                both += 1
            if both > n:
                continue
            pool = np.unique(luck.integers(1, 1 << 63, 2 * (n + m), np.uint64))
            luck.shuffle(pool)
            x, y = np.sort(pool[:n]), np.sort(np.concatenate([pool[:both], pool[n : n + m - both]]))
            rank = lambda k: set(np.sort(k[0] * np.uint64(7))[: k[1]].tolist())
            keys = [set().union(*map(rank, set_joins.subsets(s))) for s in (x, y)]
            assert n == m == both or keys[0] & keys[1], (n, m, both)


def test_empty_table(spark):
    assert set_joins.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_tell_words_apart(monkeypatch):
    luck = random.Random(4)
    words = ["".join(luck.choices("abé", k=luck.randint(1, 9))) for _ in range(20_000)] + ["x" * 3000]
    text = "".join(w + luck.choice([" ", "\n\t ", "\r"]) for w in words).encode()
    whole = word_hashes.word_hashes(b" " + text)
    assert len(set(whole.tolist())) == len(set(words)) == len(set(zip(words, whole.tolist())))
    monkeypatch.setattr(word_hashes, "STRETCH", 1000)
    assert (word_hashes.word_hashes(text) == whole).all() and len(word_hashes.word_hashes(b" \n")) == 0
