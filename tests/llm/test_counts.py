"""Counts and searches against plain versions, on made-up texts."""

import random
import re

from motionframe.llm import decontamination, quality_rules, token_files


def repeated_words(words):
    places, inside = {}, set()
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    for starts in places.values():
        if len(starts) > 1:
            inside.update(s + k for s in starts for k in range(8))
    return len(inside)


def test_quality_counts_equal_plain_counts(spark):
    luck = random.Random(9)
    texts = [f"{luck.choice('ab')} " * luck.randint(0, 40) + "x|\n" * luck.randint(0, 5) for _ in range(60)]
    texts += ["\n".join(f"row of the table holds the number {i}" for i in range(20_000)), None, "", " \x0b\n\t", "é # <b>\n" * 9]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for row in quality_rules.quality_report(docs, labels).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == repeated_words(words)
        assert row.base_failed == (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))


def test_short_items_count_as_exact_copies(spark):
    items = [(1, "who wrote the blue book first"), (2, "yes"), (3, "北京是中国的首都吗")]
    texts = ["so: Who wrote, the blue BOOK first? none", "who wrote the red book first", "oh yes indeed", "Yes!", "问北京是中国的首都吗？", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (3, 2), (4, 3)}


def test_known_runs_stay_within_bounds(monkeypatch):
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        encoder = token_files.Encoder(f.read())
    monkeypatch.setattr(token_files, "MOST_KNOWN", 2000)
    for i in range(30):
        text = f"some words {i} " + "ก" * 300
        assert encoder.encode([text]) == encoder.encode([text])
        assert len(encoder.known) < 30 and max(map(len, encoder.known)) <= token_files.LONGEST_KNOWN
