"""Corpus operators on small made-up documents, odd ones included."""

import io
import os
import random
import re
import zlib
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionframe.llm import (
    classifier,
    decontamination,
    fuzzy_lines,
    groups,
    licenses,
    mixing,
    near_copies,
    quality_rules,
    sharding,
    token_files,
    url_filter,
)
from motionframe.llm.common import saved

SCHEMA = "doc_id long, text string, lang string, source string, row string, node string"


def prose(seed, n):
    luck = random.Random(seed)
    return " ".join("".join(luck.choice("bcdfglmnprst") + luck.choice("aeiou") for _ in range(luck.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: copies, near copies, nulls, repeated rows and a long text; clashing columns."""
    one, two = prose(1, 120), prose(2, 200)
    edited = " ".join("changed" if i in (30, 90) else w for i, w in enumerate(one.split()))
    texts = [one, edited, one, two, None, "", None, prose(3, 30_000), two + "\n" + prose(9, 40), prose(4, 50) + " MIT License"]
    rows = [(i, t, "en" if i % 2 else None, "s1" if i % 3 else None, "r", "n") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, prose(5, 60), None, "s2", "r", "n"), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_one_near_copy_of_each_group_stays(docs, nothing):
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect() if r.doc_id is not None}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[3] == 3 and classes[9] == 9
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect())
    assert ids == [-1, -1, 0, 3, 4, 5, 6, 7, 9]  # 8 is 3 with a few more words
    assert near_copies.keep_one_of_each(nothing).count() == 0


def test_large_group_of_edited_copies_stays_whole(spark, monkeypatch):
    """Made-up copies of one text, each with other words replaced, so that many pairs are too far apart."""
    luck, words = random.Random(5), prose(40, 200).split()
    texts = [" ".join(f"new{luck.random()}" if luck.random() < 0.12 else w for w in words) for _ in range(200)]
    found = [near_copies.words_of(t) for t in texts]
    keys = [set(near_copies.sketches(f).tolist()) for f in found]
    group, border = {0}, [0]
    while border:
        i = border.pop()
        left = [j for j in range(len(texts)) if j not in group and keys[i] & keys[j]]
        new = [j for j, ok in zip(left, near_copies.near([found[i]] * len(left), [found[j] for j in left])) if ok]
        group.update(new)
        border += new
    assert len(group) > 150
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (1000, 60):
        monkeypatch.setattr(groups, "BLOCK", block)
        assert {r.doc_id for r in near_copies.near_copy_classes(df).collect() if r.class_id == 0} == group


@pytest.mark.parametrize("replaced", [0.1, 0.19])
def test_most_pairs_share_a_sketch(replaced):
    """Made-up pairs of 300 words, up to just within the stated similarity."""
    luck, met = random.Random(6), []
    for i in range(150):
        words = prose(1000 + i, 300).split()
        changed = set(luck.sample(range(300), int(replaced * 300)))
        other = [f"new{i}x{at}" if at in changed else w for at, w in enumerate(words)]
        a, b = (near_copies.words_of(" ".join(t)) for t in (words, other))
        assert near_copies.near([a], [b])[0]
        met.append(bool(set(near_copies.sketches(a).tolist()) & set(near_copies.sketches(b).tolist())))
    assert np.mean(met) >= 0.9


def test_banded_distance_is_exact_within_its_band():
    luck = np.random.default_rng(0)
    a, b = ([luck.integers(0, 4, luck.integers(0, 20)).astype(np.uint64) for _ in range(80)] for _ in range(2))

    def distance(x, y):
        row = list(range(len(y) + 1))
        for i, v in enumerate(x, 1):
            new = [i]
            for j, w in enumerate(y, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (v != w)))
            row = new
        return row[-1]

    true = np.array([distance(x, y) for x, y in zip(a, b)])
    for band in (3, 30):
        got = near_copies.banded_distance(a, b, band)
        assert (got >= true).all() and (got[true <= band] == true[true <= band]).all()


def test_quality_counts_and_rules(spark, docs, nothing):
    labels = spark.createDataFrame([(0, 1), (None, 1), (3, None)], "doc_id long, quality int")
    rows = quality_rules.quality_report(docs, labels).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id for r in rows if not r.kept and r.doc_id is not None} == {4, 5, 6}
    again = spark.createDataFrame([(1, "a b c d e f g h x a b c d e f g h", "en")], "doc_id long, text string, lang string")
    assert quality_rules.quality_report(again, labels).first().n_repeat_words == 16
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
    assert quality_rules.keep_good(nothing, labels).count() == 0


def test_binomial_tail_matches_a_plain_sum(spark):
    from math import comb

    cases = [(50, 0), (400, 3), (1000, 12), (30, 29)]
    df = spark.createDataFrame(cases, "n long, k long")
    got = [r[0] for r in df.select(quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.02)).collect()]
    for (n, k), p in zip(cases, got):
        true = sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(true if k < 0.02 * n else 1.0, rel=1e-6)


def test_edited_benchmark_items_are_found(spark, docs, nothing):
    item = prose(7, 30).split()
    edited = [w for i, w in enumerate(item) if i not in (4, 17)]
    leaking = spark.createDataFrame([(50, prose(8, 90) + " " + " ".join(edited).upper() + "!")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "the")], "item_id long, text string")
    found = decontamination.leaks(docs.select("doc_id", "text").union(leaking), bench).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in found] == [(50, 1, 2)]
    assert decontamination.drop_leaking(docs, bench).count() == docs.count()
    assert decontamination.leaks(nothing, bench).count() == 0


def test_mix_reaches_targets_and_repeats(spark, docs, nothing):
    rows = [(i, prose(i, 5 + i % 40), f"s{i % 4}") for i in range(800)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got, again = (mixing.mix_report(many).toPandas().sort_values("doc_id", ignore_index=True) for _ in range(2))
    assert got.equals(again) and (got.taken <= 3 * got["size"]).all()
    by_target = got.groupby(["target", "source_size"]).taken.sum()
    assert all(abs(taken / target - 1) < 0.03 for (target, _), taken in by_target.items())
    assert mixing.mix_report(docs).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_report(nothing).count() == 0


@pytest.mark.parametrize("most_sources", [10, 0])
def test_mixed_documents_come_as_often_as_reported(spark, monkeypatch, most_sources):
    monkeypatch.setattr(mixing, "MOST_SOURCES", most_sources)
    rows = [(i, prose(i, i % 40), f"s{i % 4}" if i % 5 else None) for i in range(600)] + [(7, prose(7, 7), "s3"), (601, None, "s1")]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    mixed = mixing.mixed_documents(many)
    with redirect_stdout(io.StringIO()) as plan:
        mixed.explain()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    wanted = mixing.mix_report(many).where("taken > 0").selectExpr("doc_id", "taken div size as n").groupBy("doc_id").agg(F.sum("n"))
    assert sorted(map(tuple, mixed.groupBy("doc_id").count().collect())) == sorted(map(tuple, wanted.collect()))
    if most_sources:  # texts stay where they are, however many units there are
        assert "hashpartitioning" not in plan.getvalue()


def test_quality_rules_write_no_copy_of_the_texts(docs, monkeypatch):
    written = []
    monkeypatch.setattr(quality_rules, "saved", lambda df, label: written.append(df.schema.simpleString()) or saved(df, label))
    labels = docs.selectExpr("doc_id", "1 as quality")
    kept = quality_rules.keep_good(docs, labels)
    report = quality_rules.quality_report(docs, labels)
    assert kept.columns == docs.columns and kept.count() == report.where("kept").count() > 0
    assert not any("text:" in columns for columns in written)


def test_texts_encoded_by_runs_equal_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    texts = [  # made up, to hold every kind of border between runs
        "", " ", "don't._a b.'s  x_y a²,b ½.ć.d é,f\x85g. h 12.5% 'll'.ve I've, we'll!x",
        "a.\r\n b\x1c,c\x1d\x1e d", "<|endoftext|> a.b", "e\u0301. e\u0301x, \u4e2d\u6587,\u3002a \U0001f600.b", "a\u3000b.\u00a0 c ",
    ]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # new runs, then known ones
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == whole


def test_random_texts_encoded_together_equal_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "MOST_KNOWN", 20_000)  # so that known runs are dropped too
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    luck = random.Random(5)
    parts = [*"ab'\u00e91, .\n\t\u3000\x85\xa0\x1c_-\u4e2d", "  ", " ", " ", " ", "'ll", " the", "\r\n", "<|endoftext|>", "word" * 12]
    texts = ["".join(luck.choices(parts, k=luck.randint(0, 12))) for _ in range(5000)]  # made up
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    found = [x for i in range(0, len(texts), 700) for x in encoder.encode(texts[i : i + 700])]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == whole


def test_each_different_word_is_cut_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    cut = []
    monkeypatch.setattr(token_files, "RUN", type("Run", (), {"findall": lambda _, t, run=token_files.RUN: cut.append(len(t)) or run.findall(t)})())
    encoder.encode(["one two, three " * 50 + "end"] * 100)
    assert sum(cut) < 1000


def test_token_files_round_trip(docs, nothing, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    token_files.write_tokens(docs, f"{scratch}/t", tokenizer_json, block_tokens=300)
    got = sorted(token_files.read_tokens(docs.sparkSession, f"{scratch}/t").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.ids for r in got] == [tokenizer.encode(r.text or "").ids + [0] for r in order]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert token_files.written_and_read(nothing).count() == 0


def test_shards_are_even_and_mixed(spark, docs, nothing):
    rows = [(i, str(i), "big" if i % 3 else "small") for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sharding.shard_report(df, shards=7).toPandas().merge(df.toPandas())
    assert got.groupby(["shard", "source"]).size().groupby("source").agg(np.ptp).max() <= 2
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part))) and len(part) in (128, 129)
    assert all(zlib.crc32(r.text.encode()) == r.text_crc32 for r in got.itertuples())
    assert sharding.shard_report(docs).count() == docs.count() and sharding.shard_report(nothing).count() == 0


def test_license_phrases_and_notices(spark, docs, nothing):
    texts = ["Released under the MIT License.", "x\nLicensed under CC BY-NC 4.0.", "the mit, license", "a licence"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_report(df).collect()}
    assert [got[i].labels for i in range(4)] == ["mit", "cc-by-nc", "mit", ""]
    assert (got[0].n_words, got[0].n_base, got[0].first_word) == (5, 1, 3) and got[1].n_base == 0
    assert licenses.license_report(docs).count() == docs.count() and licenses.license_report(nothing).count() == 0


def test_all_blocks_that_hold_a_notice_are_found(spark):
    """Made-up texts: notices with words left out, changed, wrapped or doubled, against every run of words."""
    luck, texts = random.Random(3), []
    for i in range(120):
        notice = luck.choice(licenses.TEMPLATES)[3].split()
        lost = luck.choice((0, 0.1, 0.2, 0.3))
        held = [w for w in notice if luck.random() >= lost] * luck.choice((1, 1, 3))
        for _ in range(luck.randint(0, 4)):
            held.insert(luck.randint(0, len(held)), luck.choice(("the", "of", "new", "license")))
        filler = ["the", "of", "is", "software", "work", "under", "plain", "words", "to"]
        around = [[luck.choice(filler) for _ in range(luck.choice((0, 20, 900)))] for _ in range(2)]
        texts.append(luck.choice((" ", "\n * ")).join(around[0] + held + around[1]))
    scanned = licenses.scanned_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = licenses.matching_blocks(scanned).join(scanned.select("unit", "doc_id"), "unit")
    got = {(r.doc_id, r.template, r.start, r.common) for r in found.collect()}
    want = set()
    for i, text in enumerate(texts):
        words = re.findall("[a-z0-9]+", text)
        for number, (*_, notice) in enumerate(licenses.TEMPLATES):
            sought, length = set(notice.split()), -(-len(notice.split()) * 5 // 4)
            for start, word in enumerate(words):
                common = len(sought.intersection(words[start:start + length])) if word in sought else 0
                if 5 * common >= 4 * len(sought):
                    want.add((i, number, start, common))
    assert got == want and len({w[:2] for w in want}) > 60


def test_telling_words_choose_between_licences_but_reject_none(spark):
    bsd = licenses.TEMPLATES[5][3].split()
    texts = [
        " ".join(bsd[2:]), "Licensed under CC BY-SA 4.0, or licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0",
        "This library is licensed under the GNU Lesser General Public License, version 3", "Released under the Apache License",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_report(df).collect()}
    assert [got[i] for i in range(5)] == ["bsd", "cc-by,cc-by-sa", "cc-by-sa", "gpl,lgpl", "apache"]


def test_bloom_cascade_is_exact(spark, nothing):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 11 == 0).alias("listed"))
    filters = url_filter.cascade(keys)
    assert keys.where(url_filter.is_listed(F.col("key"), filters) != F.col("listed")).count() == 0
    urls = ["http://A.example.ORG/en/12?x", "http://casino.example.net", None, "no host", "https://x.com/fr/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.url_verdicts(pages).orderBy("page_id").collect()]
    assert got == [
        ("a.example.org", "/en/12", "example.org/en/1", "block"), ("casino.example.net", "", None, "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("x.com", "/fr/", "com/fr/", "allow"),
    ]


def test_classifier_on_held_out_rows(spark, docs):
    junk = lambda t: re.sub(" ", "&&& ", t)
    rows = [(i, junk(prose(i, 40)) if i % 3 == 0 else prose(i, 40)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    got = [r for r in classifier.quality_scores(df, labels).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 3 != 0) for r in got]) > 0.95
    assert {r.score for r in classifier.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_simhash_takes_the_majority_of_each_bit(spark):
    df = spark.createDataFrame([(prose(i, n),) for i, n in enumerate([12, 60, 300, 2000])], "line string")
    words = F.filter(F.split("line", " "), lambda w: F.length(w) > 3)
    for r in df.select(fuzzy_lines.simhash(F.col("line")).alias("got"), F.transform(words, lambda w: F.xxhash64(w)).alias("h")).collect():
        assert r.got == sum(1 << i for i in range(63) if 2 * sum(h >> i & 1 for h in r.h) > len(r.h))
    assert spark.range(1).select(fuzzy_lines.simhash(F.lit("too few words"))).first()[0] is None


def test_changed_lines_repeat(spark, docs, nothing):
    line = prose(20, 60)
    words = line.split()
    texts = [line + "\nfirst own line", "other\n" + line.upper() + " 12", " ".join(words[::-1]), "other"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.repeated_lines for r in fuzzy_lines.line_report(df).collect()}
    assert got == {0: [], 1: [1], 2: [], 3: [0]}
    clean = {r.doc_id: r.text for r in fuzzy_lines.without_repeated_lines(df).collect()}
    assert clean == {0: texts[0], 1: "other", 2: texts[2], 3: ""}
    assert fuzzy_lines.without_repeated_lines(docs).count() == docs.count()
    assert fuzzy_lines.line_report(nothing).count() == 0


def test_lines_with_replaced_words_are_all_found(spark):
    """Made-up lines with a fifth of their words replaced, each near one other line only."""
    luck, rows = random.Random(6), []
    for i in range(60):
        words = prose(100 + i, luck.choice([5, 10, 25, 60])).split()
        changed = set(luck.sample(range(len(words)), len(words) // 5))
        other = ["".join(luck.choices("qvwxz", k=8)) if j in changed else w for j, w in enumerate(words)]
        rows += [(i, " ".join(words)), (100 + i, " ".join(other))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in fuzzy_lines.line_report(df).collect() if r.n_repeated} == set(range(100, 160))


def test_lines_of_fairly_rare_words_have_few_keys(spark):
    """Made-up lines whose words are found 100 times each: a key for each word that counts, none for pairs."""
    luck, known = random.Random(7), [f"{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmnopqrst"]
    lines = [words[i : i + 50] for _ in range(100) for words in [luck.sample(known, 300)] for i in range(0, 300, 50)]
    df = spark.createDataFrame([(i, i, " ".join(w)) for i, w in enumerate(lines)], "node long, root long, words string")
    first = fuzzy_lines._first_words(df)
    assert sum(fuzzy_lines._word_keys(first, part).count() for part in range(fuzzy_lines.PARTS)) == 11 * len(lines)


def test_keys_of_common_words_are_joined_in_more_parts(spark):
    """Made-up lines whose words are found 300 times each, so that they count in pairs: 66 keys a line."""
    luck, known = random.Random(8), [f"{a}{b}" for a in "abcdefghijklmno" for b in "abcdefghijklmnopqrst"]
    lines = [words[i : i + 50] for _ in range(300) for words in [luck.sample(known, 300)] for i in range(0, 300, 50)]
    df = spark.createDataFrame([(i, i, " ".join(w)) for i, w in enumerate(lines)], "node long, root long, words string")
    first = fuzzy_lines._first_words(df).cache()
    parts = fuzzy_lines._parts(first)
    sizes = [fuzzy_lines._word_keys(first, part, parts).count() for part in range(parts)]
    assert parts == 22 and sum(sizes) == 66 * len(lines) and max(sizes) < 66 * len(lines) / 4


def test_short_lines_repeat_by_their_words(spark):
    texts = ["Page 3 of 10", "page 4 of 10\r", "Page of", "版权所有不得转载本文", "版权所有不得转载此文", "版权"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in fuzzy_lines.line_report(df).collect() if r.n_repeated) == [1, 2, 4]


def test_wrapped_license_notices(spark):
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    texts = [bsd, "Released under the Apache License", "x " * 50 + "licensed\nunder CC\nBY-SA 4.0", "use in source and binary"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_report(df).collect()}
    assert got == {0: "bsd", 1: "apache", 2: "cc-by-sa", 3: ""}
