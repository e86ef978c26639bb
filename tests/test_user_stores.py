"""Outlier scores, re-delivered files and the removal of a user, on small rows made up for the tests."""

import os
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, count

import pytest

from motionframe.operators import erasure, outliers, redelivery

NOON = datetime(2026, 3, 2, 12)


@pytest.fixture()
def saved(spark, scratch):
    numbers = count()

    def write(df, label):
        path = os.path.join(scratch, f"{label}-{next(numbers)}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    return write


def test_medians_are_exact(spark):
    luck = random.Random(4)
    draw = {"wide": lambda: 10 ** luck.uniform(-300, 300), "near": lambda: luck.gauss(9.81, 1e-4), "tied": lambda: luck.choice([0.0, 1.0, 2.0])}
    values = {f"{name}-{n}": [make() for _ in range(n)] for name, make in draw.items() for n in (1, 2, 3, 50, 501)}
    values["infinite"] = [1.0, float("inf"), float("inf")]
    rows = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, v double")
    got = {r.k: (r.n, r.median) for r in outliers.exact_medians(rows, "k", "v").collect()}
    assert got == {k: (len(own), statistics.median(own)) for k, own in values.items()}


def test_scores_count_each_user_once(spark, saved):
    lines = ["a,W,t,3,4,0"] * 5 + ["b,W,t,0,0,6", "c,W,t,0,-8,0f", "d,W,t,0,0,100", "d,W,t,NaN,0,1", "d,W,t,1e999,0,1", "e,W,t,1,2", None]
    found = outliers.outlier_scores(outliers.strengths(spark.createDataFrame([(v,) for v in lines], "line string")), saved).collect()
    # The medians 5, 6, 8 and 100 have the middle 7; the distances 2, 1, 1 and 93 have the middle 1.5.
    assert sorted(map(tuple, found)) == [("a", 5, 5.0, 2 / 1.5), ("b", 1, 6.0, 1 / 1.5), ("c", 1, 8.0, 1 / 1.5), ("d", 1, 100.0, 93 / 1.5)]
    alone = outliers.outlier_scores(outliers.strengths(spark.createDataFrame([("a,W,t,3,4,0",)], "line string")), saved)
    assert alone.collect()[0].score is None
    assert outliers.outlier_scores(outliers.strengths(spark.createDataFrame([], "line string")), saved).count() == 0


def plain_redelivery(rows):
    lines, at = defaultdict(set), {}
    for _, file, time, value in rows:
        lines[file].add(value.removesuffix("\r"))
        at[file] = min(at.get(file, time), time)
    pairs = {}
    for a, b in combinations(sorted(lines, key=lambda f: (at[f], f)), 2):
        shared = lines[a] & lines[b]
        if 2 * len(shared) >= min(len(lines[a]), len(lines[b])):
            pairs[a, b] = shared
    again = {(b, line) for (_, b), shared in pairs.items() for line in shared}
    return sorted((a, b, len(s)) for (a, b), s in pairs.items()), sorted(i for i, f, _, v in rows if (f, v.removesuffix("\r")) not in again)


def test_redelivered_lines_go_and_others_stay(spark, saved):
    luck, files = random.Random(5), {}
    line = lambda i: f"u{i},W,t,{i},0,1"
    for n in range(40):
        own = [line(luck.randrange(400)) for _ in range(luck.randrange(1, 30))] + [line(0)] * luck.choice([0, 2])
        if n % 3 == 2:  # a part of an earlier file again, with other line ends
            own = luck.sample(own, len(own) // 3) + [v + "\r" for v in files[luck.choice(sorted(files))]]
        files[f"f{luck.random()}"] = own
    rows = [(f, NOON + timedelta(minutes=at // 2), v) for at, (f, own) in enumerate(files.items()) for v in own]
    rows = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame([*rows, (-1, "f", NOON, "no reading")], "line_id long, file_name string, arrived_at timestamp, value string")
    readings = redelivery.typed_lines(df)
    shared = saved(redelivery.shared_lines(readings, saved), "shared")
    pairs, kept = plain_redelivery(rows)
    assert len(pairs) > 10 and len(kept) < len(rows)
    assert sorted(map(tuple, redelivery.overlapping_files(shared).collect())) == pairs
    assert sorted(r.line_id for r in redelivery.without_redelivered(readings, shared).collect()) == kept


def test_user_goes_from_all_tables(spark, scratch):
    tables = {
        "sensor_lines": ([("7,W,t",), (' "7 ",W',), ("77,W",), (None,), ("W,7",)], "value string", 2),
        "sensor_messages": ([(None, b"7"), (b"7,W", None), (b"8,W", b"\t7"), (b"\xff7,W", None), (None, None)], "value binary, key binary", 3),
        "reading_log": ([("7",), ("7,W",), ("",)], "user string", 1),
        "reading_table": ([("7",), ("7,W",), (None,)], "user string", 2),
        "user_totals": ([("7", 1), ("8", 1)], "user string, n int", 1),
        "header_csv_lines": (
            [("a.csv", 1, "﻿activity,user"), ("a.csv", 2, '"x,7",7'), ("a.csv", 3, '7,"7,"'), ("a.csv", 4, "7"), ("a.csv", 5, ""), ("b.tsv", 1, '"user"\t7'),
             ("b.tsv", 2, '"7"\tW'), ("b.tsv", 3, '"""7"""\tW'), ("b.tsv", 4, "7,\tW"), ("c.csv", 1, "7,8"), ("c.csv", 2, "7,8"), ("d.csv", 2, "7")],
            "file_name string, line_no int, line string", 3,
        ),
    }
    frames = {name: spark.createDataFrame(rows, schema) for name, (rows, schema, _) in tables.items()}
    found = {r.table_name: (r.removed_rows, r.kept_rows) for r in erasure.erase_user(frames, "7", scratch).collect()}
    assert found == {name: (gone, len(rows) - gone) for name, (rows, _, gone) in tables.items()}
    exports = spark.read.parquet(os.path.join(scratch, "header_csv_lines.parquet"))
    left = [r for r in tables["header_csv_lines"][0] if r[:2] not in (("a.csv", 2), ("b.tsv", 2), ("b.tsv", 3))]
    assert exports.schema == frames["header_csv_lines"].schema and sorted(map(tuple, exports.collect())) == sorted(left)
