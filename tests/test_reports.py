"""Bouts, nightly reports, consolidation, features and live labels on small rows made up for the tests."""

import math
import os
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from motionframe.operators import bouts, consolidation, features, nightly
from motionframe.streaming import labels
from motionframe.streaming.landing import latest_rows, run_to_end, start_update_job

NOON = datetime(2026, 3, 2, 12)


def plain_bouts(rows):
    by_user, found = defaultdict(list), []
    for user, activity, time, *place in rows:
        by_user[user].append((time, *place, activity))
    for user, own in by_user.items():
        number, last = 0, None
        for time, *_, activity in sorted(own):
            if last is None or last[1] != activity or time - last[0] > timedelta(minutes=5):
                number += 1
                found.append([user, number, activity, time, time, 0])
            found[-1][4], found[-1][5], last = time, found[-1][5] + 1, (time, activity)
    return sorted(map(tuple, found))


@pytest.mark.parametrize("slice_s", [60, 3600, 10**6])
def test_bouts_go_on_across_slices(spark, slice_s):
    luck, rows = random.Random(1), []
    for i in range(1500):
        user = luck.choice(["1207", "1207", "7", ""])
        at = NOON + timedelta(seconds=luck.randrange(30_000) if user != "7" else i * 290)
        rows.append((user, "Walking" if user == "7" else luck.choice("AAAAB"), at, "t", luck.randrange(3), i))
    rows += [("edge", "A", NOON + timedelta(seconds=s), "t", 0, s) for s in (0, 300, 601, 601, 901)]
    df = spark.createDataFrame(rows, "user string, activity string, event_time timestamp, topic string, partition int, offset long")
    got = bouts.activity_bouts(df, slice_s=slice_s).collect()
    assert sorted(map(tuple, got)) == plain_bouts(rows)
    assert bouts.activity_bouts(df.where("false")).count() == 0


def night(spark, rows):
    made = [(datetime(2026, 3, r), datetime(2026, 3, e, 23, 59, 59), a, float(x)) for r, e, a, x in rows]
    return spark.createDataFrame(made, "broker_time timestamp, event_time timestamp, activity string, xaxis double")


def test_repeated_night_replaces_its_own_version(spark, scratch):
    store, first, second = os.path.join(scratch, "store"), [(2, 2, "A", 1), (2, 1, "A", "nan")], [(3, 2, "A", 3), (3, 3, "B", 5)]
    nightly.publish(night(spark, first), store)
    rows = [tuple(r) for r in nightly.publish(night(spark, second), store).collect()]
    assert sorted(rows) == [(date(2026, 3, 3), date(2026, 3, 2), "A", 2, 2.0, 1.0, 3.0), (date(2026, 3, 3), date(2026, 3, 3), "B", 1, 5.0, 5.0, 5.0)]
    before = sorted(map(str, nightly.versions(spark, store).collect()))
    nightly.publish(night(spark, second), store)
    nightly.publish(night(spark, first), store)
    assert sorted(map(str, nightly.versions(spark, store).collect())) == before and len(before) == 4
    newest = {(r.event_date.day, r.activity): (r.run_date.day, r.reading_count) for r in nightly.latest(spark, store).collect()}
    assert newest == {(1, "A"): (2, 1), (2, "A"): (3, 2), (3, "B"): (3, 1)}


def test_consolidation_counts_copies_and_what_is_left_out(spark, scratch):
    lines = spark.createDataFrame([("u,A,t,1,-0.0,NaN\r",), ("u,A,t,1,0,NaN,more",), ("u,A,t,1,2",), ("",)], "value string")
    topic = spark.createDataFrame([(bytearray(b"u,A,t,1.0,0,NaN"),), (None,), (bytearray(b"\xff,A,t,1,0,1"),)], "value binary")
    fields = "user string, activity string, timestamp string, "
    log = spark.createDataFrame([("u", "A", "t", " 1f ", "0", "NaN"), ("u", "A", "t", "n/a", "0", "1")], fields + "xaxis string, yaxis string, zaxis string")
    table = [("u", "A", "t", 1.0, 0.0, math.nan), ("u,A,t,1,0,NaN", None, None, None, None, None), ("u", "A", "t", 1.0, None, 1.0), (None,) * 6]
    catalog = spark.createDataFrame(table, fields + "xaxis double, yaxis double, zaxis double")
    path = os.path.join(scratch, "out")
    left_out = consolidation.consolidate(consolidation.all_readings(lines, topic, log, catalog), path)
    assert left_out == {"landed": 2, "message": 1, "log": 1, "catalog": 2}
    rows = sorted(tuple(map(str, r)) for r in spark.read.parquet(path).collect())
    assert rows == [("u", "A", "t", "1.0", "0.0", "nan", "2", "1", "1", "2"), ("�", "A", "t", "1.0", "0.0", "1.0", "0", "1", "0", "0")]


def test_features_equal_plain_statistics(spark):
    luck = random.Random(2)
    rows = [(f"u,{luck.choice('AB')},{luck.randrange(3 * 10**10)},{luck.gauss(0, 5)},{luck.gauss(9, 1)},2",) for _ in range(300)]
    odd = [("u,A,12x,1,1,1",), ("u,A,1,NaN,1,1",), ("u,A,1,1e999,1,1",), ("u,A,1234567890123456789,1,1,1",), ("u,A,5\n,1,1,1",), ("",)]
    windows = defaultdict(list)
    for (line,) in rows:
        _, activity, time, *axes = line.split(",")
        windows[activity, int(time) // 10**10].append(tuple(map(float, axes)))
    got = features.window_features(features.uptime_readings(spark.createDataFrame(rows + odd, "value string"))).collect()
    assert len(got) == len(windows)
    for row in got:
        own = windows[row.activity, row.window_no]
        want = [len(own)]
        for values in zip(*own):
            mean = statistics.fmean(values)
            want += [mean, statistics.pstdev(values), statistics.fmean(abs(v - mean) for v in values)]
        want.append(statistics.fmean(math.hypot(*v) for v in own))
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(row[3:], want, strict=True))
