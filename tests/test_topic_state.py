"""Streams over the topic and the landing folder that keep state, each with a stop and a resume, against plain Python."""

import math
import os
import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from java_double import read_reading_line
from motionframe.sources.tables import sensor_lines, sensor_messages
from motionframe.streaming import landing, saved_state

CUT = datetime(2026, 3, 9, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in sensor_messages(spark, folder).collect()]


def _utc(t):
    return t.astimezone(timezone.utc)


def _legs(df, time_col, topic, run):
    """Lands the rows before and after the cut and runs the stream after each."""
    for part in (F.col(time_col) < CUT, F.col(time_col) >= CUT):
        df.where(part).write.mode("append").parquet(topic)
        landing.run_to_end(run())


def _same(a, b):
    return a == b or (a is not None and b is not None and (math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)))


def _final_windows(usable):
    """Window statistics from the definition: minute by minute, each window closed by the latest event before."""
    minutes = defaultdict(list)
    for r, p, event in usable:
        minutes[(_utc(r["timestamp"]) - EPOCH) // timedelta(minutes=1)].append((p[1], (event - EPOCH) // timedelta(seconds=1), p[3]))
    seen, found = -math.inf, defaultdict(list)
    for minute in sorted(minutes):
        for activity, at, x in minutes[minute]:
            for start in range(at // 10 * 10 - 20, at + 1, 10):
                if seen < start + 30 + 120:
                    found[activity, start].append(x)
        seen = max(seen, *(at for _, at, _ in minutes[minute]))
    return {k: v for k, v in found.items() if seen >= k[1] + 150}


def test_sums_of_two_stops_come_from_the_saved_state(spark, folder, tmp_path):
    lines = sensor_lines(spark, folder)
    landed, out, checkpoint = (str(tmp_path / n) for n in ("landed", "out", "checkpoint"))
    stops = []
    for part in (F.col("arrived_at") < CUT, F.col("arrived_at") >= CUT):
        lines.where(part).write.mode("append").parquet(landed)
        sums = landing.user_sums_query(landing.line_record_stream(spark, landed))
        landing.run_to_end(landing.start_update_job(sums, out, checkpoint, available_now=True))
        stops.append(saved_state.last_batch(spark, checkpoint))
    want = defaultdict(lambda: ([], []))
    for r in lines.collect():
        p = None if r.value is None else read_reading_line(r.value)
        if p is not None:
            want[p[0]][_utc(r.arrived_at) >= CUT].append(p[3])
    got = saved_state.user_sum_changes(spark, checkpoint, *stops).collect()
    assert len(got) == len(want)
    for r in got:
        before, after = want[r.user]
        assert (r.earlier_count, r.reading_count) == (len(before), len(before + after))
        assert _same(r.earlier_sum, sum(before) if before else None) and _same(r.x_sum, sum(before + after))
