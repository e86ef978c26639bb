"""Message jobs: decoding, event time, rejects, duplicates and watermarks."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from java_double import read_reading_line
from motionframe.plans import messages as plan
from motionframe.streaming.landing import run_to_end

UTC = timezone.utc
FMT = "%Y-%m-%d %H:%M:%S"


def _event_time(text):
    try:
        parsed = datetime.strptime(text, FMT)
    except ValueError:
        return None
    return parsed.replace(tzinfo=UTC) if parsed.strftime(FMT) == text else None


def _usable(rows):
    out = []
    for r in rows:
        if r["value"] is None:
            continue
        line = r["value"].decode("utf-8", "replace")
        p = read_reading_line(line)
        if p is None:
            continue
        et = _event_time(p[2])
        if et is not None:
            out.append((r, p, et))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()


def test_decode_keeps_every_message(spark, folder, rows):
    got = {(r.partition, r.offset): r.line for r in plan.message_decode(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        want = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        assert got[(r["partition"], r["offset"])] == want


def test_rejects_and_usable_partition_the_topic(spark, folder, rows):
    rejects = plan.message_rejects(spark, folder).collect()
    usable = plan.usable(spark, folder).collect()
    assert len(rejects) + len(usable) == len(rows)
    assert len(usable) == len(_usable(rows))
    assert {r.reason for r in rejects} <= {"null_value", "bad_line", "bad_time"}


def test_event_minute_sums(spark, folder, rows):
    sums, counts = defaultdict(float), defaultdict(int)
    for _, p, et in _usable(rows):
        key = (p[1], et.replace(second=0))
        sums[key] += p[3]
        counts[key] += 1
    got = plan.event_minute_sums(spark, folder).collect()
    assert len(got) == len(counts)
    for r in got:
        key = (r.activity, r.minute_start.replace(tzinfo=UTC))
        assert r.reading_count == counts[key]
        assert math.isclose(r.x_sum, sums[key], rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(r.x_sum) and math.isnan(sums[key])
        )


def test_partials_add_up_to_minute_sums(spark, folder):
    partial = defaultdict(float)
    for r in plan.event_minute_partials(spark, folder).collect():
        partial[(r.activity, r.minute_start)] += r.x_sum
    for r in plan.event_minute_sums(spark, folder).collect():
        total = partial[(r.activity, r.minute_start)]
        if math.isnan(r.x_sum):
            assert math.isnan(total)
        else:
            assert math.isclose(total, r.x_sum, rel_tol=1e-9, abs_tol=1e-9)


def test_duplicate_payloads(spark, folder, rows):
    seen = defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            seen[(r["partition"], r["value"])].append(r["offset"])
    want = {k: (len(v), min(v), max(v)) for k, v in seen.items() if len(v) > 1}
    got = {
        (r.partition, bytes(r.value)): (r.copies, r.first_offset, r.last_offset)
        for r in plan.duplicate_message_report(spark, folder).collect()
    }
    assert got == want


def _late_data_messages():
    """Made-up messages: one user and activity, one broker minute per batch, batch 4 late."""
    base = datetime(2024, 1, 1, tzinfo=UTC)
    batches = [
        [("01:00:10", 1), ("01:00:59", 2)],
        [("01:00:30", 4), ("01:01:00", 8)],
        [("01:10:00", 16)],
        [("01:10:30", 32)],
        [("01:00:20", 64)],
    ]
    out = []
    offset = 0
    for b, rows in enumerate(batches):
        for t, x in rows:
            line = f"7,walking,2024-01-01 {t},{x},0,0".encode()
            out.append(("r", 0, offset, base + timedelta(hours=2, minutes=b, seconds=offset), 0, None, line))
            offset += 1
    return out
