"""Jobs over the given tables compared with plain-Python recomputation."""

import math
import os
from collections import defaultdict
from datetime import timedelta, timezone

import pyarrow.parquet as pq
import pytest

from java_double import read_reading_line
from motionframe.operators import catalog, totals
from motionframe.plans import messages as plan
from motionframe.sources.tables import reading_table, sensor_lines, user_totals
from test_messages import _usable

UTC = timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and (math.isnan(a) or math.isnan(b)):
        return math.isnan(a) and math.isnan(b)
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _utc(ts):
    return ts.replace(tzinfo=UTC) if ts is not None and ts.tzinfo is None else ts


def test_row_repair(spark, folder):
    rows = pq.read_table(os.path.join(folder, "reading_table.parquet")).to_pylist()
    want = []
    for r in rows:
        vals = (r["user"], r["activity"], r["timestamp"], r["xaxis"], r["yaxis"], r["zaxis"])
        broken = all(v is None for v in vals[1:]) and r["user"] is not None
        parsed = read_reading_line(r["user"]) if broken else None
        want.append((*parsed, True) if parsed else (*vals, False))
    got = [tuple(r) for r in catalog.repair_rows(reading_table(spark, folder)).collect()]
    key = lambda t: tuple("~" if v is None else ("nan" if isinstance(v, float) and math.isnan(v) else str(v)) for v in t)
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_totals_merge_on_tables(spark, folder, tmp_path):
    prev = {r["user"]: r for r in pq.read_table(os.path.join(folder, "user_totals.parquet")).to_pylist()}
    lines = pq.read_table(os.path.join(folder, "sensor_lines.parquet")).to_pylist()
    delta = defaultdict(lambda: [0.0, 0, None])
    for r in lines:
        p = read_reading_line(r["value"])
        if p is None:
            continue
        d = delta[p[0]]
        d[0] += p[3]
        d[1] += 1
        d[2] = r["arrived_at"] if d[2] is None else max(d[2], r["arrived_at"])
    store = str(tmp_path / "store")
    totals.init_store(user_totals(spark, folder), store)
    got = {r.user: r for r in totals.merge_lines(spark, store, sensor_lines(spark, folder)).collect()}
    assert got.keys() == prev.keys() | delta.keys()
    for user, r in got.items():
        p = prev.get(user)
        if user in delta:
            s, c, latest = delta[user]
            assert _same(r.x_sum, (p["x_sum"] if p else 0.0) + s)
            assert r.reading_count == (p["reading_count"] if p else 0) + c
            want_at = max(_utc(latest), _utc(p["updated_at"])) if p else _utc(latest)
            assert _utc(r.updated_at) == want_at
        else:
            assert (r.x_sum, r.reading_count, _utc(r.updated_at)) == (p["x_sum"], p["reading_count"], _utc(p["updated_at"]))
    again = {r.user: r for r in totals.merge_lines(spark, store, sensor_lines(spark, folder)).collect()}
    assert again.keys() == got.keys()
    for user, r in again.items():
        assert r.reading_count == got[user].reading_count and _same(r.x_sum, got[user].x_sum)


def _watermark_model(rows, delay=timedelta(minutes=2)):
    usable = _usable(rows)
    batches = defaultdict(list)
    for r, p, et in usable:
        ts = _utc(r["timestamp"])
        start = ts.replace(second=0, microsecond=0)
        batches[start].append((r, p, et))
    mark, late, kept = None, [], []
    for start in sorted(batches):
        for item in batches[start]:
            (late if mark is not None and item[2] <= mark else kept).append((item, mark))
        top = max(et for _, _, et in batches[start])
        best = top - delay
        mark = best if mark is None else max(mark, best)
    return kept, late


def test_late_report_and_watermarked_sums(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    kept, late = _watermark_model(rows)
    got_late = {(r.partition, r.offset): r for r in plan.late_message_report(spark, folder).collect()}
    assert got_late.keys() == {(it[0]["partition"], it[0]["offset"]) for it, _ in late}
    for (item, mark) in late:
        r = got_late[(item[0]["partition"], item[0]["offset"])]
        assert _utc(r.watermark) == mark
        assert r.behind_ms == int((mark - item[2]).total_seconds() * 1000)
    sums, counts = defaultdict(float), defaultdict(int)
    for (r, p, et), _ in kept:
        key = (p[1], et.replace(second=0))
        sums[key] += p[3]
        counts[key] += 1
    got = {(r.activity, _utc(r.minute_start)): r for r in plan.event_minute_sums_watermarked(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for k, r in got.items():
        assert r.reading_count == counts[k] and _same(r.x_sum, sums[k])


def test_deduplicated_minute_sums(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    first = {}
    for r in rows:
        if r["value"] is None:
            continue
        k = (r["partition"], r["value"])
        if k not in first or r["offset"] < first[k]["offset"]:
            first[k] = r
    sums, counts = defaultdict(float), defaultdict(int)
    for r, p, et in _usable(list(first.values())):
        key = (p[1], et.replace(second=0))
        sums[key] += p[3]
        counts[key] += 1
    got = {(r.activity, _utc(r.minute_start)): r for r in plan.deduplicated_event_minute_sums(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for k, r in got.items():
        assert r.reading_count == counts[k] and _same(r.x_sum, sums[k])


def test_file_arrival_lag(spark, folder):
    from motionframe.plans import landed
    from test_messages import _event_time

    lines = pq.read_table(os.path.join(folder, "sensor_lines.parquet")).to_pylist()
    lags = defaultdict(list)
    for r in lines:
        p = read_reading_line(r["value"])
        et = _event_time(p[2]) if p else None
        if et is not None:
            lags[r["file_name"]].append(int((_utc(r["arrived_at"]) - et).total_seconds()))
    got = {r.file_name: r for r in landed.file_arrival_lag(spark, folder).collect()}
    assert got.keys() == lags.keys()
    for name, vals in lags.items():
        r = got[name]
        vals.sort()
        assert (r.timed_lines, r.min_lag_s, r.max_lag_s) == (len(vals), vals[0], vals[-1])
        below = sum(1 for v in vals if v < r.median_lag_s)
        upto = sum(1 for v in vals if v <= r.median_lag_s)
        assert below - 0.01 * len(vals) <= 0.5 * len(vals) <= upto + 0.01 * len(vals) + 1


def test_activity_label_variants(spark, folder):
    import re

    from motionframe.plans import landed

    lines = pq.read_table(os.path.join(folder, "sensor_lines.parquet")).to_pylist()
    counts = defaultdict(int)
    for r in lines:
        p = read_reading_line(r["value"])
        if p:
            counts[p[1]] += 1
    fold = {a: re.sub(r"[ \t\n\x0b\f\r]+", " ", a.strip(" ")).lower() for a in counts}
    variants = defaultdict(int)
    for f in fold.values():
        variants[f] += 1
    got = {r.activity: r for r in landed.activity_label_variants(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for a, r in got.items():
        assert (r.folded, r.reading_count, r.variants) == (fold[a], counts[a], variants[fold[a]])


def test_message_delivery_lag(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    lags = defaultdict(list)
    for r, p, et in _usable(rows):
        broker = _utc(r["timestamp"])
        lags[r["partition"]].append(int(broker.timestamp()) - int(et.timestamp()))
    got = {r.partition: r for r in plan.message_delivery_lag(spark, folder).collect()}
    assert got.keys() == lags.keys()
    for part, vals in lags.items():
        r = got[part]
        assert (r.messages, r.max_lag_s) == (len(vals), max(vals))
        assert _same(r.share_over_delay, sum(v > 120 for v in vals) / len(vals))


def test_user_activity_minutes(spark, folder):
    rows = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    minutes, counts = defaultdict(set), defaultdict(int)
    for r, p, et in _usable(rows):
        minutes[(p[0], p[1])].add(et.replace(second=0))
        counts[(p[0], p[1])] += 1
    got = {(r.user, r.activity): (r.active_minutes, r.reading_count) for r in plan.user_activity_minutes(spark, folder).collect()}
    assert got == {k: (len(v), counts[k]) for k, v in minutes.items()}
