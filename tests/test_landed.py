"""Batch jobs over landed lines, checked against plain-Python recomputation."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from java_double import read_reading_line
from motionframe.plans import landed

HEADER = "user,activity,timestamp,xaxis,yaxis,zaxis"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def lines(folder):
    return pq.read_table(os.path.join(folder, "sensor_lines.parquet")).to_pylist()


def _valid(lines):
    out = []
    for row in lines:
        parsed = read_reading_line(row["value"])
        if parsed is not None:
            out.append((row, parsed))
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def test_activity_counts(spark, folder, lines):
    want = defaultdict(int)
    for _, p in _valid(lines):
        want[p[1]] += 1
    got = {r.activity: r.reading_count for r in landed.activity_counts(spark, folder).collect()}
    assert got == dict(want)


def test_sum_x_by_user(spark, folder, lines):
    sums, counts = defaultdict(float), defaultdict(int)
    for _, p in _valid(lines):
        sums[p[0]] += p[3]
        counts[p[0]] += 1
    got = landed.sum_x_by_user(spark, folder).collect()
    assert len(got) == len(counts)
    for r in got:
        assert r.reading_count == counts[r.user]
        assert _same(r.x_sum, sums[r.user])


def test_first_100_user_sums_in_code_point_order(spark, folder, lines):
    users = sorted({p[0] for _, p in _valid(lines)})
    got = [r.user for r in landed.first_100_user_sums(spark, folder).collect()]
    assert sorted(got) == users[:100]


def test_activity_axis_stats(spark, folder, lines):
    groups = defaultdict(list)
    for _, p in _valid(lines):
        groups[p[1]].append(p)
    got = landed.activity_axis_stats(spark, folder).collect()
    assert {r.activity for r in got} == set(groups)
    for r in got:
        rows = groups[r.activity]
        assert r.reading_count == len(rows)
        for i, axis in zip((3, 4, 5), "xyz"):
            vals = [p[i] for p in rows]
            nan = any(math.isnan(v) for v in vals)
            finite = [v for v in vals if not math.isnan(v)]
            assert _same(getattr(r, f"{axis}_max"), math.nan if nan else max(vals))
            assert _same(getattr(r, f"{axis}_min"), min(finite) if finite else math.nan)


def test_parse_error_count_and_rejects(spark, folder, lines):
    valid = len(_valid(lines))
    row = landed.parse_error_count(spark, folder).first()
    assert (row.valid_lines, row.invalid_lines) == (valid, len(lines) - valid)
    rejects = landed.ingest_rejects(spark, folder).collect()
    assert len(rejects) == len(lines) - valid
    by_id = {r["line_id"]: r for r in lines}
    for r in rejects:
        assert r.value == by_id[r.line_id]["value"]
        want = "too_few_fields" if len(r.value.split(",")) < 6 else "bad_number"
        assert r.reason == want


def test_file_ingest_audit(spark, folder, lines):
    files = defaultdict(lambda: [0, 0, False, None])
    for row in lines:
        f = files[row["file_name"]]
        f[0] += 1
        f[1] += read_reading_line(row["value"]) is not None
        if row["line_no"] == 1 and row["value"] in (HEADER, HEADER + "\r"):
            f[2] = True
        f[3] = row["arrived_at"]
    got = landed.file_ingest_audit(spark, folder).collect()
    assert len(got) == len(files)
    for r in got:
        total, valid, header, _ = files[r.file_name]
        assert (r.line_count, r.valid_count, r.invalid_count, r.header_first) == (total, valid, total - valid, header)


def test_duplicate_line_report(spark, folder, lines):
    copies, names = defaultdict(int), defaultdict(set)
    for row, _ in _valid(lines):
        copies[row["value"]] += 1
        names[row["value"]].add(row["file_name"])
    want = {v: (c, len(names[v])) for v, c in copies.items() if c > 1}
    got = {r.value: (r.copies, r.file_count) for r in landed.duplicate_line_report(spark, folder).collect()}
    assert got == want


def test_sliding_windows_count_three_times(spark, folder, lines):
    valid = len(_valid(lines))
    got = landed.sliding_window_stats(spark, folder).collect()
    assert sum(r.reading_count for r in got) == 3 * valid
    for r in got:
        assert (r.window_end - r.window_start).total_seconds() == 30
        assert r.window_start.timestamp() % 10 == 0


def test_empty_windows_fill_the_gaps(spark, folder, lines):
    slots = set()
    for row, _ in _valid(lines):
        s = int(row["arrived_at"].timestamp()) // 10
        slots.update({s, s - 1, s - 2})
    if not slots:
        return
    want = {k * 10 for k in range(min(slots), max(slots) + 1) if k not in slots}
    got = {int(r.window_start.timestamp()) for r in landed.empty_windows(spark, folder).collect()}
    assert got == want


def test_x_quantiles_within_rank_error(spark, folder, lines):
    groups = defaultdict(list)
    for _, p in _valid(lines):
        if not math.isnan(p[3]):
            groups[p[1]].append(p[3])
    for r in landed.x_quantiles_by_activity(spark, folder).collect():
        xs = sorted(groups[r.activity])
        n = len(xs)
        assert r.reading_count == n
        for q, v in ((0.5, r.x_p50), (0.9, r.x_p90), (0.99, r.x_p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_users_within_five_percent(spark, folder, lines):
    users = defaultdict(set)
    for _, p in _valid(lines):
        users[p[1]].add(p[0])
    for r in landed.approx_distinct_users_by_activity(spark, folder).collect():
        true = len(users[r.activity])
        assert abs(r.approx_users - true) <= 0.05 * true


def test_strict_jobs_fail_on_dirty_lines(spark, folder):
    with pytest.raises(Exception, match="invalid reading line"):
        landed.strict_ingest(spark, folder).collect()
    with pytest.raises(Exception, match="invalid reading line"):
        landed.sql_axis_stats(spark, folder).collect()


def test_strict_jobs_on_clean_lines(spark, small_dir, tmp_path):
    rows = pq.read_table(os.path.join(small_dir, "sensor_lines.parquet")).to_pylist()
    clean = [r for r in rows if read_reading_line(r["value"]) is not None]
    folder = str(tmp_path)
    from motionframe.operators.ingest import parsed_lines

    src = spark.read.parquet(os.path.join(small_dir, "sensor_lines.parquet"))
    parsed_lines(src).filter("is_valid").select(*src.columns).write.parquet(os.path.join(folder, "sensor_lines.parquet"))
    xs = [read_reading_line(r["value"])[3] for r in clean]
    counts = defaultdict(int)
    for r in clean:
        counts[read_reading_line(r["value"])[1]] += 1
    got = landed.batch_reading_summary(spark, folder).collect()
    assert sorted(r.activity for r in got) == sorted(counts)[:100]
    for r in got:
        assert r.reading_count == counts[r.activity]
        assert _same(r.x_max, math.nan if any(math.isnan(x) for x in xs) else max(xs))
        assert _same(r.x_avg, sum(xs) / len(xs))
    sql = landed.sql_axis_stats(spark, folder).first()
    assert _same(sql.x_avg, sum(xs) / len(xs))
    assert landed.strict_ingest(spark, folder).count() == len(clean)
