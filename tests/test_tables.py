"""Catalog table, export files, Avro round trips, totals and landing streams."""

import math
import os

import pyarrow.parquet as pq

from java_double import read_java_double, read_reading_line
from motionframe.functions.grammar import parse_lines
from motionframe.operators import catalog, exports, logs, totals
from motionframe.plans import tables
from motionframe.sources import avro
from motionframe.streaming import landing

SIX = "user string, activity string, timestamp string, xaxis double, yaxis double, zaxis double"


def test_export_scan_quotes_bom_tabs_and_permuted_headers(spark):
    # Made-up export lines, with short, long and blank lines on purpose.
    lines = [
        ("a.csv", 1, "\ufeffuser,activity,timestamp,xaxis,yaxis,zaxis"),
        ("a.csv", 2, '7,"Walking, slow",100,0.5,1,2'),
        ("a.csv", 3, '8,"so-called ""brisk"" walk",100,,1,2'),
        ("a.csv", 4, ""),
        ("a.csv", 5, "9,Jogging,100,1,2"),
        ("a.csv", 6, "9,Jogging,100,1,2,3,4"),
        ("b.tsv", 1, "xaxis\tzaxis\tactivity\ttimestamp\tuser\tyaxis"),
        ("b.tsv", 2, "1.5\t3\tSitting\tT\tu1\t2"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): r for r in exports.header_scan(df).collect()}
    assert ("a.csv", 4) not in got
    assert got[("a.csv", 2)].activity == "Walking, slow"
    assert got[("a.csv", 3)].activity == 'so-called "brisk" walk'
    assert got[("a.csv", 3)].xaxis == ""
    assert got[("a.csv", 5)].zaxis is None and got[("a.csv", 5)].field_count == 5
    b = got[("b.tsv", 2)]
    assert (b.user, b.activity, b.timestamp, b.xaxis, b.yaxis, b.zaxis) == ("u1", "Sitting", "T", "1.5", "2", "3")
    rejects = {(r.line_no, r.reason, r.field_count) for r in exports.conversion_rejects(df).collect()}
    assert rejects == {(5, "short", 5), (6, "long", 7)}
    converted = {r.line_no for r in exports.converted_records(df).collect() if r.file_name == "a.csv"}
    assert converted == {2, 3}


def test_avro_round_trip_and_positive_filter(spark, scratch):
    # Made-up log records, some with x text that does not read as a number.
    rows = [(u, "a", "t", x, "1", "2") for u, x in [("1", "0.95"), ("2", "-1.5"), ("3", "5.01"), ("4", "0"),
                                                   ("5", "-0.0"), ("6", "NaN"), ("7", "n/a"), ("8", "")]]
    df = spark.createDataFrame(rows, "user string, activity string, timestamp string, xaxis string, yaxis string, zaxis string")
    path = os.path.join(scratch, "log")
    avro.write_string_records(df, path, "Log", "test.ns")
    back = avro.read_avro(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert logs.record_count(back).first().record_count == len(rows)
    kept = {r.user for r in logs.positive_x(back).collect()}
    assert kept == {"1", "3", "6"}
    typed = {r.user for r in logs.typed_records(back).collect()}
    assert typed == {"1", "2", "3", "4", "5", "6"}


def test_catalog_repair_and_duplicates(spark):
    # Made-up catalog rows: one loaded without a separator, one too short to repair.
    rows = [
        ("7,Walking,100,0.5,1,2", None, None, None, None, None),
        ("7,Walking,100,0.5,1", None, None, None, None, None),
        ("8", "Jogging", "t", 1.0, 2.0, 3.0),
        ("8", "Jogging", "t", 1.0, 2.0, 3.0),
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
        ("9", "Sitting", "t", float("nan"), 0.0, 0.0),
        ("9", "Sitting", "t", float("nan"), 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, SIX)
    repaired = catalog.repair_rows(df).collect()
    assert len(repaired) == len(rows)
    assert sum(r.repaired for r in repaired) == 1
    fixed = [r for r in repaired if r.repaired][0]
    assert (fixed.user, fixed.activity, fixed.timestamp, fixed.xaxis, fixed.yaxis, fixed.zaxis) == ("7", "Walking", "100", 0.5, 1.0, 2.0)
    dups = catalog.duplicate_rows(df).collect()
    assert sorted(r.copies for r in dups) == [2, 2, 2]


def test_encode_round_trips(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    encoded = tables.message_encode(spark, folder)
    back = parse_lines(encoded.withColumnRenamed("user", "u0").select("u0", "line"), "line").collect()
    assert back and all(r.is_valid for r in back)
    rows = pq.read_table(os.path.join(folder, "reading_table.parquet")).to_pylist()
    ok = [r for r in rows if all(v is not None for v in r.values())
          and not any(c in r[k] for k in ("user", "activity", "timestamp") for c in ",\r\n")]
    assert len(back) == len(ok)
    for r in encoded.collect():
        p = read_reading_line(r.line)
        assert p[:3] == (r.user, r.activity, r.timestamp)
        for a, b in zip(p[3:], (r.xaxis, r.yaxis, r.zaxis)):
            assert a == b or (math.isnan(a) and math.isnan(b))
    rejected = tables.message_encode_rejects(spark, folder).count()
    assert rejected + len(back) == len(rows)


def test_totals_merge_counts_each_file_once(spark, scratch):
    prev = spark.createDataFrame(
        [("a", 1.0, 1, "2026-02-01 00:00:00"), ("z", 5.0, 2, "2026-02-01 00:00:00")],
        "user string, x_sum double, reading_count bigint, updated_at string",
    ).selectExpr("user", "x_sum", "reading_count", "cast(updated_at as timestamp) as updated_at")
    # Made-up landed lines, one of them malformed.
    lines = spark.createDataFrame(
        [(1, "f1", 1, "2026-03-02 10:00:00", "a,W,t,2,0,0"), (2, "f1", 2, "2026-03-02 10:00:00", "b,W,t,3,0,0"),
         (3, "f1", 3, "2026-03-02 10:00:00", "bad"), (4, "f2", 1, "2026-03-03 10:00:00", "a,W,t,4,0,0")],
        "line_id bigint, file_name string, line_no int, arrived_at string, value string",
    ).selectExpr("line_id", "file_name", "line_no", "cast(arrived_at as timestamp) as arrived_at", "value")
    store = os.path.join(scratch, "store")
    totals.init_store(prev, store)
    first = {r.user: (r.x_sum, r.reading_count) for r in totals.merge_lines(spark, store, lines).collect()}
    assert first == {"a": (7.0, 3), "b": (3.0, 1), "z": (5.0, 2)}
    again = {r.user: (r.x_sum, r.reading_count) for r in totals.merge_lines(spark, store, lines).collect()}
    assert again == first


def test_user_sums_stream_restart_equals_batch(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    src = spark.read.parquet(os.path.join(folder, "sensor_lines.parquet"))
    landing_dir = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    cut = "arrived_at < timestamp'2026-03-09 00:00:00'"
    for part in (cut, f"not ({cut})"):
        src.filter(part).repartition(3).write.mode("append").parquet(landing_dir)
        stream = landing.line_record_stream(spark, landing_dir, max_files_per_trigger=1)
        landing.run_to_end(landing.start_update_job(landing.user_sums_query(stream), out, ckpt, available_now=True))
    streamed = {r.user: (r.x_sum, r.reading_count) for r in landing.latest_rows(spark, out, ["user"]).collect()}
    from motionframe.plans import landed

    batch = {r.user: (r.x_sum, r.reading_count) for r in landed.sum_x_by_user(spark, folder).collect()}
    assert streamed.keys() == batch.keys()
    for k, (s, c) in batch.items():
        assert streamed[k][1] == c and math.isclose(streamed[k][0], s, rel_tol=1e-9, abs_tol=1e-9)


def test_java_reader_sanity():
    assert read_java_double(" 0x1p3f ") == 8.0
    assert read_java_double("inf") is None


def test_stream_ingest_and_windows_equal_batch(spark, scratch, data_dir):
    from motionframe.operators import ingest
    from motionframe.plans import landed

    folder = os.path.join(data_dir, "sf0.001")
    src = spark.read.parquet(os.path.join(folder, "sensor_lines.parquet"))
    landing_dir = os.path.join(scratch, "landing")
    src.repartition(3).write.parquet(landing_dir)
    out = os.path.join(scratch, "ingest")
    stream = landing.line_record_stream(spark, landing_dir, max_files_per_trigger=1)
    landing.run_to_end(landing.start_line_ingest(stream, out, os.path.join(scratch, "ck1"), available_now=True))
    written = spark.read.parquet(out)
    batch_valid = landed.valid(spark, folder)
    assert ingest.readings_part(written).exceptAll(batch_valid).count() == 0
    assert ingest.readings_part(written).count() == batch_valid.count()
    assert ingest.quarantine_part(written).count() == landed.ingest_rejects(spark, folder).count()

    win_out = os.path.join(scratch, "windows")
    stream = landing.line_record_stream(spark, landing_dir, max_files_per_trigger=1)
    query = landing.start_update_job(
        landing.window_stats_query(stream, strict=False), win_out, os.path.join(scratch, "ck2"), available_now=True
    )
    landing.run_to_end(query)
    streamed = {r.window_start: r.reading_count for r in landing.latest_rows(spark, win_out, ["window_start"]).collect()}
    batch = {r.window_start: r.reading_count for r in landed.sliding_window_stats(spark, folder).collect()}
    assert streamed == batch


def test_text_file_stream_reads_metadata(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("7,Walking,100,0.5,1,2\nbad\n")  # made-up file with one malformed line
    stream = landing.text_file_stream(spark, folder)
    out = os.path.join(scratch, "out")
    landing.run_to_end(
        landing.start_update_job(landing.running_stats_query(stream), out, os.path.join(scratch, "ck"), available_now=True)
    )
    row = landing.latest_rows(spark, out, []).first()
    assert (row.reading_count, row.x_avg) == (1, 0.5)


def test_text_files_batch_reader_and_summary(spark, scratch):
    from motionframe.operators import ingest, stats
    from motionframe.sources.tables import landed_text_files

    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:  # made-up file: two readings and a header line
        fh.write("7,Walking,100,1,1,2\n7,Walking,100,3,1,2\nuser,activity,timestamp,xaxis,yaxis,zaxis\n")
    lines = landed_text_files(spark, folder)
    assert lines.count() == 3
    row = stats.summary_lines(stats.running_stats(ingest.valid_readings(lines))).first()
    assert row.summary == "count x: 2, avg x: 2.0, min x: 1.0, max x: 3.0"


def test_running_stats_before_any_reading(spark, scratch):
    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    stream = landing.line_record_stream(spark, folder)
    out = os.path.join(scratch, "out")
    landing.run_to_end(
        landing.start_update_job(landing.running_stats_query(stream), out, os.path.join(scratch, "ck"), available_now=True)
    )
    row = landing.current_running_stats(spark, out).collect()
    assert [tuple(r) for r in row] == [(0, None, None, None)]


def test_running_stats_after_readings(spark, scratch):
    folder = os.path.join(scratch, "in")
    # Made-up line records, one malformed.
    spark.createDataFrame(
        [(1, "f", 1, None, "7,W,t,1,0,0"), (2, "f", 2, None, "7,W,t,64,0,0"), (3, "f", 3, None, "junk")],
        landing.LINE_RECORD_SCHEMA,
    ).write.parquet(folder)
    out = os.path.join(scratch, "out")
    stream = landing.line_record_stream(spark, folder)
    landing.run_to_end(
        landing.start_update_job(landing.running_stats_query(stream), out, os.path.join(scratch, "ck"), available_now=True)
    )
    assert [tuple(r) for r in landing.current_running_stats(spark, out).collect()] == [(2, 32.5, 1.0, 64.0)]


def test_duplicate_rows_treat_signed_zeros_and_nans_alike(spark):
    # Made-up rows: equal up to the sign of zero and the NaN payload.
    rows = [
        ("z", "a", "t", 0.0, 1.0, float("nan")),
        ("z", "a", "t", -0.0, 1.0, float("nan")),
        ("y", "a", "t", 1.0, 1.0, 1.0),
    ]
    got = catalog.duplicate_rows(spark.createDataFrame(rows, SIX)).collect()
    assert [(r.user, r.copies) for r in got] == [("z", 2)]


def test_lines_of_one_file_are_replayed_by_several_tasks_in_order(spark, monkeypatch):
    lines = spark.range(5000).selectExpr("'one.csv' AS file_name", "CAST(id AS INT) AS line_no", "CAST(id AS STRING) AS value")
    monkeypatch.setattr(tables, "sensor_lines", lambda *_: lines)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = tables.replay_messages(spark, "").select("line_no").rdd.glom().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert [r.line_no for part in parts for r in part] == list(range(5000))
    assert sum(bool(part) for part in parts) > 1
