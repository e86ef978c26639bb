"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from motionframe.plans import landed, messages, readings, tables

CASES = [
    (landed.activity_counts, landed.ACTIVITY_COUNTS_SQL),
    (landed.parse_error_count, landed.PARSE_ERROR_COUNT_SQL),
    (landed.ingest_rejects, landed.INGEST_REJECTS_SQL),
    (landed.file_ingest_audit, landed.FILE_INGEST_AUDIT_SQL),
    (landed.duplicate_line_report, landed.DUPLICATE_LINE_REPORT_SQL),
    (messages.duplicate_message_report, messages.DUPLICATE_MESSAGE_REPORT_SQL),
    (tables.catalog_axis_stats, tables.CATALOG_AXIS_STATS_SQL),
    (tables.catalog_duplicate_rows, tables.CATALOG_DUPLICATE_ROWS_SQL),
    (landed.sum_x_by_user, landed.SUM_X_BY_USER_SQL),
    (landed.first_100_user_sums, landed.FIRST_100_USER_SUMS_SQL),
    (landed.user_activity_axis_stats, landed.USER_ACTIVITY_AXIS_STATS_SQL),
    (landed.activity_axis_stats, landed.ACTIVITY_AXIS_STATS_SQL),
    (landed.activity_x_projection, landed.ACTIVITY_X_PROJECTION_SQL),
    (landed.valid, landed.INGEST_VALID_READINGS_SQL),
    (landed.sliding_window_stats, landed.SLIDING_WINDOW_STATS_SQL),
    (landed.activity_sliding_window_stats, landed.ACTIVITY_SLIDING_WINDOW_STATS_SQL),
    (landed.empty_windows, landed.EMPTY_WINDOWS_SQL),
    (tables.catalog_row_repair, tables.CATALOG_ROW_REPAIR_SQL),
    (messages.event_time_columns, messages.EVENT_TIME_COLUMNS_SQL),
    (messages.message_rejects, messages.MESSAGE_REJECTS_SQL),
    (messages.user_event_minute_sums, messages.USER_EVENT_MINUTE_SUMS_SQL),
    (messages.event_minute_partials, messages.EVENT_MINUTE_PARTIALS_SQL),
    (messages.message_sliding_window_stats, messages.MESSAGE_SLIDING_WINDOW_STATS_SQL),
    (messages.activity_event_sliding_stats, messages.ACTIVITY_EVENT_SLIDING_STATS_SQL),
    (messages.event_minute_sums_watermarked, messages.EVENT_MINUTE_SUMS_WATERMARKED_SQL),
    (messages.late_message_report, messages.LATE_MESSAGE_REPORT_SQL),
    (messages.activity_bouts, messages.ACTIVITY_BOUTS_SQL),
    (messages.nightly_activity_report, messages.NIGHTLY_ACTIVITY_REPORT_SQL),
    (readings.reading_consolidation, readings.READING_CONSOLIDATION_SQL),
    (readings.activity_window_features, readings.ACTIVITY_WINDOW_FEATURES_SQL),
    (readings.device_outlier_scores, readings.DEVICE_OUTLIER_SCORES_SQL),
    (readings.redelivery_free_readings, readings.REDELIVERY_FREE_READINGS_SQL),
    (messages.user_activity_minutes, messages.USER_ACTIVITY_MINUTES_SQL),
]
VIEWS = ["sensor_lines", "sensor_messages", "reading_table", "reading_log"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    want = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in row) for row in job(spark, folder).collect()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def _key(row):
    """Order by everything but numbers, and among equals by numbers that rounding leaves alone."""
    texts = tuple(repr(v) if not isinstance(v, float) else "" for v in row)
    return texts, tuple(f"{v + 0.0:.6g}" for v in row if isinstance(v, float))
