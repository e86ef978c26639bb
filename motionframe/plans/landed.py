"""Batch jobs over the landed reading lines (``sensor_lines``).

Each job takes a Spark session and the folder that holds the input tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.plans.comparison import NUMBER, READING_LINE
from motionframe.functions.grammar import HEADER_LINE
from motionframe.functions.text import parse_event_time
from motionframe.operators import ingest, stats, windows
from motionframe.session import new_run_dir
from motionframe.sources.tables import sensor_lines


def valid(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the valid landed lines."""
    return ingest.valid_readings(sensor_lines(spark, folder))


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings per activity label, exact text."""
    return stats.counts_by(valid(spark, folder), "activity")


def sum_x_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of x and reading count per user over valid lines."""
    return stats.sums_by(valid(spark, folder), "user")


def first_100_user_sums(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Per-user x sums for the ``n`` smallest users in code-point order."""
    sums = stats.sums_by(valid(spark, folder), "user").select("user", "x_sum")
    return stats.first_by_key(sums, "user", n)


def user_activity_axis_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and avg/min/max of all three axes per (user, activity)."""
    return stats.axis_summary(valid(spark, folder), ["user", "activity"])


def activity_axis_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and avg/min/max of all three axes per activity."""
    return stats.axis_summary(valid(spark, folder), ["activity"])


def file_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: arrival, line, valid and invalid counts, header flag."""
    return ingest.file_audit(sensor_lines(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid line texts that occur in more than one landed row."""
    return ingest.duplicate_lines(sensor_lines(spark, folder))


def ingest_valid_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write readings and quarantine tables in one pass; return the readings.

    ``out`` defaults to a fresh folder below the session's shared folder.
    """
    if out is None:
        out = os.path.join(new_run_dir(spark, "ingest"), "outcomes")
    ingest.write_outcomes(sensor_lines(spark, folder), out)
    return ingest.readings_part(spark.read.parquet(out))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of lines that do not parse, with the reason."""
    return ingest.rejected_lines(sensor_lines(spark, folder))


def parse_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid line counts in one pass."""
    return ingest.parse_error_counts(sensor_lines(spark, folder))


def activity_x_projection(spark: SparkSession, folder: str, measure: str = "xaxis") -> DataFrame:
    """line_id, activity and the chosen measure of every valid line."""
    return valid(spark, folder).select("line_id", "activity", F.col(measure).alias("xaxis"))


def strict_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every line typed; fails the job on the first invalid line."""
    return ingest.strict_readings(sensor_lines(spark, folder))


def batch_reading_summary(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Strict read; overall x avg/min/max beside counts of the first ``n`` activities.

    One aggregate per activity (count, x sum, min, max) feeds both outputs.
    It is checkpointed to the shared checkpoint folder, so the lines are
    scanned once; the overall statistics merge its rows into three numbers,
    which are attached to the first ``n`` activity counts as constants.
    """
    readings = ingest.strict_readings(sensor_lines(spark, folder), keep=())
    per_activity = readings.groupBy("activity").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.sum("xaxis").alias("x_sum"),
        F.min("xaxis").alias("x_min"),
        F.max("xaxis").alias("x_max"),
    ).checkpoint()
    overall = per_activity.agg(
        (F.sum("x_sum") / F.sum("reading_count")).alias("x_avg"),
        F.min("x_min").alias("x_min"),
        F.max("x_max").alias("x_max"),
    ).first()
    counts = stats.first_by_key(per_activity.select("activity", "reading_count"), "activity", n)
    return counts.select(
        "activity",
        "reading_count",
        *[F.lit(overall[name]).cast("double").alias(name) for name in ("x_avg", "x_min", "x_max")],
    )


SQL_AXIS_STATS = "SELECT avg(xaxis) AS x_avg, min(xaxis) AS x_min, max(xaxis) AS x_max FROM {view}"


def sql_axis_stats(spark: SparkSession, folder: str, view: str = "readings") -> DataFrame:
    """Strict read, registered as a SQL view and summarised in SQL."""
    readings = ingest.strict_readings(sensor_lines(spark, folder), keep=())
    readings.createOrReplaceTempView(view)
    return spark.sql(SQL_AXIS_STATS.format(view=view))


def approx_distinct_users_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per activity (HyperLogLog++)."""
    return stats.approx_distinct_by(valid(spark, folder), "activity", "user")


def x_quantiles_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of x per activity, NaN left out."""
    return stats.quantiles_by(valid(spark, folder), "activity")


def tolerant_sums(spark: SparkSession, folder: str, key: str = "activity") -> DataFrame:
    """Per key: x sum and its ``key: value`` report line over valid lines."""
    return stats.report_lines(valid(spark, folder), key)


def sliding_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """30 s windows every 10 s over arrival time: count and x avg/min/max."""
    return windows.sliding_stats(valid(spark, folder), "arrived_at")


def activity_sliding_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity, 30 s windows every 10 s over arrival time."""
    return windows.sliding_stats(valid(spark, folder), "arrived_at", keys=["activity"])


def empty_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding windows without valid readings between the first and last occupied one."""
    return windows.empty_windows(spark, valid(spark, folder), "arrived_at")


# Reference SQL (DuckDB dialect) over a ``sensor_lines`` view, stating what the
# validity-only reports above return; tests compare the jobs with them.
_VALID = f"regexp_matches(value, '{READING_LINE}')"

ACTIVITY_COUNTS_SQL = f"""
SELECT string_split(value, ',')[2] AS activity, count(*) AS reading_count
FROM sensor_lines WHERE {_VALID} GROUP BY 1
"""

PARSE_ERROR_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {_VALID}) AS valid_lines,
       count(*) FILTER (WHERE NOT {_VALID}) AS invalid_lines
FROM sensor_lines
"""

INGEST_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, value,
       CASE WHEN len(string_split(value, ',')) < 6 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM sensor_lines WHERE NOT {_VALID}
"""

FILE_INGEST_AUDIT_SQL = f"""
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS line_count,
       count(*) FILTER (WHERE {_VALID}) AS valid_count,
       count(*) FILTER (WHERE NOT {_VALID}) AS invalid_count,
       coalesce(bool_or(line_no = 1 AND value IN ('{HEADER_LINE}', '{HEADER_LINE}' || chr(13))), false)
         AS header_first
FROM sensor_lines GROUP BY file_name
"""

DUPLICATE_LINE_REPORT_SQL = f"""
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS file_count
FROM sensor_lines WHERE {_VALID} GROUP BY value HAVING count(*) > 1
"""


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: how far its clock-time readings lag the file's arrival.

    Only valid lines whose timestamp field is a ``yyyy-MM-dd HH:mm:ss`` UTC
    time count (device counters carry no clock). Lags are in seconds; the
    median is approximate (rank error at most 1/1000 of the file's lines).
    Used to size the watermark of event-time streams over the landing folder.
    """
    readings = valid(spark, folder).withColumn("event_time", parse_event_time(F.col("timestamp")))
    timed = readings.filter(F.col("event_time").isNotNull()).withColumn(
        "lag_s", F.unix_seconds("arrived_at") - F.unix_seconds("event_time")
    )
    return timed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("timed_lines"),
        F.min("lag_s").alias("min_lag_s"),
        F.percentile_approx("lag_s", 0.5, 1000).alias("median_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )


def activity_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Activity labels as written, with a folded form and reading counts.

    The folded form trims, lower-cases and collapses inner white space, so
    labels that differ only in spelling share it; ``variants`` counts the
    distinct written labels behind each folded form.
    """
    counts = stats.counts_by(valid(spark, folder), "activity")
    folded = counts.withColumn(
        "folded", F.lower(F.regexp_replace(F.trim(F.col("activity")), r"\s+", " "))
    )
    per_fold = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
    return folded.join(per_fold, "folded").select("activity", "folded", "reading_count", "variants")


def duckdb_number(text: str) -> str:
    """DuckDB expression reading a field already known to be a Java double.

    Trim characters and the type suffix are dropped; hexadecimal floats are
    assembled from their hex digits and binary exponent.
    """
    t = f"regexp_replace({text}, '^[\\x00-\\x20]+|[fFdD]?[\\x00-\\x20]*$', '', 'g')"
    ip = f"regexp_extract({t}, '0[xX]([0-9a-fA-F]*)', 1)"
    fp = f"regexp_extract({t}, '\\.([0-9a-fA-F]*)[pP]', 1)"
    ex = f"regexp_extract({t}, '[pP]([+-]?[0-9]+)$', 1)"
    hexval = (
        f"(CASE WHEN {t} LIKE '-%' THEN -1.0 ELSE 1.0 END)"
        f" * (coalesce(TRY_CAST('0x' || nullif({ip}, '') AS HUGEINT), 0)"
        f" + coalesce(TRY_CAST('0x' || nullif({fp}, '') AS HUGEINT), 0) / pow(16, length({fp})))"
        f" * pow(2, CAST({ex} AS INTEGER))"
    )
    return f"CASE WHEN regexp_matches({t}, '^[+-]?0[xX]') THEN {hexval} ELSE TRY_CAST({t} AS DOUBLE) END"


# A single field that reads as a Java double, as a DuckDB condition.
def duckdb_is_number(text: str) -> str:
    return f"coalesce(regexp_matches({text}, '^{NUMBER}$'), false)"


# The valid landed lines typed into readings, as a DuckDB common table expression.
READINGS_CTE = f"""
WITH parsed AS (
  SELECT line_id, file_name, line_no, arrived_at, string_split(value, ',') AS f
  FROM sensor_lines WHERE {_VALID}
), readings AS (
  SELECT line_id, file_name, line_no, arrived_at, f[1] AS "user", f[2] AS activity, f[3] AS "timestamp",
         {duckdb_number('f[4]')} AS xaxis, {duckdb_number('f[5]')} AS yaxis, {duckdb_number('f[6]')} AS zaxis
  FROM parsed
)
"""

SUM_X_BY_USER_SQL = READINGS_CTE + """
SELECT "user", sum(xaxis) AS x_sum, count(*) AS reading_count FROM readings GROUP BY "user"
"""

FIRST_100_USER_SUMS_SQL = READINGS_CTE + """
SELECT "user", sum(xaxis) AS x_sum FROM readings GROUP BY "user" ORDER BY "user" LIMIT 100
"""

_AXIS_AGGS = ", ".join(
    f"avg({a}axis) AS {a}_avg, min({a}axis) AS {a}_min, max({a}axis) AS {a}_max" for a in "xyz"
)

USER_ACTIVITY_AXIS_STATS_SQL = READINGS_CTE + f"""
SELECT "user", activity, count(*) AS reading_count, {_AXIS_AGGS} FROM readings GROUP BY "user", activity
"""

ACTIVITY_AXIS_STATS_SQL = READINGS_CTE + f"""
SELECT activity, count(*) AS reading_count, {_AXIS_AGGS} FROM readings GROUP BY activity
"""

ACTIVITY_X_PROJECTION_SQL = READINGS_CTE + "SELECT line_id, activity, xaxis FROM readings"

INGEST_VALID_READINGS_SQL = READINGS_CTE + """
SELECT line_id, file_name, line_no, arrived_at, "user", activity, "timestamp", xaxis, yaxis, zaxis FROM readings
"""

_WINDOWED = """windowed AS (
  SELECT *, CAST((floor(epoch(arrived_at) / 10) - i) * 10 AS BIGINT) AS s FROM readings, range(3) r(i)
)"""

SLIDING_WINDOW_STATS_SQL = READINGS_CTE + f""", {_WINDOWED}
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count(*) AS reading_count,
       avg(xaxis) AS x_avg, min(xaxis) AS x_min, max(xaxis) AS x_max
FROM windowed GROUP BY s
"""

ACTIVITY_SLIDING_WINDOW_STATS_SQL = READINGS_CTE + f""", {_WINDOWED}
SELECT activity, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count(*) AS reading_count,
       avg(xaxis) AS x_avg, min(xaxis) AS x_min, max(xaxis) AS x_max
FROM windowed GROUP BY activity, s
"""

EMPTY_WINDOWS_SQL = READINGS_CTE + f""", {_WINDOWED},
occupied AS (SELECT DISTINCT s FROM windowed),
bounds AS (SELECT min(s) AS lo, max(s) AS hi FROM occupied)
SELECT to_timestamp(g) AS window_start, to_timestamp(g + 30) AS window_end
FROM bounds, generate_series(lo, hi, 10) t(g)
WHERE g NOT IN (SELECT s FROM occupied)
"""
