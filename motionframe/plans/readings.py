"""Jobs over readings as a whole: consolidation of all sources, and motion features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.functions.grammar import READING_FIELDS
from motionframe.functions.text import decode_utf8
from motionframe.operators import consolidation, erasure, features, outliers, redelivery
from motionframe.plans.landed import READINGS_CTE, duckdb_is_number, duckdb_number
from motionframe.plans.messages import MESSAGE_READINGS_CTE
from motionframe.session import new_run_dir
from motionframe.sources.tables import read_table, reading_log, reading_table, sensor_lines, sensor_messages

#: The tables that hold readings or figures of single users.
USER_TABLES = ("sensor_lines", "sensor_messages", "reading_log", "header_csv_lines", "reading_table", "user_totals")


def _saved(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reading_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading of the four sources once, with its copies in each.

    Beside the table lies ``left_out``: how many rows of each source hold no reading.
    """
    run = new_run_dir(spark, "consolidated")
    found = consolidation.all_readings(*(read(spark, folder) for read in (sensor_lines, sensor_messages, reading_log, reading_table)))
    left_out = consolidation.consolidate(found, os.path.join(run, "readings"))
    spark.createDataFrame(sorted(left_out.items()), "source string, left_out long").write.parquet(os.path.join(run, "left_out"))
    return spark.read.parquet(os.path.join(run, "readings"))


def activity_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-second motion features per user and activity."""
    return features.window_features(_saved(features.uptime_readings(sensor_lines(spark, folder)), "uptime-readings"))


def device_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user's median strength lies from that of other users, over landed lines and messages."""
    landed = sensor_lines(spark, folder).select(F.col("value").alias("line"))
    topic = sensor_messages(spark, folder).select(decode_utf8(F.col("value")).alias("line"))
    return outliers.outlier_scores(_saved(outliers.strengths(landed.union(topic)), "strengths"), _saved)


def redelivery_free_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The valid landed readings without those that a re-delivered file brings a second time.

    Beside the table lies ``overlapping_files``: each pair of such files with the number of lines they share.
    """
    run = new_run_dir(spark, "redelivery-free")
    readings = _saved(redelivery.typed_lines(sensor_lines(spark, folder)), "typed-lines")
    shared = _saved(redelivery.shared_lines(readings, _saved), "redelivered-lines")
    redelivery.overlapping_files(shared).write.parquet(os.path.join(run, "overlapping_files"))
    kept = redelivery.without_redelivered(readings, shared).select("line_id", "file_name", *READING_FIELDS)
    kept.write.parquet(os.path.join(run, "readings"))
    return spark.read.parquet(os.path.join(run, "readings"))


def erase_user(spark: SparkSession, folder: str, user: str = "1207") -> DataFrame:
    """Write all tables anew without ``user``; per table the rows removed and kept."""
    tables = {name: read_table(spark, folder, name) for name in USER_TABLES}
    return erasure.erase_user(tables, user, new_run_dir(spark, "erased"))


_LOG_AXES = ", ".join(f"{duckdb_number(a)} AS {a}" for a in ("xaxis", "yaxis", "zaxis"))
_LOG_VALID = " AND ".join(duckdb_is_number(a) for a in ("xaxis", "yaxis", "zaxis"))
_SPLIT = ", ".join(f"{duckdb_number(f'f[{i}]')} AS {a}" for i, a in ((4, "xaxis"), (5, "yaxis"), (6, "zaxis")))
_SPLIT_VALID = "len(f) > 5 AND " + " AND ".join(duckdb_is_number(f"f[{i}]") for i in (4, 5, 6))

READING_CONSOLIDATION_SQL = MESSAGE_READINGS_CTE + f"""
, sources AS (
  SELECT f[1] AS "user", f[2] AS activity, f[3] AS "timestamp", {_SPLIT}, 0 AS source
  FROM (SELECT string_split(value, ',') AS f FROM sensor_lines) WHERE {_SPLIT_VALID}
  UNION ALL SELECT "user", activity, "timestamp", xaxis, yaxis, zaxis, 1 FROM readings
  UNION ALL SELECT "user", activity, "timestamp", {_LOG_AXES}, 2 FROM reading_log WHERE {_LOG_VALID}
  UNION ALL SELECT "user", activity, "timestamp", xaxis, yaxis, zaxis, 3 FROM reading_table
  WHERE "user" IS NOT NULL AND activity IS NOT NULL AND "timestamp" IS NOT NULL
    AND xaxis IS NOT NULL AND yaxis IS NOT NULL AND zaxis IS NOT NULL
  UNION ALL SELECT f[1], f[2], f[3], {_SPLIT}, 3
  FROM (SELECT string_split("user", ',') AS f FROM reading_table
        WHERE coalesce(activity, "timestamp", xaxis::VARCHAR, yaxis::VARCHAR, zaxis::VARCHAR) IS NULL) WHERE {_SPLIT_VALID}
)
SELECT "user", activity, "timestamp", xaxis + 0.0 AS xaxis, yaxis + 0.0 AS yaxis, zaxis + 0.0 AS zaxis,
       count(*) FILTER (source = 0) AS landed_count, count(*) FILTER (source = 1) AS message_count,
       count(*) FILTER (source = 2) AS log_count, count(*) FILTER (source = 3) AS catalog_count
FROM sources GROUP BY ALL
"""

_MEAN = ", ".join(f"avg({a}axis) OVER w AS {a}_mean" for a in "xyz")
_AXIS_FEATURES = ", ".join(
    f"any_value({a}_mean) AS {a}_avg, stddev_pop({a}axis) AS {a}_stddev, avg(abs({a}axis - {a}_mean)) AS {a}_absdev" for a in "xyz"
)
ACTIVITY_WINDOW_FEATURES_SQL = READINGS_CTE + f"""
, counted AS (
  SELECT *, CAST("timestamp" AS BIGINT) // {features.WINDOW_NS} AS window_no FROM readings
  WHERE regexp_full_match("timestamp", '[0-9]{{1,18}}') AND isfinite(xaxis) AND isfinite(yaxis) AND isfinite(zaxis)
), centred AS (
  SELECT *, {_MEAN} FROM counted WINDOW w AS (PARTITION BY "user", activity, window_no)
)
SELECT "user", activity, window_no, count(*) AS reading_count, {_AXIS_FEATURES},
       avg(sqrt(xaxis * xaxis + yaxis * yaxis + zaxis * zaxis)) AS resultant_avg
FROM centred GROUP BY "user", activity, window_no
"""

DEVICE_OUTLIER_SCORES_SQL = MESSAGE_READINGS_CTE + f"""
, axes AS (
  SELECT "user", xaxis, yaxis, zaxis FROM readings
  UNION ALL SELECT f[1], xaxis, yaxis, zaxis FROM (SELECT f, {_SPLIT} FROM (SELECT string_split(value, ',') AS f FROM sensor_lines) WHERE {_SPLIT_VALID})
), users AS (
  SELECT "user", count(*) AS reading_count, median(sqrt(xaxis * xaxis + yaxis * yaxis + zaxis * zaxis)) AS median_strength
  FROM axes WHERE isfinite(xaxis) AND isfinite(yaxis) AND isfinite(zaxis) GROUP BY "user"
), distances AS (
  SELECT *, abs(median_strength - (SELECT median(median_strength) FROM users)) AS apart FROM users
)
SELECT "user", reading_count, median_strength, apart / nullif((SELECT median(apart) FROM distances), 0) AS score FROM distances
"""

REDELIVERY_FREE_READINGS_SQL = READINGS_CTE + """
, texts AS (
  SELECT r.*, regexp_replace(l.value, '\\r$', '') AS line FROM readings r JOIN sensor_lines l USING (line_id)
), entries AS (
  SELECT DISTINCT file_name, line FROM texts
), files AS (
  SELECT file_name, count(DISTINCT line) AS size, min(arrived_at) AS at FROM texts GROUP BY file_name
), redelivered AS (
  SELECT a.file_name AS earlier, b.file_name AS later
  FROM entries a JOIN entries b ON a.line = b.line JOIN files x ON x.file_name = a.file_name JOIN files y ON y.file_name = b.file_name
  WHERE (x.at, x.file_name) < (y.at, y.file_name)
  GROUP BY a.file_name, b.file_name HAVING 2 * count(*) >= min(least(x.size, y.size))
), again AS (
  SELECT DISTINCT o.later AS file_name, e.line FROM redelivered o JOIN entries e ON e.file_name = o.earlier
)
SELECT line_id, file_name, "user", activity, "timestamp", xaxis, yaxis, zaxis FROM texts ANTI JOIN again USING (file_name, line)
"""
