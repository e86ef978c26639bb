"""Batch jobs over the reading-message topic (``sensor_messages``).

The same transforms serve a live topic: :mod:`motionframe.streaming.messages`
applies them to ``readStream`` input. Here they run over a stored copy of the
topic, which gives the final result a stream would converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.plans.comparison import READING_LINE
from motionframe.functions.text import floor_time
from motionframe.operators import messages as msg
from motionframe.operators import bouts, nightly, stats, windows
from motionframe.operators.watermarks import BATCH_S, WATERMARK_DELAY_S, with_batch_watermark
from motionframe.plans.landed import duckdb_number
from motionframe.session import new_run_dir
from motionframe.sources.tables import sensor_messages


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Messages as text lines with partition, offset and broker time."""
    return msg.decode_messages(sensor_messages(spark, folder))


def event_time_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Event time, epoch ms, minute and text for every valid message."""
    return msg.event_time_columns(sensor_messages(spark, folder))


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become event-timed readings, with the reason."""
    return msg.rejected_messages(sensor_messages(spark, folder))


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a non-null, valid reading line (event time not required)."""
    typed = msg.typed_messages(sensor_messages(spark, folder))
    return typed.filter(F.col("value").isNotNull() & F.col("is_valid"))


def usable(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that become event-timed readings."""
    return msg.usable_readings(sensor_messages(spark, folder))


def message_sliding_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """30 s windows every 10 s over broker time: count and x avg/min/max."""
    return windows.sliding_stats(valid_lines(spark, folder), "broker_time")


def message_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Strict form over broker time, every window from first to last, empty ones flagged."""
    readings = msg.strict_readings(sensor_messages(spark, folder))
    return flagged_windows(spark, windows.sliding_stats(readings, "broker_time"))


def flagged_windows(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Window statistics with the empty windows between them, flagged."""
    full = windows.fill_empty_windows(spark, found)
    return full.select(
        "window_start",
        "window_end",
        (F.col("reading_count") > 0).alias("has_readings"),
        "x_avg",
        "x_min",
        "x_max",
    )


def event_minute_sums(spark: SparkSession, folder: str) -> DataFrame:
    """x sum and count per activity and event minute, late messages merged."""
    return windows.minute_sums(usable(spark, folder), "activity")


def user_event_minute_sums(spark: SparkSession, folder: str) -> DataFrame:
    """x sum and count per user and event minute."""
    return windows.minute_sums(usable(spark, folder), "user")


def activity_event_sliding_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity, 30 s windows every 10 s over event time."""
    return windows.sliding_stats(usable(spark, folder), "event_time", keys=["activity"])


def activity_bouts(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's bouts of one activity, numbered in time."""
    return bouts.activity_bouts(msg.usable_readings(sensor_messages(spark, folder), ("topic",)))


def nightly_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every night's version of the daily report, published to a new store."""
    return nightly.publish(usable(spark, folder), new_run_dir(spark, "nightly-report"))


def partial_sums(readings: DataFrame) -> DataFrame:
    """Per one-minute broker-time batch, activity and event minute: x sum."""
    return readings.groupBy(
        floor_time(F.col("broker_time"), BATCH_S).alias("batch_start"),
        "activity",
        floor_time(F.col("event_time"), 60).alias("minute_start"),
    ).agg(F.sum("xaxis").alias("x_sum"))


def event_minute_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Stateless per-batch partial sums; unusable messages dropped."""
    return partial_sums(usable(spark, folder))


def message_event_minute_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Stateless per-batch partial sums; fails on any unusable message."""
    checked = msg.strict_readings(sensor_messages(spark, folder), need_event_time=True)
    return partial_sums(checked)


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads repeated within a partition, with copies and offsets."""
    return msg.duplicate_payloads(sensor_messages(spark, folder))


def deduplicated_event_minute_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Minute sums after keeping each (partition, payload) once."""
    once = msg.first_copies(sensor_messages(spark, folder))
    return windows.minute_sums(msg.usable_readings(once), "activity")


def approx_users_per_event_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per event minute (HyperLogLog++)."""
    readings = usable(spark, folder).withColumn("minute_start", floor_time(F.col("event_time"), 60))
    return stats.approx_distinct_by(readings, "minute_start", "user")


def event_minute_sums_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Minute sums with a two-minute watermark; late messages dropped."""
    marked = with_batch_watermark(usable(spark, folder))
    return windows.minute_sums(marked.filter(~F.col("is_late")), "activity")


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the two-minute watermark drops, with how far behind they were."""
    marked = with_batch_watermark(usable(spark, folder)).filter("is_late")
    return marked.select(
        "partition",
        "offset",
        "event_time",
        "watermark",
        (F.unix_millis("watermark") - F.unix_millis("event_time")).alias("behind_ms"),
    )


# Reference SQL (DuckDB dialect) over a ``sensor_messages`` view.
DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT "partition", "value", count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM sensor_messages WHERE "value" IS NOT NULL
GROUP BY "partition", "value" HAVING count(*) > 1
"""


def message_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: how far broker time runs ahead of event time.

    Over usable messages, the count, the share more than two minutes behind
    (what a two-minute watermark would risk) and approximate median, 99th
    percentile and maximum of the lag in seconds.
    """
    readings = usable(spark, folder).withColumn(
        "lag_s", F.unix_seconds("broker_time") - F.unix_seconds("event_time")
    )
    return readings.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg((F.col("lag_s") > WATERMARK_DELAY_S).cast("double")).alias("share_over_delay"),
        F.percentile_approx("lag_s", 0.5, 1000).alias("median_lag_s"),
        F.percentile_approx("lag_s", 0.99, 1000).alias("p99_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )


# Messages decoded (invalid bytes as U+FFFD), typed and event-timed, as a DuckDB
# common table expression over a ``sensor_messages`` view.
_STRICT_TIME = (
    "CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "AND strftime(try_strptime(f[3], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[3] "
    "THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END"
)

MESSAGE_READINGS_CTE = f"""
WITH decoded AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, "value",
         coalesce(try(decode("value")), regexp_replace(CAST("value" AS VARCHAR), '\\\\x[0-9A-F]{{2}}', '�', 'g'))
           AS line
  FROM sensor_messages
), typed AS (
  SELECT *, "value" IS NOT NULL AND coalesce(regexp_matches(line, '{READING_LINE}'), false) AS ok,
         string_split(line, ',') AS f
  FROM decoded
), readings AS (
  SELECT "partition", "offset", broker_time, f[1] AS "user", f[2] AS activity, f[3] AS "timestamp",
         {duckdb_number('f[4]')} AS xaxis, {duckdb_number('f[5]')} AS yaxis, {duckdb_number('f[6]')} AS zaxis,
         {_STRICT_TIME} AS event_time
  FROM typed WHERE ok
), usable AS (
  SELECT * FROM readings WHERE event_time IS NOT NULL
)
"""

ACTIVITY_BOUTS_SQL = MESSAGE_READINGS_CTE + f"""
, placed AS (
  SELECT *, coalesce(activity = lag(activity) OVER o AND event_time - lag(event_time) OVER o <= INTERVAL {bouts.PAUSE_S} SECOND, false) AS goes_on
  FROM usable WINDOW o AS (PARTITION BY "user" ORDER BY event_time, "partition", "offset")
), numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (
    PARTITION BY "user" ORDER BY event_time, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS bout_no
  FROM placed
)
SELECT "user", bout_no::BIGINT AS bout_no, any_value(activity) AS activity, min(event_time) AS bout_start,
       max(event_time) AS bout_end, count(*) AS reading_count
FROM numbered GROUP BY "user", bout_no
"""

NIGHTLY_ACTIVITY_REPORT_SQL = MESSAGE_READINGS_CTE + """
, dated AS (
  SELECT CAST(broker_time AS DATE) AS run_date, CAST(event_time AS DATE) AS event_date, activity, xaxis FROM usable
), nights AS (
  SELECT DISTINCT run_date, event_date, activity FROM dated
)
SELECT n.run_date, event_date, activity, count(*) AS reading_count,
       sum(xaxis) / count(*) AS x_avg, min(xaxis) AS x_min, max(xaxis) AS x_max
FROM nights n JOIN dated d USING (event_date, activity) WHERE d.run_date <= n.run_date GROUP BY n.run_date, event_date, activity
"""

EVENT_TIME_COLUMNS_SQL = MESSAGE_READINGS_CTE + """
SELECT "partition", "offset", event_time, epoch_ms(event_time) AS event_ms,
       date_trunc('minute', event_time) AS minute_start, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_text
FROM readings
"""

MESSAGE_REJECTS_SQL = MESSAGE_READINGS_CTE + f"""
SELECT "partition", "offset", "value",
       CASE WHEN "value" IS NULL THEN 'null_value' WHEN NOT ok THEN 'bad_line' ELSE 'bad_time' END AS reason
FROM typed
WHERE NOT ok OR ({_STRICT_TIME}) IS NULL
"""

USER_EVENT_MINUTE_SUMS_SQL = MESSAGE_READINGS_CTE + """
SELECT "user", date_trunc('minute', event_time) AS minute_start, sum(xaxis) AS x_sum, count(*) AS reading_count
FROM usable GROUP BY 1, 2
"""

EVENT_MINUTE_PARTIALS_SQL = MESSAGE_READINGS_CTE + """
SELECT date_trunc('minute', broker_time) AS batch_start, activity, date_trunc('minute', event_time) AS minute_start,
       sum(xaxis) AS x_sum
FROM usable GROUP BY 1, 2, 3
"""

_SLIDING = """
SELECT {keys}to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count(*) AS reading_count,
       avg(xaxis) AS x_avg, min(xaxis) AS x_min, max(xaxis) AS x_max
FROM (SELECT *, CAST((floor(epoch({time}) / 10) - i) * 10 AS BIGINT) AS s FROM {rows}, range(3) r(i))
GROUP BY {keys}s
"""

MESSAGE_SLIDING_WINDOW_STATS_SQL = MESSAGE_READINGS_CTE + _SLIDING.format(keys="", time="broker_time", rows="readings")

ACTIVITY_EVENT_SLIDING_STATS_SQL = MESSAGE_READINGS_CTE + _SLIDING.format(
    keys="activity, ", time="event_time", rows="usable"
)

_WATERMARKED = """, batches AS (
  SELECT date_trunc('minute', broker_time) AS b, max(event_time) AS m FROM usable GROUP BY 1
), marks AS (
  SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS wm
  FROM batches
), marked AS (
  SELECT u.*, wm, coalesce(u.event_time <= wm, false) AS is_late
  FROM usable u JOIN marks ON date_trunc('minute', u.broker_time) = marks.b
)
"""

EVENT_MINUTE_SUMS_WATERMARKED_SQL = MESSAGE_READINGS_CTE + _WATERMARKED + """
SELECT activity, date_trunc('minute', event_time) AS minute_start, sum(xaxis) AS x_sum, count(*) AS reading_count
FROM marked WHERE NOT is_late GROUP BY 1, 2
"""

LATE_MESSAGE_REPORT_SQL = MESSAGE_READINGS_CTE + _WATERMARKED + """
SELECT "partition", "offset", event_time, wm AS watermark, epoch_ms(wm) - epoch_ms(event_time) AS behind_ms
FROM marked WHERE is_late
"""


def user_activity_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and activity: distinct event minutes with readings, and the readings.

    A measure of active time per activity. The distinct count is planned as a
    two-level aggregate on (user, activity, minute) and then (user, activity),
    both combined map-side, so a user with a large share of the messages is
    reduced to one row per minute before the second shuffle.
    """
    readings = usable(spark, folder).withColumn("minute_start", floor_time(F.col("event_time"), 60))
    return readings.groupBy("user", "activity").agg(
        F.count_distinct("minute_start").alias("active_minutes"),
        F.count(F.lit(1)).alias("reading_count"),
    )

USER_ACTIVITY_MINUTES_SQL = MESSAGE_READINGS_CTE + """
SELECT "user", activity, count(DISTINCT date_trunc('minute', event_time)) AS active_minutes, count(*) AS reading_count
FROM usable GROUP BY 1, 2
"""
