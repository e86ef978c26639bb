"""Reading messages: decoding, typing, event time, rejects and duplicates.

Input frames have the columns a Kafka source produces (``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``, ``key``,
``value``), whether read from the topic, as a stream, or from a stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.functions.grammar import READING_FIELDS, fail_on_invalid, parse_lines
from motionframe.functions.text import decode_utf8, epoch_millis, floor_time, format_utc, parse_event_time

NULL_VALUE = "null_value"
BAD_LINE = "bad_line"
BAD_TIME = "bad_time"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Drop the key: partition, offset, broker time and the payload as text."""
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        decode_utf8(F.col("value")).alias("line"),
    )


def typed_messages(messages: DataFrame, extra: tuple[str, ...] = (), guard_axes: bool = True) -> DataFrame:
    """Every message with its decoded line, reading fields, validity and event time.

    With ``guard_axes`` the numbers and the event time are NULL on invalid
    lines; callers that keep only valid lines pass ``False``.
    """
    decoded = messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        "value",
        *extra,
        decode_utf8(F.col("value")).alias("line"),
    )
    parsed = parse_lines(decoded, "line", guard_axes)
    event_time = parse_event_time(F.col("timestamp"))
    return parsed.withColumn("event_time", F.when(F.col("is_valid"), event_time) if guard_axes else event_time)


def event_time_columns(messages: DataFrame) -> DataFrame:
    """Event time, epoch milliseconds, minute bucket and text of valid messages."""
    typed = typed_messages(messages).filter(F.col("value").isNotNull() & F.col("is_valid"))
    et = F.col("event_time")
    return typed.select(
        "partition",
        "offset",
        et.alias("event_time"),
        epoch_millis(et).alias("event_ms"),
        floor_time(et, 60).alias("minute_start"),
        format_utc(et).alias("event_text"),
    )


def usable_readings(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages that become event-timed readings; all others are dropped."""
    typed = typed_messages(messages, extra, guard_axes=False)
    usable = F.col("value").isNotNull() & F.col("is_valid") & F.col("event_time").isNotNull()
    return typed.filter(usable).select(
        "partition", "offset", "broker_time", *extra, *READING_FIELDS, "event_time"
    )


def strict_readings(messages: DataFrame, need_event_time: bool = False) -> DataFrame:
    """Typed messages; the job fails on a null value, invalid line or (optionally) time."""
    typed = typed_messages(messages)
    ok = F.col("value").isNotNull() & F.col("is_valid")
    if need_event_time:
        ok = ok & F.col("event_time").isNotNull()
    checked = typed.withColumn("is_valid", F.coalesce(ok, F.lit(False)))
    return fail_on_invalid(checked, "line")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: each message that cannot become an event-timed reading."""
    typed = typed_messages(messages)
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(~F.col("is_valid"), F.lit(BAD_LINE))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIME))
    )
    return (
        typed.select("partition", "offset", "value", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def ingest_rows(messages: DataFrame) -> DataFrame:
    """Typed readings table rows: valid messages with event time where present."""
    typed = typed_messages(messages, guard_axes=False)
    return typed.filter(F.col("value").isNotNull() & F.col("is_valid")).select(
        "partition", "offset", "broker_time", *READING_FIELDS, "event_time"
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Values held by more than one message of the same partition."""
    present = messages.filter(F.col("value").isNotNull()).select("partition", "value", "offset")
    grouped = (
        present.groupBy("partition", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )
    return grouped.filter(F.col("copies") > 1)


def first_copies(messages: DataFrame) -> DataFrame:
    """Each (partition, value) once, at its smallest offset; null values pass through.

    Batch form of the streaming deduplication. Repeats are combined before the
    shuffle, keeping the smallest offset's row.
    """
    nulls = messages.filter(F.col("value").isNull())
    rest = messages.filter(F.col("value").isNotNull())
    cols = [c for c in messages.columns if c not in ("partition", "value")]
    kept = rest.groupBy("partition", "value").agg(F.min_by(F.struct(*cols), F.col("offset")).alias("m"))
    kept = kept.select("partition", "value", "m.*").select(*messages.columns)
    return kept.unionByName(nulls)
