"""Watching the topic while it is read: counts per minute, per micro-batch, and notice of silence.

:func:`minute_counts` keeps the counts of every minute. :func:`watched` adds counts of each
micro-batch to the stream's progress, and :class:`TopicListener` reports them as they come, also
when nothing comes::

    spark.streams.addListener(TopicListener(print))
    start_update_job(minute_counts(watched(messages)), out, checkpoint)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from motionframe.functions.text import floor_time
from motionframe.operators.messages import typed_messages
from motionframe.operators.windows import gaps_between
from motionframe.streaming.landing import latest_rows

COUNTS = ("message_count", "null_values", "parse_errors", "bad_times", "usable_count")
METRICS = "topic_counts"


def watched(messages: DataFrame) -> DataFrame:
    """Every message as broker time and outcome, counted per micro-batch on the way."""
    valid = F.coalesce("is_valid", F.lit(False))
    outcome = (
        F.when(F.col("value").isNull(), "null_values")
        .when(~valid, "parse_errors")
        .when(F.col("event_time").isNull(), "bad_times")
        .otherwise("usable_count")
    )
    rows = typed_messages(messages).select("broker_time", outcome.alias("outcome"))
    return rows.observe(METRICS, *_counts())


def _counts() -> list[Column]:
    total, *parts = COUNTS
    return [F.count(F.lit(1)).alias(total), *(F.count_if(F.col("outcome") == p).alias(p) for p in parts)]


def minute_counts(rows: DataFrame) -> DataFrame:
    """Messages per minute of broker time and outcome, from rows of :func:`watched`."""
    return rows.groupBy(floor_time(F.col("broker_time"), 60).alias("minute_start")).agg(*_counts())


def read_minute_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts of every minute from the first to the last with a message; zeros where none came."""
    found = latest_rows(spark, out, ["minute_start"]).select("minute_start", *COUNTS)
    starts = found.select(F.unix_seconds("minute_start").alias("start_s"))
    silent = gaps_between(spark, starts, length=60, slide=60).select(
        F.col("window_start").alias("minute_start"), *(F.lit(0).cast("bigint").alias(c) for c in COUNTS)
    )
    return found.unionByName(silent)


class TopicListener(StreamingQueryListener):
    """Calls ``report`` with the counts of each micro-batch, and with None while the stream is idle."""

    def __init__(self, report: Callable[[dict[str, int] | None], None]) -> None:
        self._report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        counts = event.progress.observedMetrics.get(METRICS)
        if counts is not None:
            self._report(counts.asDict())

    def onQueryIdle(self, event) -> None:
        self._report(None)

    def onQueryTerminated(self, event) -> None:
        pass
