"""Sliding-window statistics that are published once, when the window is complete.

The topic counts as a row of one-minute batches of broker time. A window closes after the first
batch by whose end an event was seen two minutes or more past the window's end; later messages
don't count for it. One micro-batch may carry many such minutes, as a replay does; one that ends
within a minute ends that minute's batch.

Each micro-batch publishes the windows that it closes and stores the others, as partial sums, for
the next one. Both go to folders of their own, which a retried micro-batch replaces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionframe.operators.messages import usable_readings
from motionframe.operators.watermarks import WATERMARK_DELAY_S, with_batch_watermark

KEYS = ("activity", "window_start", "window_end")
OPEN_SCHEMA = (
    "activity string, window_start timestamp, window_end timestamp, reading_count bigint, x_sum double, "
    "x_min double, x_max double, latest_event timestamp"
)


def _latest_event(found: DataFrame) -> Column:
    return F.lit(found.agg(F.max("latest_event")).first()[0]).cast("timestamp")


def _closed_by(event: Column) -> Column:
    passed = F.col("window_end") <= event - F.expr(f"INTERVAL {WATERMARK_DELAY_S} SECONDS")
    return F.coalesce(passed, F.lit(False))  # nothing seen yet closes nothing


def _partials(messages: DataFrame, still_open: DataFrame, length: int, slide: int) -> DataFrame:
    """All windows that are open or get messages, with the latest event time seen in each.

    The latest event of all is always in an open window, so it needs no record of its own.
    """
    seen = _latest_event(still_open)
    placed = with_batch_watermark(usable_readings(messages)).withColumn("w", F.window("event_time", f"{length} seconds", f"{slide} seconds")).select(
        "*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
    )
    closed = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)) | _closed_by(seen)
    fresh = placed.where(~closed).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.sum("xaxis").alias("x_sum"),
        F.min("xaxis").alias("x_min"),
        F.max("xaxis").alias("x_max"),
        F.max("event_time").alias("latest_event"),
    )
    return fresh.unionByName(still_open).groupBy(*KEYS).agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("x_sum").alias("x_sum"),
        F.min("x_min").alias("x_min"),
        F.max("x_max").alias("x_max"),
        F.max("latest_event").alias("latest_event"),
    )


def start_final_windows(
    messages: DataFrame,
    out: str,
    open_windows: str,
    checkpoint: str,
    length: int = 30,
    slide: int = 10,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish count and x average, minimum and maximum per activity and window to ``out``.

    ``open_windows`` holds the windows that each micro-batch left open. :func:`read_final_windows`
    reads what is published.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            still_open = spark.read.schema(OPEN_SCHEMA).parquet(os.path.join(open_windows, f"batch_id={batch_id - 1}"))
        else:
            still_open = spark.createDataFrame([], OPEN_SCHEMA)
        found = _partials(batch, still_open, length, slide).persist()
        closed = _closed_by(_latest_event(found))
        final = found.where(closed).select(
            *KEYS, "reading_count", (F.col("x_sum") / F.col("reading_count")).alias("x_avg"), "x_min", "x_max"
        )
        final.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
        found.where(~closed).write.mode("overwrite").parquet(os.path.join(open_windows, f"batch_id={batch_id}"))
        found.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_final_windows(spark: SparkSession, out: str) -> DataFrame:
    """The published windows, one row per activity and window."""
    return spark.read.parquet(out).drop("batch_id")
