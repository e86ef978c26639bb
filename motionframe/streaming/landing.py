"""Structured Streaming jobs over the landing folder.

Sources
    :func:`line_record_stream` reads line records (``line_id``, ``file_name``,
    ``line_no``, ``arrived_at``, ``value``) stored as Parquet files in the
    folder; :func:`text_file_stream` reads raw text files and takes the file
    path and modification time from the file metadata instead.

Sinks
    Every job writes through ``foreachBatch`` into a folder keyed by batch id.
    A retried batch overwrites its own folder, so output is exactly once, and
    each query keeps its own checkpoint, so a restart resumes where it
    stopped. Aggregates run in update mode: a batch writes only the keys it
    changed, and the current result is the latest row per key
    (:func:`latest_rows`), which keeps per-batch output proportional to the
    batch, not to the whole state.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionframe.functions.grammar import fail_on_invalid
from motionframe.operators import ingest, stats, windows

LINE_RECORD_SCHEMA = (
    "line_id BIGINT, file_name STRING, line_no INT, arrived_at TIMESTAMP, value STRING"
)


def line_record_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed line records from Parquet files in ``folder``.

    Files already present are read first, then files as they arrive.
    """
    reader = spark.readStream.schema(LINE_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def text_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw landed text files; file name and arrival from file metadata."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder)
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )


def parsed(lines: DataFrame, strict: bool) -> DataFrame:
    """Typed readings; strict fails the query on an invalid line, tolerant drops it."""
    p = ingest.parsed_lines(lines)
    return fail_on_invalid(p) if strict else p.filter("is_valid")


def _writer(out: str, preview: int = 0, preview_key: str | None = None) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
        if preview:
            shown = batch.orderBy(preview_key) if preview_key else batch
            shown.show(preview, truncate=False)

    return write_batch


def start_update_job(
    result: DataFrame,
    out: str,
    checkpoint: str,
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    name: str | None = None,
    preview: int = 0,
    preview_key: str | None = None,
) -> StreamingQuery:
    """Start an update-mode aggregate whose changed rows go to ``out`` per batch."""
    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(_writer(out, preview, preview_key))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str], empty_schema: str | None = None) -> DataFrame:
    """The current aggregate: for every key, its row from the latest batch.

    A query that has not finished a batch yet has written nothing; then the
    result is empty (with ``empty_schema``, when given).
    """
    try:
        written = spark.read.parquet(out)
    except AnalysisException:
        if empty_schema is None:
            raise
        return spark.createDataFrame([], empty_schema)
    values = [c for c in written.columns if c not in (*keys, "batch_id")]
    if not keys:
        latest = written.agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
    else:
        latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
    return latest.select(*keys, "r.*")


RUNNING_STATS_SCHEMA = "reading_count bigint, x_avg double, x_min double, x_max double"


def running_stats_query(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Count and x avg/min/max over every line since the start."""
    return stats.running_stats(parsed(lines, strict))


def current_running_stats(spark: SparkSession, out: str) -> DataFrame:
    """The latest running statistics; a count of 0 and NULLs before any reading."""
    latest = latest_rows(spark, out, [], RUNNING_STATS_SCHEMA)
    zero = spark.createDataFrame([(0, None, None, None)], RUNNING_STATS_SCHEMA)
    return latest.unionByName(zero).orderBy(F.col("reading_count").desc()).limit(1)


def user_sums_query(lines: DataFrame, strict: bool = False, with_count: bool = True) -> DataFrame:
    """Running x sum (and count) per user; state is kept for every user."""
    sums = stats.sums_by(parsed(lines, strict), "user")
    return sums if with_count else sums.select("user", "x_sum")


def window_stats_query(
    lines: DataFrame,
    strict: bool = True,
    length: int = 30,
    slide: int = 10,
    watermark: str | None = None,
) -> DataFrame:
    """Sliding-window statistics over arrival time.

    With ``watermark`` (for example ``"1 hour"``) the state of windows that
    far behind the latest arrival is released; without it every window stays
    open, which is exact for replays whose files land out of order.
    """
    readings = parsed(lines, strict)
    if watermark:
        readings = readings.withWatermark("arrived_at", watermark)
    return windows.sliding_stats(readings, "arrived_at", length=length, slide=slide)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk).

    Per-user sums and per-window aggregates keep one row per key for as long
    as the query runs; RocksDB holds large state without JVM heap pressure.
    Call before starting the queries.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def compact(spark: SparkSession, out: str, keys: Sequence[str], dest: str) -> DataFrame:
    """Write the current aggregate of ``out`` to ``dest`` as one snapshot table.

    A long-running query adds a folder per batch; reading from a periodic
    snapshot instead of all batch folders keeps reads proportional to the
    number of keys.
    """
    latest_rows(spark, out, keys).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def start_line_ingest(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Stream landed lines into the readings and quarantine tables.

    The file sink writes both outcomes in one pass, partitioned by
    ``outcome``, and its commit log makes the output exactly once across
    restarts; read the two sides with ``ingest.readings_part`` and
    ``ingest.quarantine_part``.
    """
    writer = (
        ingest.split_outcomes(lines)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
