"""Running sums read from the state that a stream saved, not from its output.

Reading takes one row per user, however many micro-batches the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The number of the last micro-batch whose state is saved."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def saved_user_sums(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """user, x_sum and reading_count of ``landing.user_sums_query`` as saved after a micro-batch.

    Streams keep the state of their last 100 micro-batches, unless
    ``spark.sql.streaming.minBatchesToRetain`` says otherwise.
    """
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    return state.select("key.*", "value.*").toDF("user", "x_sum", "reading_count")


def user_sum_changes(spark: SparkSession, checkpoint: str, earlier: int, later: int) -> DataFrame:
    """Each user's sum and count after two micro-batches; null and 0 where a user came later."""
    before = saved_user_sums(spark, checkpoint, earlier).select(
        "user", F.col("x_sum").alias("earlier_sum"), F.col("reading_count").alias("earlier_count")
    )
    joined = saved_user_sums(spark, checkpoint, later).join(before, "user", "left")
    return joined.select(
        "user", "earlier_sum", F.coalesce("earlier_count", F.lit(0).cast("bigint")).alias("earlier_count"), "x_sum", "reading_count"
    )
