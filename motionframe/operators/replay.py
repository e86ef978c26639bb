"""Publishing landed lines as messages on the readings topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_messages(lines: DataFrame) -> DataFrame:
    """One keyless message per landed line, valid or not; one trailing CR removed."""
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    return lines.select(
        "file_name",
        "line_no",
        F.lit(None).cast("binary").alias("key"),
        F.encode(text, "UTF-8").alias("value"),
    )


def ordered_for_topic(messages: DataFrame, topic_partitions: int) -> DataFrame:
    """Route each file to one topic partition and sort its lines by line number.

    Kafka keeps order only within a partition, so all lines of a file go to
    the same one, and each Spark task sends its files' lines in line order.
    """
    partition = F.pmod(F.xxhash64("file_name"), F.lit(topic_partitions)).cast("int")
    routed = messages.withColumn("partition", partition)
    return routed.repartition("partition").sortWithinPartitions("partition", "file_name", "line_no")


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, topic_partitions: int) -> None:
    """Send the messages to ``topic`` in file order (needs the Kafka connector)."""
    ordered = ordered_for_topic(messages, topic_partitions)
    (
        ordered.select("key", "value", "partition")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
