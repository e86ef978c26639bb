"""Deals rows into shards that all have the mixture of sources.

Within each source, rows get ranks in a seeded random order. A rank divided by the source's
size is a fraction; sorted by it, the sources are interleaved in proportion all the way. This
order is cut into shards whose row counts differ by one at most.

Ranks are found in buckets of the random order: counts per bucket give each its first rank, and
only rows of one bucket are sorted together. So a source with most of the rows is shared out
among all tasks. The sizes of the sources alone tell how many rows lie below any fraction, which
gives positions in the joint order in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from motionframe.llm.common import saved

BUCKET_ROWS = 100_000


def interleaved(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (source, luck and any others) with ``shard`` and ``slot``, its place there.

    ``luck`` is a random 64-bit number. Slots run from 0 without gaps. A null source is a
    source of its own. Rows of equal source and luck are in any order.
    """
    counts = saved(
        rows.groupBy("source", F.shiftright("luck", 40).alias("fine")).agg(F.count("*").alias("n")), "luck-counts"
    )
    total = max(1, counts.agg(F.sum("n")).first()[0] or 0)
    bits = min(24, max(8, (total // BUCKET_ROWS).bit_length()))
    buckets = 1 << bits
    by_bucket = counts.groupBy("source", F.shiftright("fine", 24 - bits).alias("bucket")).agg(F.sum("n").alias("n"))
    own = Window.partitionBy("source")
    before = own.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranks = saved(
        by_bucket.select(
            F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"), F.sum("n").over(own).alias("of"),
        ),
        "first-ranks",
    )
    # A source of n rows has ceil(n k / buckets - 1/2) of them at fractions below k / buckets.
    below = F.expr(f"(2 * of * stretch + {buckets - 1}) div {2 * buckets}")
    positions = saved(
        ranks.select("of_source", "of").distinct().groupBy("of").agg(F.count("*").alias("alike"))  # only sizes matter
        .select("alike", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("stretch"), "of")
        .groupBy("stretch").agg(F.sum(F.col("alike") * below).alias("first_position")),
        "first-positions",
    )
    in_bucket = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("luck")) - 1
    in_stretch = F.row_number().over(Window.partitionBy("stretch").orderBy("fraction", "source", "luck")) - 1
    shard = F.expr(f"position * {shards} div {total}").cast("int")
    first_of_shard = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (
        rows.withColumn("bucket", F.shiftright("luck", 64 - bits))
        .withColumn("rank", in_bucket)
        .join(ranks, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("rank", F.col("rank") + F.col("first_rank"))
        .withColumn("fraction", (F.col("rank") + 0.5) / F.col("of"))
        .withColumn("stretch", F.expr(f"(2 * rank + 1) * {buckets} div (2 * of)"))
        .withColumn("place", in_stretch)
        .join(positions, "stretch")
        .withColumn("position", F.col("first_position") + F.col("place"))
        .withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first_of_shard)
        .select(*rows.columns, "shard", "slot")
    )


def shard_report(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Where every document goes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Size is the text's UTF-8 bytes and 1 more. Shards are even in ``rows``; documents move when
    the number of shards changes, so grown_shard is null. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id", "source",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("luck"),
        ),
        "shard-rows",
    )
    return interleaved(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
