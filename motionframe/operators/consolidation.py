"""One table of distinct readings from all sources, under one equality of readings.

Readings are equal when their three texts and three axes are. NaN equals NaN, and -0.0 becomes 0.0.
A carriage return at the end of a line belongs to the last number's padding and so is no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from motionframe.functions.grammar import AXIS_FIELDS, READING_FIELDS, TEXT_FIELDS, java_double, parse_lines
from motionframe.functions.text import decode_utf8

SOURCES = ("landed", "message", "log", "catalog")


def _of_lines(lines: DataFrame, source: str) -> DataFrame:
    return parse_lines(lines, "line", guard_axes=False).select(*READING_FIELDS, F.col("is_valid").alias("usable"), F.lit(source).alias("source"))


def _present(names: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, (F.col(n).isNotNull() for n in names))


def _of_log(log: DataFrame) -> DataFrame:
    typed = log.select(*TEXT_FIELDS, *(java_double(F.col(a)).alias(a) for a in AXIS_FIELDS))
    return typed.select("*", _present(READING_FIELDS).alias("usable"), F.lit("log").alias("source"))


def _of_catalog(table: DataFrame) -> DataFrame:
    """Rows of the catalog table; one with only ``user`` filled holds a whole line there."""
    rest = tuple(c for c in READING_FIELDS if c != "user")
    line_only = F.col("user").isNotNull() & ~reduce(Column.__or__, (F.col(c).isNotNull() for c in rest))
    parsed = parse_lines(table.select(F.struct(*READING_FIELDS).alias("own"), F.when(line_only, F.col("user")).alias("line")), "line", guard_axes=False)
    field = lambda c: F.when(F.col("line").isNotNull(), F.col(c)).otherwise(F.col(f"own.{c}")).alias(c)
    own = reduce(Column.__and__, (F.col(f"own.{c}").isNotNull() for c in READING_FIELDS))
    return parsed.select(*map(field, READING_FIELDS), (F.col("is_valid") | own).alias("usable"), F.lit("catalog").alias("source"))


def all_readings(lines: DataFrame, messages: DataFrame, log: DataFrame, table: DataFrame) -> DataFrame:
    """The six fields of every row of the four sources, its source, and whether it is a reading."""
    landed = _of_lines(lines.select(F.col("value").alias("line")), "landed")
    topic = _of_lines(messages.select(decode_utf8(F.col("value")).alias("line")), "message")
    return landed.unionByName(topic).unionByName(_of_log(log)).unionByName(_of_catalog(table))


def consolidate(readings: DataFrame, path: str) -> dict[str, int]:
    """Write each distinct reading once to ``path``, with its copies per source; return how many rows each source left out.

    One pass and one shuffle: copies are counted before they move.
    """
    left_out = Observation("left out")
    observed = readings.observe(left_out, *(F.count_if(~F.col("usable") & (F.col("source") == s)).alias(s) for s in SOURCES))
    axes = [F.when(F.col(a) == 0, F.lit(0.0)).otherwise(F.col(a)).alias(a) for a in AXIS_FIELDS]
    counts = [F.count_if(F.col("source") == s).alias(f"{s}_count") for s in SOURCES]
    observed.where("usable").select(*TEXT_FIELDS, *axes, "source").groupBy(*READING_FIELDS).agg(*counts).write.parquet(path)
    return left_out.get
