"""The six-column readings catalog table: statistics, duplicates, repair, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.functions.grammar import AXIS_FIELDS, READING_FIELDS, TEXT_FIELDS, parse_lines
from motionframe.functions.text import number_text
from motionframe.operators import ingest

# Row count and x statistics of a readings table, answered in SQL.
CATALOG_AXIS_STATS_SQL = """
SELECT count(*) AS row_count,
       count(xaxis) AS x_count,
       avg(xaxis) AS x_avg,
       min(xaxis) AS x_min,
       max(xaxis) AS x_max
FROM {table}
"""

READING_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
  `user` STRING, activity STRING, `timestamp` STRING,
  xaxis DOUBLE, yaxis DOUBLE, zaxis DOUBLE
) USING parquet LOCATION '{location}'
"""


def axis_stats_sql(spark: SparkSession, table: str) -> DataFrame:
    """Row count, non-null x count and x avg/min/max of ``table``, through SQL."""
    return spark.sql(CATALOG_AXIS_STATS_SQL.format(table=table))


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Groups of equal rows (NULL equals NULL, NaN equals NaN) with more than one member."""
    grouped = table.groupBy(*READING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") > 1)


def repair_rows(table: DataFrame) -> DataFrame:
    """Re-split rows whose whole line landed in ``user``; flag them as repaired.

    A row is broken when the other five columns are NULL and ``user`` is a
    valid reading line. Every other row passes through unchanged.
    """
    others_null = F.lit(True)
    for name in READING_FIELDS[1:]:
        others_null = others_null & F.col(name).isNull()
    parsed = parse_lines(
        table.select(
            *[F.col(c).alias(f"old_{c}") for c in READING_FIELDS],
            F.when(others_null, F.col("user")).alias("__line"),
        ),
        "__line",
    )
    broken = F.col("__line").isNotNull() & F.col("is_valid")
    return parsed.select(
        *[F.when(broken, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in READING_FIELDS],
        broken.alias("repaired"),
    )


def write_repaired(table: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the repaired table to ``path`` and return it as read back."""
    repaired = repair_rows(table)
    repaired.write.mode(mode).parquet(path)
    return table.sparkSession.read.parquet(path)


def _encodable(table: DataFrame):
    ok = F.lit(True)
    for name in READING_FIELDS:
        ok = ok & F.col(name).isNotNull()
    for name in TEXT_FIELDS:
        ok = ok & ~F.col(name).rlike("[,\r\n]")
    return F.coalesce(ok, F.lit(False))


def encode_lines(table: DataFrame) -> DataFrame:
    """Rows that round-trip, with their reading line (the message payload)."""
    parts = [F.col(c) for c in TEXT_FIELDS] + [number_text(F.col(c)) for c in AXIS_FIELDS]
    return table.filter(_encodable(table)).select(*READING_FIELDS, F.concat_ws(",", *parts).alias("line"))


def encode_rejects(table: DataFrame) -> DataFrame:
    """Rows that cannot be written as a reading line (a NULL, or a separator in text)."""
    return table.filter(~_encodable(table))


def create_reading_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the six-column readings table at ``location`` if it does not exist."""
    spark.sql(READING_TABLE_DDL.format(table=table, location=location))


def append_readings(readings: DataFrame, table: str) -> None:
    """Append typed readings to the catalog table by position; never overwrites."""
    readings.select(*READING_FIELDS).write.insertInto(table, overwrite=False)


def load_lines(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Append the valid landed lines to ``table``; return the lines not loaded.

    Loading the same lines twice appends them twice, as a file load does.
    """
    parsed = ingest.parsed_lines(lines)
    append_readings(parsed.filter("is_valid"), table)
    return parsed.filter(~F.col("is_valid")).select(
        "line_id", "file_name", "line_no", "value", F.col("reject_reason").alias("reason")
    )


def load_and_select(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Append the valid lines to ``table`` and select all six columns of it."""
    load_lines(spark, table, lines)
    return spark.table(table).select(*READING_FIELDS)
