"""Batch jobs over the catalog table, the log records and the export files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motionframe.plans.comparison import READING_LINE
from motionframe.functions.grammar import READING_FIELDS
from motionframe.plans.landed import duckdb_number
from motionframe.operators import catalog, exports, ingest, logs, replay, stats
from motionframe.session import new_run_dir
from motionframe.sources import avro
from motionframe.sources.tables import header_csv_lines, reading_table, sensor_lines


def catalog_axis_stats(spark: SparkSession, folder: str, view: str = "reading_table") -> DataFrame:
    """Row count and x statistics of the readings table, answered in SQL."""
    reading_table(spark, folder).createOrReplaceTempView(view)
    return catalog.axis_stats_sql(spark, view)


def catalog_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the readings table that occur more than once."""
    return catalog.duplicate_rows(reading_table(spark, folder))


def catalog_row_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Re-split rows loaded without a separator; writes the repaired table."""
    out = os.path.join(new_run_dir(spark, "repaired"), "reading_table")
    return catalog.write_repaired(reading_table(spark, folder), out)


def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Reading lines for every row of the readings table that round-trips."""
    return catalog.encode_lines(reading_table(spark, folder))


def message_encode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the readings table that cannot be written as a reading line."""
    return catalog.encode_rejects(reading_table(spark, folder))


def csv_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export files read by header name, honouring quotes."""
    return exports.header_scan(header_csv_lines(spark, folder))


def csv_conversion_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export data lines skipped for a field count unlike the header's."""
    return exports.conversion_rejects(header_csv_lines(spark, folder))


def convert_exports(
    spark: SparkSession, lines: DataFrame, out: str, namespace: str = "readings", mode: str = "errorifexists"
) -> DataFrame:
    """Write converted export lines as ``Log`` records; returns the converted rows."""
    records = exports.converted_records(lines)
    avro.write_string_records(records.select(*READING_FIELDS), out, "Log", namespace, mode)
    return records


def csv_to_avro_conversion(spark: SparkSession, folder: str, namespace: str = "readings") -> DataFrame:
    """Convert the export files to an Avro dataset of all-string ``Log`` records."""
    out = os.path.join(new_run_dir(spark, "export-avro"), "log")
    records = exports.converted_records(header_csv_lines(spark, folder))
    avro.write_string_records(records.select(*READING_FIELDS), out, "Log", namespace)
    return records


def csv_avro_positive_x(spark: SparkSession, folder: str, namespace: str = "readings") -> DataFrame:
    """Convert exports to Avro, read them back, keep positive x and write that as Avro.

    The first dataset keeps the file name and line number beside the six log
    fields, so the kept records can still be traced to their line.
    """
    run = new_run_dir(spark, "export-positive")
    converted = os.path.join(run, "converted")
    kept_path = os.path.join(run, "positive_x")
    records = exports.converted_records(header_csv_lines(spark, folder))
    as_text = records.withColumn("line_no", F.col("line_no").cast("string"))
    avro.write_string_records(as_text, converted, "Log", namespace)
    back = avro.read_avro(spark, converted)
    kept = logs.positive_x(back)
    avro.write_string_records(kept, kept_path, "Log", namespace)
    result = avro.read_avro(spark, kept_path)
    return result.withColumn("line_no", F.col("line_no").cast("int"))


def avro_to_typed_readings(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings from an all-string Avro log dataset at ``path``."""
    return logs.typed_records(avro.read_avro(spark, path))


def avro_record_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of records in the Avro log dataset at ``path``."""
    return logs.record_count(avro.read_avro(spark, path))


def avro_positive_x_job(spark: SparkSession, path: str, out: str, namespace: str = "readings") -> DataFrame:
    """Keep log records with positive x and write them as Avro with the same schema."""
    kept = logs.positive_x(avro.read_avro(spark, path))
    avro.write_string_records(kept, out, "Log", namespace)
    return avro.read_avro(spark, out)


def write_sum_report(lines: DataFrame, out: str, key: str = "activity") -> tuple[DataFrame, int]:
    """Drop bad lines, sum x per key, write ``key: value`` text lines to ``out``.

    Returns the per-key report and the number of lines dropped as parse
    errors; the count is gathered with ``observe`` in the same pass that
    writes the report, so the input is read once.
    """
    observation = Observation("parse_errors")
    parsed = ingest.parsed_lines(lines).observe(
        observation, F.count_if(~F.col("is_valid")).alias("parse_errors")
    )
    report = stats.report_lines(parsed.filter("is_valid"), key)
    report.select("line").write.mode("errorifexists").text(out)
    return report, observation.get["parse_errors"]


def tolerant_sum_report(spark: SparkSession, folder: str, key: str = "activity") -> DataFrame:
    """Per-key x sums and report lines; the lines are written to a fresh folder."""
    out = os.path.join(new_run_dir(spark, "sum-report"), "report")
    report, _ = write_sum_report(sensor_lines(spark, folder), out, key)
    return report


def replay_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line as a keyless message, one trailing CR removed, in file order."""
    messages = replay.line_messages(sensor_lines(spark, folder))
    return messages.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")


# Reference SQL (DuckDB dialect) over views of the catalog table and the log records.
CATALOG_AXIS_STATS_SQL = catalog.CATALOG_AXIS_STATS_SQL.format(table="reading_table")

CATALOG_DUPLICATE_ROWS_SQL = """
SELECT "user", activity, "timestamp", xaxis, yaxis, zaxis, count(*) AS copies
FROM reading_table GROUP BY ALL HAVING count(*) > 1
"""

# Rows loaded without a separator re-split; a DuckDB statement over the catalog table.
CATALOG_ROW_REPAIR_SQL = f"""
WITH marked AS (
  SELECT *, activity IS NULL AND "timestamp" IS NULL AND xaxis IS NULL AND yaxis IS NULL AND zaxis IS NULL
            AND coalesce(regexp_matches("user", '{READING_LINE}'), false) AS broken,
         string_split("user", ',') AS f
  FROM reading_table
)
SELECT CASE WHEN broken THEN f[1] ELSE "user" END AS "user",
       CASE WHEN broken THEN f[2] ELSE activity END AS activity,
       CASE WHEN broken THEN f[3] ELSE "timestamp" END AS "timestamp",
       CASE WHEN broken THEN {duckdb_number('f[4]')} ELSE xaxis END AS xaxis,
       CASE WHEN broken THEN {duckdb_number('f[5]')} ELSE yaxis END AS yaxis,
       CASE WHEN broken THEN {duckdb_number('f[6]')} ELSE zaxis END AS zaxis,
       broken AS repaired
FROM marked
"""
