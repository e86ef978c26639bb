"""Typing landed reading lines: strict, tolerant, rejects and audits.

Every function takes a DataFrame of landed lines (``line_id``, ``file_name``,
``line_no``, ``arrived_at``, ``value``) or any DataFrame with a text column, and
returns a DataFrame. The grammar lives in :mod:`motionframe.functions.grammar`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.functions.grammar import (
    HEADER_LINE,
    READING_FIELDS,
    fail_on_invalid,
    parse_lines,
)

LANDED_COLUMNS = ("line_id", "file_name", "line_no", "arrived_at")


def parsed_lines(lines: DataFrame, line_col: str = "value", guard_axes: bool = True) -> DataFrame:
    """Lines with the six typed reading fields, ``is_valid`` and ``reject_reason``."""
    return parse_lines(lines, line_col, guard_axes)


def valid_readings(lines: DataFrame, keep: tuple[str, ...] = LANDED_COLUMNS) -> DataFrame:
    """One typed reading per valid line; invalid lines are dropped."""
    parsed = parsed_lines(lines, guard_axes=False)
    return parsed.filter("is_valid").select(*keep, *READING_FIELDS)


def strict_readings(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One typed reading per line; the job fails at the first invalid line."""
    parsed = fail_on_invalid(parsed_lines(lines, guard_axes=False))
    return parsed.select(*keep, *READING_FIELDS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every invalid line verbatim with its reason."""
    parsed = parsed_lines(lines)
    return parsed.filter(~F.col("is_valid")).select(
        "line_id", "file_name", "line_no", "value", F.col("reject_reason").alias("reason")
    )


def parse_error_counts(lines: DataFrame) -> DataFrame:
    """One row: valid and invalid line counts, from a single pass."""
    parsed = parsed_lines(lines)
    return parsed.agg(
        F.count_if(F.col("is_valid")).alias("valid_lines"),
        F.count_if(~F.col("is_valid")).alias("invalid_lines"),
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: arrival, line count, valid and invalid counts, header flag."""
    parsed = parsed_lines(lines)
    is_header = (F.col("line_no") == 1) & F.col("value").isin(HEADER_LINE, HEADER_LINE + "\r")
    return parsed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
        F.coalesce(F.max(is_header), F.lit(False)).alias("header_first"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Valid line texts held by more than one row, with copies and file count.

    ``count_distinct`` is
    planned as a two-level aggregate on (value, file) and then value, each with
    a map-side partial step, so a line repeated across a large share of the
    input never lands whole in one task.
    """
    parsed = parsed_lines(lines, guard_axes=False).filter("is_valid").select("value", "file_name")
    grouped = parsed.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("file_count"),
    )
    return grouped.filter(F.col("copies") > 1)


def split_outcomes(lines: DataFrame) -> DataFrame:
    """Typed readings and quarantined lines in one frame, tagged by ``outcome``.

    Writing this frame partitioned by ``outcome`` fills the readings table and
    the quarantine table in a single pass over the input.
    """
    parsed = parsed_lines(lines)
    return parsed.select(
        *LANDED_COLUMNS,
        *READING_FIELDS,
        "value",
        F.col("reject_reason").alias("reason"),
        F.when(F.col("is_valid"), F.lit("reading")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def readings_part(outcomes: DataFrame) -> DataFrame:
    """The readings side of :func:`split_outcomes` (or of its written table)."""
    return outcomes.filter(F.col("outcome") == "reading").select(*LANDED_COLUMNS, *READING_FIELDS)


def quarantine_part(outcomes: DataFrame) -> DataFrame:
    """The quarantine side of :func:`split_outcomes` (or of its written table)."""
    return outcomes.filter(F.col("outcome") == "quarantine").select(
        "line_id", "file_name", "line_no", "value", "reason"
    )


def write_outcomes(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write readings and quarantine to ``path`` in one pass, one folder per outcome."""
    split_outcomes(lines).write.mode(mode).partitionBy("outcome").parquet(path)
