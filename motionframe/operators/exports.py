"""Delimited export files with a header line: scan, conversion and rejects.

Input rows are lines of export files (``file_name``, ``line_no``, ``line``);
line 1 of every file is its header. ``.tsv`` files are tab-separated, all
others comma-separated. A field that starts and ends with a double quote is
quoted: the quotes are removed and ``""`` inside stands for one quote. A
separator inside a quoted field does not split. Blank lines are skipped.

The header of each file is joined to that file's data lines on ``file_name``.
The header side holds one row per file; adaptive execution broadcasts it when
it is small at run time and splits a file that holds a large share of the
lines across tasks (skew join), so no file is handled whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.functions.grammar import READING_FIELDS

# The byte-order mark some export files start with.
BYTE_ORDER_MARK = "\ufeff"
# A field after its separator: quoted up to a quote before the next separator, or plain.
FIELD = '{0}("[^"]*+(?:""[^"]*+)*+"(?={0}|\\z)|[^{0}]*+)'


def split_fields(line: Column, file_name: Column) -> Column:
    """Fields of a delimited line, separators inside quotes kept, quotes removed."""
    tab, comma = (
        F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(FIELD.format(sep)), F.lit(1)) for sep in "\t,"
    )
    return F.transform(F.when(file_name.endswith(".tsv"), tab).otherwise(comma), unquote)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undo ``""`` escapes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parsed_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines joined to their header: names, fields and counts per line."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        split_fields(
            F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, ""), F.col("file_name")
        ).alias("names"),
    )
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name",
        "line_no",
        split_fields(F.col("line"), F.col("file_name")).alias("fields"),
    )
    joined = data.join(headers, "file_name", "inner")
    named = {
        name: F.when(
            F.array_position("names", name) > 0,
            F.get(F.col("fields"), (F.array_position("names", name) - 1).cast("int")),
        )
        for name in READING_FIELDS
    }
    return joined.select(
        "file_name",
        "line_no",
        F.size("fields").alias("field_count"),
        F.size("names").alias("header_count"),
        *[col.alias(name) for name, col in named.items()],
    )


def header_scan(lines: DataFrame) -> DataFrame:
    """One row per data line: field count and the six named text fields."""
    parsed = parsed_export_lines(lines)
    return parsed.select("file_name", "line_no", "field_count", *READING_FIELDS)


def converted_records(lines: DataFrame) -> DataFrame:
    """Lines whose field count equals the header's, as all-string records."""
    parsed = parsed_export_lines(lines)
    kept = parsed.filter(F.col("field_count") == F.col("header_count"))
    return kept.select(
        "file_name",
        "line_no",
        *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in READING_FIELDS],
    )


def conversion_rejects(lines: DataFrame) -> DataFrame:
    """Data lines skipped by the conversion because their field count is off."""
    parsed = parsed_export_lines(lines)
    off = parsed.filter(F.col("field_count") != F.col("header_count"))
    reason = F.when(F.col("field_count") < F.col("header_count"), F.lit("short")).otherwise(F.lit("long"))
    return off.select("file_name", "line_no", "field_count", reason.alias("reason"))
