"""The reading-line grammar as Spark column expressions.

A reading line is ``user,activity,timestamp,xaxis,yaxis,zaxis``. It is split on
every comma (quotes carry no meaning). A line is valid when fields 4-6 exist and
each reads as a double under the Java ``Double.valueOf`` grammar: after trimming
characters at or below U+0020, a decimal or hexadecimal float with optional sign,
exponent and ``f``/``F``/``d``/``D`` suffix, or ``NaN``/``Infinity`` with an
optional sign. Fields 1-3 stay verbatim and fields after the sixth are ignored.

Spark's own string-to-double cast accepts that grammar and a few spellings more
(``inf``, ``nan`` in any case), so validity is decided by an explicit pattern and
the value by the cast of the checked, trimmed text. Everything stays inside
whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Java's String.trim() removes: U+0000 through U+0020.
TRIM_CHARS = r"[\x00-\x20]"

# The Java Double.valueOf grammar for trimmed text, as a Java regular expression.
# Possessive quantifiers never give digits back, so long fields take linear time.
JAVA_DOUBLE_BODY = (
    r"[+-]?(?:NaN|Infinity|"
    r"(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    r"|0[xX](?:[0-9a-fA-F]++\.?|[0-9a-fA-F]*+\.[0-9a-fA-F]++)[pP][+-]?[0-9]++)"
    r"[fFdD]?)"
)
# ``$`` would also match before a final line end, such as U+2028; ``\z`` doesn't.
JAVA_DOUBLE_PATTERN = rf"^{JAVA_DOUBLE_BODY}\z"

# A whole valid reading line: three free text fields, three numbers (each
# optionally padded with trim characters), then optionally more fields.
# Matching the line once is cheaper than splitting it and matching each field.
_NUMBER_FIELD = rf"{TRIM_CHARS}*+{JAVA_DOUBLE_BODY}{TRIM_CHARS}*+"
VALID_LINE_PATTERN = rf"^[^,]*+,[^,]*+,[^,]*+,{_NUMBER_FIELD},{_NUMBER_FIELD},{_NUMBER_FIELD}(?:,|\z)"

# The six fields of a reading, in line order.
READING_FIELDS = ("user", "activity", "timestamp", "xaxis", "yaxis", "zaxis")
TEXT_FIELDS = READING_FIELDS[:3]
AXIS_FIELDS = READING_FIELDS[3:]

# Reasons a line is set aside.
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

# The exact header line of a landed file.
HEADER_LINE = "user,activity,timestamp,xaxis,yaxis,zaxis"


def java_trim(text: Column) -> Column:
    """Strip characters at or below U+0020 from both ends, like Java's trim()."""
    return F.regexp_replace(text, rf"^{TRIM_CHARS}++|{TRIM_CHARS}++\z", "")


def is_java_double(text: Column) -> Column:
    """True when ``text`` reads as a Java double; false for NULL."""
    return F.coalesce(java_trim(text).rlike(JAVA_DOUBLE_PATTERN), F.lit(False))


def java_double(text: Column) -> Column:
    """The double that ``text`` reads as, or NULL when it does not read."""
    trimmed = java_trim(text)
    value = F.regexp_replace(trimmed, r"[fFdD]\z", "").try_cast("double")
    return F.when(trimmed.rlike(JAVA_DOUBLE_PATTERN), value)


def checked_double(text: Column) -> Column:
    """The double of text already known to read as one: trim, drop the suffix, cast."""
    bare = F.regexp_replace(text, rf"^{TRIM_CHARS}+|[fFdD]?{TRIM_CHARS}*+\z", "")
    return bare.try_cast("double")


def is_valid_line(line: Column) -> Column:
    """True when ``line`` is a valid reading line; false for NULL."""
    return F.coalesce(line.rlike(VALID_LINE_PATTERN), F.lit(False))


def split_line(line: Column) -> Column:
    """Split on every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def parse_lines(df: DataFrame, line_col: str = "value", guard_axes: bool = True) -> DataFrame:
    """Add the six reading fields, ``is_valid`` and ``reject_reason`` to ``df``.

    Validity is one pattern match over the whole line; the fields come from a
    single split. With ``guard_axes`` the numbers are NULL on invalid lines;
    callers that keep only valid lines pass ``False`` so the pattern is not
    evaluated a second time when the numbers are cast.
    """
    line = F.col(line_col)
    parts = split_line(line)
    is_valid = is_valid_line(line)
    texts = {name: F.get(parts, i) for i, name in enumerate(TEXT_FIELDS)}
    axes = {}
    for i, name in zip(range(3, 6), AXIS_FIELDS):
        number = checked_double(F.get(parts, i))
        axes[name] = F.when(is_valid, number) if guard_axes else number
    reason = (
        F.when(is_valid, F.lit(None).cast("string"))
        .when(F.coalesce(F.size(parts) < 6, F.lit(True)), F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(BAD_NUMBER))
    )
    return df.withColumns({**texts, **axes, "is_valid": is_valid, "reject_reason": reason})


def fail_on_invalid(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Keep ``df`` unchanged but fail the job at the first invalid line.

    The check is a filter whose condition raises, so column pruning cannot
    remove it even when a later projection drops the parsed fields.
    """
    check = F.when(
        F.col("is_valid"), F.lit(True)
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("invalid reading line: "),
                F.coalesce(F.substring(F.col(line_col), 1, 200), F.lit("<null>")),
            )
        )
    )
    return df.filter(check)
