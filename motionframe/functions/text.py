"""Text and time expressions around reading lines and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading-time text as written by producers: 24-hour clock, UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_utf8(value: Column) -> Column:
    """Decode message bytes as UTF-8; invalid bytes become U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def parse_event_time(text: Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Read ``text`` strictly as a UTC wall-clock time; NULL when it does not match.

    A fixed zone suffix is appended to both text and pattern, so the instant does
    not depend on the session time zone and the text itself must match ``fmt``
    exactly (counters, ISO ``T`` forms and 12-hour spellings give NULL).
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to an epoch-aligned multiple of ``seconds``."""
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def format_utc(ts: Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")), fmt)


def number_text(x: Column) -> Column:
    """Decimal text that reads back to the same double (``NaN``, ``Infinity`` kept)."""
    return x.cast("string")


def report_line(key: Column, total: Column) -> Column:
    """A ``key: value`` report line."""
    return F.concat(key, F.lit(": "), number_text(total))


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")).cast("date")
