"""Instant parsing and rendering.  All rendering assumes the session zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The accepted payload date form: yyyy-MM-ddTHH:mm:ss, optional fraction, optional Z or +-HH:MM.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; its offset applies and no offset means UTC.

    Text outside the accepted form, or naming no real calendar instant, gives null.
    """
    with_zone = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(with_zone))


def month_key(ts: Column) -> Column:
    """yyyy-MM of an instant in UTC."""
    return F.date_format(ts, "yyyy-MM")


def epoch_seconds(ts: Column) -> Column:
    """Whole Unix seconds, fraction dropped."""
    return F.unix_seconds(ts)


def iso_text(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss+00:00 with .ffffff only when microseconds are non-zero; null stays null."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def payload_month(date_text: Column) -> Column:
    """yyyy-MM as written in the payload's own date text, in its own offset."""
    return F.substring(date_text, 1, 7)
