"""Compact JSON text built from columns, byte for byte in the published format.

Strings escape quote and backslash, control characters as \\n \\r \\t \\b \\f or \\u00xx, and
every character outside printable ASCII as lower-case \\uxxxx UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_PRINTABLE_RUN = r"[\x20-\x7e]+|[^\x20-\x7e]"
_NEEDS_UNICODE = r"[^\x20-\x7e]"


def _unicode_escape(s: Column) -> Column:
    """Replace each character outside printable ASCII by its UTF-16 code units as \\uxxxx."""
    pieces = F.regexp_extract_all(s, F.lit(_PRINTABLE_RUN), 0)
    escaped = F.transform(
        pieces,
        lambda p: F.when(p.rlike(r"^[\x20-\x7e]"), p).otherwise(
            F.regexp_replace(F.lower(F.hex(F.encode(p, "UTF-16BE"))), r"(.{4})", r"\\u$1")
        ),
    )
    return F.array_join(escaped, "")


def json_string(c: Column) -> Column:
    """A JSON string literal for a text column; null gives the JSON literal null."""
    s = F.regexp_replace(c, r"\\", r"\\\\")
    s = F.regexp_replace(s, '"', r'\\"')
    s = F.regexp_replace(s, "\n", r"\\n")
    s = F.regexp_replace(s, "\r", r"\\r")
    s = F.regexp_replace(s, "\t", r"\\t")
    s = F.regexp_replace(s, "\x08", r"\\b")
    s = F.regexp_replace(s, "\x0c", r"\\f")
    s = F.when(s.rlike(_NEEDS_UNICODE), _unicode_escape(s)).otherwise(s)
    return F.coalesce(F.concat(F.lit('"'), s, F.lit('"')), F.lit("null"))


def json_number(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_int_array(c: Column) -> Column:
    """[1,2,3] for an array of integers; null gives null."""
    return F.coalesce(F.concat(F.lit("["), F.array_join(c, ","), F.lit("]")), F.lit("null"))


def schedule_row(schedule_id: Column, code: Column, title: Column, epoch: Column, flag: Column, member_ids: Column) -> Column:
    """[id,"code","title",epoch,"flag",[member ids]] without spaces."""
    return F.concat(
        F.lit("["),
        json_number(schedule_id), F.lit(","),
        json_string(code), F.lit(","),
        json_string(title), F.lit(","),
        json_number(epoch), F.lit(","),
        json_string(flag), F.lit(","),
        json_int_array(member_ids),
        F.lit("]"),
    )
