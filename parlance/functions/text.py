"""Text measures and encodings computed with native string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's repr escapes besides the quote and backslash:
# every character of Unicode categories C (other) and Z (separator) except
# the plain space.
_NON_PRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def _hex_escape(ch: Column) -> Column:
    cp = F.ascii(ch)
    h = F.lower(F.hex(cp))
    return (
        F.when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(h, 2, "0")))
        .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(h, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(h, 8, "0")))
    )


def py_str_literal(text: Column) -> Column:
    """Python's ``repr`` of a string: quoted with ', or with " when the text
    holds ' and no "; backslash, the quote, newline, carriage return and tab
    escaped; other non-printable characters as \\xhh, \\uhhhh or \\Uhhhhhhhh."""
    use_double = text.contains("'") & ~text.contains('"')
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    fast = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    fast = F.when(use_double, fast).otherwise(F.replace(fast, F.lit("'"), F.lit("\\'")))
    fast = F.replace(F.replace(F.replace(fast, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")), F.lit("\t"), F.lit("\\t"))

    def escape_char(ch: Column) -> Column:
        return (
            F.when(ch == F.lit("\\"), F.lit("\\\\"))
            .when((ch == F.lit("'")) & ~use_double, F.lit("\\'"))
            .when(ch == F.lit("\n"), F.lit("\\n"))
            .when(ch == F.lit("\r"), F.lit("\\r"))
            .when(ch == F.lit("\t"), F.lit("\\t"))
            .when(ch.rlike(_NON_PRINTABLE), _hex_escape(ch))
            .otherwise(ch)
        )

    slow = F.array_join(F.transform(F.split(text, ""), escape_char), "")
    body = F.when(text.rlike(_NON_PRINTABLE), slow).otherwise(fast)
    return F.concat(quote, body, quote)


def py_list_literal(items: Column) -> Column:
    """Python's ``repr`` of a list of strings, e.g. ``['a', "it's"]``."""
    return F.concat(F.lit("["), F.array_join(F.transform(items, py_str_literal), ", "), F.lit("]"))


def json_escaped_length(text: Column) -> Column:
    """Length of ``text`` as a quoted-content JSON string with ASCII escaping,
    without the quotes: 2 per quote, backslash, backspace, form feed, newline,
    carriage return or tab; 1 per other character U+0020..U+007E; 6 per other
    character up to U+FFFF; 12 above (a surrogate pair of \\u escapes)."""
    two = F.regexp_count(text, F.lit(r"[\"\\\x08\x0c\n\r\t]"))
    non_ascii = F.regexp_count(text, F.lit(r"[^\x20-\x7e\x08\x0c\n\r\t]"))
    astral = F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))
    return F.length(text) + two + 5 * non_ascii + 6 * astral


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC: ``YYYY-MM-DDTHH:MM:SS``, then
    ``.ffffff`` only when the microseconds are not zero, then ``+00:00``."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00")))


_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def parse_iso(text: Column) -> Column:
    """Timestamp from ISO-8601 client text, null when it does not parse.

    Accepts a calendar date and time with ``T`` or one space between them,
    seconds, an optional fraction of up to six digits and an optional ``Z``
    or ``+HH:MM``/``-HH:MM`` offset; no offset means UTC.
    """
    norm = F.regexp_replace(F.regexp_replace(text, "^(.{10}) ", "$1T"), "Z$", "+00:00")
    norm = F.when(norm.rlike(r"[+-][0-9]{2}:[0-9]{2}$"), norm).otherwise(F.concat(norm, F.lit("+00:00")))
    parsed = F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(_ISO_SHAPE), parsed)


def hour_bucket(ts: Column) -> Column:
    """``yyyy-MM-dd HH`` of a timestamp in UTC (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH")


def chunks(text: Column, size: int) -> Column:
    """Consecutive pieces of ``size`` code points; empty text gives ``['']``."""
    parts = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % size), F.lit(0))
    return F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(parts)
