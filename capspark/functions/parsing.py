"""Parsing of size texts, numbers and dates, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Leading and trailing whitespace of any kind (spaces, tabs, line breaks).
OUTER_WHITESPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_PLAIN = sql_literal(PLAIN_DECIMAL)
_OUTER_WS = sql_literal(OUTER_WHITESPACE)


def strip_whitespace(c) -> Column:
    """Remove surrounding whitespace of any kind."""
    return F.regexp_replace(_col(c), OUTER_WHITESPACE, "")


def is_plain_decimal(c) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


# The per-row size and number rules below are written as SQL expressions over a
# column name: one expression object instead of a dozen, which keeps building
# the plans of the many jobs that use them cheap on the driver.

def strict_size(name: str, label: str) -> Column:
    """Size text for capacity sums: trimmed of spaces, blank or NULL is NULL, a
    decimal number is its value, anything else fails the job."""
    t = f"trim(`{name}`)"
    message = sql_literal(f"malformed {label} in scope: '")
    return F.expr(
        f"CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(NULL AS DECIMAL(20,4)) "
        f"WHEN {t} RLIKE {_PLAIN} THEN CAST({t} AS DECIMAL(20,4)) "
        f"ELSE CAST(raise_error(concat({message}, {t}, {sql_literal(chr(39))})) AS DECIMAL(20,4)) END")


def lenient_size(name: str) -> Column:
    """Size text for matching: a plain decimal number after trimming whitespace, else 0."""
    t = f"regexp_replace(`{name}`, {_OUTER_WS}, '')"
    return F.expr(f"coalesce(CASE WHEN {t} RLIKE {_PLAIN} THEN try_cast({t} AS DECIMAL(20,4)) END, "
                  f"CAST(0 AS DECIMAL(20,4)))")


def size_problem(name: str) -> Column:
    """Classify one size text: 'null', 'blank', 'malformed', 'padded' or NULL (clean)."""
    raw, t = f"`{name}`", f"trim(`{name}`)"
    return F.expr(f"CASE WHEN {raw} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
                  f"WHEN NOT {t} RLIKE {_PLAIN} THEN 'malformed' WHEN {t} != {raw} THEN 'padded' END")


def lenient_number(name: str) -> Column:
    """An uploaded number: plain decimal text after trimming, as a double; else 0."""
    t = f"regexp_replace(`{name}`, {_OUTER_WS}, '')"
    return F.expr(f"coalesce(CASE WHEN {t} RLIKE {_PLAIN} THEN try_cast({t} AS DOUBLE) END, CAST(0 AS DOUBLE))")


# Accepted upload dates: ISO dates or date-times, and month/day/year with an
# optional H:mm or H:mm:ss time.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
US_DATE_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?$"


def parse_upload_time(c) -> Column:
    """Parse an upload's date text into a zone-less timestamp; NULL when it does not parse.

    Out-of-range parts (month 13, 30 February, hour 24) give NULL rather than an error.
    """
    text = F.trim(_col(c))
    iso = F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp_ntz"))

    def part(i: int) -> Column:
        return F.regexp_extract(text, US_DATE_TIME, i)

    us_iso = F.concat(
        part(3), F.lit("-"), F.lpad(part(1), 2, "0"), F.lit("-"), F.lpad(part(2), 2, "0"),
        F.lit(" "),
        F.lpad(F.coalesce(F.nullif(part(5), F.lit("")), F.lit("0")), 2, "0"), F.lit(":"),
        F.coalesce(F.nullif(part(6), F.lit("")), F.lit("00")), F.lit(":"),
        F.coalesce(F.nullif(part(8), F.lit("")), F.lit("00")),
    )
    us = F.when(text.rlike(US_DATE_TIME), us_iso.try_cast("timestamp_ntz"))
    return F.coalesce(iso, us)
