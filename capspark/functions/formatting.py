"""Display text for KPI cards, alerts and listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A formatted zero that kept the sign of a tiny negative value, such as '-0.00'.
_NEGATIVE_ZERO = r"^-(0(\.0+)?)$"


def _unsign_zero(text: Column) -> Column:
    return F.regexp_replace(text, _NEGATIVE_ZERO, "$1")


def grouped(v: Column, decimals: int) -> Column:
    """Value with comma thousands separators and a fixed number of decimals.

    ``format_number`` rounds the exact binary value half-to-even, so 2.675 gives
    2.67; a negative value that rounds to zero prints as zero.
    """
    return _unsign_zero(F.format_number(v, decimals))


def plain(v: Column, pattern: str) -> Column:
    """Value formatted with a decimal pattern such as '0.0', without separators."""
    return F.call_function("format_number", v, F.lit(pattern))


def resource_amount(resource: Column, v: Column) -> Column:
    """KPI card text: cores as an integer, RAM in GB, storage (stored in GB) in TB;
    a missing value prints as zero."""
    v = F.coalesce(v, F.lit(0.0))
    return (
        F.when(resource == "CPU", F.concat(grouped(v, 0), F.lit(" cores")))
        .when(resource == "RAM", F.concat(grouped(v, 2), F.lit(" GB")))
        .when(resource == "STORAGE", F.concat(grouped(v / 1024.0, 2), F.lit(" TB")))
    )


def percent_one_decimal(pct: Column) -> Column:
    return plain(pct, "0.0")


def alert_message(resource: Column, pct: Column) -> Column:
    return F.concat(F.lit("High "), resource, F.lit(" utilization ("), percent_one_decimal(pct), F.lit("%)"))
