"""Zone-less time literals.

A Python ``datetime`` handed to ``lit`` is read in the Python process's local
zone and then shifted by the session zone; building the literal from its text
keeps the wall-clock value whatever either zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def utc_now() -> dt.datetime:
    """The current UTC time without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
