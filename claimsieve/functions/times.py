"""UTC date and timestamp helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def to_utc_month(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month in UTC."""
    return trunc(to_utc_date(timestamp), "month")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as yyyy-MM-dd HH:mm:ss in UTC, dropping fractional seconds."""
    return substring_index(to_utc_timestamp_ntz(timestamp).cast("string"), ".", 1)
