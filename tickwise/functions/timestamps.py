"""Strict ISO-8601 parsing of message timestamps.

Senders write event and send times as ISO-8601 text: a date, ``T`` or a
space, a time to the second with optional fraction, then optionally ``Z`` or
an ``+HH:MM`` offset.  Text without an offset is UTC.  Spark's own string-to-timestamp
cast accepts more (bare dates, one-digit fields, zone names, padding), so
the text is checked against the ISO shape first and anything else is NULL.
The result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, hh:mm:ss[.fraction], optional Z or +hh:mm.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC TIMESTAMP; NULL for anything else."""
    # Once the text has the ISO shape, it carries an offset exactly when it
    # ends in Z or has a sign six characters from the end (+hh:mm).
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_zone = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), with_zone.try_cast("timestamp"))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``, whatever the session zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def slot_start(ts: Column, slide_seconds: int) -> Column:
    """Start of the ``slide_seconds`` slot, aligned to 1970-01-01 UTC, holding ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(slide_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))
