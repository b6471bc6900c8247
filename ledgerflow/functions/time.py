"""Timestamp parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip

# Accepted event-time text once stripped: a date, optionally followed by one
# space or 'T' and a time with an optional 1-6 digit fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?$"


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Parse event-time text into ``timestamp_ntz``; anything else is null.

    The text is stripped and must match :data:`TIMESTAMP_PATTERN` and name a
    real calendar time (``2023-02-30`` and hour 24 give null). With ``fmt`` a
    single datetime pattern is used instead, for feeds in another layout.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = strip(c)
    if fmt is not None:
        return F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def day_of_week(ts: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(ts)


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0 (null for a null time)."""
    return F.weekday(ts).isin(5, 6).cast("int")


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` value, ignoring time zones.

    Differences of these numbers are wall-clock differences whatever the session time
    zone. The parts are read one by one, because casts to the zoned timestamp type and
    ``timestamp_diff`` move times that a daylight-saving change skips.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_date(F.to_date(ts)) * F.lit(86_400).cast("long") + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def hours_from_epoch(hours: Column | str) -> Column:
    """The ``timestamp_ntz`` that many hours (int) after 1970-01-01 00:00:00, ignoring time zones."""
    hours = F.col(hours) if isinstance(hours, str) else hours
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours)
