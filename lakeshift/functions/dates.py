"""Date and time parsing that yields NULL for malformed text instead of failing under ANSI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_date(c, fmt: str | None = None) -> Column:
    """Text to DATE; malformed text or an impossible date is NULL."""
    return F.try_to_date(_col(c), fmt) if fmt else F.try_to_date(_col(c))


def safe_timestamp(c, fmt: str | None = None) -> Column:
    """Text to TIMESTAMP; malformed text is NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)) if fmt else F.try_to_timestamp(_col(c))


def safe_epoch(c, fmt: str | None = None) -> Column:
    """Seconds since the epoch of a timestamp text; NULL when malformed."""
    return F.unix_seconds(safe_timestamp(c, fmt))


def date_from_parts(year, month, day) -> Column:
    """The calendar date of year, month and day; NULL if a part is NULL or the date does not
    exist (such as 31 April)."""
    ts = F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), F.lit(0), F.lit(0),
                                  F.lit(0))
    return ts.cast("date")


def iso_weekday(d) -> Column:
    """Day of week numbered Monday = 1 to Sunday = 7."""
    return F.weekday(_col(d)) + 1
