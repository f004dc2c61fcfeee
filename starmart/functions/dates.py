"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_timestamp(iso: str) -> Column:
    """A timestamp literal given as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    from datetime import datetime, timezone

    moment = datetime.strptime(iso, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * 1_000_000))


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / 1_000_000).cast("long")


def day_parts(d) -> list[Column]:
    """Day of month, month and calendar year of a date, as longs."""
    d = _col(d)
    return [
        F.dayofmonth(d).cast("long").alias("day"),
        F.month(d).cast("long").alias("month"),
        F.year(d).cast("long").alias("year"),
    ]


def years_completed(birth, on) -> Column:
    """Years from ``birth`` to ``on``, less one before the birthday in the
    last of them; negative whenever ``on`` precedes ``birth``."""
    b, o = _col(birth), _col(on)
    before_birthday = (F.month(o) < F.month(b)) | ((F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b)))
    return (F.year(o) - F.year(b) - before_birthday.cast("int")).cast("long")
