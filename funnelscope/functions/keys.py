"""Wall-clock time keys and NULL-aware ordering keys.

Times are timestamps without time zone.  `date_trunc` would turn them into
zoned timestamps, so minute and hour keys are built from the calendar parts and
month keys from the date, which keeps every key wall-clock exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _day_number(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")


def minute_key(ts) -> Column:
    """Minutes since 1970-01-01 00:00 of the wall-clock minute; NULL for NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _day_number(ts) * 1440 + F.hour(ts) * 60 + F.minute(ts)


def slice_key(ts, hours: int) -> Column:
    """Index of the `hours`-wide wall-clock slice holding ts; NULL sorts after all."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    key = F.floor((_day_number(ts) * 24 + F.hour(ts)) / F.lit(hours)).cast("long")
    return F.coalesce(key, F.lit(2**62))


def micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time ts."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    since = (ts - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second")
    return (since.cast("decimal(20,6)") * 1_000_000).cast("long")


def month_start(ts) -> Column:
    """First day of the calendar month of ts, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "MM")


def nulls_last(*cols) -> list[Column]:
    """Fields for a struct that orders ascending with NULLs after every value."""
    out = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.isNull().alias(f"_n{i}"))
        out.append(c.alias(f"_v{i}"))
    return out
