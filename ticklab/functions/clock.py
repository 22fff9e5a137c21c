"""Wall-clock arithmetic on ``timestamp_ntz`` columns at millisecond precision.

``timestampdiff`` and ``unix_millis`` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklab.functions.columns import ColumnOrName, as_column
from ticklab.functions.numeric import floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = dt.date(1970, 1, 1)


def timestamp_ntz_literal(moment: dt.date | str) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` applies the client time zone to a datetime."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def millisecond_interval() -> Column:
    """Return a one-millisecond interval literal."""
    return F.expr("INTERVAL '0.001' SECOND")


def epoch_day(day: dt.date) -> int:
    """Return the number of days since the Unix epoch."""
    return (day - _EPOCH).days


def epoch_ms(moment: ColumnOrName) -> Column:
    """Return epoch milliseconds, measuring from year 1 first so the division rounds down."""
    elapsed = as_column(moment) - timestamp_ntz_literal(dt.date.min)
    return (
        F.call_function("div", elapsed, millisecond_interval())
        + epoch_day(dt.date.min) * DAY_MS
    )


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return epoch seconds, rounded down. Much cheaper than ``epoch_ms`` from 1970 onwards."""
    seconds = F.unix_timestamp(moment)
    return F.when(seconds > 0, seconds).otherwise(F.floor(epoch_ms(moment) / SECOND_MS))


def timestamp_from_epoch_ms(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(_EPOCH) + millisecond_interval() * as_column(ms)


def within_dates(
    moment: ColumnOrName, start_date: dt.date, end_date: dt.date
) -> Column:
    """Build an inclusive date range filter on the raw column to allow predicate pushdown."""
    end_timestamp = dt.datetime.combine(end_date, dt.time.max)
    return as_column(moment).between(
        timestamp_ntz_literal(start_date), timestamp_ntz_literal(end_timestamp)
    )


def is_minute_boundary(moment: ColumnOrName) -> Column:
    """Check whether a timestamp falls exactly on a minute boundary."""
    return F.extract(F.lit("SECOND"), moment) == 0


def within_hours(
    moment: ColumnOrName, open_ms: Column | int, close_ms: Column | int
) -> Column:
    """Build an inclusive time-of-day filter. Both bounds must be whole minutes after midnight."""
    since_open_ms = F.pmod(epoch_seconds(moment) * SECOND_MS - open_ms, DAY_MS)
    duration_ms = close_ms - open_ms
    return (since_open_ms < duration_ms) | (
        (since_open_ms == duration_ms) & is_minute_boundary(moment)
    )


def parse_date(yyyymmdd: int) -> dt.date:
    """Parse a ``yyyyMMdd`` integer into a date."""
    try:
        return dt.date(yyyymmdd // 10_000, yyyymmdd // 100 % 100, yyyymmdd % 100)
    except ValueError:
        raise ValueError(f"{yyyymmdd} is not a date of the form yyyyMMdd") from None


def parse_time_ms(hhmm: int) -> int:
    """Parse an ``HHmm`` integer into milliseconds since midnight."""
    hours, minutes = divmod(hhmm, 100)
    if not (0 <= hours < 24 and minutes < 60):
        raise ValueError(f"{hhmm} is not a time of the form HHmm")
    return hours * HOUR_MS + minutes * MINUTE_MS


@dataclass(frozen=True)
class BucketGrid:
    """Time buckets aligned to ``origin_ms`` after each midnight if ``daily``, else after the epoch.

    Spark's ``window`` only supports epoch alignment, where a width that does not evenly divide a
    day would start each session at a different offset.
    """

    origin_ms: Column | int = 0
    daily: bool = False

    def start(self, ms: Column, width_ms: Column | int) -> Column:
        """Return the start of the bucket containing ``ms``, in epoch milliseconds."""
        return ms - F.pmod(self._elapsed(ms), F.lit(width_ms))

    def bucket(self, ms: Column, width_ms: Column | int) -> Column:
        """Return the index of the bucket containing ``ms`` (negative before the origin)."""
        return floor_div(self._elapsed(ms), width_ms)

    def _elapsed(self, ms: Column) -> Column:
        return (F.pmod(ms, DAY_MS) if self.daily else ms) - self.origin_ms


EPOCH_GRID = BucketGrid()
"""Epoch-aligned buckets for widths that evenly divide a day, indexed continuously across days."""


def interval_start(width_ms: int, bucket: ColumnOrName = "bucket") -> Column:
    """Convert an epoch-aligned bucket index to its start timestamp."""
    return timestamp_from_epoch_ms(as_column(bucket) * width_ms)


def buckets_per_day(width_ms: int) -> int:
    """Return the number of buckets per day. The width must evenly divide a day."""
    if width_ms < 1 or DAY_MS % width_ms:
        raise ValueError(f"a width of {width_ms} ms does not divide a day")
    return DAY_MS // width_ms
