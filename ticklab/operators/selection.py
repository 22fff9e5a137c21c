"""Filter trades by symbol, date range and time of day."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import (
    DAY_MS,
    BucketGrid,
    epoch_day,
    parse_date,
    parse_time_ms,
    within_dates,
    within_hours,
)


def _is_valid_regex(pattern: str) -> bool:
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def anchor_pattern(pattern: str) -> str:
    """Anchor a Java regular expression at both ends, since ``rlike`` also finds parts."""
    if _is_valid_regex(pattern):
        # A pattern may end inside a \Q quote or a comment, which would consume the closing ")".
        for terminator in ("", r"\E", "\n"):
            anchored = rf"\A(?:{pattern}{terminator})\z"
            if _is_valid_regex(anchored):
                return anchored
    raise ValueError(f"{pattern!r} is not a valid regular expression")


@dataclass(frozen=True)
class Selection:
    """Trade filters with inclusive bounds; ``None`` disables a filter.

    ``pattern`` is a Java regular expression for the whole symbol, and ``symbols`` an exact list.
    Dates use the format ``yyyyMMdd`` and times ``HHmm``, interpreted as ``HH:mm:00.000``.
    """

    pattern: str | None = None
    symbols: Sequence[str] | None = None
    date_from: int | None = None
    date_to: int | None = None
    time_from: int = 1000
    time_to: int = 1800

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"date_from {self.date_from} is after date_to {self.date_to}"
            )
        if self.open_ms > self.close_ms:
            raise ValueError(
                f"time_from {self.time_from} is after time_to {self.time_to}"
            )

    @property
    def first_day(self) -> dt.date:
        """The first selected date."""
        return dt.date.min if self.date_from is None else parse_date(self.date_from)

    @property
    def last_day(self) -> dt.date:
        """The last selected date."""
        return dt.date.max if self.date_to is None else parse_date(self.date_to)

    @property
    def open_ms(self) -> int:
        """The session open, in milliseconds since midnight."""
        return parse_time_ms(self.time_from)

    @property
    def close_ms(self) -> int:
        """The session close, in milliseconds since midnight."""
        return parse_time_ms(self.time_to)

    def grid(self, anchor: str) -> BucketGrid:
        """Build a bucket grid that resets at each daily open (``session``) or never (``global``)."""
        if anchor == "session":
            return BucketGrid(self.open_ms, daily=True)
        if anchor != "global":
            raise ValueError(f"anchor {anchor!r} is neither 'session' nor 'global'")
        if self.date_from is None:
            raise ValueError("a global grid needs date_from")
        return BucketGrid(epoch_day(self.first_day) * DAY_MS + self.open_ms)

    def predicate(self) -> Column:
        """Build the filter condition on ``symbol`` and ``moment``, with the cheap checks first."""
        condition = (
            F.lit(True) if self.symbols is None else F.col("symbol").isin(*self.symbols)
        )
        if self.date_from is not None or self.date_to is not None:
            condition &= within_dates("moment", self.first_day, self.last_day)
        condition &= within_hours("moment", self.open_ms, self.close_ms)
        if self.pattern is not None:
            condition &= F.col("symbol").rlike(anchor_pattern(self.pattern))
        return condition

    def apply(self, trades: DataFrame) -> DataFrame:
        """Return the trades that match this selection."""
        return trades.where(self.predicate())


MAIN_SESSION = Selection()
"""All symbols on all dates, from 10:00 to 18:00."""

WHOLE_MARKET = Selection(pattern=".*", date_from=19000101, date_to=20200101)
"""Default filters for the session candle jobs."""

OPENING_PAIR = Selection(
    symbols=("SRZ1", "SPZ1"),
    date_from=20110111,
    date_to=20110112,
    time_from=1000,
    time_to=1015,
)
"""Default filters for the multi-width and correlation jobs."""
