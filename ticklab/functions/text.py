"""Strict parsing and exact formatting of text fields. Parsers return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklab.functions.clock import MINUTE_MS, millisecond_interval
from ticklab.functions.columns import ColumnOrName, as_column

# Integer and number syntax accepted by the text formats. Whitespace is not trimmed.
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Timestamp format used in tape and candle files. Year 0 is invalid.
TIMESTAMP_FORMAT = "yyyyMMddHHmmssSSS"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{17}"


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces and tabs."""
    return text.rlike(r"\A[ \t]*\z")


def parse_integer(text: Column) -> Column:
    """Parse a signed integer of up to 18 digits."""
    return _cast_if_matching(text, INTEGER_PATTERN, "bigint")


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double. Overflow gives infinity."""
    return _cast_if_matching(text, NUMBER_PATTERN, "double")


def parse_timestamp_digits(text: Column) -> Column:
    """Parse a 17-digit timestamp string into an integer for ``timestamp_from_digits``."""
    return _cast_if_matching(text, TIMESTAMP_PATTERN, "bigint")


def timestamp_from_digits(digits: Column) -> Column:
    """Convert the digits to a timestamp; null for an invalid date or time, or a leap second."""

    def extract_field(pattern: str) -> Column:
        _, _, suffix = TIMESTAMP_FORMAT.partition(pattern)
        leading_digits = F.call_function("div", digits, F.lit(10 ** len(suffix)))
        return F.pmod(leading_digits, 10 ** len(pattern))

    minute_start = F.try_make_timestamp_ntz(
        *map(extract_field, ("yyyy", "MM", "dd", "HH", "mm")), F.lit(0)
    )
    millis = extract_field("ssSSS")
    return F.when(millis < MINUTE_MS, minute_start + millisecond_interval() * millis)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 17 digits, avoiding the time zone conversion in ``date_format``."""
    digits = F.translate(as_column(timestamp).cast("string"), "- :.", "")
    return F.rpad(digits, len(TIMESTAMP_FORMAT), "0")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
