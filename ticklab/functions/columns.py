"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def explode_literals(values: Iterable[int | str], data_type: str = "bigint") -> Column:
    """Explode each input row into one row per literal value."""
    return F.explode(F.lit(list(values)).cast(f"array<{data_type}>"))


def explode_range(count: Column | int) -> Column:
    """Explode each input row over 0 to ``count - 1``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def with_pushdown_barrier(*columns: ColumnOrName) -> Column:
    """Wrap expensive columns in a generator so downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse each line of text several times. It does not push such a filter below a generator.
    """
    return F.inline(F.array(F.struct(*columns)))
