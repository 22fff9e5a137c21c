"""Deterministic pseudo-random values derived by hashing columns.

``rand()`` depends on the row order within a task, so a task retried after executor loss could
produce different values than its first attempt, dropping or duplicating rows.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklab.functions.columns import ColumnOrName

_MANTISSA_BITS = 52


def hash_bucket(n_buckets: Column | int, *columns: ColumnOrName) -> Column:
    """Hash the columns to a bucket index in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def hash_bernoulli(*columns: ColumnOrName) -> Column:
    """Hash the columns to a boolean that is true for about half of all inputs."""
    return F.xxhash64(*columns) < 0


def hash_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a uniform sample in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(1 << _MANTISSA_BITS)


def hash_normal(*columns: ColumnOrName) -> Column:
    """Hash the columns to a standard normal sample using the Box-Muller transform."""
    u1, u2 = (hash_uniform(*columns, F.lit(salt)) for salt in (0, 1))
    return F.sqrt(F.ln(u1) * -2) * F.cos(u2 * math.tau)
