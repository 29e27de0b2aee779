"""Expressions for register encoder reads, which roll over to zero after their maximum value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIALS = 12


def parse_encoder_read() -> Column:
    """Parse `encoder_read` as a long, returning null unless it is one to twelve digits."""
    read = F.col("encoder_read")
    return F.when(read.rlike(rf"\A[0-9]{{1,{MAX_DIALS}}}\z"), read.try_cast("long"))


def encoder_delta(start_read: Column, end_read: Column, dials: Column) -> Column:
    """Return the difference between two encoder reads.

    If `dials` is known, a jump of more than half the register's range is treated as a rollover.
    """
    modulus = F.when(
        dials.between(1, MAX_DIALS), F.pow(F.lit(10), dials).try_cast("long")
    )
    delta = end_read - start_read
    return (
        F.when(2 * delta < -modulus, delta + modulus)
        .when(2 * delta > modulus, delta - modulus)
        .otherwise(delta)
    )
