"""Binning expressions whose bin index is monotonically non-decreasing in the input value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

_STEPS = 2**18


def magnitude_bin(value: Column) -> Column:
    """Return a bin index for any finite double, using fixed, data-independent boundaries.

    Bin width grows with magnitude, so all doubles fit into fewer than 3.5 million bins while
    amounts up to about 370 keep one-cent resolution.
    """
    return floor(signum(value) * log1p(log1p(F.abs(value))) * _STEPS)


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the value's index among ``n_bins`` equal-width bins over ``[low, high]``; the last includes ``high``."""
    position = coalesce(try_divide((value - low) * n_bins, high - low), lit(0.0))
    return when(
        value.isNotNull(), floor(least(position, lit(n_bins - 1.0))).cast("int")
    )
