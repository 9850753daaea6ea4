"""Numeric helpers shared by reports and alert checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, as NumPy does.

    Scale, ``rint`` and unscale: this agrees with NumPy's ``round`` on
    binary doubles where ``F.round`` (half up on the decimal expansion) and
    ``F.bround`` do not always.
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def deviation_pct(value: str | Column, mean: str | Column, places: int = 2) -> Column:
    """Signed percent deviation of ``value`` from ``mean``, rounded.

    NULL when the value is NULL or the mean is 0.
    """
    raw = F.try_divide(_col(value) - _col(mean), _col(mean)) * F.lit(100.0)
    return round_half_even(raw, places)


def clean_double(c: str | Column) -> Column:
    """Cast to double and turn NaN into NULL, so NaN never enters an average."""
    v = _col(c).cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
