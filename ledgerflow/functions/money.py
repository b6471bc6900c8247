"""Money rules: NaN handling, rounding and the balance check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN counts as missing money."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_even(c: Column | str, places: int) -> Column:
    """Round a double half to even at ``places`` decimals: scale, rint, scale back.

    This is the rounding of NumPy-style reports (1.015 gives 1.01), which
    differs from ``F.round`` and ``F.bround`` on such values.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def expected_balance(tx_type: Column | str, before: Column | str, amount: Column | str) -> Column:
    """Opening balance plus the amount for ``CREDIT``, minus it for every other type."""
    sign = F.when(_col(tx_type) == "CREDIT", F.lit(1.0)).otherwise(F.lit(-1.0))
    return _col(before) + sign * _col(amount)


def is_close(a: Column | str, b: Column | str, rtol: float = 1e-9, atol: float = 1.0) -> Column:
    """``|a - b| <= atol + rtol * |b|``, inclusive; equal infinities match; null is false."""
    a, b = _col(a), _col(b)
    close = (a == b) | (F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b))
    return F.coalesce(close, F.lit(False))


def balance_integrity_ok(tx_type: Column | str, before: Column | str, amount: Column | str,
                         after: Column | str) -> Column:
    """1 when the closing balance matches the expected one within 1.00, else 0."""
    return is_close(after, expected_balance(tx_type, before, amount)).cast("int")
