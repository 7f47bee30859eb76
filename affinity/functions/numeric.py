"""Numeric helpers shared by the similarity and ranking operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantized(score: Column | str, scale: float = 1e9) -> Column:
    """``floor(score * scale + 0.5)`` as BIGINT: a rank key that ignores float noise.

    Two scores that agree to 1e-9 rank as equal, so ties fall to the id
    columns that follow in the ordering, never to floating-point accidents.
    """
    c = F.col(score) if isinstance(score, str) else score
    return F.floor(c * F.lit(scale) + F.lit(0.5)).cast("long")


def pearson_from_sums(n, sx, sy, sxy, sxx, syy) -> tuple[Column, Column]:
    """Numerator and squared denominator of Pearson's r from raw sums.

    ``r = (n Σxy − ΣxΣy) / sqrt((n Σx² − (Σx)²)(n Σy² − (Σy)²))``.  For whole
    or half stars every term is an exact integer in double precision, so the
    sign tests ``num > 0`` and ``den2 > 0`` are exact.
    """
    num = n * sxy - sx * sy
    den2 = (n * sxx - sx * sx) * (n * syy - sy * sy)
    return num, den2


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(numerator, denominator)
