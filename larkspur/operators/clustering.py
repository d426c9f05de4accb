"""Ordering rows along a Z-order curve, so that files are narrow in several columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 10
KEY = "__z"


def _as_number(df: DataFrame, column: str) -> Column:
    """A number that never falls where the column rises: times by microsecond, texts by their first six bytes."""
    kind, c = dict(df.dtypes)[column], F.col(column)
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.substring(c.cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
    if kind.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if kind == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def _range_number(value: Column, borders: list[float]) -> Column:
    """How many of the ``2 ** BITS - 1`` ascending borders are at or below the value, by binary search; 0 for NULL."""
    held = F.array(*[F.lit(float(b)) for b in borders])
    jumps = F.array(*[F.lit(1 << k) for k in reversed(range(BITS))])
    found = F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(F.get(held, at + jump - 1) <= value, at + jump).otherwise(at))
    return F.when(value.isNull(), 0).otherwise(found)


def with_z_order(df: DataFrame, columns: Sequence[str], out: str = KEY) -> DataFrame:
    """Add each row's place on the Z-order curve of ``columns`` as ``out``.

    Every column is cut into ranges of about equal row counts, by approximate
    quantiles from one pass over the data; the bits of the range numbers are
    interleaved. Six columns at most fit.
    """
    if not 1 <= len(columns) <= 6:
        raise ValueError("Z-order takes one to six columns")
    shares = [k / 2**BITS for k in range(1, 2**BITS)]
    numbers = [_as_number(df, c) for c in columns]
    borders = df.select(*[F.percentile_approx(n, shares, 10 * 2**BITS) for n in numbers]).first()
    place = F.lit(0).cast("long")
    for j, (number, cuts) in enumerate(zip(numbers, borders)):
        if cuts is not None:
            found = _range_number(number, cuts).cast("long")
            for bit in range(BITS):
                place = place.bitwiseOR(F.shiftleft(F.shiftright(found, bit).bitwiseAND(1), bit * len(columns) + len(columns) - 1 - j))
    return df.withColumn(out, place)
