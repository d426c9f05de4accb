"""Column helpers: ratios, list splitting, packing and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0, digits: int = 2) -> Column:
    """``num / den * scale`` rounded, NULL when the denominator is 0 or NULL."""
    return F.round(F.try_divide(_col(num).cast("double") * scale, _col(den).cast("double")), digits)


def explode_list(df: DataFrame, column: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """One row per trimmed, non-empty entry of a delimited list; repeated entries are kept."""
    out = out or column
    parts = F.explode(F.split(_col(column), F.lit(sep), -1)).alias("__part")
    exploded = df.select("*", parts).withColumn("__part", F.trim("__part")).filter(F.col("__part") != "")
    return exploded.drop(column).withColumnRenamed("__part", out)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs column by column with a literal or, given a Column, another column's value."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in defaults.items()}
    )


def pack_columns(columns: Sequence[str], kind: str = "json") -> Column:
    """Columns packed as a struct, a string map or JSON text (for audit rows)."""
    s = F.struct(*[F.col(c) for c in columns])
    if kind == "struct":
        return s
    if kind == "map":
        return F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
    return F.to_json(s)


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 fingerprint of the listed columns that tells NULL from the empty string.

    Each value is written with a presence marker and its length before the
    text, so neither NULLs nor separators inside values can make two
    different rows hash alike.
    """
    parts = []
    for c in columns:
        v = F.col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def conform_schema(df: DataFrame, core: dict[str, str]) -> DataFrame:
    """Core columns cast to their types (unparseable values become NULL, absent ones are added as NULL),
    followed by every other column unchanged, in one projection."""
    present = set(df.columns)
    typed = [
        (F.col(c).try_cast(t) if c in present else F.lit(None).cast(t)).alias(c) for c, t in core.items()
    ]
    extras = [F.col(c) for c in df.columns if c not in core]
    return df.select(*typed, *extras)
