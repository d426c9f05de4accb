"""Text cleaning and pattern expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """Trimmed and lower-cased, the canonical form of a free-text label."""
    return F.lower(F.trim(_col(c)))


def capitalize(c: str | Column) -> Column:
    """First character upper case and the rest lower case (not per word)."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def extract_pattern(c: str | Column, regex: str, group: int = 1) -> Column:
    """A capture group of a regular expression, NULL when there is no match."""
    return F.nullif(F.regexp_extract(_col(c), regex, group), F.lit(""))


def valid_email(c: str | Column, domain: str) -> Column:
    """An ASCII letter, then letters, digits, ``_``, ``.`` or ``-``, then ``@domain`` exactly.

    The match is case-sensitive and anchored; NULL is never valid.
    """
    pattern = "^[A-Za-z][A-Za-z0-9_.-]*@" + re.escape(domain) + r"\z"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def url_path(c: str | Column) -> Column:
    """A URL up to, not including, its first question mark."""
    return F.substring_index(_col(c), "?", 1)


def street_name(address: str | Column) -> Column:
    """First word of an address, or its second when the first is all digits; lower case."""
    a = _col(address)
    first = F.split_part(a, F.lit(" "), F.lit(1))
    second = F.split_part(a, F.lit(" "), F.lit(2))
    return F.lower(F.when(first.rlike("^[0-9]+$"), second).otherwise(first))
