"""Typed readings of text cells (years, terms, credits, ids) that never fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewise.functions.grades import NUMERIC_PATTERN


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """Trimmed text as a 32-bit integer, else null ('2021-2022' gives null)."""
    return F.trim(_as_column(c)).try_cast("int")


def long_text(c: Column | str) -> Column:
    """Trimmed text as a 64-bit integer, else null."""
    return F.trim(_as_column(c)).try_cast("bigint")


def whole_number_text(c: Column | str) -> Column:
    """Trimmed numeric text kept when whole: '3', '3.0', ' 3' give 3; '3.5' gives null."""
    t = F.trim(_as_column(c))
    d = F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))
    return F.when(d == F.floor(d), d.try_cast("int"))
