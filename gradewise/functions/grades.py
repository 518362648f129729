"""Grade text to score, as native column expressions.

Two rules turn the grade text of an export or a request into a score 0..10:

* INGEST (registrar exports): absence codes count as 0; a number is its value,
  except that values above 10 count as 0; anything else is unscorable (null).
* REQUEST (grades typed by a student): INGEST plus the pass/fail codes.

Numbers must match ``NUMERIC_PATTERN`` after trimming, so Spark's lenient
casts ('5f', '0x1p3', 'nan', 'inf') and decimal commas are unscorable, the
same in every engine. Codes are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific number, optional sign; the whole trimmed text.
NUMERIC_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Letter codes and the score they count as, for registrar exports.
INGEST_CODES: Mapping[str, float] = {"CT": 0.0, "VT": 0.0, "KD": 0.0, "RT": 0.0}

# Letter codes for typed request grades: the ingest codes plus fail 'CD' and pass 'D'.
REQUEST_CODES: Mapping[str, float] = {
    "CT": 0.0,
    "VT": 0.0,
    "KD": 0.0,
    "RT": 0.0,
    "CD": 0.0,
    "D": 10.0,
}

MAX_SCORE = 10.0


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(text: Column | str) -> Column:
    """Trimmed text parsed as double when it matches NUMERIC_PATTERN, else null."""
    t = F.trim(_as_column(text))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))


def score_grade(text: Column | str, codes: Mapping[str, float] = INGEST_CODES) -> Column:
    """Score of a grade text under a code table; null when unscorable."""
    t = F.trim(_as_column(text))
    value = numeric_text(t)
    expr = None
    for code, score in codes.items():
        cond = t == F.lit(code)
        expr = F.when(cond, F.lit(float(score))) if expr is None else expr.when(cond, F.lit(float(score)))
    numeric = F.when(value > MAX_SCORE, F.lit(0.0)).otherwise(value)
    if expr is None:
        return numeric
    return expr.otherwise(numeric)


def ingest_score(text: Column | str) -> Column:
    return score_grade(text, INGEST_CODES)


def request_score(text: Column | str) -> Column:
    return score_grade(text, REQUEST_CODES)


def is_zero_code(text: Column | str, codes: Mapping[str, float] = INGEST_CODES) -> Column:
    zero = [c for c, s in codes.items() if s == 0.0]
    return F.trim(_as_column(text)).isin(zero)


def clip_score(c: Column | str, low: float = 0.0, high: float = MAX_SCORE) -> Column:
    """Clamp into [low, high]; null stays null."""
    c = _as_column(c)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
