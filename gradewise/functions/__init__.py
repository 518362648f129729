"""Column expressions: grade scoring, typed text readings, vector algebra."""

from gradewise.functions.grades import (
    INGEST_CODES,
    NUMERIC_PATTERN,
    REQUEST_CODES,
    clip_score,
    ingest_score,
    request_score,
    score_grade,
)
from gradewise.functions.typed import int_text, long_text, whole_number_text

__all__ = [
    "INGEST_CODES",
    "NUMERIC_PATTERN",
    "REQUEST_CODES",
    "clip_score",
    "ingest_score",
    "request_score",
    "score_grade",
    "int_text",
    "long_text",
    "whole_number_text",
]
