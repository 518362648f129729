"""Join helpers: expansion of a programme scope into join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scope_keys(
    faculty: Column | str,
    track: Column | str,
    subtrack: Column | str,
    general: str = "ALL",
) -> tuple[Column, Column]:
    """Exploded (faculty, track) keys a programme scope matches.

    A scope covers curriculum rows whose faculty is the person's faculty or
    ``general`` and whose track is the person's track, subtrack or
    ``general``. Null codes match nothing; repeated codes are folded so a
    curriculum row is matched once.
    """
    f = F.col(faculty) if isinstance(faculty, str) else faculty
    t = F.col(track) if isinstance(track, str) else track
    s = F.col(subtrack) if isinstance(subtrack, str) else subtrack
    faculties = F.array_distinct(F.array_compact(F.array(f, F.lit(general))))
    tracks = F.array_distinct(F.array_compact(F.array(t, s, F.lit(general))))
    return F.explode(faculties), F.explode(tracks)
