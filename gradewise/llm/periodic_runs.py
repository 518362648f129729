"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of consecutive words that repeats with a smallest period,
holds at least four periods and six words, and cannot be made longer on either
side. Runs come from generated or badly extracted text; keeping only the first
period of each leaves the rest of the document as it was.

Two places of a text form a maximal pair when the same words follow both, the
words after that differ, and so do the words before. A maximal pair whose common
stretch is at least three times as long as its distance is exactly a run: it
starts at the first place, and nothing has to be extended. The pairs are read
from the suffix array of the words. Its LCP intervals (suffixes that share their
first words) are visited from the deepest to the shallowest; each lists its
places in text order, with the word on the left as their class, and neighbours
of different classes are the maximal pairs. The depths grow by a half at most, so
that for every run one of them lies between two periods and its common stretch;
there the next place of the interval is one smallest period away.

Texts are handled one by one inside a task and nothing is shuffled. Null and
empty texts have no words, no runs and an empty collapsed text. Repeated rows give
repeated results, and further columns are not read. Memory and time grow with the
number of words of the longest text (times its logarithm).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.operators.tasks import ship_by_value

MIN_PERIODS = 4
MIN_WORDS = 6
# Words that stand at the first three periods of any run.
SHARED_WORDS = 4
# Words of a task's texts that are searched together; a longer text is searched alone.
WORDS_TOGETHER = 400_000

RUNS_TYPE = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until no two are equal.

    A rank is the place in the suffix array of the first suffix with this beginning.
    The last code must occur nowhere else.
    """
    n = len(codes)
    rank = np.zeros(n, dtype=np.int64)
    levels: list[np.ndarray] = []
    tied, key, width = np.arange(n), codes.astype(np.int64), 1
    while len(tied):
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        base, index = rank[tied], np.arange(len(tied))
        old_start = np.append(True, base[1:] != base[:-1])
        start = np.append(True, key[1:] != key[:-1])
        place = base + index - np.maximum.accumulate(np.where(old_start, index, 0))
        rank[tied] = np.maximum.accumulate(np.where(start, place, 0))
        levels.append(rank.astype(np.int32))
        tied = tied[~(start & np.append(start[1:], True))]
        key = rank[tied] * n + rank[np.minimum(tied + width, n - 1)]
        width *= 2
    return levels


def shared_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes the suffixes at ``a`` and ``b`` have in common."""
    length = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
    return length


def interval_depths(deepest: int) -> list[int]:
    """4, 6, 8, 12, 16, ... up to ``deepest``, largest first."""
    depths = [d for k in range(2, deepest.bit_length()) for d in (1 << k, 3 << (k - 1)) if d <= deepest]
    return depths[::-1]


def find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period.

    ``codes`` are the words of one or more texts; a code of its own stands before
    the first text and after each.
    """
    levels = prefix_ranks(codes)
    n = len(codes)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[levels[-1]] = np.arange(n)
    near = np.flatnonzero(levels[2][suffixes[1:]] == levels[2][suffixes[:-1]]) + 1 if len(levels) > 2 else np.zeros(0, int)
    lcp = np.zeros(n + 1, dtype=np.int64)
    lcp[near] = shared_length(levels, suffixes[near - 1], suffixes[near])
    found = []
    for depth in interval_depths(int(lcp.max())):
        joined = lcp >= depth
        members = np.flatnonzero(joined[:-1] | joined[1:])
        interval = np.cumsum(~joined[members])
        listed = np.sort(interval * n + suffixes[members])
        close = (np.diff(listed) <= depth // 2) & (listed[1:] // n == listed[:-1] // n)
        first, second = listed[:-1][close] % n, listed[1:][close] % n
        other_class = codes[first - 1] != codes[second - 1]
        found.append(first[other_class] * n + second[other_class])
    # The same run may show at several depths.
    first, second = np.divmod(np.unique(np.concatenate([*found, np.zeros(0, dtype=np.int64)])), n)
    period = second - first
    common = shared_length(levels, first, second)
    kept = (common >= (MIN_PERIODS - 1) * period) & (common + period >= MIN_WORDS)
    return first[kept], (common + period)[kept], period[kept]


def may_hold_runs(codes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Which texts hold some stretch of ``SHARED_WORDS`` words three times or more.

    Every run does. The stretches are compared by a hash, so a text may be named
    without need, but none is missed.
    """
    with np.errstate(over="ignore"):
        mixed = np.zeros(max(0, len(codes) - SHARED_WORDS + 1), dtype=np.uint64)
        for k in range(SHARED_WORDS):
            mixed = (mixed + codes[k : k + len(mixed)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
    room = np.uint64(max(1, int(texts).bit_length()))
    keys = np.sort((owner[: len(mixed)].astype(np.uint64) << (np.uint64(64) - room)) | (mixed >> room))
    again = keys[2:][keys[2:] == keys[:-2]] >> (np.uint64(64) - room)
    return np.unique(again).astype(np.int64)


def code_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes with a code of its own around every text, owner of each code, start of each text)."""
    number = defaultdict(count().__next__)
    parts = [list(map(number.__getitem__, text.split())) for text in texts]
    sizes = np.array([len(p) + 1 for p in parts])
    codes = np.empty(int(sizes.sum()) + 1, dtype=np.int64)
    starts = np.cumsum(sizes) - sizes + 1
    codes[0] = len(number)
    for k, (part, start) in enumerate(zip(parts, starts.tolist())):
        codes[start : start + len(part)] = part
        codes[start + len(part)] = len(number) + 1 + k
    return codes, np.append(0, np.repeat(np.arange(len(texts)), sizes)), starts


def drop_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` but those inside a run after its first period."""
    words = text.split()
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered)


def runs_of_texts(texts: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
    """Runs by the number of their text, for texts that have any; word numbers start at 0."""
    codes, owner, starts = code_words(texts)
    suspects = may_hold_runs(codes, owner, len(texts))
    if not len(suspects):
        return {}
    wanted = np.isin(owner, suspects)
    wanted[0] = True
    owner, shift = owner[wanted], np.flatnonzero(wanted)
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for first, length, period in zip(*(a.tolist() for a in find_runs(codes[wanted]))):
        text = int(owner[first])
        found[text].append((int(shift[first] - starts[text]), length, period))
    return found


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Texts with single blanks between words, some of them at a time."""
    chunk: list[bytes] = []
    words = 0
    for text in texts:
        own = (text or "").encode().split()  # bytes are split at blanks and \t to \r only
        if chunk and words + len(own) > WORDS_TOGETHER:
            yield chunk
            chunk, words = [], 0
        chunk.append(b" ".join(own))
        words += len(own)
    if chunk:
        yield chunk


def runs_column(text: Column) -> Column:
    """Column of ``RUNS_TYPE`` for a text column: number of words, runs by start and period, text without repeats."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            n_words, runs, collapsed = [], [], []
            for chunk in _chunks(batch.to_pylist()):
                found = runs_of_texts(chunk)
                n_words += [words.count(b" ") + 1 if words else 0 for words in chunk]
                runs += [[dict(start=s, length=n, period=p) for s, n, p in found.get(k, ())] for k in range(len(chunk))]
                collapsed += [drop_repeats(words, found[k]) if k in found else words for k, words in enumerate(chunk)]
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["n_words", "runs", "collapsed"],
            )

    return F.arrow_udf(search, RUNS_TYPE).asNondeterministic()(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every document."""
    return docs.select("doc_id", runs_column(docs["text"]).alias("_found")).select("doc_id", "_found.*")


def digest_runs(found: DataFrame) -> DataFrame:
    """One short row per document: its run of most periods and digests of all runs and of the collapsed text.

    The exponent of a run is its length over its period. Of equal exponents, the run
    that starts first counts, then the one of the smaller period. Without a run, the
    columns of the best run are null.
    """

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", "n_words", "collapsed", "runs", F.aggregate("runs", none, better).alias("best"),
        F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).alias("lines"),
    ).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


ship_by_value(__name__)
