"""Packing of documents into training sequences of several context sizes.

Every document is cut into full windows and a rest. Rests are routed to the
smallest context size (tier) that holds them. Windows of the longest tier are
opened by its own rests and their gaps filled from the shorter tiers; what the
gaps leave over fills short windows to the last token, or shares long ones.
Sequences of a tier are dealt out evenly over step groups.

The plan depends only on how many pieces there are of each length, a table of
at most ``window`` rows, so it is made once on the driver for any corpus size.
Pieces find their place in the plan by their position among the pieces of the
same length; no task ever sees a whole length, tier or source.

Null and empty texts hold the end token alone and are packed like others.
"""

from __future__ import annotations

import bisect
import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.texts import read_documents, vocabulary
from gradewise.llm.tokenization import SPLIT_PATTERN, BoundaryCoder, byte_characters
from gradewise.operators.tasks import ship_by_value
from gradewise.sources.sinks import reliable_checkpoint

WINDOW = 1024
TIERS = (1024, 512, 256)
END_TOKEN = 0
TOKENS_PER_STEP = 1 << 19
# Longer texts are encoded between certain cuts: the library gives up on white space of about a million characters.
LONG_TEXT = 500_000

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "task int, nth bigint"
)


def load_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A tiktoken encoding with the vocabulary of a byte-level tokenizer file.

    In these files a token's id is also its merge rank.
    """
    spec = json.loads(tokenizer_json)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(map(byte_of.__getitem__, token)): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )


def cut_documents(docs: DataFrame, window: int, tokenizer_json: str | None = None) -> DataFrame:
    """One row per piece: its ids' place in the document, length and checksum.

    ``task`` and ``nth`` number the pieces of one length inside each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json or vocabulary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, long_texts = load_encoding(shared.value).encode_to_numpy, None
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if len(text or "") > LONG_TEXT:
                    long_texts = long_texts or BoundaryCoder(shared.value)
                    ids = long_texts.encode(text)
                else:
                    ids = encode(text or "", allowed_special="all")
                ids = np.append(ids, END_TOKEN).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    n = len(piece)
                    rows.append((doc_id, start, n, zlib.crc32(piece.tobytes()), len(ids), task, seen[n]))
                    seen[n] += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"]
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(cut, PIECES)


class _Windows:
    """Open windows of one size: how many share each combination of lengths."""

    def __init__(self, size: int):
        self.size = size
        self.open: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        self.gaps: list[int] = []

    def add(self, lengths: tuple[int, ...], count: int) -> None:
        gap = self.size - sum(lengths)
        if gap not in self.open or not self.open[gap]:
            bisect.insort(self.gaps, gap)
        self.open[gap].append((lengths, count))

    def take(self, gap: int, most: int) -> tuple[tuple[int, ...], int]:
        """Up to ``most`` windows of one combination with this gap."""
        lengths, count = self.open[gap].pop()
        if count > most:
            self.open[gap].append((lengths, count - most))
        if not self.open[gap]:
            self.gaps.remove(gap)
        return lengths, min(count, most)

    def place(self, length: int, count: int) -> None:
        """Put pieces into the smallest gaps that hold them, else into new windows."""
        while count:
            at = bisect.bisect_left(self.gaps, length)
            if at == len(self.gaps):
                each = self.size // length
                if count >= each:
                    self.add((length,) * each, count // each)
                    count %= each
                else:
                    self.add((length,) * count, 1)
                    count = 0
                continue
            lengths, n = self.take(self.gaps[at], count)
            self.add((*lengths, length), n)
            count -= n


def plan_sequences(counts: dict[int, int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, tuple[int, ...], int]]:
    """(tier, piece lengths, number of such sequences) that use every piece once.

    ``counts`` tells how many pieces have each length, up to the longest tier.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    window, *shorter = sorted(tiers, reverse=True)
    long = _Windows(window)
    routed = {t: [n for n in left if n <= t and not any(n <= s for s in shorter if s < t)] for t in (window, *shorter)}
    for length in sorted(routed[window], reverse=True):
        long.add((length,), left.pop(length))
    # Gaps that one shorter piece fills to the last token.
    for gap in sorted(long.gaps, reverse=True):
        while left[gap] and long.open[gap] and gap:
            lengths, n = long.take(gap, left[gap])
            long.add((*lengths, gap), n)
            left[gap] -= n
    # The other gaps, longest pieces first; only gaps, no new windows yet.
    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length] and long.gaps and long.gaps[-1] >= length:
            at = bisect.bisect_left(long.gaps, length)
            lengths, n = long.take(long.gaps[at], left[length])
            long.add((*lengths, length), n)
            left[length] -= n
    # Short windows are kept where two pieces or one fill them exactly.
    plan = []
    for tier in shorter:
        for length in sorted((n for n in left if tier // 2 <= n <= tier), reverse=True):
            rest = tier - length
            n = left[length] // 2 if rest == length else min(left[length], left[rest]) if rest else left[length]
            if n:
                plan.append((tier, (length, rest) if rest else (length,), n))
                left[length] -= n
                left[rest] -= n if rest else 0
    for length in sorted((n for n in left if left[n]), reverse=True):
        long.place(length, left[length])
    plan += [(window, lengths, n) for groups in long.open.values() for lengths, n in groups]
    return plan


def pack_documents(
    docs: DataFrame,
    window: int = WINDOW,
    tiers: tuple[int, ...] = TIERS,
    tokenizer_json: str | None = None,
    tokens_per_step: int = TOKENS_PER_STEP,
) -> DataFrame:
    """Every document's pieces with their sequence and offset.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    tier (context size of the sequence) and step_group (sequences of a tier are
    spread evenly over groups of about ``tokens_per_step`` tokens).
    """
    pieces = reliable_checkpoint(cut_documents(docs, window, tokenizer_json))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length: from which position on, which sequence and offset.
    places: dict[int, list[tuple[int, int, int, int, int, int]]] = defaultdict(list)
    used, first = Counter(), 0
    nth_in_tier = Counter()
    for tier, lengths, n in sorted(plan_sequences(counts, tiers)):
        offset = 0
        for length in lengths:
            places[length].append((used[length], first, offset, tier, nth_in_tier[tier]))
            used[length] += n
            offset += length
        first += n
        nth_in_tier[tier] += n
    groups = {t: max(1, -(-n * t // tokens_per_step)) for t, n in nth_in_tier.items()}
    shared = docs.sparkSession.sparkContext.broadcast(
        {length: np.array(rows, dtype=np.int64).T for length, rows in places.items()}
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            position = batch["position"].to_numpy()
            out = np.zeros((4, len(lengths)), dtype=np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                starts, first, offset, tier, nth = shared.value[int(length)]
                at = np.searchsorted(starts, position[own], side="right") - 1
                ahead = position[own] - starts[at]
                group = (nth[at] + ahead) % np.array([groups[t] for t in tier.tolist()])[at]
                out[:, own] = first[at] + ahead, offset[at], tier[at], group
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch(
                [*(batch[c] for c in names), *map(pa.array, out)],
                names=[*names, "sequence_id", "offset", "tier", "step_group"],
            )

    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("before") + F.col("nth")).alias("position"),
    )
    return numbered.mapInArrow(
        place,
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, tier bigint, step_group bigint",
    )


def run_packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_documents(spark, base_dir))


ship_by_value(__name__)
