"""Content and boilerplate lines, told apart by a linear-chain random field.

Each line with a word gets a score from how it looks (symbols, repeated words,
capitals, word lengths) and each pair of neighbours a score for staying with or
changing the label. Viterbi decoding finds the best labelling of all lines of a
text; the share of words in content lines decides whether a document is kept.

Before that, plain counts reject texts that are too short or mostly made of
repeated three-word windows. Null and empty texts have no words: all counts are
0 and the document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.labels import labelled_sample
from gradewise.llm.texts import WORD, read_documents
from gradewise.operators.tasks import ship_by_value

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

SAMPLE_PER_CLASS = 1_000
TRAINING_LINES = 64  # longer texts are fitted as several chains of so many lines

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, boilerplate_lines array<int>"
)


class LineField(NamedTuple):
    """Weights of the random field; positive line scores speak for boilerplate."""

    line: tuple[float, ...]
    change: tuple[tuple[float, float], tuple[float, float]]


def describe_line(line: str, words: list[str]) -> tuple[float, ...]:
    """What the field sees of one line; every value lies in a fixed range."""
    n = len(words)
    symbols = sum(map(line.count, SYMBOLS))
    return (
        1.0,
        min(symbols / n, 1.0),
        min(line.count("!") / n, 1.0),
        1.0 - len(set(words)) / n,
        sum(map(str.isupper, words)) / n,
        min(len(line) / n, 20.0) / 20.0,
        min(n, 20) / 20.0,
    )


def count_repeated_words(words: list[str]) -> int:
    """Words in three-word windows that the text holds twice or more."""
    if len(words) < 4:
        return 0
    codes: dict[str, int] = {}
    a = np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.int64)
    pairs = a[:-1] * len(codes) + a[1:]
    if len(codes) > 1 << 20:  # three codes would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
    _, window, times = np.unique(pairs[:-1] * len(codes) + a[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(a), dtype=bool)
    for shift in range(3):
        covered[shift : len(a) - 2 + shift] |= again
    return int(covered.sum())


def best_labels(scores: list[float], change: tuple[tuple[float, float], tuple[float, float]]) -> list[int]:
    """Viterbi decoding: 1 marks boilerplate, 0 content."""
    (stay_0, to_1), (to_0, stay_1) = change
    content, boilerplate = 0.0, scores[0]
    came: list[tuple[int, int]] = []
    for score in scores[1:]:
        from_0 = content + stay_0 >= boilerplate + to_0
        from_1 = content + to_1 >= boilerplate + stay_1
        came.append((0 if from_0 else 1, 0 if from_1 else 1))
        content, boilerplate = (
            content + stay_0 if from_0 else boilerplate + to_0,
            (content + to_1 if from_1 else boilerplate + stay_1) + score,
        )
    labels = [int(boilerplate > content)]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return labels[::-1]


def measure_text(text: str | None, field: LineField) -> tuple:
    """The values of ``MEASURES`` for one whole text."""
    text = text or ""
    words: list[str] = []
    chain: list[tuple[int, int, float]] = []
    seen: set[str] = set()
    repeated_lines = 0
    for number, line in enumerate(text.split("\n")):
        own = WORD.findall(line)
        if not own:
            continue
        words += own
        repeated_lines += line in seen
        seen.add(line)
        score = sum(w * x for w, x in zip(field.line, describe_line(line, own)))
        chain.append((number, len(own), score))
    labels = best_labels([c[2] for c in chain], field.change) if chain else []
    content = sum(n for (_, n, _), label in zip(chain, labels) if not label)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines,
        count_repeated_words(words),
        content / len(words) if words else 0.0,
        [number for (number, _, _), label in zip(chain, labels) if label],
    )


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_field(chains: list[np.ndarray], junk: np.ndarray, steps: int = 150) -> LineField:
    """Fit the field to chains of line descriptions from good and junk documents.

    Lines of good documents are content. A junk document also holds ordinary
    lines, so a logistic model of single lines first decides which of its lines
    are boilerplate; the field is then fitted to these labels by gradient steps
    on the chains' likelihood.
    """
    width = len(describe_line("a", ["a"]))
    if not chains or junk.all() or not junk.any():
        return LineField((0.0,) * width, ((0.0, 0.0), (0.0, 0.0)))
    length = max(map(len, chains))
    x = np.zeros((len(chains), length, width))
    real = np.zeros((len(chains), length), dtype=bool)
    for i, chain in enumerate(chains):
        x[i, : len(chain)] = chain
        real[i, : len(chain)] = True
    flat, from_junk = x[real], np.broadcast_to(junk[:, None], real.shape)[real]
    w = np.zeros(width)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(flat @ w, -30, 30)))
        curve = (flat * (p * (1 - p))[:, None]).T @ flat + 1e-2 * np.eye(width)
        w -= np.linalg.solve(curve, flat.T @ (p - from_junk) + 1e-2 * w)
    y = (x @ w > 0) & junk[:, None] & real

    both = real[:, 1:]
    pair = y[:, :-1] * 2 + y[:, 1:]
    seen_pairs = np.array([(pair[both] == k).sum() for k in range(4)], dtype=float).reshape(2, 2)
    seen_lines = x[y].sum(0)
    theta = np.concatenate([w, np.zeros(4)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        change = theta[width:].reshape(2, 2)
        emit = np.stack([np.zeros(real.shape), x @ theta[:width]], axis=2) * real[:, :, None]
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, length):
            nxt = _log_sum(forward[:, t - 1, :, None] + change, 1) + emit[:, t]
            forward[:, t] = np.where(real[:, t, None], nxt, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            prev = _log_sum(change + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], prev, 0.0)
        total = _log_sum(forward[:, -1], 1)
        marginal = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * real
        joint = forward[:, :-1, :, None] + change + (emit[:, 1:] + backward[:, 1:])[:, :, None, :]
        pairs = np.exp(joint - total[:, None, None, None])[both].sum(0)
        slope = np.concatenate([np.einsum("it,itk->k", marginal, x) - seen_lines, (pairs - seen_pairs).ravel()])
        slope = slope / real.sum() + 1e-5 * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    change = theta[width:].reshape(2, 2).tolist()
    return LineField(tuple(theta[:width].tolist()), (tuple(change[0]), tuple(change[1])))


def fit_line_field(spark: SparkSession, base_dir: str, per_class: int = SAMPLE_PER_CLASS) -> LineField:
    """Fit the field on at most ``per_class`` good and as many bad labelled documents.

    All lines of these documents are used.
    """

    def describe(texts: pa.Array) -> pa.Array:
        lines = ([(line, own) for line in text.split("\n") if (own := WORD.findall(line))] for text in texts.to_pylist())
        return pa.array([[v for line in own for v in describe_line(*line)] for own in lines], pa.list_(pa.float64()))

    values = F.arrow_udf(describe, "array<double>")("text").alias("lines")
    rows = labelled_sample(spark, base_dir, per_class).select("doc_id", "quality", values).collect()
    rows = sorted((r for r in rows if r.lines), key=lambda r: r.doc_id)
    width = len(describe_line("a", ["a"]))
    chains, junk = [], []
    for r in rows:
        lines = np.array(r.lines).reshape(-1, width)
        parts = np.split(lines, range(TRAINING_LINES, len(lines), TRAINING_LINES))
        chains += parts
        junk += [r.quality == 0] * len(parts)
    return fit_field(chains, np.array(junk, dtype=bool))


def measure_column(spark: SparkSession, text: Column, field: LineField) -> Column:
    """Column of a struct with the values of ``MEASURES`` for a text column."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = [pa.int64()] * 5 + [pa.float64(), pa.list_(pa.int32())]
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in batches:
            columns = list(zip(*(measure_text(t, field) for t in batch.to_pylist()))) or [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = "struct<" + ", ".join(part.replace(" ", ": ", 1) for part in MEASURES.split(", ")) + ">"
    return F.arrow_udf(measure, kind).asNondeterministic()(text)


def base_failed(m: str) -> Column:
    """Too few words, or too many of them in repeated windows."""
    words, repeated = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def keep_content_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The documents, all columns kept, that pass the counts and are mostly content."""
    measured = docs.withColumn("_line_measures", measure_column(docs.sparkSession, docs["text"], field))
    kept = ~base_failed("_line_measures") & (F.col("_line_measures.content_share") >= MIN_CONTENT_SHARE)
    return measured.where(kept).drop("_line_measures")


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, boilerplate lines and verdict of every document."""
    docs = read_documents(spark, base_dir)
    field = fit_line_field(spark, base_dir)
    measured = docs.select("doc_id", measure_column(spark, docs["text"], field).alias("m"))
    failed = base_failed("m")
    return measured.select(
        "doc_id",
        *(f"m.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (F.col("m.content_share") >= MIN_CONTENT_SHARE)).alias("kept"),
        "m.content_share",
        "m.boilerplate_lines",
    )


ship_by_value(__name__)
