"""Secrets in texts: fixed patterns, and a small network that reads characters in context.

Three patterns name certain findings: a value assigned to a password-like name
(``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``). Every other run of key-like characters that holds a digit or a capital
inside a word is a candidate. A convolutional network scores each candidate and
each finding together with the characters around it; candidates that reach the
threshold are added as findings of the kind ``learned``. Findings of the patterns
always stay, whatever their score.

The network slides filters over the characters, keeps the strongest answer of each
filter wherever it occurs, and weighs these answers. A character inside the
candidate counts as another one than the same character beside it. It is fitted to
labelled findings, and its output is turned into a probability on findings kept
apart from the fit. There, too, each form of candidate gets the highest threshold
that still finds the wanted share of its secrets.

Null and empty texts have no findings. Places count code points, ends are
exclusive. Texts and candidates of any length are read whole, in bounded memory.
Repeated rows give repeated results; further columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.compression_quality import fit_curve, probability
from gradewise.operators.tasks import ship_by_value

# Kinds in the order in which findings of one place are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_=.~-]{12,}")
TELLING = re.compile(r"[0-9]|[a-z][A-Z]")

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8
FILTERS, FILTER_WIDTH = 32, 6
# ASCII characters and one more for all others, beside and inside the candidate, then padding.
CHARACTERS = 129
PADDING = 2 * CHARACTERS
# Characters that the filters slide over at a time.
BLOCK = 1 << 16

SAMPLE = 12_000
FOUND_SHARE = 0.95
EPOCHS = 12
SEED = 11


class Candidate(NamedTuple):
    kind: str | None
    start: int
    end: int
    value_start: int


class SecretNetwork(NamedTuple):
    filters: np.ndarray  # width x characters x filters
    bias: np.ndarray
    weights: np.ndarray  # one per filter, then the constant
    curve: tuple[float, ...]
    thresholds: tuple[float, ...]  # by the candidate's form


def candidates_of(text: str) -> list[Candidate]:
    """Findings of the patterns, then all other key-like runs, which have no kind."""
    found = [Candidate("assign", m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [Candidate("access", *m.span(), m.start()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [Candidate("hex", *m.span(), m.start()) for m in HEXADECIMAL.finditer(text)]
    found.sort(key=lambda c: (c.start, KINDS.index(c.kind)))
    others, ends, at = [], 0, 0
    for m in KEY_LIKE.finditer(text):
        while at < len(found) and found[at].start < m.end():
            ends = max(ends, found[at].end)
            at += 1
        if ends <= m.start() and TELLING.search(m[0]):
            others.append(Candidate(None, *m.span(), m.start()))
    return found + others


def form_of(value: str) -> int:
    """0: digits and letters of one case; 1: of both cases; 2: with other characters."""
    if not value.isalnum():
        return 2
    return int(value != value.lower() and value != value.upper())


def character_codes(before: str, value: str, after: str) -> np.ndarray:
    codes = np.frombuffer((before + value + after).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.minimum(codes, CHARACTERS - 1).astype(np.int32)
    codes[len(before) : len(before) + len(value)] += CHARACTERS
    return codes


def lay_out(windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows in one row, with padding after each, and where each starts."""
    gap = np.full(FILTER_WIDTH - 1, PADDING, dtype=np.int32)
    starts = np.cumsum([0, *(len(w) + len(gap) for w in windows)])
    return np.concatenate([part for w in windows for part in (w, gap)]), starts[:-1]


def slide(network: SecretNetwork, codes: np.ndarray) -> np.ndarray:
    """Answers of all filters at every place where they fit; none that begin between two windows count."""
    places = len(codes) - FILTER_WIDTH + 1
    answers = sum(network.filters[j][codes[j : j + places]] for j in range(FILTER_WIDTH)) + network.bias
    answers[codes[:places] == PADDING] = -1
    return answers


def strongest(network: SecretNetwork, windows: list[np.ndarray]) -> np.ndarray:
    """The strongest answer of every filter in each window, at least 0."""
    best = np.zeros((len(windows), FILTERS), dtype=np.float32)
    if not windows:
        return best
    codes, starts = lay_out(windows)
    for first in range(0, len(codes) - FILTER_WIDTH + 1, BLOCK):
        answers = slide(network, codes[first : first + BLOCK + FILTER_WIDTH - 1])
        inside = np.arange(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, first + len(answers)))
        peaks = np.maximum.reduceat(answers, np.maximum(starts[inside] - first, 0))
        best[inside] = np.maximum(best[inside], peaks)
    return best


def margins(network: SecretNetwork, windows: list[np.ndarray]) -> np.ndarray:
    return strongest(network, windows) @ network.weights[:-1] + network.weights[-1]


def fit_filters(windows: list[np.ndarray], secret: np.ndarray) -> SecretNetwork:
    """Adam over mini-batches on the logistic loss; only the places of the strongest answers learn."""
    rng = np.random.default_rng(SEED)
    shapes = ((FILTER_WIDTH, PADDING + 1, FILTERS), (FILTERS,), (FILTERS + 1,))
    params = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    slopes, squares = ([np.zeros_like(p) for p in params] for _ in range(2))
    step, columns = 0, np.arange(FILTERS)
    weight = np.where(secret, 0.5 / secret.mean(), 0.5 / (1 - secret.mean()))
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            network = SecretNetwork(*params, (), ())
            codes, starts = lay_out([windows[i] for i in rows])
            answers = slide(network, codes)
            peaks = np.maximum.reduceat(answers, starts)
            owner = np.searchsorted(starts, np.arange(len(answers)), "right") - 1
            place = np.zeros(peaks.shape, dtype=np.int64)
            at, column = np.nonzero(answers == peaks[owner])
            place[owner[at], column] = at
            active = np.maximum(peaks, 0)
            margin = active @ params[2][:-1] + params[2][-1]
            error = (weight[rows] * (probability(margin[:, None], (0.0, 1.0)) - secret[rows]) / len(rows)).astype(np.float32)
            back = error[:, None] * params[2][:-1] * (peaks > 0)
            grads = [np.zeros_like(params[0]), back.sum(0), np.append(error @ active, error.sum())]
            for j in range(FILTER_WIDTH):
                np.add.at(grads[0][j], (codes[place + j], columns), back)
            step += 1
            for p, g, slope, square in zip(params, grads, slopes, squares):
                slope += 0.1 * (g - slope)
                square += 0.001 * (g * g - square)
                p -= 0.01 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return SecretNetwork(*params, (), ())


def fit_secret_network(findings: DataFrame, sample: int = SAMPLE, found_share: float = FOUND_SHARE) -> SecretNetwork:
    """Fit the network to labelled findings (before, value, after, secret).

    At most ``sample`` of them are used, chosen by a hash of their characters. Two
    thirds fit the filters; on the others, each form of candidate gets the highest
    threshold that finds ``found_share`` of its secrets. Without findings of both
    labels nothing is ever added to the patterns' findings.
    """
    whole = findings.where("value IS NOT NULL AND secret IS NOT NULL").select(
        F.coalesce(F.right("before", F.lit(CONTEXT_BEFORE)), F.lit("")).alias("before"),
        "value",
        F.coalesce(F.left("after", F.lit(CONTEXT_AFTER)), F.lit("")).alias("after"),
        "secret",
    )
    rows = whole.orderBy(F.xxhash64("before", "value", "after"), "before", "value", "after", "secret").limit(sample).collect()
    secret = np.array([r.secret for r in rows], dtype=bool)
    windows = [character_codes(r.before, r.value, r.after) for r in rows]
    held = np.arange(len(rows)) % 3 == 2
    if any(part.all() or not part.any() for part in (secret[held], secret[~held])):
        nothing = [np.zeros(s, dtype=np.float32) for s in ((FILTER_WIDTH, PADDING + 1, FILTERS), FILTERS, FILTERS + 1)]
        return SecretNetwork(*nothing, (0.0, 0.0), (2.0,) * 3)
    network = fit_filters([w for w, h in zip(windows, held) if not h], secret[~held])
    margin = margins(network, [w for w, h in zip(windows, held) if h])[:, None]
    curve = fit_curve(margin, secret[held], float(secret.mean()))
    scores = probability(margin, curve)
    forms = np.array([form_of(r.value) for r, h in zip(rows, held) if h])
    thresholds = []
    for form in range(3):
        own = secret[held] & (forms == form)
        found = np.sort(scores[own if own.any() else secret[held]])
        thresholds.append(float(found[int((1 - found_share) * len(found))]))
    return network._replace(curve=curve, thresholds=tuple(thresholds))


FINDING_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def findings_column(spark: SparkSession, text: Column, network: SecretNetwork) -> Column:
    """Column of ``FINDING_TYPE`` with all findings of a text column, by start, then kind."""
    shared = spark.sparkContext.broadcast(network)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = shared.value
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            found = [(i, c) for i, text in enumerate(texts) for c in candidates_of(text)]
            windows = [
                character_codes(
                    texts[i][max(0, c.value_start - CONTEXT_BEFORE) : c.value_start],
                    texts[i][c.value_start : c.end],
                    texts[i][c.end : c.end + CONTEXT_AFTER],
                )
                for i, c in found
            ]
            scores = probability(margins(network, windows)[:, None], network.curve).tolist()
            kept: list[list[dict]] = [[] for _ in texts]
            for (i, c), score in zip(found, scores):
                if c.kind or score >= network.thresholds[form_of(texts[i][c.value_start : c.end])]:
                    kept[i].append({"kind": c.kind or "learned", "start": c.start, "end": c.end, "score": score})
            for row in kept:
                row.sort(key=lambda f: (f["start"], KINDS.index(f["kind"])))
            yield pa.array(kept, kind)

    return F.arrow_udf(search, FINDING_TYPE).asNondeterministic()(text)


def scan_secrets(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """(doc_id, findings) of every document."""
    return docs.select("doc_id", findings_column(docs.sparkSession, docs["text"], network).alias("findings"))


def list_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, before, value, after) of every finding and candidate, to be labelled."""

    @F.arrow_udf("array<struct<kind: string, before: string, value: string, after: string>>")
    def listed(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in ("kind", "before", "value", "after")]))
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            rows.append([
                {
                    "kind": c.kind,
                    "before": text[max(0, c.value_start - CONTEXT_BEFORE) : c.value_start],
                    "value": text[c.value_start : c.end],
                    "after": text[c.end : c.end + CONTEXT_AFTER],
                }
                for c in candidates_of(text)
            ])
        return pa.array(rows, kind)

    return docs.select("doc_id", F.inline(listed("text")))


def digest_findings(scanned: DataFrame) -> DataFrame:
    """Per document: findings by pattern, a digest of their places, and all findings as text."""

    def written(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    patterns = F.filter("findings", lambda f: f["kind"] != "learned")
    return scanned.select(
        "doc_id", *map(number_of, KINDS[:3]), F.sha2(written(patterns), 256).alias("base_sha256"), written(F.col("findings")).alias("spans")
    )


ship_by_value(__name__)
