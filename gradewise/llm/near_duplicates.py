"""Groups of near-identical documents, from sketches and exact confirmation.

A document is the set of its word shingles (runs of ``words`` words, lower
case). Documents with equal sets form one class, and only one of each class is
compared further.

Sketch: in every round all shingles are thrown into the sketch's bins by a new
hash, and a bin keeps the smallest value of the first round that reaches it;
from a certain round on, all shingles go to one given bin, so that every bin is
filled whatever the size of the set. Two sets agree in a bin with a probability
equal to their similarity, with the spread of independent samples.

Candidates: bins are joined to bands, and documents with an equal band meet in
a bucket. Instead of comparing all pairs of a bucket, each member is compared
exactly with one centre. Distances obey the triangle rule, so members that are
far from the centre can only be linked with others that are not close to it;
they go on to the next round with a new centre, and members near a centre form
a neighbourhood. Members of a neighbourhood that no link has joined yet are
compared with the rest of it in blocks, as matrix products inside a task.

Null texts and texts without words have empty sets and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.components import connected_components
from gradewise.llm.texts import read_documents
from gradewise.operators.tasks import ship_by_value
from gradewise.sources.sinks import reliable_checkpoint

WORDS_PER_SHINGLE = 5
PERCENT = 80
REMEMBERED = 250_000  # word hashes per task
BINS = 300
BINS_PER_BAND = 6
NEAR = 0.3  # members at least this similar to a centre form its neighbourhood
ROUNDS = 2
BLOCK = 1_024  # documents compared with as many others in one task
COLUMNS = 4_096  # shingles of a block handled in one matrix product

MIX = np.uint64(0x9E3779B97F4A7C15)
SECOND_MIX = np.uint64(0xBF58476D1CE4E5B9)


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * SECOND_MIX
    x = (x ^ (x >> np.uint64(27))) * MIX
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hash of each word, computed once per task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text.

    Bytes are lower-cased and split as ASCII, which leaves other letters alone.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
    size = min(words, len(own))
    total = np.full(len(own) - size + 1, size, np.uint64)
    for i in range(size):
        total = scramble(total * MIX + codes[i : len(codes) - size + 1 + i])
    return np.unique(total)


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The bins of a non-empty set, each holding (round, hash) as one number."""
    kept = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    low, at_once = np.uint64(0xFFFFFFFF), max(1, 2 * bins // len(shingles))
    first = 0
    while first < 2 * bins:
        rounds = np.arange(first, min(first + at_once, 2 * bins), dtype=np.uint64)[:, None]
        h = scramble(shingles[None, :] + (rounds + np.uint64(1)) * MIX)
        place = np.where(rounds < bins, (h >> np.uint64(32)) % np.uint64(bins), rounds % np.uint64(bins))
        np.minimum.at(kept, place.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (h & low)).ravel())
        first += at_once
        if kept.max() != np.iinfo(np.uint64).max:
            break
    return kept


def band_keys(kept: np.ndarray, rows: int = BINS_PER_BAND) -> np.ndarray:
    """One number per band; equal numbers mean equal bins in the same band."""
    bands = kept.reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = scramble(keys * MIX + column)
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch[1].to_pylist():
                own = shingle_set(text, words, hashes)
                sizes.append(len(own))
                keys.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                bands.append(band_keys(sketch(own)) if len(own) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            flat = np.concatenate([*bands, np.zeros(0, np.int64)])
            yield pa.record_batch(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(
        measure, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"
    )


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) with the whole set as bytes."""

    def collect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            yield pa.array([shingle_set(t, words, hashes).tobytes() for t in batch.to_pylist()], pa.binary())

    return docs.select("doc_id", F.arrow_udf(collect, "binary").asNondeterministic()("text").alias("shingles"))


@F.arrow_udf(T.DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Shared shingles over all shingles of two sets."""
    out = []
    for a, b in zip(left, right):
        a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
        both = np.intersect1d(a, b, assume_unique=True).size
        out.append(both / (len(a) + len(b) - both))
    return pa.array(out, pa.float64())


def compare_with_centres(members: DataFrame, sets: DataFrame, closest: float) -> DataFrame:
    """(centre, doc_id, similarity) of documents that belong to one neighbourhood.

    ``members`` has the rows (bucket, doc_id). Each round compares every member
    with its bucket's smallest document; those at least ``NEAR`` similar are its
    neighbours. A member with similarity below ``closest`` stays for the next
    round, the others are done: whatever they can be linked with is in the same
    neighbourhood. Members left after the last round become neighbours of their
    bucket's centre without a similarity, so that none is lost.
    """
    near = None
    for last in (False,) * (ROUNDS - 1) + (True,):
        centres = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("n"))
        pairs = reliable_checkpoint(
            members.join(centres.where("n > 1").drop("n"), "bucket").where("doc_id <> centre")
        )
        asked = pairs.select("doc_id", "centre").distinct().join(sets, "doc_id")
        other = sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("others"))
        found = reliable_checkpoint(
            asked.join(other, "centre").select("centre", "doc_id", similarity("shingles", "others").alias("similarity"))
        )
        near = found if near is None else near.unionAll(found)
        if not last:
            near = near.where(f"similarity >= {NEAR}")
            done = found.where(f"similarity >= {closest}").select("centre", "doc_id")
            members = pairs.join(done, ["centre", "doc_id"], "left_anti").select("bucket", "doc_id")
    return near


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every set on the left with every set on the right."""
    total = np.zeros((len(left), len(right)), np.float32)
    values = np.concatenate([*left, *right])
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    for first in range(0, int(column[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        total += block[: len(left)] @ block[len(left) :].T
    return total


def compare_neighbourhoods(near: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) inside neighbourhoods between joined parts.

    ``parts`` has the part of every document that a link has joined (node,
    component); any other document is a part of its own. The largest part of a
    neighbourhood is not compared with itself; all other documents are compared
    with the whole neighbourhood, in blocks.
    """
    part_of = lambda column, name: parts.select(F.col("node").alias(column), F.col("component").alias(name))
    apart = near.join(part_of("centre", "a"), "centre", "left").join(part_of("doc_id", "b"), "doc_id", "left")
    apart = apart.select(F.coalesce("a", "centre").alias("a"), F.coalesce("b", "doc_id").alias("b")).where("a <> b")
    areas = connected_components(apart).select(F.col("node").alias("part"), F.col("component").alias("area"))
    nodes = near.select(F.explode(F.array("centre", "doc_id")).alias("node")).distinct()
    placed = nodes.join(part_of("node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node")).join(areas, "part")
    by_part = placed.groupBy("area", "part").agg(F.count(F.lit(1)).alias("n"))
    whole = by_part.groupBy("area").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("parts")
    )
    # Two documents have been compared already.
    open_areas = whole.where("parts > 1 AND size > 2")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    located = reliable_checkpoint(
        placed.join(open_areas, "area").select(
            "area", F.col("node").alias("doc_id"), "part", (F.col("part") != F.col("main")).alias("loose"),
            blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"),
        )
    ).join(sets, "doc_id")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = located.where("loose").select("area", F.col("block").alias("i"), every.alias("j"), "part", "shingles")
    right = located.select("area", every.alias("i"), F.col("block").alias("j"), "part", "shingles")
    # New column identities, so that the two sides of the same rows can be told apart.
    right = right.select(*(F.col(c).alias(c) for c in right.columns))

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            sets_of = lambda t: [np.frombuffer(x.as_buffer(), np.uint64) for x in t["shingles"]]
            a, b = sets_of(own), sets_of(others)
            own_parts, other_parts = own["part"].to_numpy(), others["part"].to_numpy()
            both = shared_shingles(a, b).astype(np.float64)
            union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :] - both
            links = (100 * both >= percent * union) & (own_parts[:, None] != other_parts[None, :])
            for i in np.flatnonzero(links.any(axis=1)):
                found += [(own_parts[i], other) for other in np.unique(other_parts[links[i]])]
        columns = list(zip(*found)) or [[], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    unit = ["area", "i", "j"]
    return left.groupBy(*unit).cogroup(right.groupBy(*unit)).applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS_PER_SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest document that can be reached over links,
    pairs with at least ``percent`` of their shingles in common.
    """
    sketched = reliable_checkpoint(sketch_documents(docs, words))
    classes = reliable_checkpoint(
        sketched.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    )
    firsts = sketched.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = firsts.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = reliable_checkpoint(members.join(shared, "bucket"))
    involved = members.select("doc_id").distinct()
    sets = reliable_checkpoint(
        shingle_sets(docs.select(docs["doc_id"].cast("bigint"), docs["text"]).join(involved, "doc_id", "left_semi"), words)
    )
    near = compare_with_centres(members, sets, closest=NEAR + 1 - percent / 100)
    plain = sketched.join(classes, "set_key", "left").select("doc_id", "n_shingles", "first_id")
    if near is None:
        return plain.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
    links = near.where(F.col("similarity") >= percent / 100).select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    parts = connected_components(links)
    groups = connected_components(compare_neighbourhoods(near, parts, sets, percent))
    parts = parts.select(F.col("node").alias("first_id"), F.col("component").alias("part"))
    plain = plain.join(parts, "first_id", "left").withColumn("part", F.coalesce("part", "first_id"))
    return plain.join(groups.withColumnRenamed("node", "part"), "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "part", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, words: int = WORDS_PER_SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns kept, without those that a smaller id stands for."""
    groups = near_duplicate_groups(docs, words, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    groups = near_duplicate_groups(read_documents(spark, base_dir), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


ship_by_value(__name__)
