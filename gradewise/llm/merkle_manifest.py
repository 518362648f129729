"""A hash tree over a dataset, and checks of received copies against it.

Every row is a leaf: the digest of its fields. The rows of one source, by id, form
a tree in which three neighbours at a time become one node; the tops of all
sources, by name, form a second tree in the same way, and its top is the root. Who
knows the root can check any single row from the digests beside its way up.

The trees are built by Spark in parts of neighbouring nodes, several levels at a
time, so a source that holds most rows is spread over many tasks. Proofs are made
for whole parts at once (an Octopus proof): a part works out which nodes it can't
derive from its own leaves, fetches each of them once by a join, computes the nodes
its leaves share, and from these writes the proof of every leaf.

A null field is told apart from an empty one. Rows without an id come first in
their source, rows without a source form a source of their own that comes first.
Rows with the same id are ordered by their digests, so repeated rows are leaves
side by side. An empty table has no trees and gives no rows. Further columns are
not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.operators.ordering import number_rows
from gradewise.operators.tasks import ship_by_value
from gradewise.sources.sinks import reliable_checkpoint

FANOUT = 3
# Levels that one task climbs from its part of a level; a part has FANOUT ** LEVELS nodes.
LEVELS = 6
PART = FANOUT**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES_TYPE = "array<struct<level: int, place: bigint, digest: string>>"
PROOF_TYPE = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in front; a null field is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def join_digests(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def climb(digests: list[str], part: int, level: int, top: int) -> list[tuple[int, int, str]]:
    """(level, place, digest) of the nodes over one part of a level, up to ``LEVELS`` levels and ``top``."""
    nodes, first = [], part * PART
    for above in range(level + 1, min(level + LEVELS, top) + 1):
        digests = [join_digests(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        first //= FANOUT
        nodes += [(above, first + i, d) for i, d in enumerate(digests)]
    return nodes


def missing_nodes(places: list[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of every node needed to prove these leaves and not derived from them."""
    known, level, missing = set(places), 0, []
    while size > 1:
        parents = {p // FANOUT for p in known}
        beside = (c for q in sorted(parents) for c in range(q * FANOUT, min(q * FANOUT + FANOUT, size)))
        missing += [(level, c) for c in beside if c not in known]
        known, size, level = parents, -(-size // FANOUT), level + 1
    return missing


def expand(places: list[int], digests: list[str], size: int, fetched: dict[tuple[int, int], str]) -> list[list[tuple]]:
    """Per leaf, for each level the joined digests before and after its way up."""
    nodes, way, level = dict(zip(places, digests)), list(places), 0
    proofs: list[list[tuple]] = [[] for _ in places]
    while size > 1:
        beside, parents = {}, {}
        for q in {p // FANOUT for p in nodes}:
            run = range(q * FANOUT, min(q * FANOUT + FANOUT, size))
            found = [nodes[c] if c in nodes else fetched[level, c] for c in run]
            parents[q] = join_digests(found)
            for i, c in enumerate(run):
                beside[c] = {"before": "".join(found[:i]), "after": "".join(found[i + 1 :])}
        for proof, place in zip(proofs, way):
            proof.append(beside[place])
        nodes, way, size, level = parents, [p // FANOUT for p in way], -(-size // FANOUT), level + 1
    return proofs


def grow_trees(leaves: DataFrame) -> DataFrame:
    """(tree, level, place, digest) of all nodes over ``leaves`` (tree, size, place, digest), leaves included.

    ``place`` counts the nodes of a level from 0, ``size`` is the number of leaves of the tree.
    """

    @F.arrow_udf(NODES_TYPE)
    def over(digests: pa.Array, part: pa.Array, level: pa.Array, size: pa.Array) -> pa.Array:
        rows = zip(*(a.to_pylist() for a in (digests, part, level, size)))
        kind = pa.list_(pa.struct([("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string())]))
        return pa.array([climb(d, p, at, height(n)) for d, p, at, n in rows], kind)

    level = 0
    tops = leaves.select("tree", "size", F.lit(level).alias("level"), "place", "digest")
    nodes = tops
    while not (rest := tops.where(F.col("size") > FANOUT**level)).isEmpty():
        parts = rest.groupBy("tree", "size", "level", F.floor(F.col("place") / PART).alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests")
        )
        grown = reliable_checkpoint(
            parts.select("tree", "size", F.inline(over("digests", "part", "level", "size")))
        )
        nodes = nodes.unionByName(grown)
        level += LEVELS
        tops = grown.where(F.col("level") == level)
    return nodes.drop("size")


def tree_tops(nodes: DataFrame) -> DataFrame:
    """(tree, top): the digest of each tree's highest node."""
    return nodes.where("place = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("top"))


def prove_leaves(leaves: DataFrame, nodes: DataFrame, beyond: DataFrame) -> DataFrame:
    """(digest, payload, proof, tops) of ``leaves`` (tree, size, place, digest, payload), any leaves of the trees.

    ``nodes`` come from ``grow_trees``. ``beyond`` has one row per tree with the proof
    of its top in a further tree (``upper``, empty if there is none), which is added to
    every leaf's proof, and a struct of digests (``tops``), which is passed on.
    """
    parts = reliable_checkpoint(
        leaves.groupBy("tree", "size", F.floor(F.col("place") / PART).alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "payload"))).alias("leaves")
        )
    )

    @F.arrow_udf("array<struct<level: int, place: bigint>>")
    def wanted(places: pa.Array, size: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("level", pa.int32()), ("place", pa.int64())]))
        return pa.array([missing_nodes(p, n) for p, n in zip(places.to_pylist(), size.to_pylist())], kind)

    fetched = (
        parts.select("tree", "part", F.inline(wanted("leaves.place", "size")))
        .join(nodes, ["tree", "level", "place"])
        .groupBy("tree", "part")
        .agg(F.collect_list(F.struct("level", "place", "digest")).alias("fetched"))
    )
    complete = parts.join(fetched, ["tree", "part"], "left").join(beyond, "tree")
    payload, tops = (complete.schema[c].dataType for c in ("leaves", "tops"))
    payload = payload.elementType["payload"].dataType.simpleString()
    result = f"digest string, payload {payload}, proof {PROOF_TYPE}, tops {tops.simpleString()}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("leaves", "size", "fetched", "upper")}
                own = row["leaves"].values
                places, digests = own.field("place").to_pylist(), own.field("digest")
                known = {(n["level"], n["place"]): n["digest"] for n in row["fetched"].as_py() or ()}
                upper = row["upper"].as_py()
                proofs = [p + upper for p in expand(places, digests.to_pylist(), row["size"].as_py(), known)]
                same = batch.column("tops").take(pa.array([i] * len(places)))
                yield pa.RecordBatch.from_arrays(
                    [digests, own.field("payload"), pa.array(proofs, kind), same], ["digest", "payload", "proof", "tops"]
                )

    return complete.select("leaves", "size", "fetched", "upper", "tops").mapInArrow(write, result)


def with_tree_sizes(leaves: DataFrame) -> DataFrame:
    return leaves.join(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree")


def fold(proof: Column, digest: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, p: F.sha2(F.concat(p["before"], below, p["after"]), 256))


def check_copies(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check the text in column ``received`` of every document against the tree of the documents themselves.

    Returns per document its ``leaf``, ``subroot`` (top of its source) and ``root``,
    the ``proof`` of the leaf, the ``folded_root`` that the received text leads to, and
    ``verified``, whether that is the root.
    """
    leaf = row_digest(*(docs[f] for f in FIELDS))
    copy = row_digest(*(docs[received if f == "text" else f] for f in FIELDS))
    rows = docs.select(
        # The null source is the empty name, which no other source has, and comes first.
        F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("")).alias("tree"),
        docs["doc_id"],
        leaf.alias("digest"),
        F.when(docs["text"].eqNullSafe(docs[received]), leaf).otherwise(copy).alias("copy"),
    )
    order = [F.asc_nulls_first("doc_id"), F.asc("digest"), F.asc("copy")]
    numbered = with_tree_sizes(number_rows(rows, ["tree"], order, "place"))
    leaves = numbered.select("tree", "size", "place", "digest", F.struct("doc_id", "copy").alias("payload"))
    nodes = grow_trees(leaves)

    subroots = reliable_checkpoint(tree_tops(nodes))
    named = number_rows(subroots, [], [F.asc("tree")], "place")
    upper_leaves = with_tree_sizes(
        named.select(
            F.lit("").alias("tree"), "place", F.col("top").alias("digest"), F.struct(F.col("tree").alias("name")).alias("payload")
        )
    )
    upper_nodes = grow_trees(upper_leaves)
    root = tree_tops(upper_nodes).select(
        "tree", F.array().cast(PROOF_TYPE).alias("upper"), F.struct(F.col("top").alias("root")).alias("tops")
    )
    beyond = reliable_checkpoint(
        prove_leaves(upper_leaves, upper_nodes, root).select(
            F.col("payload.name").alias("tree"),
            F.col("proof").alias("upper"),
            F.struct(F.col("digest").alias("subroot"), "tops.root").alias("tops"),
        )
    )
    proved = prove_leaves(leaves, nodes, beyond)
    folded = proved.select(
        "payload.doc_id", F.col("digest").alias("leaf"), "tops.subroot", "tops.root", "proof",
        fold(F.col("proof"), F.col("payload.copy")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def digest_proofs(checked: DataFrame) -> DataFrame:
    """The rows of ``check_copies`` with a digest in place of each proof."""
    beside = F.concat_ws("", F.transform("proof", lambda p: F.concat(p["before"], p["after"])))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", "verified"
    )


ship_by_value(__name__)
