"""Exact top matches by inner product, with cells that cannot matter left out.

Vectors are assigned to the nearest of a few pivots. For every cell a summary
row holds its number of vectors and its radius. From these rows alone follow,
for all queries around one pivot, the largest and the smallest inner product
that a cell's vectors can have with them. Cells whose largest value stays below
what enough other vectors surely reach are left out; the vectors of all other
cells are sent to the queries and compared there in blocks. Hot cells and large
groups of queries are split into blocks of bounded size.

Components are scaled and rounded down to whole numbers first, so all scores
are exact and ties are real ones. Vectors that are null or hold a null, NaN or
infinite component take no part. Vectors of different lengths are compared as
if the shorter one ended in zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gradewise.operators.tasks import ship_by_value
from gradewise.sources.sinks import reliable_checkpoint
from gradewise.sources.tables import read_table

PIVOTS = 16
SCALE = 64
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4_096
EXACT = 2**53  # whole numbers up to here are exact in double precision


def whole_components(embedding: str) -> Column:
    """floor(64 * x) of every component, or null where a vector takes no part."""
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, scaled)


def as_matrix(vectors: list, width: int | None = None) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    lengths = [len(v) for v in vectors]
    out = np.zeros((len(vectors), max([*lengths, width or 0])), np.float64)
    for row, v, n in zip(out, vectors, lengths):
        row[:n] = v
    return out


def assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot (``cell``) and the distance to it."""

    def assign(column: pa.Array) -> pa.Array:
        x = as_matrix(column.to_pylist(), pivots.shape[1])
        p = np.pad(pivots, ((0, 0), (0, x.shape[1] - pivots.shape[1])))
        apart = (x**2).sum(1)[:, None] - 2 * x @ p.T + (p**2).sum(1)[None, :]
        cell = apart.argmin(1)
        distance = np.sqrt(((x - p[cell]) ** 2).sum(1))
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(distance)], ["cell", "distance"])

    place = F.arrow_udf(assign, "struct<cell: int, distance: double>").asNondeterministic()("v")
    return vectors.select("*", place.alias("_place")).select(*vectors.columns, "_place.cell", "_place.distance")


def needed_cells(pivots: np.ndarray, cells: dict, groups: dict, k: int) -> dict[int, list[int]]:
    """For the queries around each pivot, the cells that may hold one of the top ``k``.

    ``cells`` and ``groups`` give (count, radius) of a cell's vectors and of the
    queries in it. Bounds are widened a little against rounding.
    """
    length = np.sqrt((pivots**2).sum(1))
    out = {}
    for group, (_, spread) in groups.items():
        reach = {}
        for cell, (n, radius) in cells.items():
            middle = float(pivots[group] @ pivots[cell])
            off = spread * length[cell] + (length[group] + spread) * radius
            off = off * (1 + 1e-9) + 1e-6
            reach[cell] = (middle - off, middle + off, n)
        # One more than k, because a query's own row does not count.
        surely, seen = -np.inf, 0
        for low, _, n in sorted(reach.values(), reverse=True):
            seen += n
            if seen > k:
                surely = low
                break
        out[group] = [cell for cell, (_, high, _) in reach.items() if high >= surely]
    return out


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, n_pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score) with the ``k`` highest inner products of each query.

    ``vectors`` has the columns vec_id and v (whole numbers); rows for which
    ``is_query`` holds are the queries. Ties go to the smaller vec_id, and a
    query is not matched with its own id.
    """
    vectors = vectors.select("vec_id", "v").where("v IS NOT NULL")
    # A bounded number of pivots, chosen by hash; any choice gives the same result.
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()
    pivots = as_matrix([r.v for r in chosen])
    if not len(chosen):
        pivots = np.zeros((1, 1))
    placed = reliable_checkpoint(assign_cells(vectors, pivots).withColumn("is_query", is_query))
    # One row per pivot.
    summary = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius"),
        F.count_if("is_query").alias("queries"), F.max(F.when(F.col("is_query"), F.col("distance"))).alias("spread"),
    ).collect()
    cells = {r.cell: (r.n, r.radius) for r in summary}
    groups = {r.cell: (r.queries, r.spread) for r in summary if r.queries}
    needed = needed_cells(pivots, cells, groups, k)

    # Queries of pivots that need the same cells travel together.
    together: dict[tuple[int, ...], list[int]] = {}
    for group, own in needed.items():
        together.setdefault(tuple(sorted(own)), []).append(group)
    rows = []
    for number, (own, members) in enumerate(together.items()):
        blocks = -(-sum(groups[g][0] for g in members) // QUERY_BLOCK)
        rows += [("query", g, number, blocks, cell, -(-cells[cell][0] // VECTOR_BLOCK)) for g in members for cell in own]
        rows += [("vector", cell, number, blocks, cell, -(-cells[cell][0] // VECTOR_BLOCK)) for cell in own]
    plan = vectors.sparkSession.createDataFrame(
        rows, "side string, cell int, team int, query_blocks int, from_cell int, vector_blocks int"
    )
    # At most 2 * pivots * pivots rows.
    route = lambda side: F.broadcast(plan.where(F.col("side") == side).drop("side"))
    own_block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    all_blocks = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = placed.where("is_query").join(route("query"), "cell").select(
        "team", "from_cell", own_block("query_blocks").alias("i"), all_blocks("vector_blocks").alias("j"), "vec_id", "v"
    )
    given = placed.join(route("vector"), "cell").select(
        "team", "from_cell", all_blocks("query_blocks").alias("i"), own_block("vector_blocks").alias("j"), "vec_id", "v"
    )
    given = given.select(*(F.col(c).alias(c) for c in given.columns))

    def solve(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and others.num_rows:
            others = others.sort_by("vec_id")
            x = as_matrix(queries["v"].to_pylist())
            y = as_matrix(others["v"].to_pylist(), x.shape[1])
            x = as_matrix(x, y.shape[1])
            if x.shape[1] * max(1, np.abs(x).max()) * max(1, np.abs(y).max()) >= EXACT:
                x, y = x.astype(np.int64).astype(object), y.astype(np.int64).astype(object)
            ids, other_ids = queries["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            parts = []
            for first in range(0, len(ids), 256):
                scores = (x[first : first + 256] @ y.T).astype(np.int64)
                scores[ids[first : first + 256, None] == other_ids[None, :]] = np.iinfo(np.int64).min
                most = min(k, scores.shape[1])
                least = np.partition(scores, -most, axis=1)[:, -most]
                for query, own, limit in zip(ids[first : first + 256], scores, least):
                    at = np.flatnonzero(own >= limit)
                    # Columns are in the order of the ids, so equal scores keep the smaller ids.
                    at = at[np.argsort(-own[at], kind="stable")][:most]
                    at = at[other_ids[at] != query]
                    parts.append((np.full(len(at), query), other_ids[at], own[at]))
            found = [np.concatenate(c) for c in zip(*parts)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    unit = ["team", "from_cell", "i", "j"]
    local = asked.groupBy(*unit).cogroup(given.groupBy(*unit)).applyInArrow(
        solve, "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def run_top_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", whole_components("embedding").alias("v"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0)


ship_by_value(__name__)
