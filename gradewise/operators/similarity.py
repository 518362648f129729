"""Cosine similarity of factor vectors and of score vectors, computed in blocks.

Exact all-pairs similarity is a matrix product. Instead of emitting one row
per pair of ratings that share a student (quadratic in a popular student or
course), rows are cut into blocks by a hash of their id, Spark co-groups the
block pairs, and each task multiplies two dense blocks with NumPy. Partial
products are summed by an ordinary aggregation, so every exchange carries
pre-aggregated data and no group holds more than one block of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.vectors import as_double_array, has_null_element, unit_vector
from gradewise.operators.student_blocks import Students, compare_students, nearest, packed, unpacked
from gradewise.operators.tasks import ship_by_value

# Vectors per block for all-pairs products. Every block is copied once per block.
VECTOR_BLOCK = 4096
# Cosines of two blocks that are computed together.
COSINES_AT_ONCE = 500_000
# Students per chunk for course Gram matrices (dense chunk x courses matrix).
GRAM_CHUNK_STUDENTS = 4096
# Students per block for student-student similarity.
STUDENT_BLOCK = 8192
# Decimal places similarities are rounded to before ranking neighbours.
RANK_DECIMALS = 9

ship_by_value(__name__)


def _blocks_for(n: int, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))


def l2_normalise(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("vec_id", unit_vector("embedding").alias("unit"))


def vector_stats(embeddings: DataFrame) -> DataFrame:
    """Per position: count, mean and sample std of non-null elements."""
    elems = embeddings.filter(F.col("embedding").isNotNull()).select(
        F.posexplode("embedding").alias("pos", "x")
    )
    return (
        elems.filter(F.col("x").isNotNull())
        .groupBy(F.col("pos").cast("int").alias("pos"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("x").cast("double")).alias("mean"),
            F.stddev_samp(F.col("x").cast("double")).alias("std"),
        )
    )


def paired_units(embeddings: DataFrame) -> DataFrame:
    """Each vector with the one of the next larger vec_id, both normalised."""
    from gradewise.operators.ordering import with_successor

    units = l2_normalise(embeddings)
    pairs = with_successor(units, "vec_id", prefix="b_")
    return pairs.filter(F.col("unit").isNotNull() & F.col("b_unit").isNotNull()).select(
        F.col("vec_id").alias("vec_id_1"),
        F.col("b_vec_id").alias("vec_id_2"),
        F.col("unit").alias("u1"),
        F.col("b_unit").alias("u2"),
    )


def product_features(embeddings: DataFrame) -> DataFrame:
    """Element-wise product of consecutive normalised vectors (common length)."""
    from gradewise.functions.vectors import elementwise_product

    p = paired_units(embeddings)
    return p.select("vec_id_1", "vec_id_2", elementwise_product("u1", "u2").alias("features"))


def concat_features(embeddings: DataFrame) -> DataFrame:
    """Concatenation of consecutive normalised vectors."""
    p = paired_units(embeddings)
    return p.select("vec_id_1", "vec_id_2", F.concat("u1", "u2").alias("features"))


# ---------------------------------------------------------------------------
# All ordered pairs of factor vectors.

COSINE_SCHEMA = "vec_id_1 long, vec_id_2 long, similarity double"


PACKED_VECTORS_SCHEMA = "_b int, vectors binary"


def _pack_vectors(rows: pd.DataFrame) -> pd.DataFrame:
    values = np.concatenate([np.asarray(v, dtype=np.float64) for v in rows["v"]])
    with np.errstate(over="ignore"):
        short = values.astype(np.float32)
    vectors = packed(
        ids=rows["vec_id"].to_numpy(np.int64),
        lengths=np.array([len(v) for v in rows["v"]], dtype=np.int64),
        values=short if (short == values).all() else values,
    )
    return pd.DataFrame({"_b": [rows["_b"].iloc[0]], "vectors": [vectors]})


def _dense_vectors(ids: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids, vectors padded with zeros, their lengths, and the sums of squares up to every position."""
    m = np.zeros((len(ids), int(lengths.max())))
    m[np.arange(m.shape[1]) < lengths[:, None]] = values
    return ids, m, lengths, np.concatenate([np.zeros((len(ids), 1)), np.cumsum(m * m, axis=1)], axis=1)


def _cosine_rows(pair: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both directions of all pairs of two blocks' vectors, or of one block's own, a slice at a time."""
    blocks = pd.concat(list(pair)).sort_values("_b")
    if len(blocks) < 2 and not blocks["alone"].iloc[0]:  # no vector fell into the other block
        return
    ia, a, la, ca = _dense_vectors(**unpacked(blocks["vectors"].iloc[0]))
    ib, b, lb, cb = _dense_vectors(**unpacked(blocks["vectors"].iloc[-1]))
    width = min(a.shape[1], b.shape[1])
    step = max(1, COSINES_AT_ONCE // len(ib))
    for lo in range(0, len(ia), step):
        own = slice(lo, lo + step)
        common = np.minimum(la[own, None], lb[None, :])
        denom = np.sqrt(np.take_along_axis(ca[own], common, axis=1)) * np.sqrt(cb[np.arange(len(ib))[None, :], common])
        sim = np.where(denom == 0.0, 0.0, a[own, :width] @ b[:, :width].T / np.where(denom == 0.0, 1.0, denom))
        wanted = np.ones(sim.shape, dtype=bool)
        if len(blocks) < 2:
            wanted = np.arange(lo, lo + len(sim))[:, None] < np.arange(len(ib))
        x, y = np.nonzero(wanted)
        s, x = sim[x, y], x + lo
        yield pd.DataFrame({"vec_id_1": ia[x], "vec_id_2": ib[y], "similarity": s})
        yield pd.DataFrame({"vec_id_1": ib[y], "vec_id_2": ia[x], "similarity": s})


def cosine_pairs(embeddings: DataFrame, block: int = VECTOR_BLOCK) -> DataFrame:
    """Exact cosine of every ordered pair of distinct vectors, from block products.

    Blocks are hash buckets of vec_id, each packed into one row. Only block pairs
    (i <= j) are computed and both directions are emitted from one value, so (a, b)
    and (b, a) are bit-identical.
    """
    valid = embeddings.filter(
        F.col("embedding").isNotNull() & ~has_null_element("embedding")
    ).select("vec_id", as_double_array("embedding").alias("v"))
    nblocks = _blocks_for(valid.count(), block)
    home = F.pmod(F.xxhash64("vec_id"), F.lit(nblocks)).cast("int")
    blocks = valid.withColumn("_b", home).groupBy("_b").applyInPandas(_pack_vectors, PACKED_VECTORS_SCHEMA)
    copies = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(nblocks - 1)))).select(
        "_b",
        "vectors",
        F.least("_b", "other").alias("bi"),
        F.greatest("_b", "other").alias("bj"),
        (F.col("_b") == F.col("other")).alias("alone"),
    )
    # With a number of partitions given, Spark doesn't join these few bytes into few tasks.
    parts = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition(parts, "bi", "bj").groupBy("bi", "bj").applyInPandas(_cosine_rows, COSINE_SCHEMA)


# ---------------------------------------------------------------------------
# Course-course similarity over score vectors (per faculty).

GRAM_SCHEMA = "faculty string, course_1 string, course_2 string, dot double, common long"


def _partial_gram(pdf: pd.DataFrame) -> pd.DataFrame:
    """Off-diagonal entries of C'C and P'P for one chunk of students."""
    if pdf.empty:
        return pd.DataFrame({"faculty": [], "course_1": [], "course_2": [], "dot": [], "common": []})
    faculty = pdf["faculty"].iloc[0]
    s_codes, _ = pd.factorize(pdf["student_id"])
    c_codes, courses = pd.factorize(pdf["course_id"])
    c = np.zeros((s_codes.max() + 1, len(courses)), dtype=np.float64)
    p = np.zeros_like(c)
    c[s_codes, c_codes] = pdf["score"].to_numpy(np.float64)
    p[s_codes, c_codes] = 1.0
    dots = c.T @ c
    common = p.T @ p
    i, j = np.nonzero((common > 0) & ~np.eye(len(courses), dtype=bool))
    courses = np.asarray(courses, dtype=object)
    return pd.DataFrame(
        {
            "faculty": faculty,
            "course_1": courses[i],
            "course_2": courses[j],
            "dot": dots[i, j],
            "common": common[i, j].astype(np.int64),
        }
    )


def faculty_blocks(ratings: DataFrame, per_block: int) -> DataFrame:
    """(faculty, _nb): blocks of at most ~per_block students for each faculty.

    A small aggregate (one row per faculty) joined back lazily, so block
    sizes follow the data without a separate job on the driver.
    """
    return ratings.groupBy("faculty").agg(
        F.greatest(F.lit(1), F.ceil(F.countDistinct("student_id") / F.lit(per_block))).cast("int").alias("_nb")
    )


def with_home_block(ratings: DataFrame, per_block: int) -> DataFrame:
    """Ratings with ``_nb`` (blocks of the faculty) and ``_b`` (the student's block)."""
    blocks = F.broadcast(faculty_blocks(ratings, per_block))
    return ratings.join(blocks, "faculty").withColumn(
        "_b", F.pmod(F.xxhash64("student_id"), F.col("_nb")).cast("int")
    )


def course_gram(ratings: DataFrame, per_chunk: int = GRAM_CHUNK_STUDENTS) -> DataFrame:
    """(faculty, course_1, course_2, dot, common) for ordered pairs sharing a student.

    Students are cut into chunks by hash; each chunk yields a partial Gram
    matrix (courses x courses, bounded by the catalogue), and the partials are
    summed with a map-side-combined aggregation.
    """
    chunked = with_home_block(
        ratings.select("faculty", "student_id", "course_id", "score"), per_chunk
    ).drop("_nb")
    partial = chunked.groupBy("faculty", "_b").applyInPandas(_partial_gram, GRAM_SCHEMA)
    return partial.groupBy("faculty", "course_1", "course_2").agg(
        F.sum("dot").alias("dot"), F.sum("common").alias("common")
    )


def course_norms(ratings: DataFrame, key: str = "course_id") -> DataFrame:
    return ratings.groupBy("faculty", key).agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("norm"))


def course_similarity(ratings: DataFrame) -> DataFrame:
    """Cosine of course score vectors for every ordered pair sharing a student."""
    gram = course_gram(ratings)
    norms = course_norms(ratings)
    n1 = norms.select("faculty", F.col("course_id").alias("course_1"), F.col("norm").alias("_n1"))
    n2 = norms.select("faculty", F.col("course_id").alias("course_2"), F.col("norm").alias("_n2"))
    joined = gram.join(n1, ["faculty", "course_1"]).join(n2, ["faculty", "course_2"])
    denom = F.col("_n1") * F.col("_n2")
    return joined.select(
        "faculty",
        "course_1",
        "course_2",
        F.col("common").cast("bigint").alias("common"),
        F.when(denom == 0.0, F.lit(0.0)).otherwise(F.col("dot") / denom).alias("similarity"),
    )


def course_pair_support(ratings: DataFrame, min_students: int = 20) -> DataFrame:
    """Unordered course pairs (course_1 < course_2) taken by at least ``min_students``."""
    gram = course_gram(ratings)
    return gram.filter(
        (F.col("course_1") < F.col("course_2")) & (F.col("common") >= min_students)
    ).select("faculty", "course_1", "course_2", F.col("common").cast("bigint").alias("students"))


def top_k_with_ties(
    df: DataFrame, group_cols: list[str], value_col: str, k: int = 5, decimals: int = RANK_DECIMALS
) -> DataFrame:
    """Rows whose rank by rounded value (desc, ties share a rank) is at most k."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc(F.round(value_col, decimals)))
    return df.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def course_neighbours_topk(similarity: DataFrame, k: int = 5) -> DataFrame:
    top = top_k_with_ties(similarity, ["faculty", "course_1"], "similarity", k)
    return top.select("faculty", "course_1", "course_2", "similarity", F.col("rank").cast("int"))


def _kth_threshold(values: np.ndarray, valid: np.ndarray, k: int) -> np.ndarray:
    """Per row, the k-th largest valid value; -inf when a row has fewer than k.

    Keeping values >= this threshold keeps every value whose rank (1 + number
    of strictly greater values) is at most k, ties at the cut included.
    """
    filled = np.where(valid, values, -np.inf)
    if filled.shape[1] < k:
        return np.full(filled.shape[0], -np.inf)
    return -np.partition(-filled, k - 1, axis=1)[:, k - 1]


def cogroup_blocks(left: DataFrame, right: DataFrame, keys: list[str], fn, schema: str) -> DataFrame:
    """Co-group ``left`` and ``right`` (whose key columns may carry an ``r_`` prefix)."""
    rkeys = [k if k in right.columns else "r_" + k for k in keys]
    return left.groupBy(*keys).cogroup(right.groupBy(*rkeys)).applyInPandas(fn, schema)


def unprefixed(frame: pd.DataFrame) -> pd.DataFrame:
    """Right-side pandas frame with the ``r_`` prefix removed from its columns."""
    return frame.rename(columns=lambda c: c[2:] if c.startswith("r_") else c)


# ---------------------------------------------------------------------------
# Student-student similarity in block pairs.


def student_neighbours_topk(
    ratings: DataFrame, k: int = 5, per_block: int = STUDENT_BLOCK
) -> DataFrame:
    """Each student's k most similar students of the faculty (ties at the cut kept).

    Exact over all student pairs: each pair of blocks yields its local top-k per student
    (ties kept), and a window keeps the global top-k of those.
    """

    def closest(left: Students, right: Students, courses: np.ndarray) -> pd.DataFrame:
        x, y, similarity = nearest(left, right, k, np.arange(len(left.ids)), np.arange(len(right.ids)))
        return pd.DataFrame({"student_1": left.ids[x], "student_2": right.ids[y], "similarity": similarity})

    rows = ratings.select("faculty", "student_id", "course_id", "score", F.lit(False).alias("held_out"))
    local = compare_students(
        with_home_block(rows, per_block), closest, "student_1 long, student_2 long, similarity double"
    )
    top = top_k_with_ties(local, ["faculty", "student_1"], "similarity", k)
    return top.select("faculty", "student_1", "student_2", "similarity", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.

COSINE_PAIRS_SQL = """
WITH v AS (
  SELECT vec_id, embedding AS e FROM embeddings
  WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)
),
p AS (
  SELECT a.vec_id AS vec_id_1, b.vec_id AS vec_id_2, a.e AS x, b.e AS y,
         least(len(a.e), len(b.e)) AS L
  FROM v a JOIN v b ON a.vec_id <> b.vec_id
),
q AS (
  SELECT vec_id_1, vec_id_2,
    list_sum(list_transform(range(1, L + 1), lambda k: x[k]::DOUBLE * y[k]::DOUBLE)) AS d,
    sqrt(list_sum(list_transform(range(1, L + 1), lambda k: x[k]::DOUBLE * x[k]::DOUBLE))) AS nx,
    sqrt(list_sum(list_transform(range(1, L + 1), lambda k: y[k]::DOUBLE * y[k]::DOUBLE))) AS ny
  FROM p
)
SELECT vec_id_1, vec_id_2, CASE WHEN coalesce(nx, 0) = 0 OR coalesce(ny, 0) = 0 THEN 0.0
  ELSE d / (nx * ny) END AS similarity FROM q"""

VECTOR_STATS_SQL = """
SELECT CAST(pos - 1 AS INTEGER) AS pos, count(x) AS n, avg(x::DOUBLE) AS mean, stddev_samp(x::DOUBLE) AS std
FROM (SELECT unnest(embedding) AS x, generate_subscripts(embedding, 1) AS pos FROM embeddings
      WHERE embedding IS NOT NULL)
WHERE x IS NOT NULL GROUP BY pos"""

COURSE_SIMILARITY_CTE = """
pairs AS (
  SELECT a.faculty, a.course_id AS course_1, b.course_id AS course_2, count(*) AS common,
         sum(a.score * b.score) AS dot
  FROM {src} a JOIN {src} b ON a.faculty = b.faculty AND a.student_id = b.student_id
       AND a.course_id <> b.course_id
  GROUP BY ALL
),
norms AS (SELECT faculty, course_id, sqrt(sum(score * score)) AS n FROM {src} GROUP BY ALL),
{name} AS (
  SELECT p.faculty, p.course_1, p.course_2, p.common,
         CASE WHEN n1.n * n2.n = 0 THEN 0.0 ELSE p.dot / (n1.n * n2.n) END AS similarity
  FROM pairs p JOIN norms n1 ON n1.faculty = p.faculty AND n1.course_id = p.course_1
  JOIN norms n2 ON n2.faculty = p.faculty AND n2.course_id = p.course_2
)"""

COURSE_PAIR_SUPPORT_TAIL = """
SELECT a.faculty, a.course_id AS course_1, b.course_id AS course_2, count(*) AS students
FROM ratings a JOIN ratings b ON a.faculty = b.faculty AND a.student_id = b.student_id
 AND a.course_id < b.course_id
GROUP BY ALL HAVING count(*) >= 20"""


def _ratings_sql(tail: str) -> str:
    from gradewise.operators.cleaning import CLEAN_ROWS_CTE

    return f"WITH {CLEAN_ROWS_CTE}, {tail}"


_ALL_SIM_CTE = COURSE_SIMILARITY_CTE.format(src="ratings", name="course_sim")

COURSE_SIMILARITY_SQL = _ratings_sql(f"{_ALL_SIM_CTE} SELECT * FROM course_sim")

COURSE_NEIGHBOURS_TOPK_SQL = _ratings_sql(
    f"""{_ALL_SIM_CTE}
SELECT faculty, course_1, course_2, similarity, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY faculty, course_1 ORDER BY round(similarity, 9) DESC) AS rnk
  FROM course_sim) WHERE rnk <= 5"""
)

STUDENT_SIM_CTE = """
user_pairs_{name} AS (
  SELECT a.faculty, a.student_id AS s1, b.student_id AS s2, sum(a.score * b.score) AS dot
  FROM {src} a JOIN {src} b ON a.faculty = b.faculty AND a.course_id = b.course_id
   AND a.student_id <> b.student_id
  GROUP BY ALL
),
unorm_{name} AS (SELECT faculty, student_id, sqrt(sum(score * score)) AS n FROM {src} GROUP BY ALL),
{name} AS (
  SELECT p.faculty, p.s1, p.s2,
         CASE WHEN n1.n * n2.n = 0 THEN 0.0 ELSE p.dot / (n1.n * n2.n) END AS similarity
  FROM user_pairs_{name} p JOIN unorm_{name} n1 ON n1.faculty = p.faculty AND n1.student_id = p.s1
  JOIN unorm_{name} n2 ON n2.faculty = p.faculty AND n2.student_id = p.s2
)"""

STUDENT_NEIGHBOURS_TOPK_SQL = _ratings_sql(
    STUDENT_SIM_CTE.format(src="ratings", name="student_sim")
    + """
SELECT faculty, s1 AS student_1, s2 AS student_2, similarity, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY faculty, s1 ORDER BY round(similarity, 9) DESC) AS rnk
  FROM student_sim) WHERE rnk <= 5"""
)

def _course_pair_support_sql() -> str:
    from gradewise.operators.cleaning import CLEAN_ROWS_CTE

    return f"WITH {CLEAN_ROWS_CTE} {COURSE_PAIR_SUPPORT_TAIL}"


COURSE_PAIR_SUPPORT_SQL = _course_pair_support_sql()

UNIT_CTE = """
units AS (
  SELECT vec_id,
         CASE WHEN embedding IS NULL OR list_count(embedding) <> len(embedding) THEN NULL
              ELSE list_transform(embedding, lambda x: x::DOUBLE / CASE WHEN n = 0 THEN 1e-6 ELSE n END) END AS unit
  FROM (SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS n FROM embeddings)
),
succ AS (
  SELECT vec_id AS vec_id_1, lead(vec_id) OVER (ORDER BY vec_id) AS vec_id_2, unit AS u1,
         lead(unit) OVER (ORDER BY vec_id) AS u2
  FROM units
)"""

L2_NORMALISE_SQL = f"WITH {UNIT_CTE} SELECT vec_id, unit FROM units"

PRODUCT_FEATURES_SQL = f"""WITH {UNIT_CTE}
SELECT vec_id_1, vec_id_2,
       list_transform(range(1, least(len(u1), len(u2)) + 1), lambda k: u1[k] * u2[k]) AS features
FROM succ WHERE vec_id_2 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL"""

CONCAT_FEATURES_SQL = f"""WITH {UNIT_CTE}
SELECT vec_id_1, vec_id_2, list_concat(u1, u2) AS features
FROM succ WHERE vec_id_2 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL"""
