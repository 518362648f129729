"""Dense label indexes (course and student dictionaries) per faculty.

Factor models need integer ids. An index numbers the labels of a faculty
0..n-1 by rating frequency (most rated first), ties by label text. Numbering
uses ``number_rows`` so a faculty with many students is never sorted in one
task. Unseen labels go to bucket n ("keep"); an index can be extended with
new labels numbered after the existing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.operators.catalog import GENERAL
from gradewise.operators.ordering import number_rows


def label_index(
    ratings: DataFrame, label: str, group: str = "faculty", bounded_groups: bool = False
) -> DataFrame:
    """(group, label, frequency, idx): idx by frequency desc, then label text asc.

    ``bounded_groups`` says a group's labels are few (a faculty's courses come
    from the catalogue); they are then numbered by a plain window. Otherwise
    (a faculty's students grow with the data) the distributed ``number_rows``
    is used so no group is sorted inside one task.
    """
    freq = ratings.groupBy(group, label).agg(F.count(F.lit(1)).alias("frequency"))
    order = [F.desc("frequency"), F.asc(F.col(label).cast("string"))]
    if bounded_groups:
        w = Window.partitionBy(group).orderBy(*order)
        numbered = freq.withColumn("idx", F.row_number().over(w) - 1)
    else:
        numbered = number_rows(freq, [group], order, "idx")
    return numbered.select(group, label, "frequency", F.col("idx").cast("int").alias("idx"))


def course_index(ratings: DataFrame) -> DataFrame:
    return label_index(ratings, "course_id", bounded_groups=True)


def student_index(ratings: DataFrame) -> DataFrame:
    return label_index(ratings, "student_id")


def index_sizes(index: DataFrame, group: str = "faculty") -> DataFrame:
    return index.groupBy(group).agg(F.count(F.lit(1)).cast("int").alias("n"))


def apply_index_keep(
    rows: DataFrame, index: DataFrame, label: str = "course_id", group: str = "faculty"
) -> DataFrame:
    """Map labels to the group's index; unseen labels get n, a null group gets null."""
    sizes = index_sizes(index, group).withColumnRenamed(group, "_g")
    idx = index.select(F.col(group).alias("_ig"), F.col(label).alias("_il"), F.col("idx").alias("_idx"))
    joined = rows.join(
        idx, (rows[group] == idx["_ig"]) & (rows[label] == idx["_il"]), "left"
    ).join(sizes, F.col(group) == F.col("_g"), "left")
    value = (
        F.when(F.col(group).isNull(), F.lit(None).cast("int"))
        .when(F.col("_idx").isNotNull(), F.col("_idx"))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)))
    )
    return joined.select(*rows.columns, value.cast("int").alias("idx"))


def request_student_index(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Each request's student in the faculty's dictionary; unseen students share bucket n."""
    known = index.select("faculty", "student_id", F.lit(True).alias("known"))
    mapped = apply_index_keep(requests.select("request_id", "student_id", "faculty"), index, "student_id")
    return mapped.join(known, ["faculty", "student_id"], "left").select(
        "request_id", "student_id", "faculty", "idx", F.coalesce("known", F.lit(False)).alias("known")
    )


def extend_index(index: DataFrame, new_labels: DataFrame, label: str = "course_id") -> DataFrame:
    """Append labels absent from a faculty's index, numbered n, n+1, ... by label.

    ``new_labels`` holds (faculty, label) candidates; faculties without an
    index are ignored. Existing entries are kept with ``is_new`` false.
    """
    sizes = index_sizes(index)
    fresh = (
        new_labels.select("faculty", label)
        .filter(F.col(label).isNotNull())
        .distinct()
        .join(sizes, "faculty")
        .join(index.select("faculty", label), ["faculty", label], "left_anti")
    )
    numbered = number_rows(fresh, ["faculty"], [F.asc(label)], "_rank")
    added = numbered.select(
        "faculty",
        label,
        (F.col("n") + F.col("_rank")).cast("int").alias("idx"),
        F.lit(True).alias("is_new"),
    )
    kept = index.select("faculty", label, "idx", F.lit(False).alias("is_new"))
    return kept.unionByName(added)


def curriculum_labels_per_faculty(curriculum: DataFrame, faculties: DataFrame) -> DataFrame:
    """(faculty, course_id) of curriculum rows of each faculty or ALL, for given faculties."""
    fac = faculties.select("faculty").distinct()
    member = fac.select("faculty", F.col("faculty").alias("_cf")).unionByName(
        fac.select("faculty", F.lit(GENERAL).alias("_cf"))
    )
    return curriculum.select(F.col("faculty").alias("_cf"), "course_id").join(
        member, "_cf"
    ).select("faculty", "course_id")


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.

COURSE_INDEX_SQL_TAIL = """
SELECT faculty, course_id, count(*) AS frequency,
       CAST(row_number() OVER (PARTITION BY faculty ORDER BY count(*) DESC, course_id ASC) - 1 AS INTEGER) AS idx
FROM ratings GROUP BY faculty, course_id"""

STUDENT_INDEX_SQL_TAIL = """
SELECT faculty, student_id, count(*) AS frequency,
       CAST(row_number() OVER (PARTITION BY faculty ORDER BY count(*) DESC,
            CAST(student_id AS VARCHAR) ASC) - 1 AS INTEGER) AS idx
FROM ratings GROUP BY faculty, student_id"""


def _index_sql(tail: str) -> str:
    from gradewise.operators.cleaning import CLEAN_ROWS_CTE

    return f"WITH {CLEAN_ROWS_CTE} {tail}"


COURSE_INDEX_SQL = _index_sql(COURSE_INDEX_SQL_TAIL)
STUDENT_INDEX_SQL = _index_sql(STUDENT_INDEX_SQL_TAIL)


def _request_index_sql(tail: str) -> str:
    from gradewise.operators.cleaning import CLEAN_ROWS_CTE
    from gradewise.operators.requests import REQUESTS_CTE

    return (
        f"WITH {CLEAN_ROWS_CTE}, {REQUESTS_CTE}, ci AS ({COURSE_INDEX_SQL_TAIL}), "
        "sizes AS (SELECT faculty, count(*) AS n FROM ci GROUP BY 1) " + tail
    )


APPLY_INDEX_KEEP_SQL = _request_index_sql(
    """
SELECT g.request_id, g.pos, g.course_id,
       CAST(CASE WHEN q.faculty IS NULL THEN NULL ELSE coalesce(ci.idx, sizes.n, 0) END AS INTEGER) AS idx
FROM grades_clean g JOIN reqs q ON q.request_id = g.request_id
LEFT JOIN ci ON ci.faculty = q.faculty AND ci.course_id = g.course_id
LEFT JOIN sizes ON sizes.faculty = q.faculty"""
)

EXTEND_INDEX_SQL = _request_index_sql(
    """,
newc AS (
  SELECT q.faculty, g.course_id FROM grades_clean g JOIN reqs q ON q.request_id = g.request_id
  WHERE q.faculty IN (SELECT faculty FROM sizes)
  UNION
  SELECT s.faculty, c.course_id FROM curriculum c JOIN sizes s ON c.faculty = s.faculty OR c.faculty = 'ALL'
),
fresh AS (
  SELECT * FROM newc n WHERE course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ci WHERE ci.faculty = n.faculty AND ci.course_id = n.course_id)
)
SELECT faculty, course_id, idx, false AS is_new FROM ci
UNION ALL
SELECT f.faculty, f.course_id,
       CAST(s.n + row_number() OVER (PARTITION BY f.faculty ORDER BY f.course_id) - 1 AS INTEGER), true
FROM fresh f JOIN sizes s ON s.faculty = f.faculty"""
)
