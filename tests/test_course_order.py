"""First tries and the effect of an earlier course, on made-up attempts."""

from gradewise.operators.course_order import course_order_effect, first_tries
from gradewise.sources.tables import RAW_TRANSCRIPT_SCHEMA
from table_sets import rows_of_spark


def _raw(spark, rows):
    names = ("student_id", "course_id", "school_year", "semester", "grade")
    return spark.createDataFrame([dict(zip(names, r), faculty="F") for r in rows], RAW_TRANSCRIPT_SCHEMA)


def test_only_passes_of_earlier_terms_prepare(spark):
    raw = _raw(spark, [
        ("1", "A", "2020", "1", "7"), ("1", "B", "2020", "2", "3"), ("1", "B", "2020", "2", "8"),  # prepared, passes
        ("2", "A", "2020", "1", "4"), ("2", "A", "2021", "1", "9"), ("2", "B", "2020", "2", "2"),  # A passed too late
        ("3", "A", "2020", "2", "9"), ("3", "B", "2020", "2", "9"),  # same term
        ("4", "B", "2020", "2", "5"), ("4", "B", "2019", "3", "1"), ("4", "A", "x", "1", "9"),  # first try fails, A has no year
    ])
    tries = first_tries(raw)
    want = [("F", "A", "B", 1, 3, 100.0, 100 / 3)]
    for size in (1, 4096):
        assert rows_of_spark(course_order_effect(tries, size)) == [tuple(round(v, 6) if isinstance(v, float) else v for v in want[0])]
    assert course_order_effect(tries.limit(0)).count() == 0
