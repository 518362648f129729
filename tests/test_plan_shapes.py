"""Physical plans of the batch jobs: no cartesian products, nested-loop joins or row UDFs.

Exact all-pairs work is done with block matrix products and equi-joins, and
scalar logic stays in native expressions, so none of these operators may
appear in any job's plan.
"""

from __future__ import annotations

import inspect

import pytest

from table_sets import table_dir
from gradewise.operators import cleaning
from gradewise.plans import analysis, transcripts
from gradewise.sources.tables import read_raw_transcripts, read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

JOBS = [
    (module.__name__.rsplit(".", 1)[1] + "." + name, fn)
    for module in (transcripts, analysis)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == module.__name__
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_pairwise_or_row_operators(spark, name, job):
    df = job(spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, (name, found)


def validation_counts(spark, base):
    return cleaning.raw_validation_report(read_raw_transcripts(spark, base), read_table(spark, base, "curriculum"))


@pytest.mark.parametrize(
    "job,key",
    [
        (transcripts.clean_rows, "course_id"),
        (transcripts.run_duplicate_export_rows, "school_year"),
        (validation_counts, "school_year"),
    ],
)
def test_exports_are_dealt_out_before_they_are_gathered(spark, job, key):
    plan = job(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    at = plan.rindex(f"Exchange hashpartitioning({key}")
    read = plan[at : plan.index("Scan parquet", at)]  # what a task does with the rows of its input split
    assert not any(op in read for op in ("Sort", "WindowGroupLimit", "HashAggregate"))
