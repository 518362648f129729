"""Input tables.

Tables live as Parquet under one base folder, one ``<name>.parquet`` file or
folder per table. Raw grade exports are always read with an explicit all-text
schema, so a malformed cell never fails the scan and no inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw grade exports as typed from the registrar's workbooks: every cell is text,
# only the export instant is a timestamp.
RAW_TEXT_COLUMNS = (
    "school_year",
    "semester",
    "course_id",
    "course_name",
    "credits",
    "faculty",
    "track",
    "track_name",
    "class_name",
    "student_id",
    "grade",
    "source_file",
)

RAW_TRANSCRIPT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("exported_at", T.TimestampType(), True)]
)

GRADE_ENTRY = T.StructType(
    [
        T.StructField("course_id", T.StringType(), True),
        T.StructField("course_name", T.StringType(), True),
        T.StructField("credits", T.IntegerType(), True),
        T.StructField("grade", T.StringType(), True),
    ]
)

GRADE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("student_id", T.LongType(), True),
        T.StructField("faculty", T.StringType(), True),
        T.StructField("track", T.StringType(), True),
        T.StructField("subtrack", T.StringType(), True),
        T.StructField("semester", T.IntegerType(), True),
        T.StructField("credit_total", T.IntegerType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("grades", T.ArrayType(GRADE_ENTRY, True), True),
    ]
)


# Instants in CSV files, to the microsecond; other ISO forms are read as well.
CSV_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read raw grade exports with the all-text schema (no inference)."""
    return spark.read.schema(RAW_TRANSCRIPT_SCHEMA).parquet(
        table_path(base_dir, "transcript_raw")
    )


def read_grade_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(GRADE_REQUEST_SCHEMA).parquet(
        table_path(base_dir, "grade_requests")
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header line under a declared schema.

    Columns are found by their order, which the header must confirm. A cell that does
    not fit its type becomes null. Files whose quoted cells hold no line breaks can be
    read with ``line_breaks=False``, which lets Spark share a large file out to many tasks.
    """
    return spark.read.schema(schema).csv(
        path, header=True, enforceSchema=False, multiLine=line_breaks, escape='"', timestampFormat=CSV_TIMESTAMPS
    )
