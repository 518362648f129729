"""Grade analytics and course recommendation on Spark.

The library is a set of DataFrame-to-DataFrame functions (``gradewise.operators``),
column expressions (``gradewise.functions``), readers and writers
(``gradewise.sources``), end-to-end jobs over a folder of tables
(``gradewise.plans``) and Structured Streaming jobs (``gradewise.streaming``).
No function creates a SparkSession; callers pass theirs in.
"""

__version__ = "0.1.0"
