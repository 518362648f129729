"""Output locations and writers.

Jobs write their tables under one output root on shared storage. The root is
the session setting ``spark.gradewise.output.dir`` when given, else Spark's own
``spark.sql.warehouse.dir``. Lineage is cut with ``checkpoint()`` in the folder
the cluster names in ``spark.checkpoint.dir``; only when the session has none
is a folder under the output root used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.sources.tables import read_csv

OUTPUT_DIR_KEY = "spark.gradewise.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Path of output table ``name`` under the output root."""
    return f"{output_root(spark)}/gradewise/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set under the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/gradewise/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    ``mode="overwrite"`` replaces the previous table at that path. The result
    is read back from storage so later steps start from the written files.

    Folders are named by copies of the ``partition_by`` columns; the columns
    themselves stay in the files, so codes such as '007' keep their type and an
    empty code stays apart from null.
    """
    folders = {f"{c}_folder": F.col(c) for c in partition_by or ()}
    writer = df.withColumns(folders).write.mode(mode) if folders else df.write.mode(mode)
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).drop(*folders)


def write_csv_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the CSV files at ``path`` by the rows of ``df``, and return them as stored.

    Every cell is quoted, so blanks, quotes, line breaks and codes such as '007' stay as
    they are. CSV can't tell an empty text from a missing one; both are read as null.
    Folders are named by copies of the ``partition_by`` columns, as in ``write_table``.
    """
    folders = {f"{c}_folder": F.col(c) for c in partition_by}
    rows = df.withColumns(folders) if folders else df
    rows.write.mode("overwrite").partitionBy(*folders).csv(
        path, header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
    stored = read_csv(df.sparkSession, path, df.schema).drop(*folders)
    texts = {name: F.nullif(F.col(name), F.lit("")) for name, kind in df.dtypes if kind == "string"}
    return stored.withColumns(texts) if texts else stored
