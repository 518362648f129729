"""Positions, ranks and successors under a total order, without one-task groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` puts a whole group
into one task. When a group can grow with the data (students of a faculty),
the rows are instead range-partitioned on (g, o), numbered inside each
partition, and shifted by the row counts of the earlier partitions of the
same group (a prefix sum over a table of one row per partition and group).
The numbered rows are checkpointed first so that every later step sees the
same partition layout, also after a lost executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.sources.sinks import reliable_checkpoint


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    out_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group under ``order_cols``.

    ``order_cols`` must make the order total within a group (add a unique
    tiebreak), otherwise positions of tied rows are arbitrary.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.asc_nulls_last(c) for c in group_cols] + list(order_cols)
    ranged = df.repartitionByRange(n, *sort_keys).withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    local = reliable_checkpoint(ranged.withColumn("_local", F.row_number().over(local_w) - 1))

    counts = local.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        if group_cols
        else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    keys = ["_pid", *group_cols]
    offsets = (
        counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
            *[F.col(c).alias("_o" + c) for c in keys], "_offset"
        )
    )
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_o" + c)) for c in keys])
    joined = local.join(offsets, on)
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local")).cast("bigint").alias(out_col),
    )


def rank_desc(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    tiebreak: list[Column],
    out_col: str = "rank",
) -> DataFrame:
    """rank = 1 + number of rows of the group with a strictly greater value.

    Built from global positions: a tie group's rank is its first position.
    """
    numbered = number_rows(
        df, group_cols, [F.desc_nulls_last(value_col), *tiebreak], "_position"
    )
    keys = [*group_cols, value_col]
    first = numbered.groupBy(*keys).agg(F.min("_position").alias("_first")).select(
        *[F.col(c).alias("_f" + c) for c in keys], "_first"
    )
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_f" + c)) for c in keys])
    joined = numbered.join(first, on)
    return joined.select(*df.columns, (F.col("_first") + 1).cast("int").alias(out_col))


def with_successor(df: DataFrame, key: str, prefix: str = "next_") -> DataFrame:
    """Pair each row with the row holding the next larger ``key`` (an inner join).

    The largest key has no successor and is absent from the result.
    """
    numbered = number_rows(df, [], [F.asc(key)], "_position")
    nxt = numbered.select(
        *[F.col(c).alias(prefix + c) for c in df.columns], (F.col("_position") - 1).alias("_position")
    )
    return numbered.join(nxt, "_position").drop("_position")
