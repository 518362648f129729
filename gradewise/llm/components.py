"""Connected components of a link table, by repeated Spark joins."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.sources.sinks import checkpoint_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is its smallest node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a
    node to itself do not matter. Every node points to a smaller one, itself at first.
    Every turn a node, and the one it points to, take the smallest target's target
    among the node's neighbours. So whole trees of nodes join at once, and a long
    chain takes few turns. Only minima cross the shuffle.

    Tables of the loop are written and read as files. A checkpoint would keep the size
    estimated for its query, which for joins is the product of both sides: its number
    of digits doubles every turn until it fills the driver, and small tables are never
    broadcast.
    """
    folder = f"{checkpoint_dir(links.sparkSession)}/components-{uuid.uuid4().hex}"
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_table(both.distinct(), f"{folder}/links")
    labels = write_table(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), f"{folder}/labels_1")
    for turn in count():
        further = labels.select(F.col("a").alias("label"), F.col("label").alias("further"))
        ahead = labels.join(further, "label")
        near = both.join(ahead.select(F.col("a").alias("b"), "further"), "b").groupBy("a").agg(F.min("further").alias("near"))
        own = F.struct("a", F.least("further", "near").alias("next"), "label")
        target = F.struct(F.col("label").alias("a"), F.col("near").alias("next"), F.lit(None).cast("bigint").alias("label"))
        moved = near.join(ahead, "a").select(F.inline(F.array(own, target)))
        moved = moved.groupBy("a").agg(F.min("next").alias("next"), F.max("label").alias("label"))
        # Two folders in turn: one is read while the other is replaced.
        moved = write_table(moved, f"{folder}/labels_{turn % 2}")
        labels = moved.select("a", F.col("next").alias("label"))
        if moved.where("label <> next").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
