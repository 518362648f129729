"""Shards of equal row count that keep copies and related documents together.

Documents with the same text form one group, and groups that share a line are
linked. A group starts with the others of its most common line that fits in a
shard. Then labels (shard numbers) spread along the links: in every round each
shared line names the shard where most of its texts are, and a group moves to
the shard that its lines name most strongly, as far as the shard's quota
allows. Rounds end when few groups move or the lines' texts come no closer
together.

Texts without links then fill the labels up to a shard's rows. Afterwards all
documents are put in the order of their label and dealt out in 24 equal runs, so
that counts are at most one apart. Only a run's ends can separate documents of
one label, and there documents without copies and links stand first; between
them, texts stand by the line that ties them to their label. A group larger than
a shard fills whole shards, and only its remaining rows count for its label.

Null and empty texts have size 0 plus the row overhead and form one group.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.texts import read_documents
from gradewise.sources.sinks import reliable_checkpoint

SHARDS = 24
SETTLED = 0.01  # share of linked groups that may still move when rounds end
LEAST_GAIN = 0.001  # by which a round must bring linked groups closer together
ROW_OVERHEAD = 8
SHORTEST_LINE = 20  # characters of a line that counts as a link
SLACK = 1.05  # quota of a shard over the even share
PARTITION_BITS = 33  # monotonically_increasing_id puts the partition above these bits


def describe_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, text_key, line_keys) of every document.

    ``line_keys`` are the hashes of all the text's longer lines, each once.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) >= SHORTEST_LINE)
    return docs.select(
        docs["doc_id"],
        (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.lit(1)).alias("text_key"),
        F.array_sort(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))).alias("line_keys"),
    )


def favourite_labels(groups: DataFrame, links: DataFrame) -> DataFrame:
    """(line_key, wish, strength) of every shared line.

    ``wish`` is the shard with most of the line's texts, and ``strength`` their
    number times their share in millionths: a line found everywhere is weak.
    """
    votes = links.join(groups, "text_key").groupBy("line_key", "label").agg(F.count(F.lit(1)).alias("votes"))
    named = votes.groupBy("line_key").agg(
        F.max_by("label", F.struct("votes", -F.col("label"))).alias("wish"),
        F.max("votes").alias("votes"), F.sum("votes").alias("total"),
    )
    # Written out, so that a join can split a line that very many texts share.
    return reliable_checkpoint(named.select("line_key", "wish", (F.col("votes") * F.expr("votes * 1000000 DIV total")).alias("strength")))


def spread_labels(groups: DataFrame, links: DataFrame, favourites: DataFrame, quota: float, turn: int) -> DataFrame:
    """One round: groups move towards the shard that their lines name most strongly.

    ``groups`` has text_key, n_rows and label, ``links`` text_key and line_key.
    A shard takes as many rows as its ``quota`` and its own leavers leave room
    for; which groups go follows a hash. ``moved`` tells which did.
    """
    pulls = links.join(favourites, "line_key").groupBy("text_key", "wish").agg(F.sum("strength").alias("pull"))
    wishes = pulls.groupBy("text_key").agg(F.max_by("wish", F.struct("pull", -F.col("wish"))).alias("wish"))
    wanted = groups.join(wishes, "text_key", "left").withColumn("wish", F.coalesce("wish", "label"))
    # One row per pair of shards, then one per shard.
    flows = wanted.groupBy("label", "wish").agg(F.sum("n_rows").alias("n"))
    leaves = F.when(F.col("label") != F.col("wish"), F.col("n")).otherwise(0)
    inflow = flows.groupBy(F.col("wish").alias("to")).agg(F.sum(leaves).alias("arriving"))
    stock = flows.groupBy(F.col("label").alias("to")).agg(F.sum("n").alias("held"), F.sum(leaves).alias("leaving"))
    room = quota - F.coalesce("held", F.lit(0)) + F.coalesce("leaving", F.lit(0))
    shares = inflow.join(stock, "to", "left").select(
        F.col("to").alias("wish"), (room / F.greatest("arriving", F.lit(1))).alias("taken_share")
    )
    draw = F.pmod(F.xxhash64("text_key", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    goes = (F.col("label") != F.col("wish")) & (draw < F.col("taken_share"))
    return wanted.join(F.broadcast(shares), "wish").select(
        "text_key", "n_rows", F.when(goes, F.col("wish")).otherwise(F.col("label")).alias("label"), goes.alias("moved")
    )


def settle_labels(groups: DataFrame, links: DataFrame, quota: float) -> DataFrame:
    """``groups`` after as many rounds as bring linked groups together."""
    few = SETTLED * links.select("text_key").distinct().count()
    before, together, turn = groups, 0, 0
    while True:
        favourites = favourite_labels(groups, links)
        reached = favourites.agg(F.sum("strength")).first()[0] or 0
        if reached <= together * (1 + LEAST_GAIN):
            return groups if reached > together else before
        moved = reliable_checkpoint(spread_labels(groups, links, favourites, quota, turn))
        before, groups, together, turn = groups, moved.drop("moved"), reached, turn + 1
        if moved.where("moved").count() <= few:
            return groups


def fill_labels(texts: DataFrame, groups: DataFrame, even: float, n_labels: int) -> DataFrame:
    """(text_key, label) of ``texts``, which have no links, where ``groups`` leave room."""
    held = {r["label"]: r["n"] for r in groups.groupBy("label").agg(F.sum("n_rows").alias("n")).collect()}
    room = [max(even - held.get(label, 0), 0) for label in range(n_labels)]
    ends = [end / (sum(room) or 1) for end in accumulate(room)][:-1]
    draw = F.pmod(F.xxhash64("text_key"), F.lit(1_000_000_000)) / 1_000_000_000
    passed = F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda end: end <= draw)
    return texts.select("text_key", F.size(passed).alias("label"))


def assign_shards(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    Shards differ by at most one row; slots count from 0 in each.
    """
    described = reliable_checkpoint(describe_documents(docs))
    texts = described.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("line_keys").alias("line_keys")
    )
    texts = reliable_checkpoint(texts)
    even = max(described.count() / n_shards, 1)
    # Rows of a group beyond the shards that it fills alone, and the number of those shards.
    alone = F.floor(F.col("n_rows") / even)
    n_labels = max(n_shards - (texts.agg(F.sum(alone)).first()[0] or 0), 1)
    rest = (F.col("n_rows") - F.floor(alone * even)).alias("n_rows")
    quota = SLACK * even
    exploded = texts.select("text_key", F.explode("line_keys").alias("line_key"))
    shared = reliable_checkpoint(exploded.groupBy("line_key").agg(F.count(F.lit(1)).alias("n_texts")).where("n_texts > 1"))
    links = reliable_checkpoint(exploded.join(shared, "line_key"))
    leading = links.where(F.col("n_texts") <= quota).groupBy("text_key").agg(
        F.max_by("line_key", F.struct("n_texts", "line_key")).alias("leading")
    )
    start = F.pmod(F.xxhash64(F.coalesce("leading", "line_key")), F.lit(n_labels)).cast("int")
    linked = links.groupBy("text_key").agg(F.min("line_key").alias("line_key"))
    groups = reliable_checkpoint(
        texts.join(linked, "text_key").join(leading, "text_key", "left").select("text_key", rest, start.alias("label"))
    )
    links = links.select("text_key", "line_key")
    groups = settle_labels(groups, links, quota)
    # The strongest of the lines that name a text's own label ties it to the label.
    ties = links.join(favourite_labels(groups, links), "line_key").join(groups, "text_key").where("wish = label")
    ties = ties.groupBy("text_key").agg(F.max_by("line_key", F.struct("strength", "line_key")).alias("tie"))
    others = fill_labels(texts.join(linked, "text_key", "left_anti"), groups, even, n_labels)
    placed = groups.select("text_key", "label").join(ties, "text_key", "left").withColumn("linked", F.lit(True))
    placed = placed.unionByName(others.withColumns({"tie": F.lit(None).cast("bigint"), "linked": F.lit(False)}))

    side = (
        F.when(alone > 0, -1).when(F.col("linked") | (F.col("n_rows") > 1), 1)
        .otherwise(F.pmod(F.col("text_key"), F.lit(2)) * 2)
    )
    placed = reliable_checkpoint(
        texts.join(placed, "text_key").select("text_key", "label", side.alias("side"), F.coalesce("tie", "text_key").alias("tie"))
    )
    order = ["label", "side", "tie", "text_key", "doc_id"]
    ordered = (
        described.drop("line_keys").join(placed, "text_key")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("doc_id", "size", "text_crc32", F.monotonically_increasing_id().alias("place"))
    )
    ordered = reliable_checkpoint(ordered).select(
        "*",
        F.shiftright("place", PARTITION_BITS).alias("part"),
        F.col("place").bitwiseAND((1 << PARTITION_BITS) - 1).alias("within"),
    )
    # One row per partition: where its rows begin in the whole order.
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = sizes.select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("begin"), F.sum("n").over(everything).alias("total")
    )
    # Whole-number division: shard s begins at position floor(s * total / n_shards).
    return ordered.join(begins, "part").withColumn("position", F.col("begin") + F.col("within")).select(
        "doc_id", "size", "text_crc32",
        F.expr(f"CAST(((position + 1) * {n_shards} - 1) DIV total AS INT)").alias("shard"),
        "position", "total",
    ).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"position - (shard * total) DIV {n_shards}").alias("slot"),
    )


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document under the law of equal row counts."""
    return assign_shards(read_documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
