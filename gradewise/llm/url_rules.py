"""Domain lists with dates, applied to each capture as of its fetch time.

A list entry (domain, listed_on, action) holds from its day until the next
entry of the same domain. The entries of a domain become one row with all its
validity intervals, at most one per day, so the join finds one row for a domain
however often it is captured or listed. Of several listed domains that a host
belongs to, the longest with an interval at fetch time decides.

Entries without domain or date are ignored; of several entries for one domain
and day the alphabetically last action holds. Captures without a readable host
or fetch time, or without a valid entry, have no action and are kept. Addresses made
of numbers belong to no domain but themselves, and a dot at the end of a name does
not matter. Repeated captures, and different ones with the same id, keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "block"
INTERVALS = "array<struct<valid_from: date, valid_to: date, action: string>>"


def entry_intervals(entries: DataFrame) -> DataFrame:
    """(domain, intervals): what each domain's entries say and from when to when."""
    domain = F.rtrim(F.lower(F.trim(entries["domain"])), F.lit("."))
    daily = (
        entries.select(domain.alias("domain"), entries["listed_on"].cast("date").alias("valid_from"), entries["action"])
        .where("domain IS NOT NULL AND valid_from IS NOT NULL")
        .groupBy("domain", "valid_from").agg(F.max("action").alias("action"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    spans = daily.withColumn("valid_to", following)
    return spans.groupBy("domain").agg(F.collect_list(F.struct("valid_from", "valid_to", "action")).alias("intervals"))


def parent_domains(host: str):
    """The host and the domains above it that have at least two labels; of an address only itself."""
    labels = F.split(host, r"\.")
    above = F.when(F.col(host).rlike(r"^[0-9.]+$|:"), 1).otherwise(F.greatest(F.size(labels) - 1, F.lit(1)))
    starts = F.sequence(F.lit(1), above)
    return F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def decide_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (capture_id, url, fetched_at) with the entry that decides it."""
    hosts = captures.select(
        captures["capture_id"], captures["fetched_at"],
        F.rtrim(F.lower(F.try_parse_url(captures["url"], F.lit("HOST"))), F.lit(".")).alias("host"),
    )
    asked = hosts.select("*", F.posexplode_outer(parent_domains("host")).alias("nth", "domain"))
    day = F.col("fetched_at").cast("date")
    valid = F.filter(
        "intervals", lambda i: (i["valid_from"] <= day) & (i["valid_to"].isNull() | (day < i["valid_to"]))
    )
    found = asked.join(entry_intervals(entries), "domain", "left").withColumn("entry", F.get(valid, F.lit(0)))
    match = F.when(F.col("entry").isNotNull(), F.struct("domain", "entry"))
    decided = found.groupBy("capture_id", "host", "fetched_at").agg(
        # Each capture asks once for its whole host, so this counts the captures.
        F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("captures"),
        F.max_by(match, F.when(F.col("entry").isNotNull(), F.length("domain"))).alias("match"),
    )
    decided = decided.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("captures"))))
    action = F.col("match.entry.action")
    return decided.select(
        "capture_id", "host", "fetched_at",
        F.col("match.domain").alias("listed_domain"),
        F.col("match.entry.valid_from").alias("valid_from"),
        F.col("match.entry.valid_to").alias("valid_to"),
        action.alias("action"),
        (F.coalesce(action, F.lit("")) != BLOCK).alias("kept"),
    )
