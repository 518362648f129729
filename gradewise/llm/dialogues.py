"""Dialogues of several speakers, rendered once from each speaker's view.

For every participant of a dialogue all turns are written out with that
speaker as the assistant and the others as named users; only the assistant's
words are to be learned. The result has one row per view and turn, so a
dialogue of any length is spread over tasks; joining a view's segments by turn
gives the whole training text.

System turns belong to every view and are nobody's own. A missing or blank role
is the speaker ``unknown``, a null text is empty, and repeated turns stay
repeated. Turns that share a number stand side by side, in no set order. Rows
without a dialogue id belong to no dialogue and are left out.

Marks begin with ``<|``. Where a text or name holds such a beginning, a backslash
goes between its two characters (one more where there are some already), so nobody's
words can open or close a turn, and taking one backslash out gives the words back.
A name's white space, line ends included, becomes single blanks in the heading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.sources.tables import read_table

SYSTEM = "system"
UNKNOWN = "unknown"
TURN_START, TURN_END = "<|turn|>", "<|end|>\n"


def escape_marks(text: Column) -> Column:
    """The text with no turn marks in it; ``unescape_marks`` gives it back."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Segments of every view: (conv_id, perspective, turn, role, name, segment, ...).

    ``learn_from`` and ``learn_to`` give the characters of ``segment`` that are
    learned, from the first of the speaker's text to the end mark; both are null
    where nothing is learned.
    """
    speaker = F.coalesce(F.nullif(F.trim(turns["role"]), F.lit("")), F.lit(UNKNOWN))
    spoken = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"], turns["turn"], speaker.alias("speaker"), escape_marks(F.coalesce(turns["text"], F.lit(""))).alias("text"),
    )
    views = spoken.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    system = F.col("speaker") == SYSTEM
    role = F.when(system, SYSTEM).when(own, "assistant").otherwise("user")
    name = F.when(~own & ~system, F.col("speaker"))
    shown = escape_marks(F.regexp_replace("name", r"[\s\u0085\u2028\u2029]+", " "))
    head = F.concat(F.lit(TURN_START), "role", F.coalesce(F.concat(F.lit(" "), shown), F.lit("")), F.lit("\n"))
    learned = F.col("role") == "assistant"
    return (
        spoken.join(views, "conv_id")
        .select("conv_id", "perspective", "turn", role.alias("role"), name.alias("name"), "text")
        .select("*", head.alias("head"))
        .select(
            "conv_id", "perspective", "turn", "role", "name",
            F.concat("head", "text", F.lit(TURN_END)).alias("segment"),
            F.when(learned, F.length("head")).alias("learn_from"),
            F.when(learned, F.length("head") + F.length("text") + len(TURN_END.rstrip())).alias("learn_to"),
        )
    )


def run_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dialogue from the view of each of its speakers."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations"))
