"""Training dialogues from every participant's point of view.

A conversation with several speakers teaches an assistant once for each of them: in
each rendering one speaker is the assistant, whose messages are trained on, and all
others are users who are called by name. System messages stay what they are.

Messages are rendered one by one and stay separate rows, so a conversation may be of
any length. The dialogue of a perspective is the texts of its rows in order of ``turn``
(null last), then ``speaker`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.sources.tables import load

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNNAMED = "unknown"


def plain(text: Column) -> Column:
    """The text with a blank inside whatever reads like a message mark, so that no message can end itself."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=im_(?:start|end)\|>)", "< |")


def person(role: Column) -> Column:
    """Who speaks: the role without blanks around it; an empty one is null."""
    return F.nullif(F.trim(role), F.lit(""))


def names(people: DataFrame) -> DataFrame:
    """Add to ``people`` (conv_id, person) a ``name`` that fits on the header line and that nobody else in the conversation has.

    Blanks and marks become ``_`` and a missing name ``unknown``. If that makes two people look the same, all but
    the one who is really called so get a number after ``~``, which no other name can hold.
    """
    written = F.coalesce(F.regexp_replace("person", r"[\s<>|=~]+", "_"), F.lit(UNNAMED))
    alike = Window.partitionBy("conv_id", "name").orderBy(~F.col("person").eqNullSafe(F.col("name")), "person")
    numbered = people.withColumn("name", written).withColumn("_n", F.row_number().over(alike))
    return numbered.withColumn("name", F.when(F.col("_n") > 1, F.concat_ws("~", "name", "_n")).otherwise(F.col("name"))).drop("_n")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render every message of ``turns`` (conv_id, turn, role, text; others are ignored) for every participant.

    Speakers are told apart by their role, without blanks around it. Returns conv_id, perspective (who is the assistant), turn, speaker, role (in this
    rendering), text (the message with its marks), mask_start and mask_end (the characters
    of ``text`` to train on: the message and its end mark, or nothing) and trained. A conversation
    with system messages alone has no participant and gives no rows. A null text is
    an empty message; a null conv_id is a conversation of its own; repeated rows stay.
    """
    said = turns.select("conv_id", "turn", person(F.col("role")).alias("person"), plain(F.col("text")).alias("message"))
    people = names(said.select("conv_id", "person").distinct()).select(F.col("conv_id").alias("_c"), F.col("person").alias("_p"), "name")
    said = (said.join(people, F.col("conv_id").eqNullSafe(F.col("_c")) & F.col("person").eqNullSafe(F.col("_p")))
            .select("conv_id", "turn", "message", F.col("name").alias("speaker")))
    others = people.where(~F.col("_p").eqNullSafe(F.lit(SYSTEM))).select("_c", F.col("name").alias("perspective"))
    seen = said.join(others, F.col("conv_id").eqNullSafe(F.col("_c"))).drop("_c")
    role = (F.when(F.col("speaker") == SYSTEM, SYSTEM).when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user"))
    seen = seen.withColumn("role", role).withColumn("trained", F.col("role") == "assistant")
    name = F.when(F.col("role") == "user", F.concat(F.lit(" name="), "speaker")).otherwise("")
    head = F.concat(F.lit(BEGIN), "role", name, F.lit("\n"))
    text = F.concat(head, "message", F.lit(END + "\n"))
    start = F.when(F.col("trained"), F.char_length(head)).otherwise(0)
    end = F.when(F.col("trained"), F.char_length(head) + F.char_length("message") + len(END)).otherwise(0)
    return seen.select("conv_id", "perspective", "turn", "speaker", "role", text.alias("text"), start.alias("mask_start"),
                       end.alias("mask_end"), "trained")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole conversations table from every participant's point of view."""
    return rotate_perspectives(load(spark, data_dir, "conversations", ["conv_id", "turn", "role", "text"]))
