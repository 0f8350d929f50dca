"""Conversations rendered once from the view of each participant.

A dialogue of several people holds as many lessons as it has speakers. For
each of them the whole dialogue is written out with that speaker as the
assistant and the others as users under their names, and the mask says which
characters a model should learn from: those the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.sources.tables import read_table

ASSISTANT, USER, SYSTEM, END = "<|assistant|>", "<|user|>", "<|system|>", "<|end|>\n"


def _segments(turn: Column, view: Column, learn: bool) -> Column:
    """(text, train) of a turn's head and body, seen by ``view``, who learns from own words if ``learn``."""
    own = turn["speaker"] == view
    head = (
        F.when(own, F.lit(ASSISTANT))
        .when(turn["speaker"] == "system", F.lit(SYSTEM))
        .otherwise(F.concat(F.lit(USER), turn["speaker"], F.lit(": ")))
    )
    return F.array(
        F.struct(head.alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(turn["said"], F.lit(END)).alias("text"), (own & F.lit(learn)).alias("train")),
    )


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = 256,
    context_turns: int = 16,
) -> DataFrame:
    """One row per conversation part and participant: the dialogue as that participant's training text.

    Returns the conversation's id, ``part``, ``piece``, ``assistant`` (the participant),
    ``dialogue``, ``mask`` and ``n_turns``. The mask lists (chars, train) runs in order; their
    chars add up to the dialogue's length. A part holds turns number part * part_turns up to the
    next part's, and a part with more rows than that (repeated numbers, null ids) goes on in
    further pieces, so that no dialogue outgrows memory and no turn is left out. Everyone who
    speaks in a conversation has a view of each of its pieces; ``system`` turns are shown to all
    and have none. A piece begins with what was said before it: every different system turn, then
    up to ``context_turns`` turns of others. Nobody learns from these again, and ``n_turns`` leaves
    them out.

    Rows of one turn number follow in order of role and text, repeated rows each. A null role
    speaks as ``unknown``, a null text says nothing, null turns come first and null ids form one
    conversation. Markers inside a message are broken up with a space, so that no message can
    end its own turn. Other input columns are ignored.
    """
    def safe(c: Column) -> Column:
        return F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))

    said = turns.select(
        F.col(conversation).alias("_conversation"),
        F.floor(F.coalesce(F.col(turn), F.lit(0)) / part_turns).alias("part"),
        F.col(turn).alias("turn"),
        safe(F.coalesce(F.col(role), F.lit("unknown"))).alias("speaker"),
        safe(F.col(text)).alias("said"),
    )
    in_order = Window.partitionBy("_conversation", "part").orderBy("turn", "speaker", "said")
    number = F.row_number().over(in_order)
    pieces = said.withColumn("number", number).withColumn("piece", F.floor((F.col("number") - 1) / part_turns))
    dialogues = pieces.groupBy("_conversation", "part", "piece").agg(
        F.sort_array(F.collect_list(F.struct("number", "speaker", "said"))).alias("turns")
    )
    key = ["_conversation", "part", "piece"]
    spoken = F.filter("turns", lambda t: t["speaker"] != "system")
    outline = dialogues.select(
        *key,
        F.array_distinct(F.transform(spoken, lambda t: t["speaker"])).alias("speakers"),
        F.transform(F.filter("turns", lambda t: t["speaker"] == "system"), lambda t: t["said"]).alias("system"),
        F.slice(spoken, F.greatest(F.size(spoken) - context_turns + 1, F.lit(1)), F.lit(context_turns)).alias("last"),
    )
    whole = Window.partitionBy("_conversation")
    before = whole.orderBy("part", "piece")
    earlier = F.array_distinct(F.flatten(F.collect_list("system").over(before.rowsBetween(Window.unboundedPreceding, -1))))
    recent = F.flatten(F.collect_list("last").over(before.rowsBetween(-context_turns, -1)))
    context = outline.select(
        *[F.col(c).alias(f"{c}_of") for c in key],
        F.array_distinct(F.flatten(F.collect_list("speakers").over(whole))).alias("participants"),
        F.transform(earlier, lambda t: F.struct(F.lit(0).alias("number"), F.lit("system").alias("speaker"), t.alias("said"))).alias("earlier"),
        recent.alias("recent"),
    )
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_of"))
    views = dialogues.join(context, same).withColumn("assistant", F.explode("participants"))
    recent = F.slice("recent", F.greatest(F.size("recent") - context_turns + 1, F.lit(1)), F.lit(context_turns))
    repeated = F.transform(F.concat("earlier", recent), lambda t: _segments(t, F.col("assistant"), False))
    rendered = F.flatten(F.concat(repeated, F.transform("turns", lambda t: _segments(t, F.col("assistant"), True))))
    return views.withColumn("segments", rendered).select(
        F.col("_conversation").alias(conversation),
        "part",
        "piece",
        "assistant",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("dialogue"),
        F.transform(
            "segments", lambda s: F.struct(F.length(s["text"]).alias("chars"), s["train"].alias("train"))
        ).alias("mask"),
        F.size("turns").alias("n_turns"),
    )


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each participant, with the mask of what to learn."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
