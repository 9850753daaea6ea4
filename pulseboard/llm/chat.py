"""Chat transcripts rebuilt from event logs and rendered as training text.

Logs hold one event per row: a whole message, a streamed delta that continues it, an
edit that replaces it, or a regeneration that starts it anew. Folding them in order
leaves one final message per turn. The template writes a turn as

    [INST] role [/INST] text</s>

and the text of assistant turns is what a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The template's control strings, with any backslashes after their first character.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
BEFORE_ROLE, BEFORE_TEXT, END = "[INST] ", " [/INST] ", "</s>"


def escape(text: Column) -> Column:
    """Puts one more backslash into every control string, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """The last state of every message: conv_id, turn, role and text.

    ``events`` has conv_id, seq (their order), turn, kind, role and text. ``message``,
    ``edit`` and ``regenerate`` (its text may be null) begin the turn's text anew;
    every other kind, null too, continues it. The role is the last one given. Null
    texts and roles count as empty. Events of equal seq follow by kind and text.
    """
    order = Window.partitionBy("conv_id", "turn").orderBy("seq", "kind", "text")
    begins = F.coalesce(F.col("kind").isin("message", "edit", "regenerate"), F.lit(False))
    numbered = events.select("conv_id", "turn", "kind", "role", F.coalesce("text", F.lit("")).alias("text"), F.row_number().over(order).alias("nth"), begins.alias("begins"))
    last_start = F.max(F.when(F.col("begins"), F.col("nth"))).over(Window.partitionBy("conv_id", "turn"))
    return (
        numbered.withColumn("from", F.coalesce(last_start, F.lit(1)))
        .groupBy("conv_id", "turn")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("nth") >= F.col("from"), F.struct("nth", "text")))).alias("parts"),
            F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("nth"))), F.lit("")).alias("role"),
        )
        .select("conv_id", "turn", "role", F.array_join(F.col("parts.text"), "").alias("text"))
    )


def format_chats(events: DataFrame) -> DataFrame:
    """Every conversation as one training text with its loss mask.

    Returns conv_id, formatted, and loss: the spans of assistant texts in it as start
    (from 0) and length, in code points. Events without a conv_id form one conversation.
    """
    text = escape(F.col("text"))
    head = F.concat(F.lit(BEFORE_ROLE), escape(F.col("role")), F.lit(BEFORE_TEXT))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = final_messages(events).select("conv_id", "turn", "role", head.alias("head"), text.alias("text"))
    turns = turns.withColumn("rendered", F.concat("head", "text", F.lit(END)))
    start = F.coalesce(F.sum(F.length("rendered").cast("long")).over(before), F.lit(0)) + F.length("head")
    span = F.struct(start.alias("start"), F.length("text").cast("long").alias("length"))
    return (
        turns.withColumn("span", F.when(F.col("role") == "assistant", span))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "rendered"))).alias("turns"), F.array_sort(F.collect_list("span")).alias("loss"))
        .select("conv_id", F.array_join(F.col("turns.rendered"), "").alias("formatted"), "loss")
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """The turns (role and text) and the loss text, read back from the training text alone."""
    written = F.slice(F.split("formatted", END, -1), 1, F.size(F.split("formatted", END, -1)) - 1)
    def role(t: Column) -> Column:
        return F.substring_index(F.substr(t, F.lit(len(BEFORE_ROLE) + 1)), BEFORE_TEXT, 1)

    turns = F.transform(written, lambda t: F.struct(
        unescape(role(t)).alias("role"),
        unescape(F.substr(t, F.length(role(t)) + F.lit(len(BEFORE_ROLE + BEFORE_TEXT) + 1))).alias("text"),
    ))
    trained = F.transform("loss", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(trained, "").alias("loss_text"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations of whole messages and returns what reads back from the result.

    ``conversations`` has conv_id, turn, role and text. Every row is a turn, in order of
    turn, then role and text; so repeated rows stay. Returns conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline per turn), loss_chars and loss_sha256
    (of the assistant texts), and formatted_chars.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    events = conversations.select("conv_id", place.alias("seq"), place.alias("turn"), F.lit("message").alias("kind"), "role", "text")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(events)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
