"""Format conversations for training: one example per assistant turn.

Every assistant turn becomes an example of its own that holds all turns up to it
as context and trains on that reply alone. A conversation's last turn also
becomes an example when it isn't the assistant's, with nothing to train on, so
the examples hold every turn.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Inside roles and texts a backslash is doubled
and ``<|`` becomes ``<\\|``, so no text can end its turn or start another. A line feed
inside a role becomes ``\\n``, so the first one ends the role. Removing the escapes
gives the original back.

All work is DataFrame expressions. Examples repeat their context, so a
conversation of n turns writes about n/2 times its text; that is the format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """The text with control strings made harmless; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The original text; between doubled backslashes every other escape is plain to see."""
    parts = F.transform(F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\|"), F.lit("|")))
    return F.array_join(parts, "\\")


def training_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, text, loss_start, loss_chars) of every example.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. ``loss_start`` and ``loss_chars``
    mark the trained characters of ``text``. Turns are taken in order of ``turn``, equal ones
    by role and text; rows with a null conversation id form one conversation, and a null role is empty.
    Repeated rows are turns of their own, and an empty table has no examples.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    turns = conversations.select("conv_id", "turn", "role", escape(F.col("text")).alias("said"), role.alias("speaker"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "speaker", "said")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    piece = F.concat(F.lit(START), "speaker", F.lit("\n"), "said", F.lit(END))
    trained = F.coalesce(F.col("role") == "assistant", F.lit(False))
    placed = turns.select(
        "conv_id",
        F.row_number().over(ordered).alias("position"),
        F.lead(F.lit(True)).over(ordered).isNull().alias("last"),
        F.collect_list(piece).over(so_far).alias("pieces"),
        trained.alias("trained"),
        F.length("said").alias("said_chars"),
    )
    examples = placed.where(F.col("trained") | F.col("last")).withColumn("text", F.array_join("pieces", ""))
    loss_chars = F.when(F.col("trained"), F.col("said_chars")).otherwise(0)
    return examples.select(
        "conv_id",
        "position",
        "text",
        (F.length("text") - len(END) - loss_chars).alias("loss_start"),
        loss_chars.alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        body = F.left(piece, F.length(piece) - len(END))
        speaker = F.substring_index(body, "\n", 1)
        said = F.substr(body, F.length(speaker) + 2)
        return F.struct(unescape(speaker).alias("role"), unescape(said).alias("text"))

    return F.transform(pieces, turn)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples: sizes and digests of what they hold.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` the trained texts in order with nothing between.
    """
    learnt = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    whole = examples.select("conv_id", "position", "text", learnt.alias("learnt")).groupBy("conv_id").agg(
        F.max_by("text", "position").alias("text"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("position", "learnt"))).alias("learnt"),
    )
    read = whole.select(
        "conv_id",
        read_turns(F.col("text")).alias("turns"),
        F.array_join(F.col("learnt.learnt"), "").alias("learnt"),
        "formatted_chars",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
