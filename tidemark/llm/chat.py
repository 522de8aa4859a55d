"""Chat formatting: conversations as one text each, with the parts to learn from marked.

The template puts turns between control strings, and neighbouring turns of one
role share a message::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

A control string inside a role or text is escaped by a backslash after its
``<``, so the turns can be read back exactly.  All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Written for a line feed in a role, since a line feed ends the role.
ROLE_BREAK = "<|im_nl|>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One more backslash in each ``<|``, ``<\\|``, ``<\\\\|``..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, the ``formatted`` text and its ``pieces`` ``(piece, learned)``.

    ``turns`` has a row per turn: ``conv_id, turn, role, text``.  Turns are put
    in order of ``turn``, then role and text; a missing role or text is empty,
    and repeated rows are turns of their own.  The pieces joined are the
    formatted text; the learned ones are the assistant's texts.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def opening(turn: Column, number: Column) -> Column:
        """What stands between the text of the turn before and the text of this one."""
        before = F.get(F.col("turns"), number - 1)["role"]
        role = F.regexp_replace(escape(turn["role"]), "\n", ROLE_BREAK)
        return (F.when((number > 0) & (before == turn["role"]), F.lit(SEPARATOR))
                .when(number > 0, F.concat(F.lit(f"{END}\n{START}"), role, F.lit("\n")))
                .otherwise(F.concat(F.lit(START), role, F.lit("\n"))))

    pieces = F.flatten(F.transform("turns", lambda turn, number: F.array(
        F.struct(opening(turn, number).alias("piece"), F.lit(False).alias("learned")),
        F.struct(escape(turn["text"]).alias("piece"), (turn["role"] == LEARNED_ROLE).alias("learned")))))
    closing = F.array(F.struct(F.lit(f"{END}\n").alias("piece"), F.lit(False).alias("learned")))
    return ordered.select("conv_id", F.concat(pieces, closing).alias("pieces")).select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "pieces")


def read_turns(formatted: str) -> Column:
    """The turns ``(role, text)`` of a formatted text, as an array."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        role = F.regexp_replace(F.substring_index(message, "\n", 1), r"^<\|im_start\|>", "")
        role = unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n")))
        texts = F.split(F.regexp_replace(message, r"^[^\n]*\n", ""), r"<\|im_sep\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns_of))


def learned_text(pieces: str) -> Column:
    """The texts under the mask, one after the other, as they were before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescape(p["piece"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, read the result back and digest what it says.

    ``turns_sha256`` covers each turn's role and text, each followed by a line
    feed; ``loss_sha256`` and ``loss_chars`` cover the text to learn from.
    """
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return format_conversations(turns).withColumns({"read": read_turns("formatted"), "loss": learned_text("pieces")}).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
