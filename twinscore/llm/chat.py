"""Chat turns as one training text per conversation, with the assistant's words marked for the loss.

The turns of a conversation are collected as structs and sorted; adjacent turns
of one role become one block; blocks are concatenated:

    <turn>user<says>first text<also>second text</turn>
    <turn>assistant<says>answer</turn>

The four control strings mark turns.  Where one occurs inside a text or a role
it gets a backslash after its ``<`` (one more if it has some already), which
:func:`read_turns` takes off again, so every text can be read back.

``parts`` holds the pieces of the formatted text in order, each with a flag
that says whether the loss covers it: exactly the assistant's texts.

Everything runs in the SQL engine.  Defined results: a null text or role is
empty; turns with equal numbers follow each other by role and text; repeated
rows stay; rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"

_CONTROL = r"(/?turn|says|also)>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + _CONTROL, r"<\\$1$2>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + _CONTROL, r"<$1$2>")


def _part(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame, loss_role: str = ASSISTANT) -> DataFrame:
    """From rows (conv_id, turn, role, text): conv_id, ``formatted`` and ``parts``."""
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    # First index of every run of one role, then the runs themselves.
    runs = sorted_turns.withColumn("s", F.expr(
        "filter(transform(t, (x, i) -> if(i > 0 and x.role = get(t, i - 1).role, null, i)), i -> i is not null)"))
    blocks = runs.withColumn("b", F.expr(
        "transform(s, (i, k) -> slice(t, i + 1, coalesce(get(s, k + 1), size(t)) - i))"))

    def block(b: Column) -> Column:
        loss = b[0]["role"] == F.lit(loss_role)
        head = F.concat(F.lit("<turn>"), escape(b[0]["role"]), F.lit("<says>"))
        texts = F.transform(b, lambda x, i: F.array(
            _part(F.when(i == 0, head).otherwise(F.lit("<also>")), F.lit(False)), _part(escape(x["text"]), loss)))
        return F.concat(F.flatten(texts), F.array(_part(F.lit("</turn>\n"), F.lit(False))))

    parts = blocks.select("conv_id", F.flatten(F.transform("b", block)).alias("parts"))
    return parts.select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
                        "parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs (role, text)."""
    blocks = F.filter(F.split(formatted, "</turn>\n"), lambda x: x != "")

    def turns(block: Column) -> Column:
        halves = F.split(block, "<says>")
        role = unescape(F.substring_index(halves[0], "<turn>", -1))
        return F.transform(F.split(halves[1], "<also>"),
                           lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def loss_text(parts: Column) -> Column:
    """All text under the loss, unescaped."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give sizes and digests of what was read.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss.
    """
    read = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              loss_text(F.col("parts")).alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(written, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
