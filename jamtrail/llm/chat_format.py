"""Formats conversations as training texts, and reads them back.

A conversation becomes blocks of one role each:

    <s>[INST]user[/INST]first text[NEXT]second text</s><s>[INST]assistant[/INST]answer</s>

A control string that occurs in a role or a text gets a backslash behind its
first character, and one more if it has some already, so that the texts can be
restored exactly and never act as markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?s>|/?INST\]|NEXT\])"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with its text in ``parts`` and whole in ``formatted``.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``.  A part is
    a ``text`` and whether it is ``trained`` on, which holds for the texts of
    ``trained_role`` alone; the parts joined are the formatted text.  Rows with
    one turn number are separate turns in the order of role and text.  A null
    role or text counts as empty; rows without ``conv_id`` are one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    changes = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                       lambda i: (i == 0) | (F.get("turns", i).role != F.get("turns", i - 1).role))
    with_starts = sorted_turns.withColumn("starts", changes)

    def block(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get("starts", number + 1), F.size("turns"))
        return F.struct(F.get("turns", start).role.alias("role"), F.slice("turns", start + 1, end - start).text.alias("texts"))

    def parts(merged: Column) -> Column:
        def markup(text: Column) -> Column:
            return F.struct(text.alias("text"), F.lit(False).alias("trained"))

        texts = F.flatten(F.transform(merged.texts, lambda text, k: F.array(
            markup(F.when(k == 0, F.concat(F.lit("<s>[INST]"), escape(merged.role), F.lit("[/INST]"))).otherwise("[NEXT]")),
            F.struct(escape(text).alias("text"), (merged.role == trained_role).alias("trained")))))
        return F.concat(texts, F.array(markup(F.lit("</s>"))))

    merged = with_starts.select("conv_id", F.transform("starts", block).alias("blocks"))
    formatted = merged.select("conv_id", F.flatten(F.transform("blocks", parts)).alias("parts"))
    return formatted.withColumn("formatted", F.array_join("parts.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, structs of ``role`` and ``text``."""
    def turns(block: Column) -> Column:
        sides = F.split(block, r"\[/INST\]", 2)
        role = unescape(F.replace(F.get(sides, F.lit(0)), F.lit("<s>[INST]")))
        return F.transform(F.split(F.get(sides, F.lit(1)), r"\[NEXT\]"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, "</s>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def trained_text(parts: Column) -> Column:
    """All texts that are trained on, as they were before formatting, with nothing between them."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p.trained), lambda p: unescape(p.text)), "")


def formatted_digest(turns: DataFrame) -> DataFrame:
    """Sizes and digests of the formatted conversations' turns and trained texts, read back from the output."""
    out = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("parts")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
