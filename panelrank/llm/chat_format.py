"""Chat transcripts as training text, with typed content parts, escapes and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.llm.common import running_spans

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: The start of every string that a chat template may treat as control: this one's marks and common others.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"

#: Kinds of content parts beside text: their placeholder, and the tokens that one unit expands to. A unit is
#: an image tile, a second of audio or a document page.
MEDIA = {"image": ("<|image|>", 256), "audio": ("<|audio|>", 25), "document": ("<|document|>", 1024)}
PART_TYPE = "struct<kind:string,text:string,ref:string,units:long>"


def escape(text: Column) -> Column:
    """``text`` without any control string: a backslash breaks each one, and backslashes are doubled."""
    return F.regexp_replace(text, rf"\\|{CONTROL}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def text_part(text: Column) -> Column:
    """The parts of a turn that is nothing but ``text``; NULL is the empty text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.coalesce(text, F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("long").alias("units"),
        )
    )


def _placeholder(part: Column) -> Column:
    shown = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind, (mark, _) in MEDIA.items():
        shown = shown.when(part["kind"] == kind, F.lit(mark))
    return F.coalesce(shown, F.lit(""))


def _expanded(part: Column) -> Column:
    tokens = F.lit(0).cast("long")
    for kind, (_, per_unit) in MEDIA.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(part["units"], F.lit(1)) * per_unit).otherwise(tokens)
    return tokens


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts"
) -> DataFrame:
    """One row per conversation: (id, formatted, loss_spans, attachments).

    Turns are put in order of ``turn_col`` (NULL first; ties by role, then content), repeated rows included. Each
    part of a turn is visited in order: text is escaped, and an image, audio or document part becomes a
    placeholder and an attachment (turn, kind, ref, tokens), with the tokens it expands to. Parts of other
    kinds, NULL roles and NULL texts are empty. ``loss_spans`` are the (start, end) characters of
    ``formatted`` that the assistant wrote. One conversation is one row, as a model reads it.
    """
    visited = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.array_join(F.transform(parts_col, _placeholder), ""), F.lit("")).alias("body"),
        F.transform(
            F.filter(parts_col, lambda p: p["kind"].isin(*MEDIA)),
            lambda p: F.struct(F.col(turn_col).alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded(p).alias("tokens")),
        ).alias("attachments"),
    )
    gathered = visited.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attachments"))).alias("turns")
    )
    shown = F.transform(
        "turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY), t["body"], F.lit(END))
    )
    # Before a body stand the end of the turn before it and this turn's own marks.
    steps = F.transform(
        "turns",
        lambda t, i: F.struct(
            (F.when(i > 0, len(END)).otherwise(0) + len(TURN) + F.char_length(escape(t["role"])) + len(BODY)).cast("long").alias("gap"),
            F.char_length(t["body"]).cast("long").alias("size"),
            t["role"].alias("role"),
        ),
    )
    places = running_spans(
        steps,
        "struct<role:string,start:long,end:long>",
        lambda step, start, end: F.struct(step["role"].alias("role"), start.alias("start"), end.alias("end")),
    )
    return gathered.select(
        F.col("id").alias(id_col),
        F.array_join(shown, "").alias("formatted"),
        F.transform(
            F.filter(places, lambda p: p["role"] == "assistant"),
            lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")),
        ).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation; placeholders stay as they are."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t, i: i > 0)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, BODY, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, BODY, -1), END, 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def formatted_summary(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text."""
    read = formatted.select(
        F.col(id_col),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
