"""Formatting conversations for training.

A turn is a list of typed parts: text, image, audio or document. The formatter visits the parts in
order: text is escaped, anything else becomes a placeholder, and its reference and the number of tokens
that the model will put there are recorded.

Control strings are ``<|turn|>role<|text|>parts<|end|>`` and the placeholders ``<|image|>``, ``<|audio|>``
and ``<|document|>``. In roles and texts a backslash is written ``\\b`` and a ``<`` is written ``\\l``, so no
text can hold a control string, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "kind string, text string, ref string, width int, height int, seconds double, pages int"

# Tokens that stand for one attachment: image tiles of 28 x 28 pixels, audio frames, pages.
IMAGE_TILE, AUDIO_TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 1024


def escape(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """A turn that holds one text."""
    names = [x.split() for x in PART.split(", ")]
    values = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in names]))


def visit(part: Column) -> Column:
    """What stands in the formatted text for one part. An unknown kind is an error."""
    return (F.when(part["kind"] == "text", escape(part["text"]))
            .when(part["kind"].isin("image", "audio", "document"), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
            .otherwise(F.raise_error(F.concat(F.lit("unknown part: "), F.coalesce(part["kind"], F.lit("null"))))))


def attachment(part: Column) -> Column:
    """Reference and expanded token count of a part that is not text."""
    tokens = (F.when(part["kind"] == "image", F.ceil(part["width"] / IMAGE_TILE) * F.ceil(part["height"] / IMAGE_TILE))
              .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_A_SECOND))
              .otherwise(part["pages"] * TOKENS_A_PAGE))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    ``segments`` is the formatted text in order, each piece with ``loss``: whether the model is trained on
    it, which holds for the parts of ``trained_role``. ``formatted`` joins the segments. ``attachments`` are in
    the order of their placeholders. Turns are ordered by number; equal numbers by role and text, and rows
    that repeat are turns of their own. Null roles, texts and part lists are empty.
    """
    parts = F.coalesce(F.col("parts"), F.from_json(F.lit("[]"), f"array<struct<{PART.replace(' ', ':').replace(',:', ',')}>>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), F.array_join(F.transform(parts, visit), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"] != "text"), attachment).alias("attachments")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    segments = F.flatten(F.transform("t", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(t["body"], t["role"] == trained_role),
        segment(F.lit(END), F.lit(False)))))
    out = whole.select("conv_id", segments.alias("segments"), F.flatten(F.transform("t", lambda t: t["attachments"])).alias("attachments"))
    return out.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments", "attachments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation. Placeholders stay in the text."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    cut = lambda t, k: unescape(F.split_part(t, F.lit(TEXT), F.lit(k)))
    return F.transform(turns, lambda t: F.struct(F.substr(cut(t, 1), F.lit(len(TURN) + 1)).alias("role"), cut(t, 2).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations and describe what can be read back from the result.

    ``turns_sha256`` covers role and text of each turn, each followed by a line break.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
