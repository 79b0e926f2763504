"""Conversations as training text, with typed parts, attachments and a loss mask.

A turn consists of parts: text, images, audio and documents. Parts are
flattened in order; what isn't text leaves a placeholder, a reference and the
number of tokens that it will take. The template is

    <|im_start|>role
    content<|im_end|>

Control strings can't arise from a text: a backslash is put between ``<`` and
``|`` wherever only backslashes separate them, and taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END, NEXT_TEXT = "<|im_start|>", "<|im_end|>", "<|part|>"
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
#: Tokens of an attachment: patches of an image, frames of audio, pages of a document.
PATCH, FRAMES_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512
EXPANDED = {
    "image": f"ceil(p.width / {PATCH}) * ceil(p.height / {PATCH})",
    "audio": f"ceil(p.seconds * {FRAMES_PER_SECOND})",
    "document": f"p.pages * {TOKENS_PER_PAGE}",
}
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text in which no control string can begin."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A turn that consists of one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"))).cast(
        "array<struct<kind:string,text:string>>"
    )


def _visited(parts: Column) -> Column:
    """Each part as it stands in the content; two texts in a row are told apart.

    A part of no known kind is an error: it can neither be left out nor become a control string.
    """

    def visit(part: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get(parts, i - 1)["kind"] == "text")
        own = escape(F.coalesce(part["text"], F.lit("")))
        text = F.concat(F.when(follows, NEXT_TEXT).otherwise(""), own)
        unknown = F.raise_error(F.concat(F.lit("unknown kind of part: "), F.coalesce(part["kind"], F.lit("null"))))
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(part["kind"] == "text", text).when(part["kind"].isin(*EXPANDED), placeholder).otherwise(unknown)

    return F.array_join(F.transform(parts, visit), "")


def attachments(parts: str) -> Column:
    """References to the attachments in ``parts``, in order, with the tokens each will take."""
    count = " ".join(f"when '{kind}' then {n}" for kind, n in EXPANDED.items())
    return F.expr(
        f"transform(filter({parts}, p -> p.kind <> 'text'), p -> struct(p.kind as kind, p.ref as ref,"
        f" coalesce(cast(case p.kind {count} end as long), 1L) as n_tokens))"
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format the turns (conv_id, turn, role, parts) of each conversation.

    Returns conv_id, n_turns, formatted and turns: an array with the offsets in
    code points of each turn and its content, whether the loss covers the
    content, and its attachments if parts can have any. Turns of the same
    number are ordered by role and content; repeated rows are repeated turns. A
    null role or text counts as empty; a part whose kind is null or not text,
    image, audio or document is an error. A conversation is one string and so
    must fit into a task; its offsets are summed by a window, in linear time.
    """
    role = F.coalesce("role", F.lit(""))
    has_attachments = "ref" in turns.schema["parts"].dataType.elementType.names
    rows = turns.select(
        "conv_id",
        "turn",
        (role == LEARNED_ROLE).alias("loss"),
        F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(NEXT_TEXT)), F.lit("\n")).alias("head"),
        F.coalesce(_visited(F.col("parts")), F.lit("")).alias("content"),
        (attachments("parts") if has_attachments else F.array()).alias("attachments"),
    )
    chars = F.length("head") + F.length("content") + len(END) + 1
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "content").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(chars).over(before), F.lit(0)).cast("long"))
    content_start = F.col("start") + F.length("head")
    turn = F.struct(
        "start",
        content_start.alias("content_start"),
        (content_start + F.length("content")).alias("content_end"),
        "loss",
        "attachments",
        F.concat("head", "content", F.lit(END + "\n")).alias("text"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        F.transform("turns", lambda t: t.dropFields("text")).alias("turns"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and content of each turn, read from the formatted text alone."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        content = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - len(END) - 2)
        return F.struct(
            unescape(F.replace(role, F.lit(NEXT_TEXT), F.lit("\n"))).alias("role"), unescape(content).alias("content")
        )

    marked = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(marked, F.lit(2), F.size(marked)), read)


def read_loss_text(formatted: Column, turns: Column) -> Column:
    """All text under the loss mask, cut out by the offsets and unescaped."""
    pieces = F.arrays_zip(F.split(formatted, r"(?=<\|im_start\|>)").alias("text"), turns.alias("at"))

    def learned(piece: Column) -> Column:
        at = piece["at"]
        cut = F.substring(
            piece["text"],
            (at["content_start"] - at["start"] + 1).cast("int"),
            (at["content_end"] - at["content_start"]).cast("int"),
        )
        return unescape(cut)

    return F.array_join(F.transform(F.filter(pieces, lambda p: p["at"]["loss"]), learned), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and sum up what reads back.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn),
    loss_chars and loss_sha256 (the text that is learned) and formatted_chars.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    read = format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("read"),
        read_loss_text(F.col("formatted"), F.col("turns")).alias("loss"),
    )
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
