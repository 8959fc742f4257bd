"""Chat formatting of conversations made of typed content parts.

Every message holds parts: text, image, audio or document. Text stays, any other
part becomes a placeholder in its place, its reference goes to a list of attachments,
and the placeholder counts as the tokens that the part will expand to. Control
strings inside texts and roles are escaped, so a formatted conversation can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: Strings that chat templates use for control; a text never holds them unescaped.
CONTROL = r"(<)(?=\||/?s>)|(\[)(?=/?INST\]|/?SYS\])"
#: Tokens of a part: image patches of 14 x 14 pixels, audio frames of 40 ms, document pages.
PATCH_PIXELS, AUDIO_FRAMES_PER_SECOND, TOKENS_PER_PAGE = 14, 25, 512

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    """A backslash after the first character of each control string; backslashes double."""
    doubled = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\")
    return F.regexp_replace(doubled, CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """The parts of a message that is one text."""
    names = [field.split(":")[0] for field in PART[len("struct<") : -1].split(",")]
    values = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*[values.get(n, F.lit(None)).alias(n) for n in names]).cast(PART))


def _tokens(part: Column) -> Column:
    """Tokens that a placeholder expands to; 1 if the part's measures are unknown."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    frames = F.ceil(part["seconds"] * AUDIO_FRAMES_PER_SECOND)
    pages = (part["pages"] * TOKENS_PER_PAGE).cast("long")
    count = F.when(part["kind"] == "image", patches).when(part["kind"] == "audio", frames).otherwise(pages)
    return F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _rendered(part: Column) -> Column:
    placeholder = F.concat(F.lit("<|"), F.regexp_replace(part["kind"], r"[^A-Za-z0-9_]", "_"), F.lit("|>"))
    return F.when(_is_text(part), escape(part["text"])).otherwise(placeholder)


def format_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation, its turns in order.

    messages has conv_id, turn, role and parts (an array of PART). Turns that tie are
    ordered by role and content. Null parts, texts and roles are empty. The result has
    conv_id, segments (text, and whether the loss counts there; joined they are the
    sample), attachments (turn, position among the turn's parts, kind, uri, tokens)
    and attachment_tokens.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    body = F.array_join(F.transform(parts, _rendered), "")
    placed = F.transform(
        parts,
        lambda part, i: F.struct(
            F.col("turn"),
            i.alias("position"),
            part["kind"].alias("kind"),
            part["uri"].alias("uri"),
            _tokens(part).alias("tokens"),
            _is_text(part).alias("is_text"),
        ),
    )
    turns = messages.select(
        "conv_id",
        F.struct(
            "turn",
            escape(F.col("role")).alias("role"),
            body.alias("body"),
            F.filter(placed, lambda p: ~p["is_text"]).alias("attached"),
        ).alias("message"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    segments = F.flatten(
        F.transform(
            "messages",
            lambda m: F.array(
                F.struct(F.concat(F.lit(TURN), m["role"], F.lit(BODY)).alias("text"), F.lit(False).alias("loss")),
                F.struct(m["body"].alias("text"), (m["role"] == learned_role).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    attachments = F.flatten(F.transform("messages", lambda m: m["attached"]))
    return ordered.select(
        "conv_id",
        segments.alias("segments"),
        F.transform(attachments, lambda a: a.dropFields("is_text")).alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(sample: Column) -> Column:
    """The (role, text) turns of a formatted sample."""
    written_turns = F.filter(F.split(sample, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        written_turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, BODY, 1)).alias("role"),
            unescape(F.regexp_replace(F.regexp_replace(t, r"(?s)^.*?<\|body\|>", ""), r"<\|end\|>$", "")).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations of plain texts (conv_id, turn, role, text) formatted, read back and
    digested: all turns, and the text under the loss mask."""
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    samples = format_chats(messages).select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("sample"),
        unescape(
            F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
        ).alias("learned"),
        "attachment_tokens",
    )
    turns = read_turns(F.col("sample"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return samples.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("sample").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
