"""Format conversations of typed content parts as training text, and read them back.

A message's content is an array of parts: text, image, audio or document.
Formatting visits the parts in order.  Text is written with control strings
escaped; any other part becomes a placeholder with its number in the
conversation, and its reference and the tokens that the placeholder expands to
are recorded.  All control strings begin with ``<|``.  In a text, a backslash
is put between these two characters (one more if some stand there already),
so no text can be taken for a mark, and reading back removes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, PART, END = "<|turn|>", "<|body|>", "<|text|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PARTS = "array<struct<type:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """The content of a message that is only text."""
    nothing = lambda kind: F.lit(None).cast(kind)
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), nothing("string").alias("ref"), nothing("int").alias("units")))


def format_chats(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts", learn: str = "assistant") -> DataFrame:
    """One row for each conversation.

    ``formatted`` is the training text; ``loss_spans`` (start and length in
    code points) mark the content of the ``learn`` role's messages; ``attachments``
    lists type, ref and expanded tokens of each placeholder by number.  Messages
    stand by turn, then role, then content; null turns come first.  Null roles,
    contents and texts count as empty, unknown part types as documents.  Rows
    with a null id are one conversation.  A conversation is one row of output,
    so it must fit into a task; conversations share nothing.
    """
    attached = lambda p: p["type"] != "text"
    text_of = lambda p: escape(F.coalesce(p["text"], F.lit("")))
    kind_of = lambda p: F.when(p["type"].isin(*TOKENS_PER_UNIT), p["type"]).otherwise("document")
    parts = F.transform(
        F.coalesce(F.col(parts_col), F.array().cast(PARTS)),
        lambda p: F.struct(F.coalesce(p["type"], F.lit("text")).alias("type"), p["text"].alias("text"), p["ref"].alias("ref"), F.coalesce(p["units"], F.lit(1)).alias("units")),
    )
    tokens = lambda p: p["units"] * F.element_at(F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]), kind_of(p))
    chats = (
        messages.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), parts.alias("parts")).alias("message"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .withColumn("attachments", F.filter(F.flatten(F.transform("messages", lambda m: m["parts"])), attached))
        # Attachments before each message, so that placeholders count on through the conversation.
        .withColumn("counts", F.transform("messages", lambda m: F.size(F.filter(m["parts"], attached))))
    )

    def written(m: Column, i: Column) -> Column:
        earlier = F.aggregate(F.slice("counts", 1, i), F.lit(0), lambda a, n: a + n)
        placeholder = lambda p, j: F.concat(F.lit("<|"), kind_of(p), F.lit(":"), (earlier + F.size(F.filter(F.slice(m["parts"], 1, j + 1), attached))).cast("string"), F.lit("|>"))
        # A text after another part is introduced by a mark, so parts stay apart.
        one = lambda p, j: F.when(attached(p), placeholder(p, j)).when(j > 0, F.concat(F.lit(PART), text_of(p))).otherwise(text_of(p))
        return F.array_join(F.transform(m["parts"], one), "")

    bodies = F.transform("messages", lambda m, i: F.struct(F.concat(F.lit(TURN), escape(m["role"]), F.lit(BODY)).alias("head"), written(m, i).alias("body"), (m["role"] == learn).alias("learned")))
    # The running length places each body; only numbers and the spans are carried along.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(state: Column, m: Column) -> Column:
        begins, length = state["at"] + F.length(m["head"]), F.length(m["body"])
        span = F.array(F.struct(begins.alias("start"), length.alias("length")))
        return F.struct((begins + length + len(END)).alias("at"), F.when(m["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return chats.withColumn("bodies", bodies).select(
        F.col("id").alias(id_col),
        F.array_join(F.transform("bodies", lambda m: F.concat(m["head"], m["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("bodies", start, place, lambda s: s["spans"]).alias("loss_spans"),
        F.transform("attachments", lambda p: F.struct(kind_of(p).alias("type"), p["ref"].alias("ref"), tokens(p).alias("tokens"))).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each message of a formatted text, in order; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    role = lambda t: F.substring_index(F.substring(t, len(TURN) + 1, F.length(t)), BODY, 1)
    body = lambda t: F.substring(t, F.length(role(t)) + len(TURN) + len(BODY) + 1, F.length(t))
    return F.transform(turns, lambda t: F.struct(unescape(role(t)).alias("role"), unescape(F.replace(body(t), F.lit(PART), F.lit(""))).alias("text")))


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The text under each loss span, as it was before formatting."""
    return F.transform(loss_spans, lambda s: unescape(F.replace(F.substring(formatted, s["start"] + 1, s["length"]), F.lit(PART), F.lit(""))))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Digests of text conversations, read back from their formatted form."""
    formatted = format_chats(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
