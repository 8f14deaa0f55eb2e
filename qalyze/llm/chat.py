"""Conversations as single training texts, with a mask of what the model should learn to say.

Turns are collected per conversation, sorted, and written one after another. Neighbouring turns of
one role share a block. ``<|role|>``, ``<|text|>``, ``<|more|>`` and ``<|end|>`` mark the structure:

    <|role|>user<|text|>Hi<|more|>Anyone there?<|end|><|role|>assistant<|text|>Yes.<|end|>

Texts cannot forge marks: in a text, ``<|`` gets a backslash in between, and one more backslash if
it has some already. Reading a formatted text back gives the original turns.

Null roles and texts are empty. Turns sort by turn number (null first), then role, then text, so ties
and repeated rows have a fixed order and all stay. Rows without a conversation id form one conversation.
Other columns of the input are not read, whatever their names. Everything here is built from Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, MORE, END = "<|role|>", "<|text|>", "<|more|>", "<|end|>"
#: Turns of a conversation whose places are found together. Long conversations are handled group by group, as
#: growing one array turn by turn, or counting characters from the start for each turn, takes quadratic time.
GROUP = 128


def escape(text: Column) -> Column:
    """``text`` without anything that reads as the start of a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _groups(items: Column) -> Column:
    """``items`` in arrays of at most ``GROUP`` each."""
    starts = F.filter(F.sequence(F.lit(1), F.size(items) + 1, F.lit(GROUP)), lambda at: at <= F.size(items))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(GROUP)))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss_spans).

    ``loss_spans`` lists the stretches of ``formatted`` to learn from, as (start, length) in characters
    from 0: the texts of ``learned_role`` without marks.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    nobody = F.array(F.lit(None).cast("string"))
    beside = sorted_turns.withColumn("roles", F.col("turns.role")).select(
        "conv_id", "turns", F.concat(nobody, "roles").alias("before"),
        F.concat(F.slice("roles", F.lit(2), F.size("roles")), nobody).alias("after"))

    def pieces(x: Column) -> Column:
        role = x["turns"]["role"]
        return F.struct(
            F.when(x["before"].eqNullSafe(role), MORE).otherwise(F.concat(F.lit(ROLE), escape(role), F.lit(TEXT))).alias("head"),
            escape(x["turns"]["text"]).alias("body"),
            F.when(x["after"].eqNullSafe(role), "").otherwise(END).alias("tail"),
            (role == learned_role).alias("learned"))

    zipped = F.slice(F.arrays_zip("turns", "before", "after"), F.lit(1), F.size("turns"))
    cut = beside.select("conv_id", F.transform(zipped, pieces).alias("pieces"))

    def spans(done: Column, x: Column) -> Column:
        start = done["length"] + F.char_length(x["head"])
        span = F.struct(start.alias("start"), F.char_length(x["body"]).cast("long").alias("length"))
        return F.struct(
            (start + F.char_length(x["body"]) + F.char_length(x["tail"])).alias("length"),
            F.when(x["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def append(done: Column, group: Column) -> Column:
        return F.struct((done["length"] + group["length"]).alias("length"), F.concat(done["groups"], F.array(
            F.struct(done["length"].alias("offset"), group["spans"].alias("spans")))).alias("groups"))

    def shift(group: Column) -> Column:
        return F.transform(group["spans"], lambda span: F.struct(
            (group["offset"] + span["start"]).alias("start"), span["length"].alias("length")))

    no_length, kind = F.lit(0).cast("long").alias("length"), "array<struct<start:bigint,length:bigint>>"
    no_spans = F.struct(no_length, F.array().cast(kind).alias("spans"))
    no_groups = F.struct(no_length, F.array().cast(f"array<struct<offset:bigint,spans:{kind}>>").alias("groups"))
    placed = F.transform(_groups(F.col("pieces")), lambda group: F.aggregate(group, no_spans, spans))
    return cut.select(
        "conv_id", F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"], x["tail"])), "").alias("formatted"),
        F.flatten(F.transform(F.aggregate(placed, no_groups, append, lambda done: done["groups"]), shift)).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    def literal(mark: str) -> str:
        return rf"\Q{mark}\E"

    def turns(block: Column) -> Column:
        parts = F.split(block, literal(TEXT), 2)
        texts = F.split(F.regexp_replace(parts[1], literal(END) + r"\z", ""), literal(MORE), -1)
        return F.transform(texts, lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, literal(ROLE), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask, in order."""
    def cut(text: Column, start: Column, length: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), length.cast("int"))

    def stretch(spans: Column) -> Column:
        first, last = F.element_at(spans, 1)["start"], F.element_at(spans, -1)
        return F.struct(cut(formatted, first, last["start"] + last["length"] - first).alias("text"),
                        first.alias("start"), spans.alias("spans"))

    def texts(part: Column) -> Column:
        return F.transform(part["spans"], lambda span: unescape(cut(part["text"], span["start"] - part["start"], span["length"])))

    return F.flatten(F.transform(F.transform(_groups(loss_spans), stretch), texts))


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted texts and their loss masks hold, to compare with the source turns."""
    read = formatted.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
                            read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
