"""Chat transcripts for training, rebuilt from the event log of a chat service.

An event is ``conv_id, seq, message, kind, role, text``. ``message`` is the place
of the message in its conversation and ``seq`` the order of all events of that
conversation. Kinds are

* ``delta``: append the text to the message,
* ``edit``: replace what the message has so far,
* ``regenerate``: empty the message and drop those after it, which answered the old one.

Logs are partitioned by conversation and ordered there; a conversation becomes one
string in the end, so what one task holds is bounded by what one string may hold.

The template is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. A text
that has a control string itself gets a backslash after the string's first
character, which reading takes away again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that tokenizers of common chat models read as control tokens.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
LEARNED_ROLE = "assistant"

_FIRST = "([" + "".join(sorted({re.escape(c[0]) for c in CONTROL_STRINGS})) + r"])(\\*)"
_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS) + ")"


def escape(text: Column) -> Column:
    """Break up the control strings in a text."""
    return F.regexp_replace(text, _FIRST + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _FIRST + r"\\" + _REST, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: the messages that a log leaves in the end.

    An event that was logged twice counts once. A null text adds nothing. A
    message has the last role that its remaining events name, or null. Events
    without ``seq`` come first. Other columns are ignored.
    """
    events = events.select("conv_id", "message", F.coalesce("seq", F.lit(-(2**63))).alias("seq"), "kind", "role", "text")
    # Default frames: all events of this message and of those before it.
    restart = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(Window.partitionBy("conv_id").orderBy("message"))
    events = events.withColumn("since", restart).where("since is null or seq >= since")
    replaced = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(Window.partitionBy("conv_id", "message"))
    events = events.withColumn("since", replaced).where("since is null or seq >= since")
    messages = events.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
        F.sort_array(F.collect_set(F.struct("seq", "kind", "text"))).alias("log"))
    return messages.select("conv_id", "message", "role", F.concat_ws("", "log.text").alias("text"))


def format_messages(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, turns``: one string per conversation and where its turns lie.

    ``turns`` gives for each turn its ``start`` in the string and the span that
    training learns from, ``loss_start`` to ``loss_end`` (excluded), all in
    characters. The span is empty unless the role is assistant. A null role is
    written as an empty one, a null text as an empty text.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    rows = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.length("body")).otherwise(0)
    first = F.col("start") + F.length("head")
    turn = F.struct("start", first.alias("loss_start"), (first + learned).alias("loss_end"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "message", turn.alias("turn"), F.concat("head", "body", F.lit(END)).alias("piece")))).alias("turns"))
    return turns.select("conv_id", F.concat_ws("", "turns.piece").alias("formatted"), F.col("turns.turn").alias("turns"))


def read_turns() -> Column:
    """Role, text and learned text of each turn, read from ``formatted`` and the spans in ``turns``."""
    pieces = F.filter(F.split("formatted", "(?<=" + re.escape(END) + ")"), lambda p: p != "")

    def turn(piece: Column, place: Column) -> Column:
        head = F.instr(piece, "\n")
        span = (place["loss_start"] - place["start"] + 1).cast("int"), (place["loss_end"] - place["loss_start"]).cast("int")
        return F.struct(
            F.url_decode(F.substring(piece, F.lit(len(START) + 1), head - len(START) - 1)).alias("role"),
            unescape(F.substring(piece, head + 1, F.length(piece) - head - len(END))).alias("text"),
            unescape(F.substring(piece, *span)).alias("learned"))

    return F.zip_with(pieces, "turns", turn)


def format_log(events: DataFrame) -> DataFrame:
    """Fold an event log and render its conversations, as ``format_messages`` returns them."""
    return format_messages(fold_events(events))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of each transcript, to compare two exports without their texts.

    ``turns_sha256`` covers role and text of every turn, each with a line break
    after it, and ``loss_sha256`` the learned texts, one after the other.
    """
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns().alias("turns"))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    read = read.select("conv_id", "formatted_chars", F.size("turns").cast("long").alias("n_turns"),
                       lines.alias("lines"), F.concat_ws("", "turns.learned").alias("learned"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return read.select(
        "conv_id", "n_turns", digest("lines").alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        digest("learned").alias("loss_sha256"), "formatted_chars")
