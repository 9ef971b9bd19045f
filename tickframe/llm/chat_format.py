"""Chat transcripts from event logs, rendered for training with a loss mask.

A chat service logs events, not messages: a message begins, its text streams in as deltas, the user
edits it, the assistant is asked to answer again. The log is partitioned by conversation and message
and sorted by sequence; a message's text is what came since its last beginning, edit or regeneration.
Finished messages are rendered as

    <|im_start|>role
    text<|im_end|>

and joined by conversation. Inside texts a backslash goes between ``<`` and ``|`` (one more if some are
there already), so no text can pose as a control string, and reading takes it out again.

All steps are DataFrame operations. Messages are folded apart from each other, so a long conversation
meets in one task only as finished text, which its one output row has to hold anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.expressions import let

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles end at a line break, so theirs are written as backslash and n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message_id, position, role, text): the final state of each message.

    ``events`` has conv_id, message_id, seq, kind, role and text. A ``delta`` adds its text; any other
    kind (``message``, ``edit``, ``regenerate``) starts the text anew with its own. Null texts are
    empty, the first role given counts, and a message stands where its first event does.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    final = let(F.col("log"), lambda log: F.array_join(F.transform(
        F.slice(log, F.array_max(F.transform(log, lambda e, i: F.when(e["kind"] == "delta", 1).otherwise(i + 1))), F.size(log)),
        lambda e: F.coalesce(e["text"], F.lit(""))), ""))
    return events.groupBy("conv_id", "message_id").agg(log.alias("log")).select(
        "conv_id", "message_id", F.col("log")[0]["seq"].alias("position"),
        F.coalesce(F.get(F.filter(F.col("log.role"), lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"), final.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans): one text per conversation.

    ``loss_spans`` are the byte ranges (start, end; UTF-8, from 0) of assistant texts: what a model is
    trained on. Messages at the same position are ordered by role and text.
    """
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    turns = messages.select("conv_id", "message_id", "position", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.octet_length("head") + F.octet_length("body") + len(END) + 1
    so_far = Window.partitionBy("conv_id").orderBy("position", "role", "body", "message_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("after", F.sum(size.cast("long")).over(so_far))
    stop = F.col("after") - len(END) - 1
    piece = F.struct("after", F.concat("head", "body", F.lit(END + "\n")).alias("text"), F.when(
        F.col("role") == TRAINED_ROLE, F.struct((stop - F.octet_length("body")).alias("start"), stop.alias("end"))).alias("span"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces")).select(
        "conv_id", F.size("pieces").cast("long").alias("n_turns"), F.array_join(F.col("pieces.text"), "").alias("formatted"),
        F.filter(F.col("pieces.span"), lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """array of struct(role, text): the turns of a rendered conversation."""
    turns = F.split(formatted, r"<\|im_start\|>")

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        body = F.substring(x, F.length(role) + 2, F.length(x) - F.length(role) - len(END) - 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), turn)


def read_spans(formatted: Column, spans: Column) -> Column:
    """array of string: the texts under the loss mask, as they were before rendering."""
    return let(F.encode(formatted, "UTF-8"), lambda raw: F.transform(spans, lambda s: unescape(F.decode(
        F.substring(raw, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")), "UTF-8"))))


def format_conversations(events: DataFrame) -> DataFrame:
    """One rendered conversation per conv_id of an event log, see fold_messages and render."""
    return render(fold_messages(events))


def digest(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from rendered text."""
    told = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                F.array_join(read_spans(F.col("formatted"), F.col("loss_spans")), "").alias("trained"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
