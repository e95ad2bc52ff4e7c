"""Chat formatting: rebuild conversations from their event logs and render them as training text.

An event is one of
- ``message``: opens a turn with a role and the first part of its text,
- ``delta``: a further streamed part of the turn's text,
- ``edit``: replaces the turn's text,
- ``regenerate``: empties the turn, for deltas that follow.
All but ``delta`` start their turn anew and drop the later turns that were there before.

A turn is rendered as ``<|turn|>role<|text|>text<|end|>`` and a newline.  In roles and texts a backslash is doubled
and ``<|`` gets one in between, so no text can end its turn or open another, and reading back gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the final messages.

    ``events`` has ``conv_id, seq, event, turn, role, text``, with roles on events that start a turn.  One window
    over each log, from its end, keeps the events that no later event has overruled; the parts of a text are then
    joined in order.  Null texts are empty, null roles too; events with equal ``seq`` count in order of turn.
    """
    log = events.select("conv_id", "seq", "event", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, -1)
    restarted = F.min(F.when(F.col("event") != "delta", F.col("turn"))).over(later)
    live = log.withColumn("restarted", restarted).filter("restarted is null or turn < restarted")
    parts = F.sort_array(F.collect_list(F.struct("seq", "text")))
    return (live.groupBy("conv_id", "turn")
            .agg(F.coalesce(F.max("role"), F.lit("")).alias("role"), F.array_join(F.transform(parts, lambda p: p.text), "").alias("text")))


def format_conversations(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conv_id, n_turns, formatted, loss_spans`` for each conversation in a log of ``events``.

    ``loss_spans`` lists ``start, end`` (UTF-8 byte offsets in ``formatted``, end exclusive) of the texts to learn,
    those of role ``learn``.  Rows without ``conv_id`` form one conversation.  A conversation is one training text, so
    its final messages, but not its log, must fit into a row.
    """
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    turns = (fold_events(events).select("conv_id", "turn", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
             .withColumn("size", F.octet_length("head") + F.octet_length("body") + len(END)))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.octet_length("head")
    span = F.when(F.col("role") == learn, F.struct(start.alias("start"), (start + F.octet_length("body")).alias("end")))
    rendered = turns.select("conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("rendered"), span.alias("span"))
    return (rendered.groupBy("conv_id").agg(F.count("*").alias("n_turns"),
                                            F.sort_array(F.collect_list(F.struct("turn", "rendered"))).alias("turns"),
                                            F.sort_array(F.collect_list("span")).alias("loss_spans"))
            .select("conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: t.rendered), "").alias("formatted"), "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    pieces = F.slice(F.split(formatted, r"<\|end\|>\n"), 1, F.size(F.split(formatted, r"<\|end\|>\n")) - 1)
    return F.transform(F.transform(pieces, lambda p: F.split(p, r"<\|text\|>", 2)), lambda p: F.struct(
        unescaped(F.substring(p[0], len(TURN) + 1, 1 << 30)).alias("role"), unescaped(p[1]).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one after another."""
    cut = F.transform(F.array(formatted.cast("binary")), lambda data: F.transform(
        loss_spans, lambda s: unescaped(F.decode(F.substring(data, s.start.cast("int") + 1, (s.end - s.start).cast("int")), "utf-8"))))
    return F.array_join(cut[0], "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the output: what a release lists to compare runs."""
    chats = format_conversations(events)
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    chats = chats.withColumns({"turns_text": turns, "loss_text": read_loss_text(F.col("formatted"), F.col("loss_spans"))})
    return chats.select("conv_id", F.col("n_turns").cast("long"), F.sha2("turns_text", 256).alias("turns_sha256"),
                        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
