"""Conversations as marked-up training texts of limited length, with a loss mask.

A conversation is cut between turns: running sums of the turns' tokens tell where a
window is full. Every window starts with the conversation's system turn, if it has
one of moderate length, and repeats the last turns before it as far as a part of the
budget allows.
Repeated turns are context only: the loss mask covers each assistant text once.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts, ``<|``
gets a backslash between its characters, and one more where backslashes already
stand there, so no text can end its turn or start another, and all can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512,
                         history_turns: int = 4, chars_per_token: int = 4) -> DataFrame:
    """One row for each window of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``window`` (from 0), ``repeated`` (turns at the window's start that
    are context), ``text`` and ``loss`` (an array of ``start`` and ``length`` in characters of
    ``text``). A token is taken as ``chars_per_token`` characters of the formatted text;
    ``history`` of the ``budget`` is kept for repeated turns, at most ``history_turns`` of
    them. A turn that is longer than the budget has a window of its own and stays whole.
    A system turn is repeated if it leaves at least half of the other tokens to new turns;
    a longer one stands in the first window only.

    Turns go by number, then role, then text; repeated rows are turns too. A null role
    or text counts as empty, other columns are not read, and an empty table gives an
    empty result. A conversation is gathered in one row, as its windows need its order.
    """
    role, body = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", "role", "text",
                        F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), body.alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    chars = F.char_length("head") + F.char_length("body") + len(END)
    tokens = F.ceil(chars / chars_per_token)
    rows = rows.select("conv_id", F.struct(
        (F.row_number().over(order) - 1).alias("place"),
        tokens.alias("tokens"), F.sum(tokens).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        (F.col("role") == "assistant").alias("learned"), (F.col("role") == "system").alias("system"),
        chars.alias("chars"), "head", "body").alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    first = F.get("turns", F.lit(0))
    kept = F.coalesce(first["system"] & (first["tokens"] <= (budget - history) // 2), F.lit(False)).cast("int")
    room = F.lit(budget - history) - kept * first["tokens"]

    def fill(state: Column, turn: Column) -> Column:
        full = (turn["place"] > 0) & (turn["total"] - state["before"] > room) & (
            turn["total"] - turn["tokens"] > state["before"])
        return F.when(full, F.struct(
            F.array_append(state["starts"], turn["place"]).alias("starts"),
            (turn["total"] - turn["tokens"]).alias("before"))).otherwise(state)

    starts = F.aggregate("turns", F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).cast("long").alias("before")),
                         fill, lambda state: state["starts"])
    cut = whole.select("conv_id", "turns", kept.alias("kept"), starts.alias("starts"))

    def window(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get("starts", number + 1), F.size("turns"))
        oldest = F.greatest(F.col("kept"), start - history_turns)
        earlier = F.slice("turns", oldest + 1, F.greatest(start - oldest, F.lit(0)))
        before = F.get("turns", start - 1)["total"]
        context = F.filter(earlier, lambda t: before - t["total"] + t["tokens"] <= history)
        system = F.slice("turns", 1, F.when(start > 0, F.col("kept")).otherwise(0))
        return F.struct(number.alias("window"), (F.size(system) + F.size(context)).alias("repeated"),
                        F.concat(system, context, F.slice("turns", start + 1, end - start)).alias("turns"))

    windows = cut.select("conv_id", F.explode(F.transform("starts", window)).alias("w")).select("conv_id", "w.*")

    def mark(state: Column, turn: Column) -> Column:
        at = state["at"] + F.char_length(turn["head"])
        span = F.struct(at.alias("start"), F.char_length(turn["body"]).alias("length"))
        return F.struct(
            (state["at"] + turn["chars"]).alias("at"), (state["seen"] + 1).alias("seen"),
            F.when(turn["learned"] & (state["seen"] >= F.col("repeated")), F.array_append(state["loss"], span))
            .otherwise(state["loss"]).alias("loss"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("seen"), none.alias("loss"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return windows.select("conv_id", "window", "repeated", text.alias("text"),
                          F.aggregate("turns", start, mark, lambda state: state["loss"]).alias("loss"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """The conversations restored from formatted windows.

    Returns ``conv_id``, ``turns`` (an array of ``role`` and ``text``, each turn once),
    ``learned`` (the texts under the loss mask, restored) and ``formatted_chars``.
    """
    pieces = F.filter(F.split("text", r"<\|end\|>"), lambda p: p != "")
    turns = F.transform(F.slice(pieces, F.col("repeated") + 1, F.size(pieces)), lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, TEXT) + len(TEXT), F.lit(1 << 30))).alias("text")))
    learned = F.transform("loss", lambda s: unescaped(
        F.substring(F.col("text"), s["start"] + 1, s["length"])))
    parts = F.sort_array(F.collect_list(F.struct("window", turns.alias("turns"), learned.alias("learned"))))
    return windows.groupBy("conv_id").agg(
        parts.alias("parts"), F.sum(F.char_length("text")).alias("formatted_chars")).select(
        "conv_id", F.flatten("parts.turns").alias("turns"),
        F.flatten("parts.learned").alias("learned"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and returns counts and checksums of what is there."""
    read = read_conversations(format_conversations(turns))
    every = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
