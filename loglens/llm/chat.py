"""Conversations as training samples of a bounded number of tokens.

Whole turns fill a window up to its budget, found from running sums of their tokens.
Later windows repeat the system turn and a little history.  The loss mask covers
every assistant text once: what a window repeats is never a target again.

A turn is written ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed.  Inside roles and texts, a backslash goes between ``<`` and ``|`` (one more if
there are some), so that no text can close its turn, and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that the marks around a turn take.
MARKS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """Words and single signs, a measure of length that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long")


def windows(turns: DataFrame, budget: int = 1024, history_turns: int = 2, history_tokens: int = 256) -> DataFrame:
    """Rows (conv_id, window, text, n_repeated, loss_spans) from rows (conv_id, turn, role, text).

    ``n_repeated`` turns at the start of a window are repeated from earlier ones.
    ``loss_spans`` are places in ``text`` in code points, the end exclusive.  Turns are
    never cut: one above the budget has a window to itself, besides what is
    repeated.  Turns stand in the order of ``turn``, those without one first, ties by
    role and text; repeated rows are turns of their own.  Null roles and texts count as empty.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = filled.withColumn("tokens", estimated_tokens(F.col("text")) + MARKS).withColumn("upto", F.sum("tokens").over(in_order))
    listed = counted.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "tokens", "upto"))).alias("turns"))

    system = (F.col("turns")[0]["role"] == "system").cast("int")

    def history(first: Column, before: Column) -> Column:
        """The turns repeated ahead of turn number ``first``, which has ``before`` tokens ahead of it."""
        start = F.greatest(first - history_turns, 1 + system)
        return F.filter(F.slice("turns", start, F.greatest(first - start, F.lit(0))), lambda x: before - x["upto"] + x["tokens"] <= history_tokens)

    def repeated(first: Column, before: Column) -> Column:
        return F.when(first > 1, F.concat(F.slice("turns", F.lit(1), system), history(first, before))).otherwise(F.slice("turns", 1, 0))

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("long"), lambda n, x: n + x["tokens"])

    def choose(done: Column, x: Column) -> Column:
        """Open a window at turn ``x`` if the open one has no room for it; a system turn never stands alone."""
        last = F.element_at(done["firsts"], -1)
        opens = (x["upto"] - done["base"] > budget) & (x["number"] > F.when(last == 1, 1 + system).otherwise(last))
        before = x["upto"] - x["tokens"]
        return F.when(opens, F.struct(F.concat(done["firsts"], F.array(x["number"])).alias("firsts"), (before - total(repeated(x["number"], before))).alias("base"))).otherwise(done)

    numbered = F.transform("turns", lambda x, i: F.struct((i + 1).alias("number"), x["upto"].alias("upto"), x["tokens"].alias("tokens")))
    opening = F.struct(F.array(F.lit(1)).alias("firsts"), F.lit(0).cast("long").alias("base"))
    chosen = listed.withColumn("firsts", F.aggregate(numbered, opening, choose, lambda done: done["firsts"]))
    spans = chosen.select("conv_id", "turns", "firsts", F.posexplode("firsts").alias("window", "first"))
    following = F.coalesce(F.get("firsts", F.col("window") + 1), F.size("turns") + 1)
    opener = F.element_at("turns", F.col("first"))
    again = spans.select("conv_id", "window", repeated(F.col("first"), opener["upto"] - opener["tokens"]).alias("again"),
                         F.slice("turns", F.col("first"), following - F.col("first")).alias("new"))

    def written(some: str, fresh: bool) -> Column:
        return F.transform(some, lambda x: F.struct(F.concat(F.lit(START), escape(x["role"]), F.lit("\n")).alias("opening"), escape(x["text"]).alias("body"),
                                                    (F.lit(fresh) & (x["role"] == "assistant")).alias("target")))
    pieces = again.select("conv_id", "window", F.size("again").alias("n_repeated"), F.concat(written("again", False), written("new", True)).alias("pieces"))

    def mark(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["opening"])
        end = start + F.length(x["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END) + 1).alias("at"), F.when(x["target"], F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return pieces.select("conv_id", "window",
                         F.array_join(F.transform("pieces", lambda x: F.concat(x["opening"], x["body"], F.lit(END + "\n"))), "").alias("text"),
                         "n_repeated", F.aggregate("pieces", none, mark, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns of a written window, each as its role, a line feed and its text."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda x: unescape(F.substr(x, F.lit(len(START) + 1))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and return counts and digests of each conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` all text under the loss mask.
    """
    read = windows(turns).select(
        "conv_id", "window", F.length("text").alias("chars"),
        F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.size(read_turns(F.col("text")))).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"]))), "").alias("loss"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("windows"), F.sum("chars").alias("formatted_chars"))
    said, loss = F.flatten(F.col("windows.turns")), F.array_join(F.col("windows.loss"), "")
    return whole.select(
        "conv_id", F.size(said).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(said, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
