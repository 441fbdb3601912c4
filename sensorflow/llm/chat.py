"""Chat formatting: conversations as training windows of bounded size.

A window is a run of whole turns. Running totals of turn sizes decide where windows begin,
so windows are found without walking through a conversation. Each window repeats the
system turn and as many of the preceding turns as a small allowance holds; what it repeats
is not trained on again, so every assistant text is a target once.

The template writes a turn as ``<|role|>text<|end|>``. Inside roles and texts, ``<|`` and
``|>`` get an exclamation mark between their two characters (one more if there are some),
which is undone when reading, so no text can look like a marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import cut

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
# Turns of one conversation that are summed in one group; totals of groups link them.
GROUP_TURNS = 512
END = "<|end|>"


def escape(text: Column) -> Column:
    """``text`` with no ``<|`` or ``|>`` left in it."""
    return F.regexp_replace(F.regexp_replace(text, r"<(!*)\|", r"<$1!|"), r"\|(!*)>", r"|$1!>")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(F.regexp_replace(text, r"\|(!*)!>", r"|$1>"), r"<(!*)!\|", r"<$1|")


def count_tokens(text: Column) -> Column:
    """A turn's size: its words, numbers and single marks, plus two for its markers."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]")) + 2


def with_positions(turns: DataFrame) -> DataFrame:
    """``turns`` plus ``place`` (from 0) and ``before``, the tokens ahead of each turn.

    Turns fall into groups by their number; totals of whole groups are carried into the
    next, so a very long conversation is summed in many tasks.
    """
    turns = turns.withColumn("group", F.floor(F.coalesce("turn", F.lit(0)) / GROUP_TURNS))
    running = Window.partitionBy("conv_id", "group").orderBy("turn", "role", "text")
    ahead = Window.partitionBy("conv_id").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv_id", "group").agg(F.count("*").alias("n"), F.sum("tokens").alias("t")).select(
        "conv_id", "group", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("n"),
        F.coalesce(F.sum("t").over(ahead), F.lit(0)).alias("t"))
    local = (turns.withColumn("in_place", F.row_number().over(running) - 1)
             .withColumn("in_before", F.sum("tokens").over(running.rowsBetween(Window.unboundedPreceding, 0))
                         - F.col("tokens")))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("conv_id", "group")]
    return (local.alias("l").join(totals.alias("s"), same)
            .select("l.*", (F.col("in_place") + F.col("s.n")).alias("place"),
                    (F.col("in_before") + F.col("s.t")).alias("before"))
            .drop("in_place", "in_before", "group"))


def format_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS,
                   history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of all conversations in ``turns`` (``conv_id, turn, role, text``).

    One row per window: ``conv_id``; ``window``, which orders a conversation's windows;
    ``formatted``; ``new_from``, the character (from 0) where turns begin that no earlier
    window holds; and ``loss_spans``, the start and length of each assistant text among them.

    Turns go by number, then role and text; a null turn comes first, and a null role or text is
    empty. Repeated rows are turns of their own. A first turn by ``system`` is repeated in
    every window. New turns fill ``window_tokens`` at most, except that a longer turn gets a
    window of its own, whole. History adds up to ``history_tokens``.
    """
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = with_positions(clean.withColumn("tokens", count_tokens(F.col("text")).cast("long")))
    start, stop = F.col("before"), F.col("before") + F.col("tokens") - 1
    slot = F.floor(start / window_tokens)
    # Turns within one stretch of the running total share a window; one that crosses into
    # the next stretch has its own.
    placed = placed.withColumn("window", slot * 2 + F.when(F.floor(stop / window_tokens) > slot, 1).otherwise(0))
    body = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"), escape(F.col("text")), F.lit(END))
    placed = cut(placed.select("conv_id", "place", "role", "tokens", "before", "window", body.alias("body")))
    key = ["conv_id", "window"]
    new = placed.groupBy(*key).agg(
        F.min("before").alias("first"), F.sort_array(F.collect_list(F.struct("place", "role", "body"))).alias("turns"))

    # A turn can only be history for windows that begin within the allowance after it.
    reach = (history_tokens + window_tokens - 1) // window_tokens + 1
    later = placed.where(F.col("tokens") <= history_tokens).withColumn("ahead", F.explode(F.sequence(
        F.col("window"), F.floor("window") + 2 * reach + 1)))
    starts = new.select("conv_id", F.col("window").alias("ahead"), "first")
    history = (later.where("ahead > window").join(starts, ["conv_id", "ahead"])
               .where((F.col("before") < F.col("first")) & (F.col("first") - F.col("before") <= history_tokens))
               .where("not (place = 0 and role = 'system')")
               .groupBy("conv_id", F.col("ahead").alias("window"))
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "body"))),
                                             lambda t: t["body"]), "").alias("history")))
    system = placed.where("place = 0 and role = 'system'").select("conv_id", F.col("body").alias("system"))
    windows = (new.join(history, key, "left").join(system, "conv_id", "left")
               .withColumn("repeated", F.when(F.get("turns", F.lit(0))["place"] == 0, F.lit(""))
                           .otherwise(F.concat(F.coalesce("system", F.lit("")), F.coalesce("history", F.lit(""))))))
    # Characters before each turn of the window, then the spans of the assistant's texts.
    mark = F.length(F.lit("<|assistant|>"))
    spans = F.aggregate(
        "turns", F.struct(F.length("repeated").alias("at"),
                          F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["body"])).alias("at"),
            F.when(t["role"] == "assistant", F.array_append(s["spans"], F.struct(
                (s["at"] + mark).alias("start"), (F.length(t["body"]) - mark - len(END)).alias("length"))))
            .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])
    return windows.select(
        "conv_id", "window", F.concat("repeated", F.array_join(F.transform("turns", lambda t: t["body"]), ""))
        .alias("formatted"), F.length("repeated").alias("new_from"), spans.alias("loss_spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows hold: ``turns`` and ``targets``.

    ``turns`` is an array of role and text, ``targets`` the texts under the loss mask, both
    in order, each once and unescaped.
    """
    fresh = F.expr("substring(formatted, new_from + 1)")
    parts = F.filter(F.split(fresh, F.lit(r"<\|end\|>")), lambda x: x != "")
    turns = F.transform(parts, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(3)), "|>", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "|>") + 2)).alias("text")))
    targets = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    read = windows.select("conv_id", "window", turns.alias("turns"), targets.alias("targets"),
                          F.length("formatted").cast("long").alias("chars"))
    return (read.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten(F.transform("w", lambda x: x["turns"])).alias("turns"),
                    F.flatten(F.transform("w", lambda x: x["targets"])).alias("targets"), "formatted_chars"))


def window_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe, per conversation, what the windows hold.

    Digests are read back from the formatted text, so they change if any turn or target is
    lost, repeated or altered.
    """
    read = read_windows(format_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    target = F.array_join("targets", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(target).cast("long").alias("loss_chars"), F.sha2(target, 256).alias("loss_sha256"),
                       "formatted_chars")
