"""Chat formatting that provably reads back as it was.

Conversations are rendered with marks around each turn. A deterministic parser, made of the same
DataFrame functions, reads the rendered text back. Where the turns differ from the source, the
content holds strings that look like marks: it is escaped, and then reads back identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|begin|>", "<|end|>"


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|``, however many it holds already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role ends with its line, so its own line breaks are written as ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def render(turns: Column, escaped: bool) -> Column:
    """One text of an array of turns with ``role`` and ``text``."""
    role, text = (escape_role, escape) if escaped else (lambda role: role, lambda text: text)
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit(BEGIN), role(turn["role"]), F.lit("\n"), text(turn["text"]), F.lit(END))), "")


def _pieces(formatted: Column | str) -> Column:
    """What stands behind each begin mark."""
    return F.filter(F.split(formatted, r"<\|begin\|>", -1), lambda _, at: at > 0)


def parse(formatted: Column) -> Column:
    """The turns of a rendered text. Each runs from a begin mark to the next one; its role is the
    first line, and its text ends before the end mark. A turn whose first end mark isn't its end is null."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2, F.greatest(F.length(piece) - F.length(role) - 1 - len(END), F.lit(0)))
        whole = F.instr(piece, END) == F.length(piece) - len(END) + 1
        return F.when(whole, F.struct(unescape_role(role).alias("role"), unescape(text).alias("text")))

    return F.transform(_pieces(formatted), turn)


def learned_texts(formatted: Column | str, runs: Column) -> Column:
    """The texts under the mask ``loss_runs``, in order and as they were before they were escaped."""
    def text(piece: Column, at: Column) -> Column:
        head, own = F.get(runs, at * 3), F.get(runs, at * 3 + 1)
        return F.when(own["learned"], unescape(F.substr(piece, head["length"] - len(BEGIN) + 1, own["length"])))

    return F.filter(F.transform(_pieces(formatted), text), F.isnotnull)


def format_conversations(rows: DataFrame, conversation: str, turn: str, role: str, text: str,
                         learned: str = "assistant") -> DataFrame:
    """One row for each conversation: its id, ``formatted``, and ``loss_runs``.

    ``loss_runs`` is the mask of what a model learns from: lengths of consecutive parts of
    ``formatted`` in code points, each with a flag that is true for texts of role ``learned``. Every
    turn has three: what stands before its text, the text, and the end mark.
    Null roles and texts read as empty. Turns are ordered by ``turn``, nulls first; equal or
    repeated ones by role and text.
    """
    turns = (rows.select(F.col(conversation).alias("id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
        .alias("row")).groupBy("id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .select("id", F.transform("rows", lambda row: F.struct(row["role"].alias("role"), row["text"].alias("text"))).alias("turns")))
    plain = turns.withColumn("plain", render(F.col("turns"), escaped=False))
    formatted = plain.withColumn("formatted", F.when(parse(F.col("plain")) == F.col("turns"), F.col("plain"))
                                 .otherwise(render(F.col("turns"), escaped=True)))

    def runs(piece: Column) -> Column:
        head = F.length(F.substring_index(piece, "\n", 1)) + 1
        return F.array(F.struct((head + len(BEGIN)).alias("length"), F.lit(False).alias("learned")),
                       F.struct((F.length(piece) - head - len(END)).alias("length"),
                                (unescape_role(F.substring_index(piece, "\n", 1)) == learned).alias("learned")),
                       F.struct(F.lit(len(END)).alias("length"), F.lit(False).alias("learned")))

    return formatted.select(F.col("id").alias(conversation), "formatted",
                            F.flatten(F.transform(_pieces("formatted"), runs)).alias("loss_runs"))
