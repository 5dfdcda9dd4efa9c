"""Chat formatting that can be read back.

A conversation becomes one text, with control strings around every turn. Each
rendered turn is parsed again by the grammar and compared with its source. Where
they differ, because the text holds control strings itself, its conflicting
content is escaped and the turn is checked again. A text without conflicts stays
as it is.

    chat = turn*        turn = <|turn|> role <|text|> text <|end|>

Role and text hold no control strings: a turn ends at its first <|end|>.

Escaping puts a backslash between ``<`` and ``|`` (and one more where there are
some already); reading takes one away. Both are built-in SQL functions, so
everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import column

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parse(chat: Column) -> Column:
    """The turns (role, text) of a formatted chat; a part that breaks the grammar gives nulls."""
    def turn(part: Column) -> Column:
        at = F.instr(part, TEXT)
        text = F.substring(part, at + len(TEXT), F.length(part) - at - len(TEXT) - len(END) + 1)
        once = F.substring_index(part, TEXT, 2) == part
        right = (at > 0) & once & (F.instr(part, END) == F.length(part) - len(END) + 1)
        return F.struct(F.when(right, unescape(F.substring(part, F.lit(1), at - 1))).alias("role"),
                        F.when(right, unescape(text)).alias("text"))

    # What stands before the first turn is empty.
    parts = F.split(chat, r"\Q" + TURN + r"\E")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_chats(turns: DataFrame, learned: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    Turns stand in the order of their number (null last; ties by role, then
    text). Null roles and texts count as empty; repeated rows are turns of their
    own. ``segments`` (text, loss) cut the formatted text; those with loss hold
    the texts of role ``learned``, without control strings, and are the loss mask.

    Fails if a chat, read back, would differ from its turns.
    """
    role, text = F.coalesce(column(role_col), F.lit("")), F.coalesce(column(text_col), F.lit(""))
    rows = turns.select(column(id_col).alias("conv"), column(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    plain = parse(render(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("plain", F.coalesce(plain, F.lit(False)))
    shown = rows.select("conv", F.struct(
        F.col("turn").isNull().alias("last"), "turn", "role", "text",
        F.when(F.col("plain"), F.col("role")).otherwise(escape(F.col("role"))).alias("shown_role"),
        F.when(F.col("plain"), F.col("text")).otherwise(escape(F.col("text"))).alias("shown")).alias("t"))
    chats = shown.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def cut(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(TURN), t["shown_role"], F.lit(TEXT)), F.lit(False)),
                       part(t["shown"], t["role"] == learned), part(F.lit(END), F.lit(False)))

    chats = chats.withColumn("segments", F.flatten(F.transform("turns", cut)))
    chats = chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    same = parse(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted chat differs from its turns")))
    return chats.select(F.col("conv").alias(id_col), checked.alias("formatted"), "segments")


def read_chats(chats: DataFrame) -> DataFrame:
    """``turns`` (role, text) and ``loss_text`` as read from formatted chats; other columns stay."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return chats.select("*", parse(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss_text"))
