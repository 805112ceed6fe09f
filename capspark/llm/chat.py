"""Conversations as training texts: one example for each reply, with everything said before as its context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is its role between the first two marks and its text between the last two.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows a bracket in marks like these and in those of common chat formats: <|...|>, <s>, </s>, <<SYS>>, [INST].
_CONTROL = r"(?=\||/?s>|unk>|/?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """With a backslash after the bracket of every control string, also where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){_CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL}", "$1$2")


def chat_examples(conversations: DataFrame, trained: str = "assistant") -> DataFrame:
    """Every turn with the role ``trained`` as an example of its own.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``, one row for each turn; other columns are
    ignored.  Returns ``conv_id``; ``example``, from 0 in each conversation, and ``examples``, how many it has; ``text``,
    all turns up to the reply; ``target_start`` and ``target_end``, the code points of the reply in ``text``, which
    alone are to be learned.  Turns after the last reply make an example without a target (start and end are equal), so the last example always
    holds the whole conversation.  Control strings in roles and texts are escaped.

    Null texts and roles are empty.  Turns with the same number come in order of role and text, null numbers
    first, and repeated rows are turns of their own.  An empty table gives no rows.  A conversation's turns come
    together in one task; its examples are made there and never shuffled.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)))
    last = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: (F.element_at("turns", k)["role"] == trained) | (k == F.size("turns")))
    rows = (turns.select("conv_id", "turns", parts.alias("parts"), last.alias("last"))
            .select("conv_id", "parts", F.size("last").alias("examples"), F.transform("last", lambda k: F.struct(k.alias("turns"), F.element_at("turns", k).alias("reply"))).alias("last"))
            .select("conv_id", "parts", "examples", F.posexplode("last").alias("example", "last")))
    length = F.when(F.col("last.reply.role") == trained, F.length(escaped(F.col("last.reply.text")))).otherwise(0)
    return (rows.select("conv_id", "example", "examples", F.array_join(F.slice("parts", F.lit(1), F.col("last.turns")), "").alias("text"), length.alias("_length"))
            .withColumn("target_end", F.length("text") - len(END))
            .select("conv_id", "example", "examples", "text", (F.col("target_end") - F.col("_length")).alias("target_start"), "target_end"))


def turns_of(text: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text)."""
    def turn(part: Column) -> Column:
        role, said = (F.split_part(part, F.lit(mark), F.lit(n)) for mark, n in ((TEXT, 1), (TEXT, 2)))
        return F.struct(unescaped(role).alias("role"), unescaped(F.split_part(said, F.lit(END), F.lit(1))).alias("text"))
    parts = F.split(text, r"<\|turn\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)
