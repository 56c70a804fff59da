"""Training examples from conversations: one per assistant turn.

Every assistant turn becomes an example of its own, with all turns before it as
context and only that reply trainable. Turns are marked by control strings; the
same strings inside a text or a role are escaped with a backslash behind their
first character, which can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn reads: OPEN role MIDDLE text CLOSE.
OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"
_TAIL = r"(/?s>|/?INST\])"
_TURN = r"(?s)<s>\[INST\](.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash behind its first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_TAIL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_TAIL}", "$1$2$3")


def prefix_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(id, last_turn, complete, text, target_start, target_end)``, one row per assistant turn.

    The trainable part is ``text[target_start:target_end]`` in characters. Turns
    after the last reply train nothing; they are kept in a closing row without a
    target, so the row marked ``complete`` always holds the whole conversation.
    Null texts and roles count as empty. Equal turn numbers are ordered by role,
    then text; repeated rows are repeated turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE), escape(t["text"]), F.lit(CLOSE)))
    places = F.transform("turns", lambda t, i: F.when((t["role"] == ASSISTANT) | (i == F.size("turns") - 1), F.struct(
        i.alias("place"), (i == F.size("turns") - 1).alias("complete"),
        F.when(t["role"] == ASSISTANT, F.length(escape(t["text"]))).alias("reply"))))
    rows = chats.select("id", marked.alias("marked"), F.filter(places, lambda p: p.isNotNull()).alias("places"))
    rows = rows.select("id", "marked", F.inline("places"))
    rows = rows.select("id", F.col("place").alias("last_turn"), "complete", "reply", F.array_join(F.slice("marked", 1, F.col("place") + 1), "").alias("text"))
    end = F.length("text") - len(CLOSE)
    return rows.select("id", "last_turn", "complete", "text", F.when(F.col("reply").isNotNull(), end - F.col("reply")).alias("target_start"),
                       F.when(F.col("reply").isNotNull(), end).alias("target_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(_TURN), F.lit(1)).alias("role"), F.regexp_extract_all(text, F.lit(_TURN), F.lit(2)).alias("text"))
    return F.transform(parts, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def read_target(text: Column, start: Column, end: Column) -> Column:
    """The trainable reply of a formatted text; null without a target."""
    return unescape(F.substring(text, start + 1, end - start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the stored examples hold of each conversation: all turns, and all trainable text in order."""
    turns = F.when(F.col("complete"), read_turns(F.col("text")))
    read = examples.select("id", "last_turn", F.length("text").alias("chars"), turns.alias("turns"),
                           read_target(F.col("text"), F.col("target_start"), F.col("target_end")).alias("reply"))
    read = read.select("id", "last_turn", "chars", "reply", F.size("turns").alias("n"), F.sha2(
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("sha"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("last_turn", "reply")))), lambda x: x["reply"]), "")
    return read.groupBy("id").agg(
        F.max("n").cast("bigint").alias("n_turns"), F.max("sha").alias("turns_sha256"), replies.alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    ).select("id", "n_turns", "turns_sha256", F.length("replies").cast("bigint").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars")
