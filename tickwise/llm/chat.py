"""Chat formatting with a grammar that can be read back.

A turn is written as::

    [INST:role] text [/INST]      for every role but the assistant
    [OUT:assistant] text </s>     for the assistant, whose text is trained on

without the blanks around the text.  The parser is deterministic: the text
between an opening mark and the next closing mark is a turn.  A text that holds
one of the marks would be read back wrongly.  So each turn is first written as
it is and parsed; if the parsed turn differs from the source, its control
strings get a backslash after their first character, which the parser takes
away again.  Strings that already look escaped get one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of this template and of other common ones, as first character and rest.
CONTROL = r"(\[|<)(\\*)(/?INST\]|INST:|OUT:|/?s>|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"
ESCAPED = r"(\[|<)\\(\\*)(/?INST\]|INST:|OUT:|/?s>|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"
TURN = r"(?s)\[INST:[^\]]*\].*?\[/INST\]|\[OUT:[^\]]*\].*?</s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def opening(role: Column) -> Column:
    """The mark before a turn; characters of a role that are no letters or digits are percent-encoded."""
    return F.concat(F.when(role == TRAINED_ROLE, "[OUT:").otherwise("[INST:"), F.url_encode(role), F.lit("]"))


def closing(role: Column) -> Column:
    return F.when(role == TRAINED_ROLE, "</s>").otherwise("[/INST]")


def parse_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs."""
    whole = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))
    part = r"(?s)^\[(?:INST|OUT):([^\]]*)\](.*?)(?:\[/INST\]|</s>)$"
    return F.transform(
        whole,
        lambda t: F.struct(
            F.url_decode(F.regexp_extract(t, part, 1)).alias("role"),
            unescape(F.regexp_extract(t, part, 2)).alias("text"),
        ),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text for each conversation, with the spans that are trained on.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, and those with the same or no number by role and
    text, nulls first.  A null role or text is empty; repeated rows stay.
    Returns conv_id, formatted, loss_spans (start and length in characters, the
    first being 1) and faithful: whether parsing the whole text gives back every
    turn.  A conversation's text is one value, so its turns meet in one task.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    t = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = F.concat(opening(F.col("role")), "text", closing(F.col("role")))
    read = parse_turns(plain)
    same = (F.size(read) == 1) & (F.get(read, F.lit(0))["text"] == F.col("text"))
    t = t.withColumn("_same", same)
    t = t.withColumn("body", F.when(F.coalesce("_same", F.lit(False)), F.col("text")).otherwise(escape(F.col("text"))))
    head, tail = opening(F.col("role")), closing(F.col("role"))
    length = (F.char_length(head) + F.char_length("body") + F.char_length(tail)).cast("bigint")
    order = ("turn", "role", "text")
    before = F.sum(length).over(Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    t = t.withColumn("_start", F.coalesce(before, F.lit(0)))
    turn = F.struct(
        F.col("_start"),
        F.concat(head, "body", tail).alias("written"),
        (F.col("role") == TRAINED_ROLE).alias("trained"),
        F.struct(
            (F.col("_start") + F.char_length(head) + 1).alias("start"), F.char_length("body").cast("bigint").alias("length")
        ).alias("span"),
        F.struct("role", "text").alias("source"),
    )
    whole = t.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    whole = whole.select(
        "conv_id",
        F.array_join(F.transform("t", lambda x: x["written"]), "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["trained"]), lambda x: x["span"]).alias("loss_spans"),
        F.transform("t", lambda x: x["source"]).alias("_source"),
    )
    faithful = parse_turns(F.col("formatted")) == F.col("_source")
    return whole.select("conv_id", "formatted", "loss_spans", faithful.alias("faithful"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and trained text, read back from formatted conversations.

    Returns all columns, turns (role and text) and loss_text: the text under
    the loss spans, unescaped span by span and joined with nothing between.
    """
    trained = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int"))))
    return formatted.select(
        "*", parse_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss_text")
    )
