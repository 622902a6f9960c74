"""Quality rules that clean a document line by line before judging it.

Each line is tested by itself: does it end like a sentence, is it a menu, is
it site boilerplate, does it shout, is it littered with symbols.  Failing
lines are removed, and a document that would lose too much of its text is
rejected.  A few whole-text measures reject documents that are too short or
mostly repetition.  All of it is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A sentence may end in any script's marks, so all punctuation beyond ASCII counts as one.
SENTENCE_END = r"[.!?:;]|[\p{P}&&[^\x00-\x7F]]"
#: What may follow a sentence's last mark.
CLOSING = BLANKS + "\"')]"
#: Phrases of cookie banners, sign-up boxes and page footers, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here to", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "subscribe to our newsletter", "terms of service", "terms of use",
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line without a sentence end fails when it has at least this many words; shorter ones may be headings.
OPEN_LINE_WORDS = 12
MIN_KEPT_PERCENT = 50


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def word_length(text: Column) -> Column:
    """Characters of ``text`` that belong to words."""
    return F.char_length(F.translate(text, BLANKS, "")).cast("bigint")


def line_fails(line: Column) -> Column:
    """True for a line that a cleaned text should not have."""
    words = count_of(F.trim(line), " ") + 1
    symbols = count_of(line, SYMBOLS)
    no_sentence = ~F.right(F.rtrim(line, F.lit(CLOSING)), F.lit(1)).rlike(SENTENCE_END) & (words >= OPEN_LINE_WORDS)
    menu = (count_of(line, "|»›•") >= 2) & (3 * count_of(line, "|»›•") >= words - 1)
    littered = (symbols >= 3) & (2 * symbols >= words)
    shouting = (count_of(line, "!") >= 4) & (count_of(line, "!") >= words)
    boilerplate = (words <= 40) & F.lower(line).rlike("|".join(BOILERPLATE))
    return no_sentence | menu | littered | shouting | boilerplate


def repeated_words(table: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside a run of three words that the text has twice or more.

    ``table`` needs ``_words``, an array.  Runs are compared by a 64-bit hash.
    Only texts with a repeated run are sorted: equal runs are then neighbours,
    and each adds the words that the run before it in the text has not covered.
    """
    w = F.col("_words")
    runs = F.when(
        F.size(w) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])),
    ).otherwise(F.array().cast("array<bigint>"))
    table = table.withColumn("_runs", runs)
    r = F.col("_runs")
    in_order = F.when(
        F.size(F.array_distinct(r)) < F.size(r), F.sort_array(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )
    table = table.withColumn("_sorted", in_order)
    s = F.col("_sorted")
    last = F.size(s) - 1
    again = F.filter(
        s,
        lambda x, j: ((j > 0) & (s[F.greatest(j - 1, F.lit(0))]["h"] == x["h"]))
        | ((j < last) & (s[F.least(j + 1, last)]["h"] == x["h"])),
    )
    table = table.withColumn("_at", F.sort_array(F.transform(again, lambda x: x["i"])))
    at = F.col("_at")
    covered = F.transform(
        at, lambda p, j: F.when(j < F.size(at) - 1, F.least(at[F.least(j + 1, F.size(at) - 1)] - p, F.lit(3))).otherwise(3)
    )
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return table.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint"))).drop("_runs", "_sorted", "_at")


def measure_quality(docs: DataFrame) -> DataFrame:
    """Measures, cleaned text and verdict for each document.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text
    counts as empty.  Returns doc_id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word, equal to an earlier
    line), n_repeat_words, base_failed (under 50 words, or over half of them in
    repeated runs), cleaned_text, kept_percent (share of word characters that
    cleaning leaves) and kept.  An empty document fails.  Repeated rows are
    judged alike.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    table = docs.select("doc_id", text.alias("_text"))
    table = table.withColumn("_words", F.array_remove(F.split("_text", BLANK_RUN, -1), ""))
    table = repeated_words(table)
    table = table.withColumn("n_words", F.size("_words").cast("bigint")).drop("_words")
    table = table.withColumn("word_chars", word_length(F.col("_text")))
    table = table.withColumn("n_symbols", count_of(F.col("_text"), SYMBOLS).cast("bigint"))
    table = table.withColumn("_lines", F.split("_text", "\n", -1)).drop("_text")
    table = table.withColumn("_full", F.filter("_lines", lambda x: F.translate(x, BLANKS, "") != ""))
    n_dup_lines = (F.size("_full") - F.size(F.array_distinct("_full"))).cast("bigint")
    table = table.withColumn("n_dup_lines", n_dup_lines).drop("_full")
    table = table.withColumn("cleaned_text", F.array_join(F.filter("_lines", lambda x: ~line_fails(x)), "\n"))
    table = table.drop("_lines").withColumn("_left", word_length(F.col("cleaned_text")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    percent = F.when(F.col("word_chars") > 0, 100.0 * F.col("_left") / F.col("word_chars")).otherwise(0.0)
    table = table.withColumn("base_failed", failed).withColumn("kept_percent", percent)
    return table.drop("_left").withColumn("kept", ~F.col("base_failed") & (F.col("kept_percent") >= MIN_KEPT_PERCENT))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed; columns as in ``docs``.

    n_chars, where there is such a column, is the length of the new text.
    """
    table = docs.withColumn("_row", F.struct(*docs.columns)).select(F.col("_row").alias("doc_id"), F.col("text"))
    # a filter on a row's number stays above the measures; pushed below, it would work them out anew for each use
    good = measure_quality(table).withColumn("_n", F.monotonically_increasing_id()).where(F.col("kept") & (F.col("_n") >= 0))
    kept = [F.col("cleaned_text").alias(c) if c == "text" else F.col(f"doc_id.`{c}`") for c in docs.columns]
    return with_length(good.select(*kept))


def with_length(docs: DataFrame) -> DataFrame:
    """Set n_chars, where ``docs`` has it, to the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
