"""Removal of repeated and nearly repeated lines across a corpus.

Equal lines form a class.  Two classes are near copies when one edit of a
character turns one line into the other.  They are found by their deletion
neighbourhoods: each line gives a hash of itself and of every variant with one
character deleted.  Lines of one length that agree after a deletion at the same
place differ in that character only; a line that equals a variant of a longer one
lacks one character.  Either way a group needs only its earliest line, so no
pairs are formed.  Long lines can be compared by words in the same way, so that
one replaced, added or missing word makes a near copy too.

One edit lies in one of the SEGMENTS parts of a line, and all around that part
is equal.  So a line gets variants only for parts whose surroundings it shares
with another line, and only that part is varied.  Everything is Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.quality import BLANKS
from tickwise.plans.locations import saved

#: One edit in a shorter line makes another line, not a near copy.
MIN_CHARS = 20
SEGMENTS = 2
#: From so many words on, one other word leaves a line a near copy.
LONG_LINE_WORDS = 8


def part(length: Column, j: int | Column) -> tuple[Column, Column]:
    """Start and end of part ``j`` of a line of ``length`` characters or words."""
    return F.floor(length * j / SEGMENTS).cast("int"), F.floor(length * (j + 1) / SEGMENTS).cast("int")


def surroundings(line: Column, words: Column, min_words: int | None) -> Column:
    """Hashes of the line without each part, then the same with a part one character longer; then both by words."""
    keys, word_keys = [], []
    for extra in (0, 1):
        for j in range(SEGMENTS):
            length = F.char_length(line) - extra
            start, end = part(length, j)
            keys.append(F.xxhash64(length, F.lit(j), F.left(line, start), F.right(line, length - end)))
            length = F.size(words) - extra
            start, end = part(length, j)
            after = F.slice(words, end + extra + 1, length - end)
            word_keys.append(F.xxhash64(length, F.lit(j), F.lit("words"), F.slice(words, F.lit(1), start), after))
    none = F.array().cast("array<bigint>")
    by_chars = F.when(F.char_length(line) >= MIN_CHARS, F.array(*keys)).otherwise(none)
    if min_words is None:
        return by_chars
    # places tell the kinds apart, so a line too short for the first kind has none of the second
    both = (F.size(words) >= min_words) & (F.char_length(line) >= MIN_CHARS)
    return F.concat(by_chars, F.when(both, F.array(*word_keys)).otherwise(none))


def one_word_apart(line: Column, other: Column) -> Column:
    """Whether replacing, adding or removing at most one word turns one list of words into the other."""
    at = F.array_position(F.zip_with(line, other, lambda a, b: a.eqNullSafe(b)), False).cast("int")

    def rest(own: Column, than: Column) -> Column:
        return F.slice(own, F.when(F.size(own) >= F.size(than), at + 1).otherwise(at), F.size(own))

    return (at == 0) | (rest(line, other) == rest(other, line))


def variants(rows: DataFrame, size: Column, without: Callable[[Column], Column]) -> DataFrame:
    """Hashes of each part ``text`` and of what is left ``without`` one of its ``size`` characters or words."""
    places = F.sequence(F.lit(1), size)
    shorter = F.transform(places, lambda p: F.struct(F.xxhash64("key", without(p)).alias("h"), F.lit("shorter").alias("kind")))
    placed = F.transform(places, lambda p: F.struct(F.xxhash64("key", p, without(p)).alias("h"), F.lit("placed").alias("kind")))
    whole = F.array(F.struct(F.xxhash64("key", "text").alias("h"), F.lit("whole").alias("kind")))
    return rows.select("first", F.inline(F.when(F.col("longer") == 1, shorter).otherwise(F.concat(whole, placed))))


def near_copies(classes: DataFrame, docs: DataFrame, min_words: int | None) -> DataFrame:
    """Those lines, by ``first``, that have an earlier line within one edit.

    ``classes`` has first (doc_id and place of a line) and around.
    """
    around = classes.select("first", F.posexplode("around").alias("i", "key"))
    shared = around.groupBy("key").agg(F.count("*").alias("n"), F.min("i").alias("i"))
    shared = shared.where((F.col("n") > 1) & (F.col("i") % (2 * SEGMENTS) < SEGMENTS)).select("key")
    wanted = around.join(shared, "key", "left_semi")
    wanted = wanted.groupBy(F.col("first.doc_id").alias("w_doc"), "first").agg(F.collect_list(F.struct("i", "key")).alias("parts"))
    wanted = wanted.groupBy("w_doc").agg(F.collect_list(F.struct("first", "parts")).alias("lines"))
    sources = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("w_doc")))
    sources = sources.select(F.split("text", "\n", -1).alias("all"), F.explode("lines").alias("l"))
    texts = sources.select("l.first", "l.parts", F.get("all", F.col("l.first.at")).alias("line")).where("line is not null")
    texts = saved(texts.dropDuplicates(["first"]), "near-line-candidates")

    rows = texts.select("first", "line", F.explode("parts").alias("part"))
    longer = F.when(F.col("part.i") % (2 * SEGMENTS) >= SEGMENTS, 1).otherwise(0)
    rows = rows.select("first", "line", F.col("part.i").alias("i"), F.col("part.key").alias("key"), longer.alias("longer"))
    start, end = part(F.char_length("line") - F.col("longer"), F.col("i") % SEGMENTS)
    text = F.substring("line", start + 1, end - start + F.col("longer"))
    changed = variants(
        rows.where(F.col("i") < 2 * SEGMENTS).select("first", "key", "longer", text.alias("text")),
        F.char_length("text"),
        lambda p: F.concat(F.left("text", p - 1), F.right("text", F.char_length("text") - p)),
    )
    if min_words is not None:
        by_words = rows.where(F.col("i") >= 2 * SEGMENTS).withColumn("words", F.split("line", " ", -1))
        start, end = part(F.size("words") - F.col("longer"), F.col("i") % SEGMENTS)
        text = F.slice("words", start + 1, end - start + F.col("longer"))
        changed = changed.unionAll(
            variants(
                by_words.select("first", "key", "longer", text.alias("text")),
                F.size("text"),
                lambda p: F.concat(F.slice("text", F.lit(1), p - 1), F.slice("text", p + 1, F.size("text") - p)),
            )
        )
    # a group holds lines that differ in one character or word at one place
    group = Window.partitionBy("h")
    earliest = {k: F.min(F.when(F.col("kind") == k, F.col("first"))).over(group) for k in ("whole", "shorter", "placed")}
    partner = (
        F.when(F.col("kind") == "whole", earliest["shorter"])
        .when(F.col("kind") == "shorter", earliest["whole"])
        .otherwise(earliest["placed"])
    )
    found = changed.withColumn("partner", partner).where("partner < first").groupBy("first").agg(F.min("partner").alias("partner"))
    pairs = found.join(texts.select("first", "line"), "first")
    pairs = pairs.join(texts.select(F.col("first").alias("partner"), F.col("line").alias("other")), "partner")
    near = F.levenshtein("line", "other", 1) >= 0
    if min_words is not None:
        near = near | one_word_apart(F.split("line", " ", -1), F.split("other", " ", -1))
    return pairs.where(near).select("first")


def remove_repeated_lines(docs: DataFrame, min_words: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Documents without lines that an earlier line repeats exactly or within one edit.

    ``docs`` needs doc_id and text; of its other columns those in ``keep`` stay.  Lines are
    ordered by doc_id and place; of equal lines the first stays, unless a line
    before it is a near copy.  Lines without a word stay and are not compared;
    those under MIN_CHARS characters are compared exactly.  With ``min_words``,
    at least 2 * SEGMENTS, an edit may also be one whole word between lines of
    at least so many words, which single spaces part.  Rows that share a
    doc_id count as one document.  Returns doc_id, text, n_lines and n_removed;
    a null text has no lines and stays null.
    """
    if min_words is not None and min_words < 2 * SEGMENTS:
        raise ValueError(f"min_words must be at least {2 * SEGMENTS}")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), *keep)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    lines = lines.where(F.translate("line", BLANKS, "") != "")
    keys = (F.xxhash64("line").alias("k0"), F.xxhash64(F.lit(1), "line").alias("k1"))
    lines = lines.withColumn("words", F.split("line", " ", -1))
    around = surroundings(F.col("line"), F.col("words"), min_words)
    lines = lines.select("doc_id", "at", *keys, around.alias("around"))
    first = F.min(F.struct("doc_id", "at")).alias("first")
    classes = saved(lines.groupBy("k0", "k1").agg(first, F.first("around").alias("around")), "line-classes")
    near = near_copies(classes, docs, min_words).withColumn("near", F.lit(True))
    state = classes.select("k0", "k1", "first").join(near, "first", "left")
    again = lines.select("doc_id", "at", "k0", "k1").join(state, ["k0", "k1"])
    again = again.where(F.col("near") | ~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
    gone = again.groupBy(F.col("doc_id").alias("g_doc")).agg(F.collect_set("at").alias("gone"))
    both = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("g_doc")), "left")
    parts = F.split("text", "\n", -1)
    both = both.select("doc_id", "text", "gone", parts.alias("parts"), *keep)
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.col("parts")[i]), "\n")
    )
    return both.select(
        "doc_id",
        text.alias("text"),
        F.greatest(F.size("parts"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.greatest(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"),
        *keep,
    )
