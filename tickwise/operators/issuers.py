"""Listings that belong to one company, told by the words of their names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.components import connected_components
from tickwise.plans.locations import saved

#: Legal forms, which say nothing about who the company is.
LEGAL_FORMS = ("ag", "s", "a", "ltd", "plc", "corp", "inc")


def plain_letters() -> tuple[str, str]:
    """Small letters with accents or strokes, and the plain letter of each."""
    marked, plain = [], []
    for letter in map(chr, range(0xC0, 0x2000)):
        base = unicodedata.normalize("NFD", letter)[0]
        words = unicodedata.name(base, "").split()
        if words[:3] == ["LATIN", "SMALL", "LETTER"] and words[4:5] == ["WITH"] and len(words[3]) == 1:
            base = words[3].lower()
        if base != letter and letter.islower():
            marked.append(letter)
            plain.append(base)
    return "".join(marked), "".join(plain)


def name_words(name: str) -> Column:
    """Distinct words of a company name in plain small letters, without legal forms and what follows '('."""
    text = F.lower(F.substring_index(F.col(name), "(", 1))
    text = F.regexp_replace(F.translate(text, *plain_letters()), r"\p{M}", "")
    words = F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+"))
    return F.sort_array(F.array_except(words, F.array(*map(F.lit, ("", *LEGAL_FORMS)))))


def issuer_groups(listings: DataFrame) -> DataFrame:
    """The issuer of each listing: those whose names share two thirds of all their words, directly or through others.

    ``listings`` holds all versions of each listing.  Two names that match share
    a word among the rarest third of either, so only names with such a word in
    common are compared.
    """
    named = saved(listings.select("listing_id", name_words("company_name").alias("words")).distinct(), "names")
    names = named.where(F.size("words") > 0).groupBy("words").agg(F.min("listing_id").alias("id"))
    names = saved(names.withColumn("name", F.xxhash64("words")), "distinct-names")
    words = names.select("name", "id", "words", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("_names"))
    rarest = Window.partitionBy("name").orderBy("_names", "word")
    needed = F.size("words") - F.ceil(2 * F.size("words") / 3) + 1
    telling = words.join(counts, "word").withColumn("_place", F.row_number().over(rarest)).where(F.col("_place") <= needed)
    a, b = (telling.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("name", "id", "words"))) for side in "ab")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    all_ = F.size("words_a") + F.size("words_b") - shared
    alike = a.join(b, "word").where(F.col("name_a") < F.col("name_b")).where(3 * shared >= 2 * all_)
    same_name = named.join(names, "words").select(F.col("listing_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(alike.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).union(same_name))
    found = listings.select("listing_id").distinct().join(groups.withColumnRenamed("id", "listing_id"), "listing_id", "left")
    found = found.select("listing_id", F.coalesce("component", "listing_id").alias("issuer_id"))
    sizes = found.groupBy("issuer_id").agg(F.count("*").alias("issuer_listings"))
    return found.join(sizes, "issuer_id").select("listing_id", "issuer_id", "issuer_listings")
