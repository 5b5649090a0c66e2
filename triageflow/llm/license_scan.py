"""Search for licence statements by the positions of their rare words.

An index lists, for each licence template, where its rarest words stand. A
document's own words are looked up in it; every hit proposes a place where the
template would begin, and a place stands when all indexed words agree on it and
the template's key phrase is there word by word. How rare a word is comes from
the corpus. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm.common import documents

# Bytes below 0x80 that are no letter or digit, once A-Z are lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 2


@dataclass(frozen=True)
class Template:
    """A licence statement: its label, its words, and the phrase that must be there."""

    label: str
    statement: str
    key: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.statement.split()

    @property
    def key_words(self) -> list[str]:
        return self.key.split()

    @property
    def key_at(self) -> int:
        words, key = self.words, self.key_words
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


# Phrases that always count, then fuller statements of common licences.
TEMPLATES = (
    Template("cc-by", "cc by", "cc by", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("reserved", "all rights reserved", "all rights reserved", base=True),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("gpl-2", "gnu general public license version 2", "general public license version 2"),
    Template("gpl-3", "gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("public-domain", "released into the public domain", "into the public domain"),
)


def with_words(docs: DataFrame) -> DataFrame:
    """doc_id and the lower-case words of the whole text; none for a NULL text."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS, " "))
    return docs.select("doc_id", F.filter(F.split(spaced, " "), lambda w: w != "").alias("words"))


def document_frequencies(worded: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, int]:
    """In how many documents each licence word occurs: a row per word of the templates at most."""
    vocabulary = sorted({w for t in templates for w in t.key_words})
    found = worded.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def rare_words(template: Template, frequency: dict[str, int], keep: int = INDEXED_WORDS) -> list[tuple[str, int]]:
    """The key phrase's words of highest inverse document frequency, with their positions in the template."""
    total = sum(frequency.values()) + 1
    rarity = {w: math.log(total / (1 + frequency.get(w, 0))) for w in template.key_words}
    best = sorted(rarity, key=lambda w: (-rarity[w], w))[:keep]
    return [(w, template.key_at + template.key_words.index(w)) for w in best]


def places(template: Template, number: int, postings: list[tuple[str, int]]) -> Column:
    """Where the template's key phrase stands, as structs: template, start of the phrase, share of words found."""
    rarest, offset = postings[0]
    at_rarest = F.filter("hits", lambda h: h["word"] == rarest)
    starts = F.transform(at_rarest, lambda h: h["at"] - offset)
    agreed = starts
    for word, shift in postings[1:]:
        other = F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - shift)
        agreed = F.array_intersect(agreed, other)
    key = F.array(*map(F.lit, template.key_words))
    there = F.filter(
        agreed,
        lambda s: (s + template.key_at >= 0)
        & (F.slice("words", s + template.key_at + 1, F.lit(len(template.key_words))) == key),
    )

    def share(start: Column) -> Column:
        same = [
            F.when((start + i >= 0) & F.get("words", start + i).eqNullSafe(F.lit(w)), 1).otherwise(0)
            for i, w in enumerate(template.words)
        ]
        return sum(same[1:], same[0]) / F.lit(float(len(same)))

    return F.transform(
        there, lambda s: F.struct(F.lit(number).alias("template"), (s + template.key_at).alias("at"), share(s).alias("share"))
    )


def scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Per document: word count, and every licence place found, by position.

    Empty and NULL texts have no words and no places; repeated rows each get a
    row. With an empty table all words are equally rare.
    """
    worded = with_words(docs)
    frequency = document_frequencies(worded, templates)
    index = [rare_words(t, frequency) for t in templates]
    indexed = sorted({w for postings in index for w, _ in postings})
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = F.when(F.arrays_overlap("words", F.array(*map(F.lit, indexed))), F.filter(numbered, lambda h: h["word"].isin(indexed)))
    looked_up = worded.withColumn("hits", hits)
    found = F.concat(*[places(t, n, postings) for n, (t, postings) in enumerate(zip(templates, index))])
    return looked_up.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.when(F.size("hits") > 0, found), F.array().cast("array<struct<template:int,at:int,share:double>>")).alias("places"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document, with the places of the plain phrases."""
    templates = TEMPLATES
    names = F.array(*[F.lit(t.label) for t in templates])
    plain = [n for n, t in enumerate(templates) if t.base]
    base = F.filter("places", lambda p: p["template"].isin(plain))

    def joined(some: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda p: F.get(names, p["template"])))), ",")

    starts = F.transform("base", lambda p: p["at"])
    return (
        scan(documents(spark, folder), templates)
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            joined(F.col("base")).alias("base_labels"),
            joined(F.col("places")).alias("labels"),
            F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
        )
    )
