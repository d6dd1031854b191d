"""Find licence notices in texts through a positional index of rare licence words.

The index lists, for every phrase of a licence notice, its rarest words and where they stand in the
phrase. A file is looked up by the licence words it holds; the places where a phrase could start are
those that all of its rare words agree on, and there the whole phrase is verified.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import ascii_lower

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NOT_WORD = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
ANCHORS = 2


@dataclass(frozen=True)
class Notice:
    """A licence label and the phrases that must all stand in a text, in this order."""

    label: str
    phrases: tuple[str, ...]
    base: bool = False


# Base notices first, then the wording of common licence headers and texts.
NOTICES = (
    Notice("mit", ("under the mit license",), base=True),
    Notice("apache-2", ("apache license version 2",), base=True),
    Notice("cc-by-nc", ("cc by nc",), base=True),
    Notice("mit", ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("gpl-3", ("gnu general public license version 3",)),
    Notice("gpl-3", ("gnu general public license as published by", "either version 3 of the license")),
    Notice("gpl-2", ("gnu general public license version 2",)),
    Notice("gpl-2", ("gnu general public license as published by", "either version 2 of the license")),
    Notice("lgpl", ("gnu lesser general public license",)),
    Notice("agpl-3", ("gnu affero general public license",)),
    Notice("bsd", ("redistribution and use in source and binary forms", "provided that the following conditions are met")),
    Notice("mpl-2", ("mozilla public license v 2 0",)),
    Notice("cc-by-sa", ("cc by sa",)),
    Notice("isc", ("permission to use copy modify and or distribute this software for any purpose",)),
    Notice("unlicense", ("free and unencumbered software released into the public domain",)),
)


def file_words(text: Column) -> Column:
    """The words of a text, in their own case (none for null)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency of every licence word over all of ``docs``.

    One number per word of the notices comes to Spark's driver, however large the corpus is.
    """
    vocabulary = sorted({word for notice in notices for phrase in notice.phrases for word in phrase.split()})
    present = F.array_intersect(file_words(F.lower("text")), F.array(*map(F.lit, vocabulary)))
    counts = dict(docs.select(F.explode(present).alias("word")).groupBy("word").count().collect())
    return {word: -math.log1p(counts.get(word, 0)) for word in vocabulary}


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id`` and the licence notices in each text of ``docs``, one row per row.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and largest start of
    the places of base phrases (null without any); ``base_labels`` and ``labels``: comma-joined
    sorted labels of the base notices and of all notices found, empty strings if none; ``score``:
    the largest share of a notice's phrases that the text holds. Null and empty texts have no words
    and no labels. Texts are compared without regard to the case of A-Z.
    """
    idf = rarity(docs, notices)
    phrases = list(dict.fromkeys(phrase for notice in notices for phrase in notice.phrases))
    index = {}
    for phrase in phrases:
        words = phrase.split()
        rare = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:ANCHORS]
        index[phrase] = [(words[i], i) for i in rare]
    anchors = sorted({word for postings in index.values() for word, _ in postings})
    first = sorted({postings[0][0] for postings in index.values()})

    out = docs.select("doc_id", "text", file_words(F.col("text")).alias("_words")).withColumn("n_words", F.size("_words").cast("long"))
    # Only texts that hold the rarest word of some phrase go on to the lookup.
    holds = F.col("text").rlike("(?i)(?:" + "|".join(map(re.escape, first)) + ")")
    out = out.withColumn("_words", F.when(holds, F.transform("_words", ascii_lower))).drop("text")
    at = F.transform("_words", lambda word, i: F.struct(word.alias("word"), i.alias("i")))
    out = out.withColumn("_hits", F.filter(at, lambda hit: hit["word"].isin(anchors)))
    out = out.withColumns({f"_p{k}": _places(phrase, index[phrase]) for k, phrase in enumerate(phrases)})
    out = out.drop("_words", "_hits")

    found, base_found, shares = [], [], []
    for notice in notices:
        places = [F.col(f"_p{phrases.index(phrase)}") for phrase in notice.phrases]
        in_order = F.size(places[0]) > 0
        for before, after in zip(places, places[1:], strict=False):
            in_order = in_order & (F.array_min(before) < F.array_max(after))
        label = F.when(in_order, F.lit(notice.label))
        found.append(label)
        if notice.base:
            base_found.append(label)
        shares.append(sum(((F.size(p) > 0).cast("int") for p in places), F.lit(0)) / F.lit(len(places)))
    base = F.flatten(F.array(*[F.col(f"_p{phrases.index(n.phrases[0])}") for n in notices if n.base]))
    return out.withColumn("_base", base).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base").cast("long").alias("first_word"),
        F.array_max("_base").cast("long").alias("last_word"),
        _joined(base_found).alias("base_labels"),
        _joined(found).alias("labels"),
        F.greatest(*shares).cast("double").alias("score"),
    )


def _places(phrase: str, postings: list[tuple[str, int]]) -> Column:
    """Word positions at which the phrase starts, from the hits of its rare words."""
    words = phrase.split()

    def starts(word: str, offset: int) -> Column:
        return F.transform(F.filter("_hits", lambda hit: hit["word"] == word), lambda hit: hit["i"] - offset)

    agreed = starts(*postings[0])
    for posting in postings[1:]:
        agreed = F.array_intersect(agreed, starts(*posting))
    whole = F.array(*map(F.lit, words))
    held = F.filter(agreed, lambda i: (i >= 0) & (F.slice(F.col("_words"), F.greatest(i, F.lit(0)) + 1, len(words)) == whole))
    return F.coalesce(held, F.array().cast("array<int>"))


def _joined(labels: list[Column]) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
