"""Quality rules, licence notices and mixing on small rows that the tests make up."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import license_scan, quality_rules, source_mix

DOCS = "doc_id long, text string, source string, n_words string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")

TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one two three",
    "a b c d e " * 6,
    "same line here\nsame line here\n\nother words stand on this last line of text",
    "x y z x y z x y z x y z",
    "### $$$ %%% &&& *** ||| <<< >>> ### $$$ %%%",
    "é ü one two " * 9,
    " ".join(f"w{i}" for i in range(30_000)),
    "a b c d e " * 6,
]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "ab"[i % 2], "clashes") for i, t in enumerate(texts)], DOCS)


def _measured(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_ledger_measures_like_a_plain_count(spark):
    rows = quality_rules.ledger(_docs(spark)).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [_measured(t) for t in TEXTS]
    for row in rows:
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert bool(row.failed_rules & quality_rules.BASE) == failed


def test_ablation_counts_what_each_rule_alone_rejects(spark):
    judged = quality_rules.ledger(_docs(spark))
    policy = quality_rules.POLICIES[3]
    masks = [r.failed_rules for r in judged.collect()]
    for row in quality_rules.ablation(judged, policy).collect():
        bit = quality_rules.mask(row.rule)
        assert row.n_failed == sum(bool(m & bit) for m in masks)
        assert row.n_only == sum(m & policy == bit for m in masks)
    empty = quality_rules.ablation(judged.limit(0), policy).collect()
    assert all((row.n_failed, row.n_only) == (0, 0) for row in empty)


def test_license_notices(spark):
    texts = [
        "Under the MIT License. under-the mit\nLICENSE",
        "Apache License, Version 2.0 and CC BY-NC 4.0",
        "under the éMIT license",  # another word
        "Permission is hereby granted, free of charge. Then: to deal in the Software without restriction",
        "to deal in the software without restriction; permission is hereby granted free of charge",  # wrong order
        "GNU General Public License, version 3",
        None,
        "",
    ]
    rows = license_scan.scan(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:3]] == [
        (2, 0, 4, "mit"),
        (2, 0, 6, "apache-2,cc-by-nc"),
        (0, None, None, ""),
    ]
    assert [r.labels for r in rows] == ["mit", "apache-2,cc-by-nc", "", "mit", "", "gpl-3", "", ""]
    assert [r.n_words for r in rows[-2:]] == [0, 0] and all(0 <= r.score <= 1 for r in rows)
    assert license_scan.scan(_docs(spark, texts).limit(0)).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 1000), ("é", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.targets(sizes).collect()}
    # a (weight 5) stops at 30; b (2), é (1) and null (5) share the rest, b and é stop at 300 and 0.
    assert got == pytest.approx({"a": 30, "b": 1080 * 2 / 7, "é": 0, None: 1080 * 5 / 7} | {"b": 300, None: 780})


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 97), "abc"[min(i % 7, 2)] if i % 11 else None) for i in range(3000)] + [(5, "w w", "a"), (5, "w w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clashes"))
    first, again = (sorted(map(tuple, source_mix.mix(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken, target = Counter(), {}
    for _, size, source_size, aim, words in first:
        assert 0 <= words <= 3 * size
        taken[source_size] += words
        target[source_size] = aim
    for source_size, aim in target.items():
        assert abs(taken[source_size] - aim) <= max(20, 0.01 * aim)
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_small_sources_reach_their_targets_in_a_large_corpus(spark):
    large = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), 50_000).alias("text"))
    small = spark.createDataFrame([(1000 + n, "bcdefg"[n], "w " * (n + 1)) for n in range(6)], "doc_id long, source string, text string")
    got = source_mix.mix(large.unionByName(small)).collect()
    assert {r.doc_id: r.taken for r in got if r.doc_id >= 1000} == {1000 + n: 3 * (n + 1) for n in range(6)}
    assert abs(sum(r.taken for r in got) - sum(r.size for r in got)) <= 7
