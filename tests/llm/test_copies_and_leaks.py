"""Overlap groups, benchmark leaks and token codes against plain versions on made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import benchmark_leaks, overlap_join, token_codes


def _sets(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_components_lose_no_link(spark, size, percent):
    rng = random.Random(size)
    texts = [None, "", " ", "Two words", "two WORDS", "two words more"]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 9, 30, 200]))]
        for _ in range(12):  # near copies, some of which link only through others
            copy = words[:]
            for _ in range(rng.randrange(1 + len(words) // 12)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [_sets(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.components(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_links_between_two_leaves():
    """Sets of one leaf are compared only with those of the other."""
    rng = np.random.default_rng(3)
    base = np.sort(rng.integers(0, 1 << 62, 300, np.uint64))
    sets = [np.unique(np.concatenate((base[k:], rng.integers(0, 1 << 62, k, np.uint64)))) for k in range(0, 33, 3)]
    whole = overlap_join._links(sets, np.arange(len(sets)), 80)
    assert len(whole) == len(sets) - 1
    across = overlap_join._links(sets, np.arange(len(sets)) % 2, 80)
    assert all(i % 2 != j % 2 for i, j in across)


def test_leaks(spark, monkeypatch):
    # Made-up questions.
    item = "A train leaves Paris at 9 and drives 120 km to Lyon, then 120 km back to Paris. How long does it take the driver?"
    changed = item.replace("Paris", "Madrid").replace("Lyon", "Toledo").replace("120", "75")
    mixed = changed.replace("back to Madrid", "back to Seville").replace("75 km back", "80 km back")
    texts = ["Words before it. " + item + " And after.", changed, "Nothing of the kind stands in this text at all.", None, "", item.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "in this text")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in benchmark_leaks.leaks(docs, items).collect()}
    assert got[0, 7] is True and got[1, 7] is False
    assert {doc for doc, _ in got} <= {0, 1, 5}
    index = benchmark_leaks.Index([(7, item)])
    assert index.search(mixed) == [] or index.search(mixed)[0][1] < index.search(changed)[0][1]
    assert benchmark_leaks.leaks(docs, items.limit(0)).count() == 0
    # Each item in a pass of its own, or nearly.
    monkeypatch.setattr(benchmark_leaks, "PASS_CHARS", 30)
    assert {(r.doc_id, r.item_id): r.same_values for r in benchmark_leaks.leaks(docs, items).collect()} == got


def test_items_of_numbers_and_short_items_leak_as_they_are():
    # Made-up questions.
    index = benchmark_leaks.Index([(1, "Compute 12 + 7 * 3 - 4 / 2."), (2, "What is 17 * 23?"), (3, "?!")])
    for text, want in [
        ("Now compute 12 + 7 * 3 - 4 / 2. Then rest.", [(1, 1.0, True)]),
        ("Q: What is 17*23? A: 391", [(2, 1.0, True)]),
        ("what is 17 * 23", [(2, 1.0, True)]),
        ("Compute 13 + 8 * 3 - 4 / 2. What is 17 * 24?", []),
        ("What is 17 + 23? What is 17 * 23 * 5?", []),
    ]:
        assert index.search(text) == want


def test_codes_of_a_text_are_those_of_its_template():
    # Made-up words and figures.
    texts = ["", "Km 5 km. Then 7 Kg for Anna\nBob and ANNA paid 3,5 usd! 8. km I x² ²", ". . 4", "Anna", "went to Paris 12 Miles 3"]
    codes = benchmark_leaks._Codes()
    for text in texts:
        assert codes.of(text).tolist() == [benchmark_leaks._hash(form) for form in benchmark_leaks.template(text)[0]]


def test_levels_give_every_token():
    rng = np.random.default_rng(1)
    ids = np.concatenate((rng.integers(0, 50_000, 3000), [0, 255, 256, 65_535, 65_536, 2**32 - 1] * 3, rng.integers(0, 300, 2000)))
    levels = token_codes.pack(ids)
    assert (token_codes.unpack(levels) == ids).all()
    assert [token_codes.token_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert token_codes.pack(np.zeros(0, np.uint32)) == [] and len(token_codes.unpack([])) == 0


def test_corpus_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World. It's 3.5 km...", None, "", "ΑΣ. É́ x y, <|endoftext|> don't", "word. " * 2000, "Hello, World."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_codes.read_documents(token_codes.write_corpus(docs, path, end_id=2, by_word=True)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
