"""Find benchmark items in documents, also with other numbers, names or units.

Texts are brought to a template form in which numbers, units and names are typed placeholders.
Windows of template words are matched by hash. The values behind the placeholders are then compared:
a value of the item must stand for one value of the document wherever it is repeated, as it does
when a question is given new parameters. Items that are hardly more than such values are matched by
their own words instead.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import written

WINDOW = 8
LEAST_WORDS = 5
# Words of an item's windows that must be there for it to count as leaked.
LEAST_SHARE = 0.5
# Characters of benchmark text that one pass over the documents searches for.
PASS_CHARS = 20_000_000

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec seconds min minutes h hours days weeks months years "
    "percent usd eur dollars euros cents meters metres kilometers kilometres miles feet inches grams "
    "kilograms pounds liters litres degrees mph kmh".split()
)
TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,:/]\d+)*|[.!?\n]")

LEAK = "doc_id long, item_id long, share double, same_values boolean"


def template(text: str) -> tuple[list[str], list[str]]:
    """Template words of a text, and the lower-case words they stand for.

    A name is a capitalised word inside a sentence; a unit is a unit word right after a number.
    """
    forms, values = [], []
    opens = True
    for token in TOKEN.findall(text):
        if token in ".!?\n":
            opens = True
            continue
        word = token.lower()
        if word[0].isdigit():
            form = NUMBER
        elif word in UNITS and forms and forms[-1] == NUMBER:
            form = UNIT
        elif not opens and word != token and token[1:] == word[1:] and len(token) > 1:
            form = NAME
        else:
            form = word
        forms.append(form)
        values.append(word)
        opens = False
    return forms, values


# The low bits of a token's code say what it can be; the others are a hash of the lower-case word.
STOP, DIGITS, UNIT_WORD, CAPITAL = 1, 2, 4, 8
KIND = 15
CACHED_PIECES = 1_000_000


def _hash(word: str) -> int:
    return int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") & ~KIND


def _code(token: str) -> int:
    """A 64-bit code per token, the same in every process."""
    word = token.lower()
    if token in ".!?\n":
        return _hash(word) | STOP
    if word[0].isdigit():
        return _hash(word) | DIGITS
    capital = word != token and token[1:] == word[1:] and len(token) > 1
    return _hash(word) | UNIT_WORD * (word in UNITS) | CAPITAL * capital


class _Codes(dict):
    """Codes of the tokens in a piece of text without spaces, as bytes."""

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > 1 and piece[-1] in ",;:.!?":
            # These end a word or number; only the last three are tokens of their own.
            return self[piece[:-1]] + self[piece[-1]]
        codes = b"".join(_code(token).to_bytes(8, "little") for token in TOKEN.findall(piece))
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = codes
        return codes

    def of(self, text: str) -> np.ndarray:
        """A code per template word: the codes of what ``template`` returns, for all words at once."""
        return self.both(text)[0]

    def both(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The codes of the template words, and of the lower-case words they stand for."""
        pieces = text.replace("\n", " \n ").split(" ")  # no token holds a space
        codes = np.frombuffer(b"".join(map(self.__getitem__, pieces)), "<u8")
        stop = codes & np.uint64(STOP) != 0
        opens = np.concatenate(([True], stop[:-1]))[~stop] if len(codes) else stop
        codes = codes[~stop]
        number = codes & np.uint64(DIGITS) != 0
        unit = codes & np.uint64(UNIT_WORD) != 0
        unit[1:] &= number[:-1]
        unit[:1] = False
        name = (codes & np.uint64(CAPITAL) != 0) & ~opens & ~unit
        words = codes & ~np.uint64(KIND)
        codes = words.copy()
        for which, form in ((number, NUMBER), (unit, UNIT), (name, NAME)):
            codes[which] = _hash(form)
        return codes, words


def _windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` codes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    return out ^ (out >> np.uint64(29))


def _alone(text: str) -> re.Pattern[str]:
    """Finds a short text where it stands by itself, not as part of a longer sentence or formula."""
    signs = re.findall(r"\w+|[^\w\s]", text.strip().rstrip(".!?"))
    return re.compile(r"(?:\A|\n|[^\w\s,+/=])\s*" + r"\s*".join(map(re.escape, signs)) + r"[^\S\n]*(?:\Z|[\n.!?:;=)\]\"'])", re.I)


# A worker process keeps these from task to task.
KNOWN = _Codes()


class Index:
    """The windows of some benchmark items, for lookup from the words of a document."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, *template(text)) for item_id, text in items]
        # By size, and by whether windows are of template words (0) or of the words themselves (1).
        self.sizes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        self.short: dict[int, re.Pattern[str]] = {}
        found = defaultdict(list)
        for k, (_, text) in enumerate(items):
            forms = self.items[k][1]
            if not forms:
                continue
            size = min(WINDOW, len(forms))
            of_forms, of_words = (_windows(codes, size).tolist() for codes in KNOWN.both(text))
            # A window of placeholders alone says nothing about its source.
            telling = [at for at in range(len(of_forms)) if sum(f[0] != "<" for f in forms[at : at + size]) > size // 2]
            if len(forms) < LEAST_WORDS:
                self.short[k] = _alone(text)
                telling = []
            if telling:
                found[size, 0] += [(of_forms[at], k, at) for at in telling]
            else:
                found[size, 1] += [(window, k, at) for at, window in enumerate(of_words)]
        self.total = defaultdict(int)
        for key, rows in found.items():
            rows.sort()
            for _, k, _ in rows:
                self.total[k] += 1
            self.sizes[key] = (np.array([r[0] for r in rows], np.uint64), np.array([r[1:] for r in rows]))

    def search(self, text: str) -> list[tuple[int, float, bool]]:
        """Leaked items as (item, share of its windows found, whether all values are the same)."""
        codes = KNOWN.both(text)
        matches = defaultdict(list)
        for (size, kind), (hashes, places) in self.sizes.items():
            windows = _windows(codes[kind], size)
            low = np.searchsorted(hashes, windows)
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == windows)
            for at, first in zip(hit.tolist(), low[hit].tolist(), strict=True):
                while first < len(hashes) and hashes[first] == windows[at]:
                    k, start = places[first].tolist()
                    matches[k].append((start, at, size))
                    first += 1
        matches = {k: windows for k, windows in matches.items() if k not in self.short or self.short[k].search(text)}
        found = []
        forms, values = template(text) if matches else ([], [])
        for k, windows in matches.items():
            share, same = self._consistent(k, windows, forms, values)
            if share >= LEAST_SHARE:
                found.append((self.items[k][0], share, same))
        return found

    def _consistent(self, k: int, windows: list[tuple[int, int, int]], forms: list[str], values: list[str]) -> tuple[float, bool]:
        """Best share over the copies of item ``k``; copies are told apart by where they start."""
        own = self.items[k][2]
        copies = defaultdict(set)
        for start, at, size in windows:
            # Copies with a word more or less stay together.
            copies[(at - start) // (2 * WINDOW)].add((start, at, size))
        best = (0.0, False)
        for copy in copies:
            stands_for: dict[str, str] = {}
            kept, same = set(), True
            for start, at, size in sorted(copies[copy] | copies.get(copy + 1, set())):
                pairs = [(own[start + i], values[at + i]) for i in range(size) if forms[at + i][0] == "<"]
                if all(stands_for.setdefault(mine, theirs) == theirs for mine, theirs in pairs):
                    kept.add(start)
                    same = same and all(mine == theirs for mine, theirs in pairs)
            best = max(best, (len(kept) / self.total[k], same))
        return best


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``share`` and ``same_values``.

    ``share`` is the part of the item's windows that the document holds, at least a half;
    ``same_values`` tells a copy from a question with new parameters. Documents without a leak have
    no row. Items made mostly of numbers, units and names are found only with the same values, and
    items of fewer than five words only where they stand by themselves. Texts without words match
    nothing; repeated documents and items each count. Every document is searched for every item: the benchmark is
    read in blocks of bounded size, one at a time, and what a pass over the documents finds is written.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).filter("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + total // PASS_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return reduce(DataFrame.unionByName, [_search(docs, items.filter(block == k)) for k in range(n_blocks)])


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(shared.value)
        for batch in batches:
            rows = [
                {"doc_id": doc_id, "item_id": item, "share": share, "same_values": same}
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for item, share, same in index.search(text.as_py() or "")
            ]
            schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("share", pa.float64()), ("same_values", pa.bool_())])
            yield pa.RecordBatch.from_pylist(rows, schema)

    found = written(docs.select("doc_id", "text").mapInArrow(search, LEAK), "benchmark-leaks")
    shared.destroy()
    return found
