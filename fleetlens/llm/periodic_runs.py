"""Find periodic runs of words: stretches in which the same few words follow each other again and again.

The words of many texts are laid end to end and recompressed: blocks of a repeated symbol become one
symbol, then neighbouring pairs do, and so on. Equal stretches are compressed alike except at their
ends, so the levels tell how far two places agree in a few steps per level. A run of period q holds two
neighbouring multiples of q, so it is enough to extend from those, for every q.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text that are compressed together, and pairs of places that are compared at a time.
GROUP_BYTES = 1 << 20
PAIRS = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


@dataclass
class Level:
    symbols: np.ndarray
    blocks: bool  # whether the next level joins blocks of a symbol, or else pairs
    up: np.ndarray  # place of each symbol in the next level
    first: np.ndarray  # place of the first symbol of each symbol of the next level, and the end


class Grammar:
    """Levels of a sequence whose first and last symbols occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        unused = int(symbols.max()) + 1
        turn = 0
        while len(symbols) > 1:
            blocks = turn % 2 == 0
            if blocks:
                starts = np.concatenate(([True], symbols[1:] != symbols[:-1]))
            else:
                # Symbols are dealt to two sides; a left one joins the right one that follows it.
                right = _side(symbols, turn)
                starts = np.concatenate(([True], right[:-1] | ~right[1:]))
            first = np.append(np.flatnonzero(starts), len(symbols))
            if len(first) <= len(symbols):
                self.levels.append(Level(symbols, blocks, np.cumsum(starts) - 1, first))
                size = np.diff(first)
                joined = np.flatnonzero(size > 1)
                other = size[joined] if blocks else symbols[first[joined] + 1]
                symbols = symbols[first[:-1]]
                names, number = np.unique(symbols[joined] << 32 | other, return_inverse=True)
                symbols[joined] = unused + number
                unused += len(names)
            turn += 1

    def agreeing(self, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
        """Number of equal symbols from places ``i`` and ``j`` > ``i`` on (step 1) or before them (step -1)."""
        x, y = (i.copy(), j.copy()) if step > 0 else (i - 1, j - 1)
        begin = x.copy()
        rest = np.arange(len(x))
        differ = []
        for level in self.levels:
            same = level.symbols[x[rest]] == level.symbols[y[rest]]
            stop = rest[~same]
            rest = rest[same]
            (done_x, left_x), (done_y, left_y) = _inside(level, x[rest], step), _inside(level, y[rest], step)
            aligned = (done_x == 0) & (done_y == 0)
            cut = ~aligned & (left_x != left_y)
            moved = rest[cut]
            fewer = step * np.minimum(left_x, left_y)[cut]
            x[moved] += fewer
            y[moved] += fewer
            differ.append(np.concatenate((stop, moved)))
            rest, on = rest[~cut], np.where(aligned[~cut], 0, step)
            x[rest] = level.up[x[rest]] + on
            y[rest] = level.up[y[rest]] + on
            if not len(rest):
                break
        known = differ.pop()
        for level, stop in zip(reversed(self.levels[: len(differ)]), reversed(differ), strict=True):
            for place in (x, y):
                place[known] = level.first[place[known]] if step > 0 else level.first[place[known] + 1] - 1
            same = known[level.symbols[x[known]] == level.symbols[y[known]]]
            ahead = step
            if level.blocks:
                ahead = step * np.minimum(_inside(level, x[same], step)[1], _inside(level, y[same], step)[1])
            x[same] += ahead
            y[same] += ahead
            known = np.concatenate((known, stop))
        return np.abs(x - begin)


def _side(symbols: np.ndarray, seed: int) -> np.ndarray:
    mixed = (symbols.astype(np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(63) == 1


def _inside(level: Level, place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the same symbol of the next level behind a place, and those from it on."""
    up = level.up[place]
    before, after = place - level.first[up], level.first[up + 1] - place
    return (before, after) if step > 0 else (after - 1, before + 1)


def find_runs(texts: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of at least ``least`` words and two periods: text, start, length and period, in order.

    ``texts`` are arrays of word numbers. A run keeps its smallest period and is as long as it can be.
    """
    n = np.array([len(text) for text in texts], np.int64)
    offset = np.cumsum(n + 1) - n
    numbers = max((int(text.max()) for text in texts if len(text)), default=0) + 1
    laid = np.zeros(int(n.sum()) + len(n) + 1, np.int64)
    # A number of its own before, between and after the texts.
    marks = np.append(offset - 1, len(laid) - 1)
    laid[marks] = numbers + np.arange(len(marks))
    for start, text in zip(offset, texts, strict=True):
        laid[start : start + len(text)] = text
    long_enough = np.flatnonzero(n >= max(least, 2))
    periods = n[long_enough] // 2
    of = np.repeat(long_enough, periods)
    period = np.arange(len(of)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    pairs = np.cumsum((n[of] - 1) // period)
    grammar, found = None, []
    at = 0
    while at < len(of):
        until = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + PAIRS, "right")))
        q, o = period[at:until], offset[of[at:until]]
        each = (n[of[at:until]] - 1) // q
        step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        q = np.repeat(q, each)
        i = np.repeat(o, each) + step * q
        equal = laid[i] == laid[i + q]
        i, q = i[equal], q[equal]
        at = until
        if not len(i):
            continue
        grammar = grammar or Grammar(laid)
        before, after = grammar.agreeing(i, i + q, -1), grammar.agreeing(i, i + q, 1)
        length = before + after + q
        run = length >= np.maximum(least, 2 * q)
        found.append(np.stack(((i - before)[run], length[run], q[run])))
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch was found at several places, and with multiples of its period.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    text = np.searchsorted(offset, start, "right") - 1
    start -= offset[text]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _described(texts: list[bytes], least: int) -> tuple[list[list[dict[str, int]]], list[bytes]]:
    """Runs of every text, and its words without the repeats in them."""
    number = defaultdict(count().__next__)
    split = [text.split() for text in texts]  # bytes: only ASCII white space counts
    text, *found = find_runs([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split], least)
    rows = [dict(zip(("start", "length", "period"), run, strict=True)) for run in zip(*(column.tolist() for column in found), strict=True)]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    of_text = [rows[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for k, held in enumerate(of_text):
        if held:
            kept = np.ones(len(split[k]), bool)
            for run in held:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            split[k] = compress(split[k], kept)
    return of_text, [b" ".join(words) for words in split]


def runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of every whole text: ``doc_id``, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``least`` words (2 or more) and two periods that no word beside it
    continues, with its smallest period; ``start`` counts words from 0, and runs come by start, then
    period. ``collapsed`` has the words of the text, joined by a space, without those that repeat
    earlier ones of their run. Null texts and texts without words have no runs and collapse to "".
    Rows that share a ``doc_id`` each give a row; other columns are ignored.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1).cast(pa.large_binary())
            # Texts are taken together up to a size; a longer one is alone.
            size = np.cumsum(pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(column):
                until = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + GROUP_BYTES, "right")))
                found, left = _described([text.as_py() or b"" for text in column[at:until]], least)
                rows = [batch.column(0)[at:until], pa.array(found, _runs_type()), pa.array(left, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(rows, ["doc_id", "runs", "collapsed"])
                at = until

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, f"doc_id long, runs {RUNS}, collapsed string")


def _runs_type() -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def summary(found: DataFrame) -> DataFrame:
    """One line per text of ``runs``: how many runs it has, its longest one, and checksums.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a period that fit in it)
    are those of the longest run, ties by start, then period; null without runs. ``runs_sha256`` is
    over a line ``start,length,period`` per run and ``collapsed_sha256`` over the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    found = found.withColumn("_longest", longest)
    start, length, period = -F.col("_longest.col2"), F.col("_longest.length"), -F.col("_longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
