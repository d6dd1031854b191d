"""Link texts whose sets of word shingles overlap, and group them.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a threshold. The join
is exact and never forms all pairs of a group:

1. Texts with equal sets become one class, represented by its least id.
2. The shingles of a class are hashed into more groups than two linked texts can differ in, so linked
   texts agree in at least one whole group. Classes that share a group's hash are candidates.
3. The numbers of shingles per hashed group are a class's point. The sum of the coordinate minima
   bounds the overlap of two points; candidates beyond it part before any text moves.
4. Candidates that still hang together are compared in tasks of bounded size. There the points make an
   R-tree, whose boxes have the same bound, and pairs that pass it are verified on their shingles.

One R-tree over a whole corpus would not do: boxes of many unrelated texts cover nearly all points, so
a search would visit most of them. Step 2 splits the corpus first, and loses no link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.graph import connected_components
from fleetlens.session import written

GROUPS = 32
# Longer sets have twice as many groups, or four times and so on, for so many shingles in each at most.
GROUP_SHINGLES = 8
NODE = 32
# Shingles that one side of a comparison task may hold (8 bytes each).
LEAF_SHINGLES = 2_000_000
FILTER_BITS = 1 << 22
# Candidates that are compared at once by their points.
ROOM = 1 << 15
POINT = np.dtype("<u2")
EMPTY = np.uint64(0x5BD1E9955BD1E995)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    words = text.lower().split()  # bytes: only ASCII letters and ASCII white space count
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    codes = _word_codes(words)
    out = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mixed(out ^ codes[k : k + len(out)])
    out.sort()
    return out[_firsts(out)]


def _word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word: the sum of a hash of each byte and its place in the word."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(starts, length)
    byte = (place << 8 | np.frombuffer(b"".join(words), np.uint8)).astype(np.uint64)
    return _mixed(np.add.reduceat(_mixed(_mixed(byte + EMPTY)), starts))


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Positions at which a new value begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _size_classes(percent: int) -> list[tuple[int, int, int]]:
    """(least size, largest difference, number of groups) of size classes, each half as large again.

    Linked sets of a and b shingles differ in at most (a + b) (100 - percent) / (100 + percent). A
    class has more groups than its sets may differ in; the surplus keeps them from being empty.
    """
    classes, low = [], 1
    while low < 1 << 40:
        following = max(low + 1, low * 3 // 2)
        differ = 2 * (following - 1) * (100 - percent) // (100 + percent)
        classes.append((low, differ, differ * 23 // 20 + 8))
        low = following
    return classes


def group_keys(found: np.ndarray, classes: list[tuple[int, int, int]], percent: int) -> np.ndarray:
    """Hashes of the set's groups: linked sets that differ share at least one of them."""
    n = len(found)
    own = next(i for i, c in enumerate(classes) if classes[i + 1][0] > n)
    keys = []
    # The larger of two linked sets may be in the next class, which both then use.
    for i in (own, own + 1):
        low, differ, k = classes[i]
        if differ == 0 or (i > own and 100 * n < percent * low):
            continue
        group = found % np.uint64(k)
        # Small integers are sorted by counting.
        order = np.argsort(group.astype(np.uint16) if k <= 1 << 16 else group, kind="stable")
        starts = _firsts(group[order])
        held = group[order[starts]]
        inside = np.add.reduceat(_mixed(found[order]), starts)
        keys.append(_mixed(_mixed(inside) + held * np.uint64(4096) + np.uint64(i)))
        if len(held) <= differ:
            # So few groups hold anything that two linked sets might agree in empty ones only.
            missing = np.setdiff1d(np.arange(k, dtype=np.uint64), held)
            keys.append(_mixed(EMPTY + missing * np.uint64(4096) + np.uint64(i)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Shingle count and group of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``size`` is the number of words of a shingle; documents are linked when ``100 * intersection >=
    percent * union`` of their sets (``percent`` from 50 to 100). ``component_id`` is the least
    ``doc_id`` that links lead to, the document itself included. Null texts and texts without words
    have no shingles and no links. Rows that share a ``doc_id`` are one document, linked through any
    of their texts; each gets its row. Hashes of 64 bits stand for shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    described = written(texts.mapInArrow(_describer(size), "doc_id long, n_shingles long, mark binary, class long, points binary"), "shingle-sets")
    same = described.filter("mark IS NOT NULL").groupBy("mark")
    classes = written(same.agg(F.min("doc_id").alias("id"), *(F.max(c).alias(c) for c in ("n_shingles", "class", "points"))), "shingle-classes")
    keys = texts.mapInArrow(_key_maker(size, percent), "key long, class long")
    links = _verified(texts, _candidates(keys, classes, percent), size, percent)
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)

    leaders = classes.join(linked, "id", "left").select("mark", F.coalesce("component", "id").alias("component_id"))
    return described.join(leaders, "mark", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _mark(found: np.ndarray) -> tuple[bytes, int]:
    """A hash of a set of shingles, and its first half as a number."""
    mark = blake2b(found.tobytes(), digest_size=16).digest()
    return mark, int.from_bytes(mark[:8], "little", signed=True)


def _points(found: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """Numbers of shingles per hashed group."""
    return np.bincount((found % np.uint64(groups)).astype(np.int64), minlength=groups)


def _alike(points: list[bytes]) -> np.ndarray:
    """Points of the same number of groups, the least that any of them has."""
    counts = [np.frombuffer(point, POINT) for point in points]
    groups = min(map(len, counts))
    return np.array([count if len(count) == groups else count.reshape(-1, groups).sum(axis=0) for count in counts], np.int64)


def _describer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _values(batch.column(1)):
                found = shingles(text or b"", size)
                groups = GROUPS
                while groups * GROUP_SHINGLES < len(found):
                    groups *= 2
                points = _points(found, groups).astype(POINT)
                rows.append((len(found), *_mark(found), points.tobytes()) if len(found) else (0, None, None, None))
            counts, marks, classes, points = zip(*rows, strict=True) if rows else [()] * 4
            columns = [pa.array(counts, pa.int64()), pa.array(marks, pa.binary()), pa.array(classes, pa.int64()), pa.array(points, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "mark", "class", "points"])

    return describe


def _key_maker(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    classes_of_size = _size_classes(percent)

    def make_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {}
            for text in _values(batch.column(1)):
                found = shingles(text or b"", size)
                if len(found):
                    number = _mark(found)[1]
                    if number not in keys:
                        keys[number] = group_keys(found, classes_of_size, percent)
            held = np.concatenate([*keys.values(), np.zeros(0, np.uint64)]).view(np.int64)
            owners = np.repeat(np.fromiter(keys, np.int64, len(keys)), [len(k) for k in keys.values()])
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(owners)], ["key", "class"])

    return make_keys


def _candidates(keys: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Classes that may be linked: ``id``, ``n`` and the ``cluster`` they hang together in.

    Classes that share a key meet in a room. Near copies share many keys, and keys with the same
    members make one room. There, points whose overlap may suffice are connected.
    """
    key = Window.partitionBy("key")
    least, most = F.min("class").over(key), F.max("class").over(key)
    members = F.xxhash64(least, most, F.count("*").over(key), F.bit_xor(F.xxhash64("class")).over(key))
    shared = keys.withColumns({"room": members, "alone": least == most}).filter("NOT alone")
    rooms = written(shared.select("room", "class").distinct(), "shingle-rooms")
    # A room too large for a task connects all its members, which loses no link.
    large = rooms.groupBy("room").agg(F.count("*").alias("_n"), F.min("class").alias("least")).filter(F.col("_n") > ROOM)
    placed = rooms.join(classes.select("class", "id", F.col("n_shingles").alias("n"), "points"), "class")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, group in groupby(rows, itemgetter(0)):
            _, ids, n, points = zip(*group, strict=True)
            ids = np.array(ids, np.int64)
            found = _connected(_alike(points), np.array(n), percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["src", "dst"])

    small = placed.join(large.select("room"), "room", "left_anti").select("room", "id", "n", "points")
    pairs = small.repartition("room").sortWithinPartitions("room").mapInArrow(meet, "src long, dst long")
    centres = large.join(classes.select(F.col("class").alias("least"), F.col("id").alias("dst")), "least").select("room", "dst")
    stars = placed.join(centres, "room").select(F.col("id").alias("src"), "dst").filter("src <> dst")
    pairs = written(pairs.unionByName(stars).distinct(), "shingle-candidates")
    clusters = connected_components(pairs.select(F.explode(F.array("src", "dst")).alias("id")), pairs)
    return clusters.join(classes.select("id", F.col("n_shingles").alias("n")), "id").withColumnRenamed("component", "cluster")


def _connected(points: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Pairs that connect all points whose sum of coordinate minima allows a link."""
    left, pairs = np.arange(len(n)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = (100 + percent) * np.minimum(points[left], points[i]).sum(axis=1) >= percent * (n[left] + n[i])
            met, left = left[near], left[~near]
            pairs.append(np.stack((np.full(len(met), i), met), axis=1))
            reached.extend(met)
    return np.concatenate([*pairs, np.zeros((0, 2), np.int64)])


def _verified(texts: DataFrame, near: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all linked candidates: ``src`` and ``dst``."""
    near = written(near, "shingle-clusters")
    # A cluster that is too large for a task is cut into leaves of similar sizes.
    whole = near.groupBy("cluster").agg(F.sum("n").alias("_all"))
    band = F.when(F.col("_all") <= LEAF_SHINGLES, F.lit(0)).otherwise(F.floor(F.log2("n") * 4).cast("int"))
    placed = near.join(whole, "cluster").withColumn("band", band)
    bands = placed.groupBy("cluster", "band").agg(F.ceil(F.sum("n") / F.lit(LEAF_SHINGLES)).alias("_cuts"))
    placed = placed.join(bands, ["cluster", "band"]).withColumn("cut", F.pmod(F.xxhash64("id"), F.col("_cuts")))
    placed = written(placed.select("id", "n", "cluster", F.struct("band", "cut").alias("leaf")), "shingle-leaves")
    leaves = placed.groupBy("cluster", "leaf").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = leaves.select("cluster", F.col("leaf").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    meets = (F.col("leaf") <= F.col("other")) & (100 * F.col("high") >= percent * F.col("low2")) & (100 * F.col("high2") >= percent * F.col("low"))
    tasks = leaves.join(other, "cluster").filter(meets).withColumn("task", F.xxhash64("cluster", "leaf", "other"))
    sides = tasks.select("cluster", "task", F.explode(F.array_distinct(F.array("leaf", "other"))).alias("leaf"), (F.col("leaf") == F.col("other")).alias("alone"))
    sent = placed.join(sides, ["cluster", "leaf"]).select("id", "task", "alone", F.xxhash64("leaf").alias("side"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(_values(c) for c in batch.columns), strict=True))
        for _, members in groupby(rows, itemgetter(0)):
            ids, sides, sets = [], [], []
            for _, alone, side, doc_id, text in members:
                ids.append(doc_id)
                sides.append(len(ids) if alone else side)
                sets.append(shingles(text or b"", size))
            found = np.array(_links(sets, np.array(sides), percent), np.int64).reshape(-1, 2)
            ids = np.array(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["src", "dst"])

    likely = _among(texts, placed)
    pairs = likely.join(sent, likely["doc_id"] == sent["id"]).select("task", "alone", "side", "doc_id", "text")
    pairs = pairs.repartition("task").sortWithinPartitions("task")
    return written(pairs.mapInArrow(compare, "src long, dst long"), "shingle-links")


def _among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``doc_id`` is not among the ids of ``wanted``.

    The ids are marked in a bitmap of fixed size, so that a join needs to move few other texts. With
    very many ids it lets more through, never less than it should.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(spot % 64 as int))")
    marks = wanted.select(spot.alias("spot")).groupBy(F.floor(F.col("spot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in marks.collect():
        words[word] = bits
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column(2).to_numpy()
            marked = shared.value[spots >> 6] >> (spots & 63) & 1
            yield batch.filter(pa.array(marked.astype(bool))).select([0, 1])

    spotted = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).cast("long").alias("spot"))
    return spotted.mapInArrow(keep, "doc_id long, text string")


def _values(column: pa.Array) -> Iterator:
    """Values of a column one at a time, strings as bytes."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    return (value.as_py() for value in column)


def _links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different sides; enough of them to connect all that are linked."""
    n = np.array([len(s) for s in sets])
    points = np.array([_points(s) for s in sets], np.int32)
    tree = _Tree(points, n, percent)
    postings = _Postings(sets)
    root = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        near = tree.search(i)
        near = near[(near < i) & (sides[near] != sides[i]) & (root[near] != root[i])]
        if not len(near):
            continue
        both = postings.overlap(i)[near]
        for j in near[(100 + percent) * both >= percent * (n[near] + n[i])].tolist():
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                links.append((i, j))
    return links


class _Tree:
    """Points packed into nodes of neighbours, each with the largest value of every coordinate."""

    def __init__(self, points: np.ndarray, n: np.ndarray, percent: int):
        self.points, self.n, self.percent = points, n, percent
        self.order = np.lexsort((points[:, 1], points[:, 0], n))
        starts = np.arange(0, len(n), NODE)
        self.most = np.maximum.reduceat(points[self.order], starts)
        self.least_n = np.minimum.reduceat(n[self.order], starts)

    def search(self, i: int) -> np.ndarray:
        """Sets whose overlap with set ``i`` may be large enough."""
        nodes = np.flatnonzero(self._may(i, self.most, self.least_n))
        inside = (nodes[:, None] * NODE + np.arange(NODE)).ravel()
        inside = self.order[inside[inside < len(self.order)]]
        return inside[self._may(i, self.points[inside], self.n[inside])]

    def _may(self, i: int, points: np.ndarray, n: np.ndarray) -> np.ndarray:
        bound = np.minimum(points, self.points[i]).sum(axis=1)
        return (100 + self.percent) * bound >= self.percent * (n + self.n[i])


class _Postings:
    """For each shingle the sets that hold it, to count overlaps with all sets at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        ends = np.cumsum([len(s) for s in sets])
        values, self.of = np.unique(np.concatenate(sets), return_inverse=True)
        self.bounds = np.concatenate(([0], ends))
        owner = np.repeat(np.arange(self.n), [len(s) for s in sets])
        self.owners = owner[np.argsort(self.of, kind="stable")]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(self.of, minlength=len(values)))))

    def overlap(self, i: int) -> np.ndarray:
        held = self.of[self.bounds[i] : self.bounds[i + 1]]
        first, count = self.starts[held], self.starts[held + 1] - self.starts[held]
        offset = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count)
        return np.bincount(self.owners[offset + np.arange(count.sum())], minlength=self.n)
