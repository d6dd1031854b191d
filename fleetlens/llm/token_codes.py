"""Token ids in directly addressable codes: any token of a corpus without decoding its neighbours.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id; a bitmap beside it
marks the ids that go on, whose next chunks make up level 1, and so on. A rank directory counts the
marks before every block of the bitmap, so the place of an id in the next level is one lookup and a
few bits. Segments of whole documents are rows of a Parquet table that Spark writes and commits.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.text import SPACE
from fleetlens.session import written

CHUNK = 8
# Bits of the bitmap between two entries of a rank directory, a multiple of 8.
RANK_BITS = 512
SEGMENT_TOKENS = 1 << 18
CACHED_WORDS = 1_000_000

SEGMENT = (
    "segment int, first_token long, n_tokens long, doc_ids array<long>, ends array<long>, "
    "levels array<struct<codes: binary, more: binary, ranks: binary>>"
)
IDS = np.dtype("<u4")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids; none for no ids."""
    levels = []
    rest = ids.astype(IDS)
    while len(rest):
        high = rest >> CHUNK
        more = np.packbits(high > 0, bitorder="little")
        blocks = np.bitwise_count(more).astype(np.int64)
        sums = np.add.reduceat(blocks, np.arange(0, len(blocks), RANK_BITS // 8))
        ranks = np.concatenate(([0], np.cumsum(sums)[:-1])).astype("<u4")
        levels.append({"codes": (rest & 255).astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
        rest = high[high > 0]
    return levels


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The ``i``-th id, from one code, one bit and one rank in each of its levels."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["codes"][i] << (CHUNK * depth)
        if not level["more"][i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_BITS
        rank = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
        bits = int.from_bytes(level["more"][block * RANK_BITS // 8 : (i >> 3) + 1], "little")
        i = rank + (bits & ((1 << (i - block * RANK_BITS)) - 1)).bit_count()
    return value


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, IDS)
    for level in reversed(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(IDS)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(codes), bitorder="little").astype(bool)
        codes[more] |= ids << CHUNK
        ids = codes
    return ids


class _WordIds(dict):
    """Ids of words as bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ",." and word[-2].isascii() and word[-2].isalpha():
            # Letters and punctuation are encoded apart, so the word without its full stop will do. Letters
            # beyond ASCII may end in a mark of their own when they are normalised.
            return self[word[:-1]] + self[word[-1]]
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, IDS).tobytes()
        self[word] = ids
        return ids


def _word_ids(path: str) -> _WordIds:
    """Known words per tokenizer file; a worker process keeps them from task to task.

    They are kept with the tokenizers library, since this module comes anew with every task.
    """
    known = vars(tokenizers).setdefault("_known_words", {})
    if path not in known:
        known[path] = _WordIds(Tokenizer.from_file(path))
    return known[path]


def _encoder(tokenizer_file: str, end_id: int, by_word: bool) -> Callable[[str], bytes]:
    known = _word_ids(SparkFiles.get(tokenizer_file))
    end = np.array([end_id], IDS).tobytes()
    find = re.compile(f"[^{SPACE}]+").findall

    def encode(text: str) -> bytes:
        if not by_word:
            return np.array(known.tokenizer.encode(text, add_special_tokens=False).ids, IDS).tobytes() + end
        if len(known) > CACHED_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, find(text))) + end

    return encode


def write_corpus(docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool) -> DataFrame:
    """Encode every text, append ``end_id``, write the ids in ascending ``doc_id`` order.

    Returns the written table of segments (``SEGMENT`` and ``part``; ``first_token`` counts within the
    part). A null text counts as empty; rows without ``doc_id`` come first, rows that share one follow
    each other. Set ``by_word`` for vocabularies that drop white space and split letters from
    punctuation: each distinct word is then encoded about once per worker process. The tokenizer file goes to the executors through Spark.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]
    schema = _arrow_schema()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(name, end_id, by_word)
        number = first = size = 0
        ids: list[bytes] = []
        doc_ids: list[int] = []
        ends: list[int] = []

        def row() -> pa.RecordBatch:
            levels = pack(np.frombuffer(b"".join(ids), IDS))
            return pa.RecordBatch.from_pylist(
                [{"segment": number, "first_token": first, "n_tokens": size, "doc_ids": doc_ids, "ends": ends, "levels": levels}], schema
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(encode(text.as_py() or ""))
                size += len(ids[-1]) // IDS.itemsize
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= SEGMENT_TOKENS:
                    yield row()
                    number, first, size, ids, doc_ids, ends = number + 1, first + size, 0, [], [], []
        if ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return written(ordered.mapInArrow(segments, SEGMENT).withColumn("part", F.spark_partition_id()), "token-codes")


def _arrow_schema() -> pa.Schema:
    level = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    longs = pa.list_(pa.int64())
    return pa.schema(
        [("segment", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs), ("ends", longs), ("levels", pa.list_(level))]
    )


def read_documents(corpus: DataFrame) -> DataFrame:
    """Every document of a written corpus: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over its ids as unsigned
    little-endian 32-bit integers.
    """
    parts = corpus.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(row["levels"])
                ends = np.array(row["ends"])
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_token"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
                part = pa.array(np.full(len(ends), row["part"], np.int32))
                yield pa.RecordBatch.from_arrays([*columns, part], ["doc_id", "_start", "n_tokens", "ids_crc32", "part"])

    read = corpus.select("part", "first_token", "doc_ids", "ends", "levels")
    found = read.mapInArrow(documents, "doc_id long, _start long, n_tokens long, ids_crc32 long, part int")
    return found.join(parts, "part").select("doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32")
