"""The corpus pipeline: from raw documents to token ids on disk.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import benchmark_leaks, overlap_join, quality_rules, source_mix, token_codes
from fleetlens.session import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    judged = quality_rules.ledger(docs)
    return judged.filter(quality_rules.keeps(quality_rules.POLICIES[quality_rules.CURRENT])).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more.

    Documents without words and rows with an id that already occurred go as copies do.
    """
    groups = overlap_join.components(docs, size=5, percent=80)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks.leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaked = written(leaks.select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each time whole.

    The mix may take a part of a document at the end of a source's share; it then counts as whole if
    that part is at least half.
    """
    mix = source_mix.mix(docs).select("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias("_times"))
    taken = docs.join(mix.filter("_times > 0"), "doc_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix as token ids in addressable codes; returns where each document's ids are."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_codes.read_documents(token_codes.write_corpus(docs, path, end_id=2, by_word=True))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the result of the last one."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
