"""Runnable corpus jobs: each takes the session and a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import benchmark_leaks as benchmarks
from fleetlens.llm import grade_model as grades
from fleetlens.llm import license_scan as licenses
from fleetlens.llm import overlap_join as overlaps
from fleetlens.llm import quality_rules as rules
from fleetlens.llm import secret_ledger as secrets
from fleetlens.llm import site_templates as sites
from fleetlens.llm import source_mix as mixing
from fleetlens.llm import token_codes as codes
from fleetlens.llm import web_archive as archives
from fleetlens.session import job_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the current policy keeps it."""
    judged = rules.ledger(_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.keeps(rules.BASE)).alias("base_failed"),
        rules.keeps(rules.POLICIES[rules.CURRENT]).alias("kept"),
        "failed_rules",
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document: places of the base phrases, labels and a score."""
    return licenses.scan(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each one, with its source's target."""
    return mixing.mix(_table(spark, root, "documents"))


def token_codes(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids in addressable codes and read each one back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return codes.read_documents(codes.write_corpus(_table(spark, root, "documents"), path, end_id=2, by_word=True))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, one row per document and item."""
    return benchmarks.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def overlap_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 of their four-word shingles."""
    return overlaps.components(_table(spark, root, "documents"), size=4, percent=85)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without site templates."""
    return sites.extract(_table(spark, root, "pages"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC records and read them back through the capture index."""
    index = archives.write_archives(_table(spark, root, "pages"))
    return archives.read_records(archives.captures(index)).drop("url", "payload")


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 of low quality, 2 good; kept if likely good."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1)
    ratings = _table(spark, root, "labels").select("doc_id", grade.alias("grade"))
    return grades.grade(docs, grades.fit(docs, ratings, n_grades=3), least=2)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document; contents that an earlier run scanned are not read again."""
    versions = _table(spark, root, "documents").select(F.col("doc_id").alias("version_id"), "text")
    return secrets.summary(secrets.scan(versions, job_folder(spark, "secret-ledger", root))).withColumnRenamed("version_id", "doc_id")
