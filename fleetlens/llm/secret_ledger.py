"""Scan every version of every file for secrets, each content once per version of each rule.

Contents are addressed by their SHA-256. A ledger keeps what each rule found in each content, also
where it found nothing. A scan hashes the given versions, reads only contents that the ledger lacks
for a current rule, adds what it finds, and joins the findings back to all versions. Copies, unchanged
files of later commits and repeated scans cost no more than a hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import written
from fleetlens.versions import is_committed

# Versions of one content are dealt to this many groups when findings are joined to them.
SHARES = 32


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts when the given group has at least ``least`` characters.

    Change ``version`` with the pattern, so that known contents are scanned again by this rule only.
    """

    kind: str
    version: int
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, re.I | re.A),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18),
    Rule("hex", 1, r"[0-9a-f]+", 16),
)
# Credentials whose published formats give them away wherever they stand.
RULES = (
    *BASE,
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", 1, r"\beyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}", flags=re.A),
    Rule("code_host_token", 1, r"\bgh[oprsu]_[A-Za-z0-9]{36}", flags=re.A),
    Rule("chat_token", 1, r"\bxox[abprs]-[A-Za-z0-9-]{10,}", flags=re.A),
    Rule("url_login", 1, r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@", flags=re.A),
)

FOUND = "array<struct<start: int, end: int, rule: string>>"
LEDGER = f"blob string, rules array<string>, found {FOUND}"


def find(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Matches of each rule, left to right without overlap; those that are too short are left out."""
    return [
        {"start": match.start(), "end": match.end(), "rule": rule.name}
        for rule, pattern in rules
        for match in pattern.finditer(text)
        if match.end(rule.group) - match.start(rule.group) >= rule.least
    ]


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(ledger) if is_committed(spark, ledger) else spark.createDataFrame([], LEDGER)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in every version: its ``version_id`` and ``found``, by start, then in the order of rules.

    ``versions`` has ``version_id`` (say of path and commit) and ``text``, null as empty. ``ledger`` is
    the folder of the ledger, made by the first scan; scans only add to it, so one that is cut short
    costs nothing but its own work. ``start`` and ``end`` count code points. Versions that share an id
    each give a row.
    """
    spark = versions.sparkSession
    versions = versions.select("version_id", F.coalesce("text", F.lit("")).alias("text"))
    blob = F.sha2("text", 256).alias("blob")
    named = written(versions.select("version_id", blob), "secret-versions")

    names = F.array(*(F.lit(rule.name) for rule in rules))
    seen = _read(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("_seen"))
    one = F.xxhash64("version_id").alias("_one")
    unseen = named.groupBy("blob").agg(F.min(one).alias("_one")).join(seen, "blob", "left")
    unseen = unseen.withColumn("rules", F.array_except(names, F.coalesce("_seen", F.array().cast("array<string>")))).filter("size(rules) > 0")
    # One version stands for its content; ids are spread evenly, however many copies there are.
    texts = versions.select(blob, one, "text").join(unseen.drop("_seen"), ["_one", "blob"])
    texts.select("blob", "rules", "text").mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)
    return _with_findings(named, _read(spark, ledger), names)


def _scanner(rules: tuple[Rule, ...]):
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {rule.name: (rule, re.compile(rule.pattern, rule.flags)) for rule in rules}
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rule", pa.string())]))
        for batch in batches:
            found = [find(text.as_py(), [known[name] for name in due.as_py()]) for due, text in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["blob", "rules", "found"])

    return scanned


def _with_findings(named: DataFrame, ledger: DataFrame, names: Column) -> DataFrame:
    """Join the findings of current rules to all versions of each content."""
    current = F.filter("found", lambda x: F.array_contains(names, x.rule))
    hits = ledger.select("blob", current.alias("found")).filter("size(found) > 0")
    hits = hits.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"))
    ordered = F.transform("found", lambda x: F.struct(x.start.alias("start"), F.array_position(names, x.rule).alias("rank"), F.split_part(x.rule, F.lit("@"), F.lit(1)).alias("kind"), x.end.alias("end")))
    hits = hits.select("blob", F.array_sort(ordered).alias("found"))
    hits = hits.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    named = named.withColumn("_share", F.pmod(F.xxhash64("version_id"), F.lit(SHARES)).cast("int"))
    return named.join(hits, ["blob", "_share"], "left").select("version_id", "blob", F.coalesce("found", F.array().cast(hits.schema["found"].dataType)).alias("found"))


def summary(found: DataFrame) -> DataFrame:
    """Counts of the base rules and all spans as ``kind:start:end``, joined by commas, per version."""
    base = F.array(*(F.lit(rule.kind) for rule in BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def spans(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    of_base = F.filter("found", lambda x: F.array_contains(base, x.kind))
    return found.select("version_id", *(count(rule.kind) for rule in BASE), F.sha2(spans(of_base), 256).alias("base_sha256"), spans(F.col("found")).alias("spans"))
