"""Quality rules as a ledger of failure bits, judged later by versioned policies.

``ledger`` evaluates every rule once per document and stores one bit per failed rule beside the
measurements. Policies are bit masks: changing which rules reject a document, or asking what a rule
costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import SPACE, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements of a document; ``failed`` is a SQL condition."""

    name: str
    failed: str


# The position of a rule is its bit: add new ones at the end, never reorder.
RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeats_itself", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols_for_text", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)


def mask(*names: str) -> int:
    """The policy that rejects a document when any of the named rules fails."""
    bit = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bit[name] for name in set(names))


BASE = mask("too_short", "repeats_itself")
POLICIES = {
    1: BASE,
    2: BASE | mask("symbols_for_text"),
    3: mask(*(rule.name for rule in RULES)),
}
CURRENT = 2


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with its measurements and ``failed_rules``, one bit per rule in ``RULES``.

    Measurements are longs over the whole text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one)
    and ``n_repeat_words`` (words inside a five-word window that occurs at least twice). A null text
    counts as empty and fails ``too_short``. Columns of ``docs`` with these names are replaced;
    repeated rows are measured each on their own. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    # Each step is a projection of its own, so that no array is computed twice.
    out = docs.withColumns({"_words": words(text), "_lines": lines})
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    ).drop("_words", "_lines")
    out = _repeated_words(out)
    # Filters on the result stay above a generator; below it they would repeat all measuring.
    kept = [c for c in docs.columns if c not in MEASURES]
    out = out.select(*kept, F.inline(F.array(F.struct(*MEASURES))))
    failed = [F.when(F.expr(rule.failed), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    total = failed[0]
    for bit in failed[1:]:
        total = total.bitwiseOR(bit)
    return out.withColumn("failed_rules", total)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` from the word hashes in ``_hashes``."""
    start = F.sequence(F.lit(0), F.size("_hashes") - WINDOW)
    window = F.transform(start, lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(WINDOW)]))
    none = F.array().cast("array<bigint>")
    out = docs.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, window).otherwise(none)).drop("_hashes")
    # Most texts repeat no window; only the others pay for sorting.
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered)).drop("_windows")

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get(F.col("_sorted"), i)["h"] == x["h"], F.lit(False))

    repeated = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("_sorted")
    # A window adds the words up to the start of the next repeated one, five at most.
    added = F.transform(
        "_starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), i + 1) - p, F.lit(WINDOW)))
    )
    total = F.aggregate(added, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("bigint"))).drop("_starts")


def keeps(policy: int) -> Column:
    """True where no rule of the policy (a mask) failed."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy)) == 0


def ablation(judged: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy costs, from the ledger alone: one row per rule.

    ``n_failed`` documents fail the rule; ``n_only`` of them fail no other rule of the policy, so
    they would be kept without it. An empty ledger gives counts of 0. Documents are first counted
    per combination of failed rules, of which there are at most 2 to the number of rules.
    """
    combos = judged.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy)).alias("bits")).agg(F.count("*").alias("n"))
    chosen = [(i, rule.name) for i, rule in enumerate(RULES) if policy >> i & 1]
    sums = []
    for i, name in chosen:
        bit = F.lit(1 << i)
        hit = F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("n"))), F.lit(0))
        only = F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0))
        sums.append(F.struct(F.lit(name).alias("rule"), hit.alias("n_failed"), only.alias("n_only")))
    return combos.agg(F.array(*sums).alias("_rules")).select(F.inline("_rules"))
