"""Mix sources to target weights with a low-discrepancy schedule of equal blocks of words.

The multiples of the golden ratio, taken modulo 1, fall into any interval about as often as it is
long, and evenly over time. Each source owns an interval as long as its share of the mix, so the points
that fall into it are its slots. Its documents are shuffled and laid end to end, starting again when
they run out; the n-th slot of the source takes the n-th block of this stream. A source's blocks are as
long as its target divided by its slots, so that sources of every size reach their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import word_count
from fleetlens.session import written

# Running sums go through parts of a source, so that no task sees a whole source.
PARTS_BITS = 12
# Words of a block in the mix, unless that makes fewer slots than the least number.
BLOCK_WORDS = 4096
LEAST_SLOTS = 4096
# Intervals of sources are looked up in so many equal bins.
BINS = 4096
GOLDEN = (5**0.5 - 1) / 2


def targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words the mix should take from each source: one row per row of ``sizes``.

    ``sizes`` has ``source`` (distinct, null allowed) and ``source_size``. Sources in code point
    order, null last, get the weights in turn. They share the total size by weight, but none gets
    more than ``max_repeats`` times its size; what that leaves over is shared among the others in
    the same way. Adds ``source_no`` (from 0) and ``target``. An empty table stays empty.
    """
    everywhere = Window.partitionBy(F.lit(0))
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    no = F.row_number().over(by_name) - 1
    weight = F.get(F.array(*map(F.lit, weights)), no % len(weights))
    out = sizes.withColumn("source_no", no).withColumn("_weight", weight.cast("double"))
    out = out.withColumn("_most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources fill up in the order of _most / _weight. Words per weight for the rest grow until the
    # first source that stays below its limit, and shrink after it, so the largest value holds.
    fills = everywhere.orderBy(F.col("_most") / F.col("_weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_most").over(fills), F.lit(0.0))
    heavy = F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(fills), F.lit(0.0))
    out = out.withColumn("_rate", left / heavy)
    out = out.withColumn("target", F.least("_most", F.col("_weight") * F.max("_rate").over(everywhere)))
    return out.drop("_weight", "_most", "_rate")


def running_start(rows: DataFrame, group: str, part: str, order: list[Column | str], value: Column) -> DataFrame:
    """Adds ``start``: the sum of ``value`` over the earlier rows of the group, in order.

    ``part`` must grow with the order. Parts are summed first; only the rows of one part are ever
    sorted together.
    """
    sums = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, part).orderBy(*order)
    within = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    out = rows.withColumn("_within", F.coalesce(within, F.lit(0)))
    return out.join(sums, [group, part]).withColumn("start", F.col("_before") + F.col("_within")).drop("_before", "_within")


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix in order: ``slot``, ``source_no``, and which words of its stream they take.

    ``sources`` is the result of ``targets``. ``rank`` counts a source's slots from 0; its slot takes the
    words ``first`` to ``last`` - 1 of the endless stream of the source.
    """
    everywhere = Window.partitionBy(F.lit(0))
    so_far = everywhere.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    owned = sources.filter("target > 0").withColumns({"_all": F.sum("target").over(everywhere), "_to": F.sum("target").over(so_far)})
    owned = owned.select("source_no", F.round("target").cast("long").alias("_words"), "_all", ((F.col("_to") - F.col("target")) / F.col("_all")).alias("_from"), (F.col("_to") / F.col("_all")).alias("_to"))
    slots = F.greatest(F.lit(LEAST_SLOTS), F.ceil(F.max("_all") / BLOCK_WORDS)).cast("long")
    n_slots = owned.agg(slots).first()[0]
    points = sources.sparkSession.range(n_slots).withColumn("_point", F.col("id") * F.lit(GOLDEN) % 1)
    bins = F.sequence(F.floor(F.col("_from") * BINS), F.least(F.floor(F.col("_to") * BINS), F.lit(BINS - 1)))
    placed = points.withColumn("_bin", F.floor(F.col("_point") * BINS)).join(owned.withColumn("_bin", F.explode(bins)), "_bin")
    placed = placed.filter((F.col("_point") >= F.col("_from")) & (F.col("_point") < F.col("_to"))).select("source_no", F.col("id").alias("slot"))
    # A source whose interval no point meets gets one slot in the place of its middle.
    middle = F.floor((F.col("_from") + F.col("_to")) / 2 * n_slots).alias("slot")
    placed = written(placed.unionByName(owned.join(placed, "source_no", "left_anti").select("source_no", middle)), "mix-slots")
    size = placed.groupBy("source_no").agg(F.count("*").alias("_slots")).join(owned.select("source_no", "_words"), "source_no")
    ranked = running_start(placed.withColumn("_part", F.shiftright("slot", PARTS_BITS)), "source_no", "_part", ["slot"], F.lit(1))
    ranked = ranked.withColumnRenamed("start", "rank").join(size, "source_no")
    # Decimals hold the product of two long numbers.
    first, last = (F.expr(f"cast(rank + {k} as decimal(19,0)) * cast(_words as decimal(19,0)) div _slots") for k in (0, 1))
    return ranked.select("slot", "source_no", "rank", first.alias("first"), last.alias("last"), "_slots", "_words")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns one row per row: ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (of its source) and ``taken``, at most ``max_repeats``
    times ``size``. Texts without words have size and ``taken`` 0. The order of documents is a hash
    of ``doc_id`` and ``seed``, so reruns agree. A source's ``taken`` is its target, rounded to
    a word.
    """
    sized = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = written(sized, "mix-sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(targets(by_source, weights, max_repeats), "mix-sources")
    known = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    placed = placed.withColumns({"_order": order, "_part": F.shiftright(order, 64 - PARTS_BITS)})
    placed = written(running_start(placed, "source_no", "_part", ["_order", "doc_id", "size", "_row"], F.col("size")), "mix-streams")

    # Every place of a document in the repeated stream meets the blocks that may hold its words.
    slots = written(schedule(sources), "mix-schedule")
    blocks = slots.groupBy("source_no").agg(F.max("_slots").alias("_slots"), F.max("_words").alias("_words"))
    rounds = F.sequence(F.lit(0).cast("long"), F.floor(F.col("_words") / F.col("source_size")))
    places = placed.filter("size > 0").join(blocks, "source_no").withColumn("_round", F.explode(rounds))
    places = places.withColumn("_at", F.col("start") + F.col("_round") * F.col("source_size")).filter("_at < _words")
    per_word = F.col("_slots") / F.col("_words")
    near = F.sequence(F.greatest(F.lit(0).cast("long"), F.floor(F.col("_at") * per_word) - 1), F.floor((F.col("_at") + F.col("size")) * per_word) + 1)
    met = places.select("_row", "source_no", "_at", "size", F.explode(near).alias("rank")).join(slots.select("source_no", "rank", "first", "last"), ["source_no", "rank"])
    words = F.least(F.col("last"), F.col("_at") + F.col("size")) - F.greatest("first", "_at")
    taken = met.withColumn("_taken", words).filter("_taken > 0").groupBy("_row").agg(F.sum("_taken").alias("taken"))
    return placed.join(taken, "_row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
