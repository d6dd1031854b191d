"""A Merkle manifest of a dataset: one digest for all rows, and a proof that a row belongs to it.

Rows are the leaves of one tree per group, and the roots of these trees are the leaves of a last one.
Every node is labelled with the interval of leaf ranks it covers. Intervals that contain each other
are ancestors and descendants; the leaves that a parent covers and a node does not are its siblings'.
Each level is a table of its own in buckets of ranks, so ancestors are found by one join per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import written

FANOUT = 8
PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over values in order, each with its length in bytes; nulls differ from all values."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node.digest), "")


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds the leaf's interval of ranks in its ``tree``, ``low`` to ``high`` - 1, and the tree's size ``n``.

    Rows are dealt to ordered ranges, so that a tree may be larger than any task.
    """
    # Written before the ranges are drawn from a sample, which would otherwise digest all rows twice.
    leaves = written(leaves, "manifest-leaves")
    keys = ["tree", *order]
    dealt = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = written(dealt.withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), "manifest-order")
    parts = dealt.groupBy("tree", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("n"))
    placed = dealt.join(parts, ["tree", "_part"]).withColumn("low", F.col("_place") + F.col("_shift"))
    return written(placed.withColumn("high", F.col("low") + 1).drop("_part", "_place", "_shift"), "manifest-ranks")


def levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of all levels from the leaves up: ``tree``, ``low``, ``high``, ``n`` and ``digest``.

    A node's digest is over those of up to ``FANOUT`` children, in order. A tree ends with the first
    node that covers all its leaves.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 0
    found, width = [leaves], 1
    while width < largest:
        width *= FANOUT
        below = found[-1].filter("high - low < n")
        children = F.array_sort(F.collect_list(F.struct("low", "digest")))
        parents = below.groupBy("tree", "n", F.floor(F.col("low") / width).alias("_bucket"))
        parents = parents.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sha2(_joined(children), 256).alias("digest"))
        found.append(written(parents.drop("_bucket"), "manifest-nodes"))
    return found


def with_paths(found: list[DataFrame], name: str, above: DataFrame | None = None) -> DataFrame:
    """The leaves with the digests beside their ``path`` to the top of the tree, and the top's as ``name``.

    ``above`` holds ``tree``, a ``path`` that goes on from there, and more columns to hand down.
    """
    known = None
    for depth in reversed(range(len(found))):
        nodes = found[depth]
        here = nodes.filter("high - low = n").withColumn(name, F.col("digest"))
        here = here.join(above, "tree") if above else here.withColumn("path", F.array().cast(PATH))
        if known is not None:
            bucket = F.floor(F.col("low") / FANOUT ** (depth + 1))
            own = [column for column in nodes.columns if column != "tree"]
            family = nodes.filter("high - low < n").groupBy("tree", bucket.alias("_bucket"))
            family = family.agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("_nodes"), F.collect_list(F.struct(*own)).alias("_each"))
            handed = [column for column in known.columns if column not in (*found[-1].columns, "path")]
            parents = known.select("tree", bucket.alias("_bucket"), F.struct("low", "high", "path").alias("_parent"), *handed)
            inside = F.forall("_nodes", lambda node: (node.low >= F.col("_parent.low")) & (node.high <= F.col("_parent.high")))
            children = family.join(parents, ["tree", "_bucket"]).filter(inside).withColumn("_own", F.explode("_each"))
            left = _joined(F.filter("_nodes", lambda node: node.high <= F.col("_own.low")))
            right = _joined(F.filter("_nodes", lambda node: node.low >= F.col("_own.high")))
            path = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "_parent.path")
            here = here.unionByName(children.select("tree", "_own.*", *handed, path.alias("path")))
        known = here
    return known


def prove(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Build the manifest of ``leaves`` and give each its proof.

    ``leaves`` has ``group`` (a string or null), ``digest`` and other columns, among them those of
    ``order``, which with the digest sort the leaves of a group (nulls first). Groups come in byte
    order, null first. Adds ``subroot`` (of the group), ``root`` (of all) and ``path``: per level the
    digests left and right of the leaf's ancestor below the same parent. No rows give no rows; equal
    rows are leaves of their own. The columns ``tree``, ``low``, ``high`` and ``n`` are taken.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    trees = levels(ranked(leaves.withColumn("tree", tree), [*order, "digest"]))
    tops = [nodes.filter("high - low = n").select(F.col("tree").alias("of"), "digest") for nodes in trees]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.unionByName(more)
    last = with_paths(levels(ranked(subroots.withColumn("tree", F.lit("")), ["of"])), "root")
    above = written(last.select(F.col("of").alias("tree"), "path", "root"), "manifest-groups")
    return with_paths(trees, "subroot", above).drop("tree", "low", "high", "n")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda below, beside: F.sha2(F.concat(beside.left, below, beside.right), 256))


def audit(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Check a copy of a dataset row by row against the manifest of the original.

    ``leaves`` is as for ``prove``, with the digest of the row's copy as ``copied``. Adds
    ``proof_sha256`` over the digests beside the path, ``folded_root`` that the copy leads to, and
    ``verified`` where that is the root.
    """
    proved = prove(leaves, order)
    beside = F.array_join(F.transform("path", lambda level: F.concat(level.left, level.right)), "")
    proved = proved.withColumns({"proof_sha256": F.sha2(beside, 256), "folded_root": folded(F.col("copied"), F.col("path"))})
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).drop("path", "copied")
