"""A Merkle manifest of a document table: one root that stands for every value, and a proof for every document.

Each document is a leaf, the hash of all its columns.  Within a language the leaves stand in order of ``doc_id``, and every
run of eight consecutive nodes is hashed into one node of the next level, until one is left.  These
nodes, one for each language, are the leaves of a last tree, which ends in the root.

Only every third level is stored.  A stored node stands for an aligned subtree of up to 512 nodes of the stored
level below.  To extract proofs, the levels between are made again for one subtree at a time, inside a single row; the
siblings of its members are taken from them, and then they are gone.  Proofs are made from the
root down, so each subtree already knows the steps from its own node to the root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.llm.stored import stored

#: A run of 2**RUN_BITS nodes is hashed into one; a stored node is LEVELS levels above the last stored ones.
RUN_BITS = 3
LEVELS = 3
RUN = 1 << RUN_BITS


def hashed(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def counted(value: Column) -> Column:
    """A value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``place``, the row's place among those of its ``tree``, from 0 without a gap, and their number ``n``.

    The rows are sorted in ranges and stored with their places in the ranges, so that a tree with a third of all
    rows is spread over many tasks.  The first rows of each range and tree then tell where it starts.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "manifest_order")
    part = F.shiftright("_at", 33)
    parts = ranged.groupBy(F.col(tree).alias("_tree"), part.alias("_part")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_tree", "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_rows").over(whole).alias("n"))
    return ranged.join(starts, (F.col(tree) == F.col("_tree")) & (part == F.col("_part"))).select(
        *rows.columns, (F.col("_start") + F.col("_at") - F.col("_first")).alias("place"), "n")


def run_hashes(nodes: Column) -> Column:
    """The hashes of every run of nodes: the next level of a tree."""
    runs = F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, RUN_BITS))
    return F.transform(runs, lambda i: hashed(F.array_join(F.slice(nodes, i * RUN + 1, RUN), "")))


def subtrees(nodes: DataFrame, tree: str) -> DataFrame:
    """Each aligned subtree in one row, with its levels made again.

    ``nodes`` has ``tree``, ``place``, ``node``, ``up`` (levels between the node and the root of its tree) and any columns
    of its own.  Returns ``tree``, ``place`` (that of the subtree), ``up``, ``members`` (place, node and own columns) and
    ``level0`` to ``level3``; where the tree has no such level, its root stands there.
    """
    own = [c for c in nodes.columns if c not in (tree, "place", "up")]
    rows = nodes.groupBy(tree, F.shiftright("place", RUN_BITS * LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *own))).alias("members"), F.first("up").alias("up"))
    rows = rows.withColumnRenamed("block", "place").withColumn("level0", F.col("members.node"))
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        rows = rows.withColumn(f"level{k + 1}", F.when(F.col("up") > k, run_hashes(below)).otherwise(below))
    return rows


def stored_levels(leaves: DataFrame, tree: str) -> list[DataFrame]:
    """The leaves of all trees and every third level above them; the last one holds the roots.

    ``leaves`` has ``tree``, ``place``, ``n`` (the leaves of the tree), ``node`` and any columns of its own.
    """
    up = F.expr(f"size(filter(sequence(0, 20), k -> shiftleft(1L, {RUN_BITS} * k) < n))")
    levels = [stored(leaves.withColumn("up", up).drop("n"), "manifest_level")]
    highest = levels[0].agg(F.max("up")).first()[0] or 0
    while highest > 0 or len(levels) == 1:
        top = subtrees(levels[-1].select(tree, "place", "node", "up"), tree).select(
            tree, "place", F.get(f"level{LEVELS}", F.lit(0)).alias("node"),
            F.greatest(F.col("up") - LEVELS, F.lit(0)).alias("up"))
        levels.append(stored(top, "manifest_level"))
        highest -= LEVELS
    return levels


def step(level: Column, at: Column) -> Column:
    """What stands before and after the node at ``at`` in its run."""
    within = at.bitwiseAND(RUN - 1)
    return F.struct(F.array_join(F.slice(level, at - within + 1, within), "").alias("before"),
                    F.array_join(F.slice(level, at + 2, RUN - 1 - within), "").alias("after"))


def leaf_results(levels: list[DataFrame], tree: str, above: DataFrame,
                 result: Callable[[Column, Column], Column]) -> DataFrame:
    """Go from the roots down to the leaves and return ``result`` of each leaf and its steps to the last root.

    ``above`` has a row for each root: ``tree``, ``place`` (0), ``steps`` from there on, and columns that hold for all
    leaves below, which are returned too.  ``result`` makes a struct of the leaf's columns and its steps.  It is applied
    where the subtree lies, so that only its fields travel, not whole proofs.
    """
    common = [c for c in above.columns if c not in (tree, "place", "steps")]
    for depth in reversed(range(len(levels) - 1)):
        rows = subtrees(levels[depth], tree).join(above.withColumnRenamed("steps", "above"), [tree, "place"])

        def member(node: Column, at: Column) -> Column:
            own = F.array(*[F.when(F.col("up") > k, step(F.col(f"level{k}"), F.shiftright(at, RUN_BITS * k)))
                            for k in range(LEVELS)])
            steps = F.concat(F.filter(own, lambda s: s.isNotNull()), F.col("above"))
            return result(node, steps) if depth == 0 else F.struct(node["place"].alias("place"), steps.alias("steps"))

        above = rows.select(tree, *common, F.explode(F.transform("members", member)).alias("leaf")).select(
            tree, *common, "leaf.*")
        if depth:
            above = stored(above, "manifest_steps")
    return above


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf gives with the siblings on its way."""
    return F.aggregate(steps, leaf, lambda node, s: hashed(s["before"], node, s["after"]))


def siblings_hash(steps: Column) -> Column:
    """The hash of all siblings, level by level upwards and each level from left to right."""
    return hashed(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def manifest(docs: DataFrame, present_text: Column | None = None) -> DataFrame:
    """Record all documents under one root and check each against it.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the root of the document's language), ``root``, ``steps`` (its proof: the
    siblings before and after it on each level), ``proof_sha256``, ``folded_root`` and ``verified``.  ``present_text`` is
    what the text reads now, by default what was recorded; ``folded_root`` equals ``root`` exactly if nothing changed.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns are ignored.  Null values have
    a mark of their own, and rows without a language form one, the first.  Rows with equal ids stand in order of their
    leaves, and equal rows are leaves of their own.  An empty table gives no rows.
    """
    now = F.col("text") if present_text is None else present_text
    recorded, found = (hashed(*map(counted, (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)))
                       for text in (F.col("text"), now))
    # A null language sorts first, and every other one in the order of its bytes.
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("language")
    leaves = stored(docs.select(language, "doc_id", recorded.alias("node"), found.alias("found")), "manifest_leaves")
    trees = stored_levels(in_order(leaves, "language", "doc_id", "node"), "language")
    forest = stored_levels(in_order(trees[-1].select(F.lit(0).alias("forest"), "language", "node"), "forest", "language"),
                           "forest")
    top = forest[-1].select("forest", "place", F.col("node").alias("root"),
                            F.array().cast("array<struct<before:string,after:string>>").alias("steps"))
    subroots = leaf_results(forest, "forest", top, lambda node, steps: F.struct(
        node["language"].alias("language"), F.lit(0).cast("long").alias("place"), node["node"].alias("subroot"),
        steps.alias("steps")))
    checked = leaf_results(trees, "language", stored(subroots.drop("forest"), "manifest_steps"), lambda node, steps: F.struct(
        node["doc_id"].alias("doc_id"), node["node"].alias("leaf"), steps.alias("steps"),
        siblings_hash(steps).alias("proof_sha256"), folded(node["found"], steps).alias("folded_root")))
    return checked.select("doc_id", "leaf", "subroot", "root", "steps", "proof_sha256", "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of the documents of a table folder, checked against texts of which a third may have lost their capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    damaged = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    present = F.when(damaged, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return manifest(spark.read.parquet(f"{tables}/documents.parquet"), present).drop("steps")
