"""Hard negatives for contrastive training, found exactly by inner product.

Every anchor searches all rows.  The search runs in blocks of some thousand rows against a share of the anchors, so
neither side is ever whole in one task.  Within a block, anchors of a cluster share one list of
the block's rows, sorted once by an upper bound of their inner product with any member: a row at angle ``a`` from the
cluster's centre is at least ``a - w`` away from a member, where ``w`` is the widest angle of a member.  Each member
walks down the list and stops when the bound certifies that nothing further can enter its result.  The
results of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.llm.stored import stored

#: Rows in a block, and anchors that search it in one task.
BLOCK_ROWS, SHARE_ANCHORS = 4096, 16_384
#: Clusters of anchors, and the anchors that their centres are fitted on.  Results do not depend on either.
CLUSTERS, CENTRE_SAMPLE = 64, 4096
#: Rows of the shared list that are scored between two checks of the bound.
STRIDE = 256

FOUND = "anchor_id long, positive_id long, found_id long, score long"


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length one, and their lengths; a zero vector stays as it is."""
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def fitted_centres(anchors: DataFrame, width: int) -> np.ndarray:
    """Directions of anchor clusters, fitted on at most CENTRE_SAMPLE anchors."""
    sample = anchors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_SAMPLE).toArrow()
    points, _ = directions(matrix(sample, width))
    centres = points[:CLUSTERS]
    for _ in range(5):
        nearest = np.argmax(points @ centres.T, axis=1) if len(centres) else np.zeros(0, dtype=int)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres, _ = directions(sums)
    return centres


def matrix(table: pa.Table, width: int) -> np.ndarray:
    """The column ``vector`` as a matrix, in floating point where that keeps inner products exact."""
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, width)
    largest = float(np.abs(values.astype(np.float64)).max(initial=0))
    return values.astype(np.float64) if largest ** 2 * max(width, 1) < 2 ** 53 else values


class Best:
    """The best ``size`` rows of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.rows = np.zeros((3, 0), dtype=np.int64)  # query, score, id
        self.least = np.full(queries, -2 ** 63)  # a score below this one cannot enter any more

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([queries, scores.astype(np.int64), ids])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - starts
        self.rows = rows[:, place < self.size]
        last = rows[:, place == self.size - 1]
        self.least[last[0]] = last[1]


def search(queries: pa.Table, block: pa.Table, centres: np.ndarray, size: int, same_label: bool) -> pa.Table:
    """The best rows of a block for each query whose score lies between its ``low`` and ``high``."""
    width = centres.shape[1]
    low, high, anchor_ids, anchor_labels = (queries.column(c).to_numpy() for c in ("low", "high", "vec_id", "label"))
    _, first, owner = np.unique(anchor_ids, return_index=True, return_inverse=True)
    anchors, rows = matrix(queries, width)[first], matrix(block, width)
    ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
    if anchors.dtype != rows.dtype:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    (towards, lengths), (row_towards, row_lengths) = directions(anchors), directions(rows)
    cosines = towards @ centres.T
    cluster = np.argmax(cosines, axis=1)
    best = Best(len(low), size)
    for centre in np.unique(cluster):
        members = cluster == centre
        widest = np.arccos(np.clip(cosines[members, centre].min(), -1, 1))
        apart = np.arccos(np.clip(row_towards @ centres[centre], -1, 1)) - widest
        bound = row_lengths * np.cos(np.maximum(apart, 0))
        shared = np.argsort(-bound)
        going = np.flatnonzero(members[owner])
        for start in range(0, len(shared), STRIDE):
            # Nothing further down scores more than this; the small surplus covers rounding.
            most = lengths[owner[going]] * bound[shared[start]]
            going = going[most + 1e-6 * np.abs(most) + 1e-6 >= np.maximum(best.least[going], low[going])]
            if not len(going):
                break
            part = shared[start:start + STRIDE]
            walking, own = np.unique(owner[going], return_inverse=True)
            scores = (anchors[walking] @ rows[part].T)[own]
            fits = (anchor_labels[going, None] == labels[part]) == same_label
            fits &= (scores >= np.maximum(low, best.least)[going, None]) & (scores <= high[going, None])
            if same_label:
                fits &= anchor_ids[going, None] != ids[part]
            query, row = np.nonzero(fits)
            if len(query):
                best.add(going[query], scores[query, row], ids[part[row]])
    query, score, found = best.rows
    return pa.table({"anchor_id": anchor_ids[query], "positive_id": queries.column("positive_id").to_numpy()[query],
                     "found_id": found, "score": score})


def best_of_all(queries: DataFrame, rows: DataFrame, counts: tuple[int, int], centres: np.ndarray, size: int,
                same_label: bool) -> DataFrame:
    """The best ``size`` rows for each query (``vec_id`` and ``positive_id``), ranked from 1."""
    blocks, shares = 1 + counts[0] // BLOCK_ROWS, 1 + counts[1] // SHARE_ANCHORS
    # Numbers of the same type on both sides, as an int and a long of equal value can go to different partitions.
    block, share = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, shares))
    asked = queries.select("*", share.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    there = rows.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    fitted = rows.sparkSession.sparkContext.broadcast(centres)

    def found(one: pa.Table, other: pa.Table) -> pa.Table:
        if not one.num_rows or not other.num_rows:  # such a table comes without its columns
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "found_id", "score")})
        return search(one, other, fitted.value, size, same_label)

    best = asked.groupBy("block", "share").cogroup(there.groupBy("block", "share")).applyInArrow(found, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a band.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``vector`` (array of long); other columns are ignored.  ``is_anchor``
    tells anchors by ``vec_id`` and ``label``.  An anchor's positives are the ``positives`` rows of its label with the highest inner products.  Negatives of a positive
    score between ``least_percent`` and ``most_percent`` of its score, which leaves out
    rows that are as close as a true match.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Equal scores stand in order of ``vec_id``.  Rows with a null in ``vec_id``, ``label`` or ``vector`` take no part.  Of
    several rows with the same id the one with the greatest label and vector counts.  Short vectors are filled up with
    zeros.  An anchor without a positive, or a positive with a negative score, gives no rows, and so does an empty table.
    Inner products must fit into 64 bits.
    """
    whole = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(
        ~F.exists("vector", lambda x: x.isNull()))
    single = whole.groupBy("vec_id").agg(F.max(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select(
        "vec_id", "row.*", is_anchor.alias("is_anchor"))
    rows = stored(single, "negative_candidates")
    count, anchor_count, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    width = width or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows, counts = rows.drop("is_anchor"), (count, anchor_count)
    centres = fitted_centres(anchors, width)

    unbounded = anchors.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(-2 ** 63).alias("low"),
                               F.lit(2 ** 63 - 1).alias("high"))
    near = stored(best_of_all(unbounded, rows, counts, centres, positives, same_label=True).select(
        F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    # The band in whole scores; a negative score has none.
    score = "CAST(positive_score AS DECIMAL(20, 0))"
    banded = stored(near.where("positive_score >= 0").selectExpr(
        "vec_id", "positive_id", f"({least_percent} * {score} + 99) div 100 AS low",
        f"{most_percent} * {score} div 100 AS high").join(anchors, "vec_id"),
        "banded_positives")
    apart = best_of_all(banded, rows, counts, centres, negatives, same_label=False)
    return apart.join(near.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def anchor_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for one in a hundred embeddings of a table folder, with every seventh label moved on by one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").where(finite).select(
        "vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
