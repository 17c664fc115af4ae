"""Text quality from hashed word n-grams: logistic regression trained by follow-the-regularised-leader.

Each word and each pair of neighbouring words is a feature, and so are the shapes of words (which kinds of
characters follow one another, and whether the word repeats the one before), so that words never seen
in training still say something.  Features are hashed into a fixed number of weights, and a
text's score is the sparse dot product of its feature frequencies with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.words import BYTE_CODES, PLACE_CODES, SEPARATOR, mixed, pieces, range_codes, text_bytes, word_places

WEIGHT_BITS = 18
WEIGHTS = 1 << WEIGHT_BITS  # and one more for the constant term

#: Kinds of characters in a word's shape: small, capital, digit; every other ASCII character is its own kind.
KINDS = np.arange(256)
KINDS[ord("a"):ord("z") + 1] = ord("a")
KINDS[ord("A"):ord("Z") + 1] = ord("A")
KINDS[ord("0"):ord("9") + 1] = ord("0")
KINDS[0x80:] = ord("a")


def features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """The weights that each word of each text uses, one array for each kind of feature; and where texts start."""
    data, offsets = text_bytes(texts)
    places = word_places(data, offsets)
    count = len(places.starts)
    words = range_codes(data, places.starts, places.ends)
    fresh = np.ones(len(data), dtype=bool)
    fresh[1:] = KINDS[data[1:]] != KINDS[data[:-1]]
    fresh[places.starts] = True
    fresh &= ~SEPARATOR[data]
    shapes = np.add.reduceat(np.where(fresh, BYTE_CODES[KINDS[data]], np.uint64(0)), places.starts) \
        if count else np.zeros(0, np.uint64)
    opening = np.zeros(count, dtype=bool)
    opening[places.first[:-1][np.diff(places.first) > 0]] = True
    before = np.where(opening, np.uint64(0), np.roll(words, 1))
    shapes = shapes + (words == before) * PLACE_CODES[5]
    shapes_before = np.where(opening, np.uint64(0), np.roll(shapes, 1))
    kinds = [words, before * PLACE_CODES[1] + words, shapes ^ PLACE_CODES[2],
             shapes_before * PLACE_CODES[3] + shapes]
    return [(mixed(kind) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64) for kind in kinds], places.first


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability that each text is good; a text without words gets that of the constant term."""
    kinds, first = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(sum(weights[kind] for kind in kinds), dtype=np.float64)])
    total = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-(total + weights[WEIGHTS])))


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 3, rate: float = 2.0, lasso: float = 0.002,
          ridge: float = 0.01) -> np.ndarray:
    """Fit the weights to labelled texts in the given order, ``rounds`` times over.

    ``rate`` is the learning rate of a weight before its first gradient; ``lasso`` keeps weights of rare features at
    zero and ``ridge`` keeps all of them small.
    """
    kinds, first = features(texts)
    examples = []
    for i in range(len(first) - 1):
        used, times = np.unique(np.concatenate([kind[first[i]:first[i + 1]] for kind in kinds]), return_counts=True)
        examples.append((np.append(used, WEIGHTS), np.append(times / max(1, first[i + 1] - first[i]), 1.0)))
    sums, squares = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def leader(used: np.ndarray) -> np.ndarray:
        z = sums[used]
        return np.where(np.abs(z) <= lasso, 0, (np.sign(z) * lasso - z) / ((0.1 + np.sqrt(squares[used])) / rate + ridge))

    for _ in range(rounds):
        for (used, values), label in zip(examples, labels, strict=True):
            weights = leader(used)
            gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
            grown = squares[used] + gradient**2
            sums[used] += gradient - (np.sqrt(grown) - np.sqrt(squares[used])) / rate * weights
            squares[used] = grown
    return leader(np.arange(WEIGHTS + 1)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 8_000) -> np.ndarray:
    """Learn the weights from at most ``most`` labelled documents, those with the smallest hash of ``doc_id``.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null in either are ignored.  Without any
    labelled document all weights are zero, and every text scores one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    # The sample is bounded, and so is the table sent to all tasks.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.xxhash64("doc_id").alias("place"), "text", F.col("quality").cast("double").alias("quality")))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("quality", "ascending")])
        weights = train(rows["text"].combine_chunks(), rows["quality"].to_numpy())
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    fitted = sample.groupBy(F.lit(1).alias("all")).applyInArrow(fit, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, dtype=np.float32) if fitted else np.zeros(WEIGHTS + 1, dtype=np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for each row, from its whole text alone.

    Null texts and texts without a word get the score of the constant term.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores(part.column("text"), shared.value))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of a table folder; a third of the ids is held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    weights = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
