"""Near-duplicate documents: a similarity join on word n-grams by MinHash banding.

Equal texts are joined first and stand for one another from then on.  The
MinHash signature of each distinct text is cut into bands, and texts that agree
in a whole band meet in a bucket.  Buckets with the same members are merged, and
every pair of texts in a bucket is compared on its full sets of word n-grams.
Large buckets are dealt out in blocks, each pair of blocks to a task, which
returns sums and not pairs: its output grows with the texts, not with their square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.stored import stored
from tradelens.llm.words import Fingerprints, least_codes, mixed, ngram_codes, pieces, word_codes

#: N-grams compared at once, as columns of a matrix.
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, strays: float = 0.35) -> tuple[int, int]:
    """The fewest bands, and the rows of each, that find pairs at ``threshold`` with probability ``recall``.

    At most a share ``strays`` of the pairs at half the threshold may become candidates.
    """
    for rows in range(1, 17):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if 1 - (1 - (threshold / 2)**rows)**bands <= strays:
            break
    return bands, rows


def band_codes(texts: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    """The band fingerprints of each text; null for a text without a word."""
    ngrams = ngram_codes(word_codes(texts), n)
    least = least_codes(ngrams, bands * rows).astype(np.uint64)
    codes = np.zeros((least.shape[1], bands), dtype=np.uint64)
    for band in range(bands):
        code = np.full(least.shape[1], band + 1, dtype=np.uint64)
        for row in range(rows):
            code = mixed(code ^ least[band * rows + row])
        codes[:, band] = code
    some = np.diff(ngrams.first) > 0
    ends = np.concatenate([[0], np.cumsum(some) * bands]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.view(np.int64).ravel()), mask=pa.array(~some))


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, n: int = 5,
                      block: int = 512) -> DataFrame:
    """Group documents whose sets of word ``n``-grams have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` that links lead to),
    ``text_id`` (the smallest ``doc_id`` with the same text) and ``n_links`` (how many
    other documents are similar to it, copies included).

    A text of fewer than ``n`` words counts as one n-gram.  Null texts and texts without
    a word have no links and are their own class.  Rows that repeat a ``doc_id`` count as documents
    of their own, and rows without one are grouped like all others.
    """
    return classed_texts(docs, threshold, recall, n, block).select("doc_id", "class_id", "text_id", "n_links")


def classed_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, n: int = 5, block: int = 512) -> DataFrame:
    """The rows of ``similar_documents`` with ``text_key``, the MD5 of the text, and ``kept_key``, that of the class's first text.

    ``kept_key`` is null for texts without a word.
    """
    bands, rows = choose_bands(threshold, recall)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), band_codes(part.column("text"), n, bands, rows)],
                ["doc_id", "text_key", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")
    sketches = stored(keyed.mapInArrow(sketch, f"doc_id {id_type}, text_key binary, bands array<bigint>"), "sketches")
    texts = (sketches.where("bands is not null").groupBy("text_key")
             .agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.min("bands").alias("bands")))
    texts = stored(texts, "distinct_texts")
    verified = stored(_verified_links(keyed, texts, threshold, n, block), "verified_links")

    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    roots = connected_components(verified.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    classed = (texts.select("text_key", "text_id", "copies").join(links, "text_key", "left")
               .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
               .withColumn("root", F.coalesce("root", "text_key")))
    classes = classed.groupBy("root").agg(
        F.min("text_id").alias("class_id"),
        F.min(F.struct(F.col("text_id").isNull(), "text_id", "text_key"))["text_key"].alias("kept_key"))
    classed = classed.join(classes, "root").select(
        F.col("text_key").alias("classed_key"), "text_id", "class_id", "kept_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = F.col("bands").isNull()
    return (sketches.select("doc_id", "text_key", F.when(~alone, F.col("text_key")).alias("classed_key"), "bands")
            .join(classed, "classed_key", "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("text_id")).alias("text_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "text_key", "kept_key"))


def _verified_links(keyed: DataFrame, texts: DataFrame, threshold: float, n: int, block: int) -> DataFrame:
    """For each text and task that found it similar to others: how many documents, and a text they all lead to."""
    members = texts.select("text_key", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("text_key")).alias("one"),
                    F.bit_xor(F.xxhash64(F.lit("second"), "text_key")).alias("two"))
               .where("size > 1").select("bucket", "size", F.xxhash64("size", "one", "two").alias("meeting")))
    meetings = (members.join(buckets, "bucket").groupBy("text_key")
                .agg(F.collect_set(F.struct("meeting", "size")).alias("meetings")))
    wanted = texts.select("text_key", F.col("text_id").alias("doc_id"), "copies").join(meetings, "text_key")
    # Joining on the id as well keeps the copies of one text from meeting in one task.
    with_text = (keyed.alias("d").join(wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
                                       & (F.col("d.text_key") == F.col("w.text_key")))
                 .select("w.text_key", "w.copies", "w.meetings", "d.text"))
    blocks = F.ceil(F.col("m.size") / block).cast("int")
    dealt = (with_text.select("text_key", "copies", F.col("meetings.meeting").alias("all_meetings"), "text",
                              F.explode("meetings").alias("m"))
             .withColumn("own", F.pmod(F.xxhash64(F.lit("block"), "text_key"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select(F.col("m.meeting").alias("meeting"), F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "own", "text_key", "copies", "all_meetings", "text"))

    def compare(group: pa.Table) -> pa.Table:
        return linked_in_block(group, threshold, n)

    return dealt.groupBy("meeting", "low", "high").applyInArrow(compare, "text_key binary, links bigint, root binary")


def linked_in_block(group: pa.Table, threshold: float, n: int) -> pa.Table:
    """Compare the texts of a pair of blocks on their full n-gram sets.

    A pair that meets more than once is counted only in the first of its common meetings.
    """
    rows: dict[bytes, int] = {}
    for i, key in enumerate(group["text_key"].to_pylist()):
        rows.setdefault(key, i)
    group, keys = group.take(pa.array(rows.values())), list(rows)
    meeting, low, high = (group[c][0].as_py() for c in ("meeting", "low", "high"))
    shared, sizes = common_ngrams(group["text"].combine_chunks(), n)
    similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(similar, False)
    own = group["own"].to_numpy()
    if low != high:
        similar &= own[:, None] != own[None, :]
    earlier: dict[int, list[int]] = {}
    for i, found in enumerate(group["all_meetings"].to_pylist()):
        for other in found:
            if other < meeting:
                earlier.setdefault(other, []).append(i)
    counted = similar.copy()
    for met in earlier.values():
        if len(met) > 1:
            counted[np.ix_(met, met)] = False
    links = counted @ group["copies"].to_numpy().astype(np.float64)
    roots = np.arange(len(keys))
    order = np.array(sorted(roots, key=keys.__getitem__))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    linked = np.where(similar.any(axis=1))[0]
    while True:
        nearest = np.array([min(rank[i], rank[similar[i]].min()) for i in linked], dtype=np.int64)
        if (nearest == rank[linked]).all():
            break
        rank[linked] = nearest
    return pa.table({"text_key": pa.array([keys[i] for i in linked], pa.binary()),
                     "links": pa.array(links[linked].astype(np.int64)),
                     "root": pa.array([keys[order[rank[i]]] for i in linked], pa.binary())})


def common_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct n-grams each pair of texts shares, and how many each text has."""
    ngrams: Fingerprints = ngram_codes(word_codes(texts), n)
    order = np.lexsort((ngrams.owners(), ngrams.values))
    values, owners = ngrams.values[order], ngrams.owners()[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[fresh], owners[fresh]
    sizes = np.bincount(owners, minlength=len(texts)).astype(np.float64)
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype=int)
    several = np.bincount(column)[column] > 1 if len(values) else np.zeros(0, dtype=bool)
    column, owners = np.unique(column[several], return_inverse=True)[1], owners[several]
    shared = np.zeros((len(texts), len(texts)), dtype=np.float64)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(texts), COLUMNS), dtype=np.float32)
        has[owners[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    return shared, sizes


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class and number of links of every document of a table folder."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))


def one_per_class(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest ``doc_id``.

    Documents without a word or without a ``doc_id`` stay.  Rows that repeat both a ``doc_id`` and its text stay or go together; rows
    that share only the ``doc_id`` are judged each by its own text.
    """
    classes = classed_texts(docs, **options)
    first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("kept_key"))
    spare = classes.where(F.col("kept_key").isNotNull() & ~first).select("doc_id", "text_key").distinct()
    return docs.join(spare, (docs["doc_id"] == spare["doc_id"]) & (F.unhex(F.md5(docs["text"])) == spare["text_key"]), "left_anti")
