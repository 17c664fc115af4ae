"""Benchmark items hidden in documents: containment search with size-partitioned MinHash.

A short item and a long document have next to no Jaccard similarity, so both are
brought to one size first.  Items are partitioned by their number of word n-grams, up to
a power of two each, and documents are cut into overlapping passages twice as long as the
largest item of a partition; any item then lies whole in one passage.  Items and
passages of a partition are compared on single MinHash values, and a passage that
agrees with an item in one of them is verified on the full n-gram sets.

Tasks look MinHash values up in a bit table of fixed size first, so that only passages that may
hold an item leave the task that read them, however many items and documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.stored import stored
from tradelens.llm.words import Fingerprints, mixed, ngram_codes, permuted, pieces, word_codes

#: Bits of the table of item values that every task gets: 4 MB, whatever the number of items.
TABLE_BITS = 1 << 25


def values_needed(threshold: float, recall: float) -> int:
    """How many MinHash values find an item with probability ``recall``.

    The least similar case is an item just over half the partition's size, of which a share ``threshold``
    lies in a passage of twice that size.
    """
    least = threshold / (4 + 1 - threshold)
    return math.ceil(math.log(1 - recall) / math.log(1 - least))


def value_keys(least: np.ndarray, size: int, k: int) -> np.ndarray:
    """Keys of MinHash values that differ between partitions and between reorderings."""
    return mixed(least.astype(np.uint64) | np.uint64(k << 32) | np.uint64(size << 42))


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, recall: float = 0.999,
               n: int = 5) -> DataFrame:
    """Find documents with a passage that contains ``threshold`` or more of an item's word ``n``-grams.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  Returns one row per document and item found: ``doc_id``, ``item_id``, ``containment`` (the
    share of the item's distinct n-grams in the best passage) and ``text_key`` (a hash of
    the document's text).  Case counts for nothing.

    An item or text of fewer than ``n`` words counts as one n-gram, so such an item is found only in texts that
    equal it.  Null texts and texts without a word hold nothing and are found nowhere.  Repeated rows give
    one result.
    """
    count = values_needed(threshold, recall)
    listed = stored(items.select("item_id", F.lower("text").alias("text")).distinct()
                    .mapInArrow(lambda batches: _item_rows(batches, n, count),
                                f"item_id {items.schema['item_id'].dataType.simpleString()}, size bigint, "
                                "ngrams array<bigint>, keys array<bigint>"), "items")
    sizes = sorted(row.size for row in listed.select("size").distinct().collect())  # powers of two: 64 at most
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(listed.select(F.explode("keys").alias("key"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            yield from _likely_passages(part, n, count, sizes, table.value)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    likely = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("text"))
                    .mapInArrow(search, f"doc_id {id_type}, text_key bigint, keys array<bigint>, "
                                        "passage array<bigint>"), "likely_passages")
    matches = likely.select(F.explode("keys").alias("key"), "doc_id", "text_key", "passage")
    wanted = listed.select(F.explode("keys").alias("key"), "item_id", "ngrams")
    share = F.size(F.array_intersect("ngrams", "passage")) / F.size("ngrams")
    return (matches.join(wanted, "key").select("doc_id", "text_key", "item_id", share.alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "text_key", "item_id").agg(F.max("containment").alias("containment"))
            .select("doc_id", "item_id", "containment", "text_key"))


def _item_rows(batches: Iterator[pa.RecordBatch], n: int, count: int) -> Iterator[pa.RecordBatch]:
    """Each item's distinct n-grams, the size of its partition and its MinHash keys."""
    for part in pieces(batches):
        ngrams = ngram_codes(word_codes(part.column("text")), n)
        rows = []
        for i, item in enumerate(part.column("item_id")):
            own = np.unique(ngrams.values[ngrams.first[i]:ngrams.first[i + 1]])
            if len(own):
                size, short = 1 << (ngrams.first[i + 1] - ngrams.first[i] - 1).item().bit_length(), own >> np.uint64(32)
                keys = np.array([value_keys(permuted(short.astype(np.uint32), k).min(keepdims=True), size, k)[0]
                                 for k in range(count)])
                rows.append((item.as_py(), size, own.view(np.int64), keys.view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], part.schema.field("item_id").type), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.list_(pa.int64())), pa.array(columns[3], pa.list_(pa.int64()))],
            ["item_id", "size", "ngrams", "keys"])


def _bit_table(keys: DataFrame) -> np.ndarray:
    """One bit for each key; the table is gathered as 64-bit words, of which there are TABLE_BITS / 64 at most."""
    place = F.col("key").bitwiseAND(TABLE_BITS - 1)
    words = (keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, int(key & {63}))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
    table = np.zeros(TABLE_BITS // 64, dtype=np.int64)
    for row in words:
        table[row.word] = row.bits
    return table.view(np.uint64)


def _listed(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(TABLE_BITS - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def _likely_passages(part: pa.RecordBatch, n: int, count: int, sizes: list[int],
                     table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The passages that agree with some item in a MinHash value, with their n-grams."""
    ngrams: Fingerprints = ngram_codes(word_codes(part.column("text")), n)
    if not sizes or not len(ngrams.values):
        return
    short = (ngrams.values >> np.uint64(32)).astype(np.uint32)
    levels = []  # for each partition: where blocks of its size start, and of which text they are
    for size in sizes:
        blocks = -(-np.diff(ngrams.first) // size)
        owner = np.repeat(np.arange(part.num_rows), blocks)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        levels.append((size, ngrams.first[owner] + within * size, owner))
    found: dict[tuple[int, int], list[np.uint64]] = {}
    for k in range(count):
        least, starts = permuted(short, k), np.arange(len(short))
        for size, places, owner in levels:
            least = np.minimum.reduceat(least, np.searchsorted(starts, places))
            starts = places
            passage = least.copy()
            same = owner[1:] == owner[:-1]
            passage[:-1][same] = np.minimum(least[:-1], least[1:])[same]
            keys = value_keys(passage, size, k)
            for i in np.flatnonzero(_listed(keys, table)):
                found.setdefault((int(places[i]), size), []).append(keys[i])
    if found:
        spots = [(start, min(start + 2 * size, ngrams.first[np.searchsorted(ngrams.first, start, side="right")]))
                 for start, size in found]
        rows = pa.array([np.searchsorted(ngrams.first, start, side="right") - 1 for start, _ in spots])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(rows), part.column("text_key").take(rows),
             pa.array([np.array(keys).view(np.int64) for keys in found.values()], pa.list_(pa.int64())),
             pa.array([ngrams.values[a:b].view(np.int64) for a, b in spots], pa.list_(pa.int64()))],
            ["doc_id", "text_key", "keys", "passage"])


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items found in the documents of a table folder."""
    return find_items(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop every document that contains an item; documents with the same id and another text stay."""
    leaks = find_items(docs, items, **options).select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")
