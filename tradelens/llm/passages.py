"""Repeated passages across documents, found by sliding spans of sentences.

Texts are cut into sentences, and long sentences into pieces at places that their words decide, so that equal passages
are cut alike wherever they stand.  From every cut a span runs forward, and another one back, until it has enough
words.  The spans of all documents are grouped by a 64-bit hash of their words; where a span occurs again, all of it is
removed, except in the first document and there in the first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.words import BASE, mixed, pieces, range_codes, text_bytes, word_places

FULL_STOPS = np.isin(np.arange(256), [ord("."), ord("!"), ord("?")])
#: Among so many words in a row there is a cut.  A passage of twice as many words and those of a span has a whole span.
LONGEST = 15
INVERSE = pow(BASE, -1, 2**64)


@dataclass
class Sentences:
    """The sentences of all texts in a row; those of text ``i`` start at ``first[i]``."""

    codes: np.ndarray  # a fingerprint of every word
    edges: np.ndarray  # the first word of each sentence, and the number of words
    starts: np.ndarray  # where in the text's bytes a sentence starts
    first: np.ndarray


def sentences(texts: pa.Array) -> Sentences:
    """Cut texts after words that end in a full stop, exclamation or question mark, and at line breaks.

    Of every ``LONGEST`` words in a row without such a place, the one with the least fingerprint gets a cut after it.
    """
    data, offsets = text_bytes(texts)
    places = word_places(data, offsets)
    count = len(places.starts)
    codes = range_codes(data, places.starts, places.ends)
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    opens = np.ones(count + 1, dtype=bool)
    opens[1:-1] = FULL_STOPS[data[places.ends[:-1] - 1]] | (breaks[places.starts[1:]] > breaks[places.ends[:-1]])
    opens[places.first] = True
    sentence = np.cumsum(opens[:-1])
    runs = np.flatnonzero(sentence[:max(count - LONGEST + 1, 0)] == sentence[LONGEST - 1:])
    least = runs
    for k in range(1, LONGEST):
        least = np.where(codes[runs + k] <= codes[least], runs + k, least)
    opens[least + 1] = True
    edges = np.flatnonzero(opens)
    first = np.searchsorted(edges, places.first)
    return Sentences(codes, edges, places.starts[edges[:-1]] - np.repeat(offsets[:-1], np.diff(first)), first)


def spans(texts: pa.Array, least_words: int, found: Sentences | None = None) -> tuple[np.ndarray, ...]:
    """Every span: its hash, its text, its first sentence in it, its number of sentences, and whether it recurs there.

    A text with too few words for a span is one as a whole.
    """
    found = found or sentences(texts)
    edges, first = found.edges, found.first
    every = np.arange(len(edges) - 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    ahead = np.searchsorted(edges, edges[:-1] + least_words)
    back = np.searchsorted(edges, edges[1:] - least_words, side="right") - 1
    onward = ahead <= first[owner + 1]
    backward = (back >= first[owner]) & (ahead[back] != every + 1)
    words = np.diff(edges[first])
    short = np.flatnonzero((words > 0) & (words < least_words))
    start = np.concatenate([every[onward], back[backward], first[short]])
    stop = np.concatenate([ahead[onward], every[backward] + 1, first[short + 1]])
    owner = owner[start]
    low, high = edges[start], edges[stop]
    sums = np.zeros(len(found.codes) + 1, dtype=np.uint64)
    np.cumsum(found.codes * np.cumprod(np.full(len(found.codes), BASE, dtype=np.uint64)), out=sums[1:])
    codes = mixed((sums[high] - sums[low]) * np.cumprod(np.full(len(sums), INVERSE, dtype=np.uint64))[low])
    order = np.lexsort((start, codes, owner))
    again = np.zeros(len(start), dtype=bool)
    again[order[1:]] = (codes[order[1:]] == codes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return codes, owner, start - first[owner], stop - start, again


def without_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Remove sentences that lie in a span which an earlier document, or the same one earlier on, has as well.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per document: ``doc_id``,
    ``text`` without the repeated sentences, ``n_sentences`` before and ``n_removed``.  Both numbers count each piece of
    a long sentence.

    The first document is the one with the smallest ``doc_id``.  Rows without a ``doc_id`` come after all others
    and keep what only they have in common; rows that repeat a ``doc_id`` keep what they share.  A null
    text stays null.  A copy of an earlier document loses all sentences and keeps its row.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            codes, owner, _, _, again = spans(part.column("text"), least_words)
            owner = pa.array(owner[~again])
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[~again].view(np.int64)), part.column("doc_id").take(owner), part.column("text_key").take(owner)],
                ["span", "doc_id", "text_key"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Whether a span goes depends on the doc_id alone; the text's hash only keeps rows without one from being one group.
    keyed = docs.select("doc_id", F.when(F.col("doc_id").isNull(), F.hash("text")).alias("text_key"), "text")
    every = keyed.mapInArrow(cut, f"span bigint, doc_id {id_type}, text_key int")
    repeated = every.groupBy("span").agg(F.count("*").alias("times"), F.min("doc_id").alias("first_id")) \
        .where("times > 1").select("span", "first_id")
    later = F.coalesce(F.col("doc_id") > F.col("first_id"), F.col("first_id").isNotNull())
    covered = (every.join(repeated, "span").where(later).groupBy("doc_id", "text_key")
               .agg(F.collect_set("span").alias("covered")))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col("d.text_key").eqNullSafe(F.col("c.text_key"))
    marked = keyed.alias("d").join(covered.alias("c"), same, "left").select("d.doc_id", "d.text", "c.covered")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            yield _uncovered(part, least_words)

    return marked.mapInArrow(remove, f"doc_id {id_type}, text string, n_sentences bigint, n_removed bigint")


def _uncovered(part: pa.RecordBatch, least_words: int) -> pa.RecordBatch:
    """Each text without its covered spans and those that it has earlier on."""
    found = sentences(part.column("text"))
    codes, owner, start, length, gone = spans(part.column("text"), least_words, found)
    covered = part.column("covered")
    listed = covered.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    holder = np.repeat(np.arange(len(part)), covered.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    gone |= np.isin(_in_text(codes, owner), _in_text(listed, holder))
    start = found.first[owner[gone]] + start[gone]
    change = np.bincount(start, minlength=len(found.edges)) - np.bincount(start + length[gone], minlength=len(found.edges))
    removed = np.cumsum(change)[:-1] > 0
    total = np.concatenate([[0], np.cumsum(removed)])[found.first]
    texts = part.column("text").to_pylist()
    for i in np.flatnonzero(np.diff(total)):
        data, own = texts[i].encode(), slice(found.first[i], found.first[i + 1])
        edges = np.append(found.starts[own], len(data))
        texts[i] = b"".join(data[edges[k]:edges[k + 1]] for k in np.flatnonzero(~removed[own])).decode()
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(found.first)), pa.array(np.diff(total))],
        ["doc_id", "text", "n_sentences", "n_removed"])


def _in_text(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of spans that differ from text to text."""
    return mixed(codes + mixed(owner.astype(np.uint64) + np.uint64(1)))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of a table folder without the passages that an earlier one has."""
    return without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
