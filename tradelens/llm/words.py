"""Word and word n-gram fingerprints of Arrow text columns, computed on whole arrays.

A word is a run of bytes other than ASCII white space.  Every word gets a 64-bit
fingerprint, and so does every run of ``n`` consecutive words; fingerprints depend
on nothing but the words, so they agree across tasks and runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, which bounds the memory of a task besides its longest text.
PIECE_BYTES = 2 << 20
#: Words are fingerprinted over stretches of this many bytes; the power tables have this length.
STRETCH = 1 << 18

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_seeded = np.random.Generator(np.random.PCG64(20240101))
BYTE_CODES = _seeded.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_CODES = _seeded.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    steps = np.full(STRETCH + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 2**64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most PIECE_BYTES of text, or of a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Fingerprints:
    """Fingerprints of all texts in a row; those of text ``i`` are ``values[first[i]:first[i + 1]]``."""

    values: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each fingerprint belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@dataclass
class WordPlaces:
    """Byte ranges of all words; those of text ``i`` start at ``first[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_places(data: np.ndarray, offsets: np.ndarray) -> WordPlaces:
    """Where the words of each text lie in ``data``."""
    inside = ~SEPARATOR[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return WordPlaces(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def range_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of each byte range; ranges are in order and do not overlap."""
    codes = np.zeros(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = int(np.searchsorted(ends, low + STRETCH, side="right"))
        if stop <= at:  # one word longer than a stretch
            codes[at] = int.from_bytes(hashlib.blake2b(data[low:ends[at]].tobytes(), digest_size=8).digest(), "little")
            at += 1
            continue
        terms = BYTE_CODES[data[low:ends[stop - 1]]]
        terms *= POWERS[:len(terms)]
        sums = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        first = starts[at:stop] - low
        codes[at:stop] = (sums[ends[at:stop] - low] - sums[first]) * INVERSES[first]
        at = stop
    return mixed(codes)


def word_codes(texts: pa.Array) -> Fingerprints:
    """A fingerprint of every word of every text."""
    data, offsets = text_bytes(texts)
    places = word_places(data, offsets)
    return Fingerprints(range_codes(data, places.starts, places.ends), places.first)


def ngram_codes(words: Fingerprints, n: int) -> Fingerprints:
    """A fingerprint of every run of ``n`` words; a text of one to ``n - 1`` words gives one run of them all."""
    total, counts = len(words.values), np.diff(words.first)
    runs = np.zeros(total, dtype=np.uint64)
    for k in range(min(n, total)):
        runs[:total - k] += words.values[k:] * PLACE_CODES[k]
    short = np.flatnonzero((counts > 0) & (counts < n))
    for text in short:
        own = words.values[words.first[text]:words.first[text + 1]]
        runs[words.first[text]] = (own * PLACE_CODES[:len(own)]).sum(dtype=np.uint64)
    kept = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(kept)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], kept)
    return Fingerprints(mixed(runs[np.repeat(words.first[:-1], kept) + within]), first)


def permuted(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th of a family of reorderings of 32-bit fingerprints."""
    add, times = PERMUTATIONS[k]
    return (values ^ add) * times


PERMUTATIONS = _seeded.integers(0, 2**32, (512, 2), dtype=np.uint32)
PERMUTATIONS[:, 1] |= np.uint32(1)


def least_codes(ngrams: Fingerprints, count: int) -> np.ndarray:
    """MinHash signatures: a row for each of ``count`` reorderings, a column for each text with an n-gram."""
    starts = ngrams.first[:-1][np.diff(ngrams.first) > 0]
    short = (ngrams.values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(permuted(short, k), starts) for k in range(count)]) if len(starts) \
        else np.zeros((count, 0), dtype=np.uint32)
