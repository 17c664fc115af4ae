"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that the merges of a
vocabulary produce.  It starts as a single state that reads any sequence of base symbols.  Each
merge of ``left`` and ``right`` into ``token`` then adds a gadget: the state after ``left`` loses its
arc ``right``; every state with an arc ``left`` gets an arc ``token``; and the state after ``token``
is a copy of the one after ``right``.  The state after a token thus depends on that token alone, so
that gadgets need no more room than the merges.  Arcs are traced through the gadgets when
a word first needs them and kept in a transition table.

A word has one accepted path.  Its arc labels are the word's tokens, and decoding emits them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.words import BYTE_CODES, INVERSES, POWERS, STRETCH, mixed, pieces, text_bytes

#: Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED = 200_000
#: The transition table has room for two to this many arcs; an arc that was pushed out is traced again.
ARC_BITS = 20
#: Words of up to this many bytes are encoded together, longer ones on their own.
TOGETHER = 40


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if Latin-1 prints it, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeAutomaton:
    """Accepts a token sequence exactly if the merges, applied in order, give it for its symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        tokens = max(vocabulary.values()) + 1
        self.gadgets = 0
        #: The gadget that brought each token, and the parts that it merges; base symbols have none.
        self.step, self.left, self.right = np.zeros((3, tokens), dtype=np.int64)
        removed = {}
        for left, right in merges:
            self.add_gadget(removed, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.removed = np.array(sorted(removed), dtype=np.int64)
        self.removed_by = np.array([removed[arc] for arc in self.removed.tolist()], dtype=np.int64)
        #: The transition table: arcs by their hash, and whether the automaton has them.
        self.known = np.full(1 << ARC_BITS, -1, dtype=np.int64)
        self.there = np.zeros(1 << ARC_BITS, dtype=bool)

    def add_gadget(self, removed: dict[int, int], left: int, right: int, token: int) -> None:
        """Let the automaton read ``token`` in place of ``left`` and ``right``."""
        if self.step[token]:
            raise ValueError(f"two merges make token {token}")
        self.gadgets += 1
        removed[left << 32 | right] = self.gadgets
        self.step[token], self.left[token], self.right[token] = self.gadgets, left, right

    def has_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each token may follow the token that a state stands for."""
        arcs = states << 32 | tokens
        slots = mixed(arcs.view(np.uint64)) >> np.uint64(64 - ARC_BITS)
        new = np.flatnonzero(self.known[slots] != arcs)
        found = self.there[slots]
        if len(new):
            found[new] = self.traced(states[new], tokens[new])
            # Of several new arcs for one slot the last is kept, with its own answer.
            self.known[slots[new]] = arcs[new]
            kept = new[self.known[slots[new]] == arcs[new]]
            self.there[slots[kept]] = found[kept]
        return found

    def traced(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Go back through the gadgets to the arcs that these were copied from, unless a gadget removed one."""
        found, open_ = np.zeros(len(states), dtype=bool), np.arange(len(states))
        before = np.full(len(states), self.gadgets + 1)  # only gadgets below this one had been added
        while len(open_):
            arcs = states << 32 | tokens
            at = np.minimum(np.searchsorted(self.removed, arcs), len(self.removed) - 1)
            state_step, token_step = self.step[states], self.step[tokens]
            base = (state_step == 0) & (token_step == 0)
            gone = (self.removed[at] == arcs) & (self.removed_by[at] < before)
            found[open_[base & ~gone]] = True
            going = ~(gone | base)
            copied = state_step > token_step
            # An arc for a new token joined the arc for its left part after the gadget had removed its own.
            before = np.where(copied, state_step, token_step + 1)[going]
            states, tokens = (np.where(copied, self.right[states], states)[going],
                              np.where(copied, tokens, self.left[tokens])[going])
            open_ = open_[going]
        return found


class TokenTable:
    """Finds tokens by a fingerprint of the bytes that they spell."""

    def __init__(self, tokens: dict[bytes, int]):
        spelled = sorted(tokens, key=len)
        ends = np.cumsum([len(text) for text in spelled])
        data = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        keys = SpanCodes(data).of(np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(keys)
        self.keys, self.tokens = keys[order], np.array([tokens[text] for text in spelled])[order]
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of ``keys`` that belong to tokens, and those tokens."""
        places = np.flatnonzero(self.likely[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, keys[places]), len(self.keys) - 1)
        right = self.keys[at] == keys[places]
        return places[right], self.tokens[at[right]]


class SpanCodes:
    """Fingerprints of any byte ranges of at most STRETCH bytes of data."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * POWERS[:len(data)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * INVERSES[starts])


class WordTokenizer:
    """Encodes text as a tokenizer file for lower-case words with an end-of-word mark says."""

    def __init__(self, spec: str):
        content = json.loads(spec)
        vocabulary, mark = content["model"]["vocab"], content["model"]["end_of_word_suffix"]
        self.automaton = MergeAutomaton(vocabulary, content["model"]["merges"])
        byte_of = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
        spelled = {token: text.removesuffix(mark).translate(byte_of).encode("latin-1")
                   for text, token in vocabulary.items()}
        self.last = {spelled[token]: token for text, token in vocabulary.items() if text.endswith(mark)}
        self.inner = {spelled[token]: token for text, token in vocabulary.items() if not text.endswith(mark)}
        self.last_table, self.inner_table = TokenTable(self.last), TokenTable(self.inner)
        self.longest = max(map(len, spelled.values()))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern + r"|\n")
        self.labels = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for text, token in [*vocabulary.items(), *self.special.items()]:
            self.labels[token] = text
        self.encoded: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The tokens of whole UTF-8 texts as little-endian 32-bit integers; no token reaches across white space."""
        runs = [text.split() for text in texts]
        new = {run for text in runs for run in text}
        if len(self.encoded) > REMEMBERED:
            self.encoded.clear()
        new = [run for run in new if run not in self.encoded]
        self.encoded.update(zip(new, self.encode_runs(new), strict=True))
        return [b"".join(map(self.encoded.__getitem__, text)) for text in runs]

    def encode_runs(self, runs: list[bytes]) -> list[bytes]:
        """The tokens of runs without ASCII white space."""
        joined = b"\n".join(runs).decode()
        if self.special_parts and self.special_parts.search(joined):
            named = {run: self.encode_special(run) for run in runs if self.special_parts.search(run.decode())}
            others = [run for run in runs if run not in named]
            named.update(zip(others, self.encode_runs(others), strict=True))
            return [named[run] for run in runs]
        # Each character is lower-cased on its own: a capital sigma never becomes a final one.
        joined = unicodedata.normalize("NFC", joined).replace("\u03a3", "\u03c3").lower()
        found = self.words.findall(joined)
        tokens = self.encode_words({word for word in found if word != "\n"})
        tokens["\n"] = None
        encoded, own = [], []
        for ids in map(tokens.__getitem__, found):
            if ids is None:
                encoded.append(b"".join(own))
                own = []
            else:
                own.append(ids)
        return [*encoded, b"".join(own)] if runs else []

    def encode_special(self, run: bytes) -> bytes:
        """The tokens of a run that names special tokens."""
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special
                        else self.encode_runs([part.encode()])[0] for part in self.special_parts.split(run.decode()))

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The tokens of each word."""
        tokens, group, size = {}, [], 0
        for word, spelled in sorted(((word, word.encode()) for word in words), key=lambda pair: -len(pair[1])):
            if len(spelled) > TOGETHER:
                path = self.path_of_word(spelled)
                tokens[word] = struct.pack(f"<{len(path)}I", *path)
                continue
            if size + len(spelled) > STRETCH:
                tokens.update(self.paths_of_words(group))
                group, size = [], 0
            group.append((word, spelled))
            size += len(spelled)
        tokens.update(self.paths_of_words(group))
        return tokens

    def paths_of_words(self, group: list[tuple[str, bytes]]) -> dict[str, bytes]:
        """The labels of the accepted path of each word, for words in order of falling length.

        At most one path leads to each place in a word, so it is enough to know its last token.
        """
        if not group:
            return {}
        lengths = np.array([len(spelled) for _, spelled in group])
        starts = np.cumsum(lengths) - lengths
        codes = SpanCodes(np.frombuffer(b"".join(spelled for _, spelled in group), dtype=np.uint8))
        last = np.full((lengths[0] + 1, len(group)), -1, dtype=np.int64)
        sizes = np.zeros(last.shape, dtype=np.int64)
        for stop in range(1, lengths[0] + 1):
            ending, reaching = np.searchsorted(-lengths, [-stop, 1 - stop]) if stop > 1 else \
                (np.searchsorted(-lengths, -1), len(group))
            for table, low, high in ((self.inner_table, 0, ending), (self.last_table, ending, reaching)):
                for size in range(1, min(stop, self.longest) + 1) if low < high else ():
                    ends = starts[low:high] + stop
                    places, tokens = table.find(codes.of(ends - size, ends))
                    places += low
                    if size < stop:
                        states = last[stop - size, places]
                        real = np.flatnonzero(states >= 0)
                        real = real[self.automaton.has_arcs(states[real], tokens[real])]
                        places, tokens = places[real], tokens[real]
                    last[stop, places], sizes[stop, places] = tokens, size
        paths = np.zeros((len(group), lengths[0]), dtype="<u4")
        count, at, going = np.zeros(len(group), dtype=np.int64), lengths.copy(), np.arange(len(group))
        while len(going):
            count[going] += 1
            paths[going, lengths[0] - count[going]] = last[at[going], going]
            at[going] -= sizes[at[going], going]
            going = going[at[going] > 0]
        whole, width = paths.tobytes(), 4 * int(lengths[0])
        return {word: whole[(row + 1) * width - 4 * n:(row + 1) * width]
                for row, ((word, _), n) in enumerate(zip(group, count.tolist(), strict=True))}

    def path_of_word(self, word: bytes) -> list[int]:
        """The labels of the accepted path of one long word, tried with long labels first."""
        end, at, dead, path, places = len(word), 0, set(), [], []
        stop = min(end, self.longest)
        while at < end:
            while stop > at:
                token = (self.last if stop == end else self.inner).get(word[at:stop])
                if token is not None and stop not in dead and (
                        not path or self.automaton.has_arcs(np.array(path[-1:]), np.array([token]))[0]):
                    break
                stop -= 1
            if stop > at:
                path.append(token)
                places.append(at)
                at, stop = stop, min(end, stop + self.longest)
            else:
                dead.add(at)
                path.pop()
                at, stop = places.pop(), at - 1
        return path

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(spec: str) -> WordTokenizer:
    """The tokenizer of a file's content, compiled once in each Python worker."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(spec)
    return _tokenizers[key]


def vocabulary_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row: the tokens of its whole text, 4 bytes each, lowest byte first.

    ``vocabulary`` is the path of a tokenizer file that the driver can read.  With ``decoded``, the text that the
    tokens spell is returned as well.  A null or blank text has no tokens.  Columns besides ``doc_id`` and
    ``text`` are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for part in pieces(batches):
            data, offsets = text_bytes(part.column("text"))
            whole = data.tobytes()
            ids = tokenizer.encode([whole[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(map(tokenizer.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary" + ", decoded string" * decoded
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded``, the text that the tokens of each row spell; null ids spell nothing."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [tokenizer.decode(ids or b"") for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, decoded string")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """For each document of a table folder: token count and hashes of its tokens and of the decoded text."""
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary_file(), decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
