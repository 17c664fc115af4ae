"""SentencePiece encoding and decoding with a table of distinct marked words.

A SentencePiece model writes each space as a marker before the word that follows it.  In most models no piece
reaches from a word into the next marker, so every marked word is segmented on its own.  Each Python
worker then segments a word only when it first meets it, keeps its ids in a table, and puts the ids of a text together by
looking up its words in order.  With a model whose pieces do cross markers, or that changes texts before it
splits them, whole texts take the place of words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tradelens.llm.words import pieces

MARK = "▁"
MARKED = re.compile(f"{MARK}+[^{MARK}]*")
#: Bytes of words and ids that a worker's table holds before it starts afresh.
TABLE_BYTES = 64 << 20


def marked_words(text: str) -> list[str]:
    """The words of a text in order, each with its markers but for the first; joined by single ones they give the text."""
    if not text:
        return []
    if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
        return [run[1:] for run in MARKED.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


def words_stand_alone(model: bytes) -> bool:
    """Whether the model segments each marked word of a text as if it stood alone."""
    content = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = content.normalizer_spec
    as_given = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
    marked = rules.add_dummy_prefix and rules.escape_whitespaces and not content.trainer_spec.treat_whitespace_as_suffix
    return as_given and marked and not any(MARK in entry.piece.lstrip(MARK) for entry in content.pieces)


class WordTable:
    """The ids of the distinct marked words met so far."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.split = marked_words if words_stand_alone(model) else lambda text: [text] if text else []
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.ids: dict[str, bytes] = {}
        self.size = 0

    def segment(self, words: list[str]) -> None:
        """Add the ids of new words."""
        found = self.model.encode(words, num_threads=1)
        for word, ids in zip(words, found, strict=True):
            # A marker with nothing after it, as a text's last space gives, is a piece of its own.
            self.ids[word] = np.array(ids or [self.model.piece_to_id(MARK)], "<u4").tobytes()
            self.size += 4 * len(word) + len(self.ids[word])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as little-endian 32-bit integers, begin and end ids included."""
        split = list(map(self.split, texts))
        if self.size > TABLE_BYTES:
            self.ids, self.size = {}, 0
        self.segment([word for word in set(chain.from_iterable(split)) if word not in self.ids])
        return [b"".join((self.begin, *map(self.ids.__getitem__, words), self.end)) for words in split]

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


_tables: dict[bytes, WordTable] = {}


def _table(model: bytes) -> WordTable:
    """The table of a model, which lasts as long as the Python worker."""
    key = hashlib.sha256(model).digest()
    if key not in _tables:
        _tables.clear()
        _tables[key] = WordTable(model)
    return _tables[key]


def model_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row: the ids of its whole text, 4 bytes each, lowest byte first.

    ``model`` is the path of a SentencePiece model that the driver can read.  With ``decoded``, the text that the ids
    spell is returned as well.  Begin and end ids are included, and a null or empty text has no others.  Repeated rows
    are encoded like any other; columns besides ``doc_id`` and ``text`` are ignored.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(content.value)
        for part in pieces(batches):
            ids = table.encode(part.column("text").fill_null("").to_pylist())
            columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(map(table.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary" + ", decoded string" * decoded
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """For each document of a table folder: id count and hashes of its ids and of the decoded text."""
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), model_file(), decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
