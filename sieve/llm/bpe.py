"""Byte-level BPE encoding and decoding of whole corpora.

Spark splits texts into words; each task keeps its distinct words in a table, encodes
each of them once and puts the ids back by position. Decoding looks every id up in the
table of pieces. Nothing is shuffled, so the work grows in proportion to the text and a
lost task is simply run again. Token ids travel as packed little-endian unsigned 32-bit
integers, the layout that training loaders map into memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from sieve.llm.words import encoded_documents, words_of

#: How the vocabulary's byte-level pre-tokenizer splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words encoded in one call, and documents that share a table of distinct words.
BLOCK_WORDS, PART_ROWS = 20_000, 1500


def byte_symbols() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The pieces and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(symbols[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
                      if piece not in self.special}
        names = {i: piece for piece, i in self.ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self.pieces = [names.get(i, b"") for i in range(max(names) + 1)]


def word_encoder(vocabulary: Vocabulary):
    """Encodes lists of words.

    The words are encoded as one text: each starts with white space, where the
    tokenizer cuts anyway. Piece lengths tell where each word's ids end. Words that
    start without white space (a text's first) go one by one.
    """
    import tiktoken

    engine = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks,
                               special_tokens=vocabulary.special)
    sizes = np.array([len(p) for p in vocabulary.pieces], np.int64)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joined = np.fromiter((w[:1] in " \t\n\r" and (w[-1:].isalnum() or "!" <= w[-1:] <= "~") for w in words),
                             bool, len(words))
        lengths = np.zeros(len(words), np.int64)
        order, found = [], []
        inner = np.flatnonzero(joined)
        for block in np.array_split(inner, len(inner) // BLOCK_WORDS + 1) if len(inner) else []:
            own = [words[i] for i in block]
            ids = np.array(engine.encode("".join(own), allowed_special="all"), np.uint32)
            ends = np.cumsum([len(w.encode()) for w in own])
            lengths[block] = np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends) + 1, prepend=0)
            order.append(block)
            found.append(ids)
        for i in np.flatnonzero(~joined):
            found.append(np.array(engine.encode(words[i], allowed_special="all"), np.uint32))
            order.append([i])
            lengths[i] = len(found[-1])
        starts = np.zeros(len(words), np.int64)
        if order:
            at = np.concatenate(order)
            starts[at] = np.cumsum(lengths[at]) - lengths[at]
        return np.concatenate([np.empty(0, np.uint32), *found]), starts, lengths

    return encode


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into smaller ones; what a part has used goes back to the system after it."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)
            pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: the id column, ``n_tokens`` and the packed ``ids``.

    Strings of special tokens inside a text become those tokens, as the tokenizers
    library has it. A null or empty text has no ids. Rows are kept one for one, so
    repeated rows and null ids give rows of their own; other columns are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("n_tokens", LongType()),
                         StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(Vocabulary(spec.value))
        for part in parts(batches):
            ids = [x.tobytes() for x in encoded_documents(part.column(1), encoder)]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), counts, pa.array(ids, pa.binary())],
                                             names=[id_col, "n_tokens", "ids"])

    return docs.select(F.col(id_col), words_of(F.col(text_col)).alias("words")).mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the decoded text of packed ids, special tokens included.

    Each id is joined to its piece by position in the table of pieces, whose size is
    that of the vocabulary. Byte sequences that are not UTF-8 decode to U+FFFD; null
    ids give an empty text. An existing column named ``text_col`` is replaced.
    """
    spark = tokens.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    kept = [c for c in tokens.columns if c != text_col]
    schema = StructType([tokens.schema[c] for c in kept] + [StructField(text_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(Vocabulary(spec.value).pieces, pa.binary())
        for part in parts(batches):
            packed = [x or b"" for x in part.column(kept.index(ids_col)).to_pylist()]
            found = pieces.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
            ends = np.cumsum([0] + [len(x) // 4 for x in packed])
            at = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)[ends] if len(found) else ends
            data = memoryview(found.buffers()[2] or b"") if len(found) else b""
            texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(kept))), pa.array(texts, pa.string())],
                                             names=[*kept, text_col])

    return tokens.select(*kept).mapInArrow(run, schema)
