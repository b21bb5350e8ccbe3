"""Token-id files from which single documents can be read.

A file holds one zstandard frame for each document, with its token ids as little-endian
unsigned 32-bit integers, then a frame with the documents' ids (an Arrow stream), then a
seek table in the published seekable format: a skippable frame that lists every frame's
compressed size, size and checksum (the low 32 bits of its content's XXH64). Any
zstandard tool can decompress the whole file; a reader of some documents decompresses
only their frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

#: Numbers of the seekable format: of a skippable frame, and at the end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Set in the seek table's descriptor where entries hold checksums.
WITH_CHECKSUMS = 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


def address(path: str) -> str:
    """The path as Arrow names it: local ones with their scheme, Hadoop's s3a and s3n as s3."""
    scheme, colon, rest = path.partition("://")
    if not colon:
        return path if ":" in path.split("/")[0] else f"file://{path}"
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(address(path))


def _checksum(data: bytes) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file, document by document."""

    def __init__(self, path: str, id_type: pa.DataType):
        import zstandard

        fs, self.name = _open(path)
        fs.create_dir(self.name.rpartition("/")[0])
        self.out = fs.open_output_stream(self.name, compression=None)
        self.zip, self.entries, self.ids, self.id_type = zstandard.ZstdCompressor(level=3), [], [], id_type

    def add(self, data: bytes) -> None:
        frame = self.zip.compress(data)
        self.entries.append((len(frame), len(data), _checksum(data)))
        self.out.write(frame)

    def close(self) -> None:
        """Add the documents' ids and the seek table."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("id", self.id_type)])) as stream:
            stream.write(pa.record_batch([pa.array(self.ids, self.id_type)], names=["id"]))
        self.add(sink.getvalue().to_pybytes())
        table = b"".join(ENTRY.pack(*e) for e in self.entries)
        table += FOOTER.pack(len(self.entries), WITH_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class FrameReader:
    """Reads documents of one file by their position in it."""

    def __init__(self, path: str):
        import zstandard

        fs, name = _open(path)
        self.file, self.zip = fs.open_input_file(name), zstandard.ZstdDecompressor()
        size = self.file.size()
        self.file.seek(size - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(self.file.read(FOOTER.size))
        if magic != SEEKABLE or flags != WITH_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(size - FOOTER.size - frames * ENTRY.size)
        self.entries = np.frombuffer(self.file.read(frames * ENTRY.size), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(self.entries[:, 0]) - self.entries[:, 0]
        self.lengths = self.entries[:-1, 1] // 4
        self.ids = pa.ipc.open_stream(self.frame(frames - 1)).read_all().column(0).combine_chunks()

    def frame(self, position: int) -> bytes:
        compressed, size, checksum = map(int, self.entries[position])
        self.file.seek(int(self.starts[position]))
        data = self.zip.decompress(self.file.read(compressed), max_output_size=size)
        if len(data) != size or _checksum(data) != checksum:
            raise ValueError(f"frame {position} is damaged")
        return data

    def read(self, positions: Iterable[int]) -> Iterator[np.ndarray]:
        """The token ids of some documents; only their frames are decompressed."""
        for position in positions:
            yield np.frombuffer(self.frame(position), "<u4")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, files: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids in ascending id order, one file per partition.

    ``folder`` must be shared by all executors; ``end_id`` ends each document. Returns
    the manifest, one row per file: ``path``, ``documents``, ``tokens`` and ``start``,
    the number of token ids in the files before it. Files that a failed or repeated task
    left behind are not in the manifest. Null texts count as empty; null ids come first;
    rows that share an id stay next to each other in no fixed order.
    """
    from sieve.llm.wordpiece_ids import word_encoder
    from sieve.llm.words import bare_words_of, encoded_documents
    from sieve.session import cut_lineage

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    schema = StructType([StructField("path", StringType()), StructField("first", docs.schema[id_col].dataType),
                         StructField("documents", LongType()), StructField("tokens", LongType())])
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranged = rows.repartitionByRange(files, "id") if files else rows.repartitionByRange("id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder, tokens = None, word_encoder(spec.value), 0
        for batch in batches:
            writer = writer or FrameWriter(path := f"{folder}/{uuid.uuid4().hex}.ids.zst", batch.schema.field(0).type)
            for ids in encoded_documents(batch.column(1), encoder):
                writer.add(np.append(ids, np.uint32(end_id)).astype("<u4").tobytes())
                tokens += len(ids) + 1
            writer.ids += batch.column(0).to_pylist()
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array(writer.ids[:1], writer.id_type),
                                              pa.array([len(writer.ids)]), pa.array([tokens])],
                                             names=["path", "first", "documents", "tokens"])

    written = cut_lineage(spark, ranged.sortWithinPartitions("id").select("id", bare_words_of(F.col("text")).alias("words"))
                          .mapInArrow(run, schema), "token-files")
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", "documents", "tokens",
                          F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "first")


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """All documents of written files: the id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    schema = StructType([StructField(id_col, manifest.schema["first"].dataType), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                reader = FrameReader(path)
                starts = start + np.cumsum(reader.lengths) - reader.lengths
                for a in range(0, len(reader.ids), 1000):
                    own = slice(a, a + 1000)
                    ids = [x.tobytes() for x in reader.read(range(len(reader.ids))[own])]
                    yield pa.RecordBatch.from_arrays([reader.ids[own], pa.array(starts[own]), pa.array(reader.lengths[own]),
                                                      pa.array(ids, pa.binary())], names=schema.names)

    # A number of partitions keeps Spark from joining these few small rows in one task.
    return manifest.select("path", "start").repartition(max(1, manifest.count()), "path").mapInArrow(run, schema)
