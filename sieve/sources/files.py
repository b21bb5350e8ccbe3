"""Reading and writing cell and finding tables as files.

Cells and findings have fixed schemas, so every reader here passes the
schema instead of inferring one: inference would turn ``row`` into a double
or drop leading zeros of numbers kept as text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = (
    "id string, source_path string, source_type string, container string, row bigint, col int, "
    "header string, bbox array<double>, text string"
)
FINDING_SCHEMA = (
    "id string, pii_type string, source_path string, source_type string, container string, row bigint, "
    "col int, header string, bbox array<double>, text string"
)
FINDING_COLUMNS = ["id", "pii_type", "source_path", "source_type", "container", "row", "col", "header", "bbox",
                   "text"]

# Extensions read_table understands, and the reader each one uses.
TABLE_FORMATS = {".csv": "csv", ".json": "json", ".jsonl": "jsonl"}
DOCUMENT_GLOB = "*.{[xX][lL][sS][xX],[pP][dD][fF]}"


def read_jsonl(spark: SparkSession, path: str, schema: str = CELL_SCHEMA) -> DataFrame:
    """JSON-lines files with a fixed schema; blank lines give no row."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """UTF-8 JSON lines with every key present (nulls written as null) and non-ASCII kept as is."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


# Null marker for reading: an empty field is null, a quoted empty field ("") stays an empty string.
_READ_NULL = "\u0000"


def _csv_options(io, reading: bool = False):
    """Header line, doubled quotes, UTF-8, and edge spaces kept (Spark trims them by default)."""
    io = (io.option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    return io.option("nullValue", _READ_NULL) if reading else io


def write_findings_csv(findings: DataFrame, path: str) -> None:
    """CSV with a header, the fixed finding column order and bbox as JSON text.

    Quotes inside fields are doubled; null is an empty field.
    """
    out = findings.select(*[F.to_json("bbox").alias("bbox") if c == "bbox" else F.col(c).cast("string")
                            for c in FINDING_COLUMNS])
    _csv_options(out.write.mode("errorifexists")).csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files with a header, every column read as text; fields may span lines."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return _csv_options(spark.read.schema(schema), reading=True).option("multiLine", True).csv(path)


def read_findings_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Cells or findings written as CSV, typed back: row and col as integers, bbox parsed from its JSON text.

    A value that does not parse (say, a row of ``1.5``) becomes null instead of failing the read.
    """
    cols = columns or FINDING_COLUMNS
    raw = read_csv_strings(spark, path, cols)
    typed = {
        "row": F.col("row").try_cast("bigint"),
        "col": F.col("col").try_cast("int"),
        "bbox": F.from_json(F.col("bbox"), "array<double>"),
    }
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in cols])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line and UTF-8 text; every value in its text form."""
    out = df.select(*[F.col(c).cast("string") for c in df.columns])
    _csv_options(out.write.mode("errorifexists")).csv(path)


def discover_files(spark: SparkSession, roots: list[str], recursive: bool = True,
                   pattern: str = DOCUMENT_GLOB) -> DataFrame:
    """Workbook and PDF files under ``roots`` (any letter case of the extension), without reading them.

    Missing roots are skipped. Returns (path, kind, length, modification_time).
    """
    from sieve.session import exists
    found = [r for r in roots if exists(spark, r)]
    if not found:
        return spark.createDataFrame([], "path string, kind string, length bigint, modification_time timestamp")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
             .option("pathGlobFilter", pattern).load(found).select("path", "length", "modificationTime"))
    kind = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    return files.select("path", kind.alias("kind"), "length",
                        F.col("modificationTime").alias("modification_time")).where(kind.isin("xlsx", "pdf"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV, JSON (one document) or JSON-lines file read by its extension.

    CSV columns are read as text, never inferred. Any other extension is an
    error, XLSX too: workbooks reach this library as extracted cells.
    """
    ext = os.path.splitext(path)[1].lower()
    if ext not in TABLE_FORMATS:
        raise ValueError(f"unsupported file type {ext!r}: {path}")
    kind = TABLE_FORMATS[ext]
    if kind == "csv":
        return _csv_options(spark.read, reading=True).option("inferSchema", False).option("multiLine", True).csv(path)
    if kind == "json":
        return spark.read.option("multiLine", True).json(path)
    return spark.read.json(path)
