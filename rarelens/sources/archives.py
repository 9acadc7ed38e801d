"""Read ZIP archives on the executors.

Each archive is a row with its bytes in ``content``; the other columns are its keys. An archive is readable if it is a
complete ZIP file and every member decompresses with a valid checksum. This is verified before any rows are emitted,
so extraction is all-or-nothing per archive. Members are decompressed in chunks and never have to fit in memory.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import itertools
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarelens.functions.csv_text import text_lines
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.sources.csv_files import header_rejection_reason
from rarelens.sources.files import UNREAD, get_file_key_columns, unread_reason
from rarelens.sources.versions import overwrite_table

UNREADABLE_ARCHIVE = "unreadable archive"

CHUNK_BYTES = 64 * 1024
CHUNKS_PER_BATCH = 256

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Unpacker = Callable[[zipfile.ZipFile], Iterator[dict]]


def check_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive, with an ``error`` that is null if the archive is readable."""
    return _unpack_archives(archives_df, _yield_placeholder_row, StructType())


def read_archive_lines(
    archives_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the lines of every ``member`` with a .csv extension, in the format `parse_lines` expects.

    Each archive also has one row with a null ``member``, whose ``refusal`` is set if the archive is unreadable.
    Nested archives are not extracted.
    """
    key_columns = get_file_key_columns(archives_df)
    chunks_df = _unpack_archives(
        archives_df,
        _iter_csv_chunks,
        StructType.fromDDL("member string, header string, text string"),
    )
    rejection_reason = F.when(F.col("member").isNull(), F.col("error")).otherwise(
        header_rejection_reason(F.col("header"), contract)
    )
    leading_lines = F.expr(
        "if(refusal is null or header is null, array(string(null)), array(null, header))"
    )
    lines = F.coalesce(text_lines(F.col("text")), leading_lines)
    return chunks_df.withColumn("refusal", rejection_reason).select(
        *key_columns, "member", "refusal", F.explode(lines).alias("line")
    )


def extract_archives(archives_df: DataFrame, target: str) -> DataFrame:
    """Write the members of all readable archives to ``target``, and list them with their ``size`` and ``sha256``.

    Bytes are stored as table rows keyed by archive, ``member``, ``member_no`` and ``piece_no``. Member names are never
    used as paths, which prevents path traversal and stops members with duplicate names from overwriting each other.
    An unreadable archive is listed once, with ``ok`` false and an ``error``.
    """
    schema_ddl = "member string, member_no int, size bigint, sha256 string, piece_no int, piece binary"
    chunks_df = overwrite_table(
        _unpack_archives(
            archives_df, _iter_member_chunks, StructType.fromDDL(schema_ddl)
        ),
        target,
    )
    return chunks_df.where("piece_no = 0 or error is not null").selectExpr(
        *get_file_key_columns(archives_df),
        "member",
        "size",
        "sha256",
        "error is null as ok",
        "error",
    )


def _unpack_archives(
    archives_df: DataFrame, unpacker: Unpacker, unpacker_schema: StructType
) -> DataFrame:
    """Return each archive's key columns with the rows from ``unpacker``, or with one ``error`` row if unreadable."""
    value_schema = StructType([*unpacker_schema, *StructType.fromDDL("error string")])
    arrow_schema = to_arrow_schema(value_schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, unread_reasons = (
                batch.drop_columns(["content", UNREAD]),
                batch[UNREAD].to_pylist(),
            )
            indexed_rows = (
                (index, row)
                for index, content in enumerate(batch["content"])
                for row in (
                    [{"error": unread_reasons[index]}]
                    if unread_reasons[index]
                    else _iter_archive_rows(content.as_py(), unpacker)
                )
            )
            for row_batch in itertools.batched(indexed_rows, CHUNKS_PER_BATCH):
                indices, records = zip(*row_batch, strict=True)
                values = pa.RecordBatch.from_pylist(list(records), arrow_schema)
                column_names = keys.schema.names + arrow_schema.names
                yield pa.record_batch(
                    keys.take(list(indices)).columns + values.columns,
                    names=column_names,
                )

    input_df = archives_df.select(
        *get_file_key_columns(archives_df), "content", unread_reason(archives_df)
    )
    return input_df.mapInArrow(
        unpack_batches,
        StructType([*input_df.drop("content", UNREAD).schema, *value_schema]),
    )


def _iter_archive_rows(content: bytes | None, unpacker: Unpacker) -> Iterator[dict]:
    try:
        archive = _open_verified(content or b"")
    except _ARCHIVE_READ_ERRORS as error:
        yield {"error": f"{UNREADABLE_ARCHIVE}: {error}"}
    else:
        yield from unpacker(archive)


def _open_verified(content: bytes) -> zipfile.ZipFile:
    archive = zipfile.ZipFile(io.BytesIO(content))
    # A truncated archive can end with a nested archive's central directory, which lists no member at offset 0.
    if content.startswith(b"PK\x03\x04") and all(
        member.header_offset for member in archive.infolist()
    ):
        raise zipfile.BadZipFile("The directory does not belong to this archive")
    for member in archive.infolist():
        with archive.open(member) as stream:
            while stream.read(CHUNK_BYTES):
                pass
    return archive


def _yield_placeholder_row(_: zipfile.ZipFile) -> Iterator[dict]:
    yield {}


def _iter_csv_chunks(archive: zipfile.ZipFile) -> Iterator[dict]:
    """Yield a placeholder row for the archive, then a header row and line-aligned text chunks per CSV member."""
    yield {}
    for member in archive.infolist():
        if member.filename.lower().endswith(".csv"):
            with archive.open(member) as stream:
                header_row = {"member": member.filename, "header": _read_header(stream)}
                yield header_row
                while chunk := stream.read(CHUNK_BYTES) + stream.readline():
                    yield header_row | {"text": chunk.decode(errors="replace")}


def _read_header(stream: IO[bytes]) -> str | None:
    """Consume the stream through its first non-empty line, and return that line."""
    for line_index, raw_line in enumerate(stream):
        line = (
            (raw_line if line_index else raw_line.removeprefix(codecs.BOM_UTF8))
            .removesuffix(b"\n")
            .removesuffix(b"\r")
        )
        if line:
            return line.decode(errors="replace")
    return None


def _iter_member_chunks(archive: zipfile.ZipFile) -> Iterator[dict]:
    """Yield at least one chunk per member, skipping directory entries."""
    for member_index, member in enumerate(archive.infolist()):
        if member.filename.endswith("/"):
            continue
        with archive.open(member) as stream:
            digest, size = (
                hashlib.file_digest(stream, "sha256").hexdigest(),
                stream.tell(),
            )
        metadata = {
            "member": member.filename,
            "member_no": member_index,
            "size": size,
            "sha256": digest,
        }
        with archive.open(member) as stream:
            for chunk_index in range(max(math.ceil(size / CHUNK_BYTES), 1)):
                yield metadata | {
                    "piece_no": chunk_index,
                    "piece": stream.read(CHUNK_BYTES),
                }
