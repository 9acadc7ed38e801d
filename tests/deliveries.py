"""Builders for synthetic CSV and ZIP input files, and naive reference parsers for them."""

import csv
import io
import math
import re
import warnings
import zipfile

from rarelens.schema import DEFAULT_CONTRACT

HEADER = ",".join(DEFAULT_CONTRACT.header)


def record(id_, label=0, amount="9.50", v1="0.25"):
    """Build a CSV line that matches the default header."""
    return ",".join([str(id_), v1, *["1.5"] * 27, amount, str(label)])


def csv_text(*lines, header=HEADER, end="\n"):
    return "".join(line + end for line in (header, *lines))


def quote_fields(line):
    return ",".join(f'"{field}"' for field in line.split(","))


def zip_bytes(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def zip_with_bad_checksum(first, second):
    """Build a ZIP archive whose first member is valid and whose second fails its CRC check."""
    content = zip_bytes(
        ("a.csv", first), ("b.csv", second + "#damage#"), compression=zipfile.ZIP_STORED
    )
    return content.replace(b"#damage#", b"#DAMAGE#")


def read_zip_members(content):
    """Return (name, bytes) for each non-directory member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return [
            (info.filename, archive.read(info))
            for info in archive.infolist()
            if not info.is_dir()
        ]
    except zipfile.BadZipFile:
        return None


def split_csv_lines(content):
    text = (
        content.decode(errors="replace")
        if isinstance(content, bytes)
        else content or ""
    )
    return [line for line in re.split(r"\r?\n", text.removeprefix("\ufeff")) if line]


def parse_csv_fields(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []


def is_accepted(content):
    lines = split_csv_lines(content)
    return bool(lines) and parse_csv_fields(lines[0]) == list(DEFAULT_CONTRACT.header)


def records_of(content):
    """Return the valid records of a CSV file as tuples of typed values."""
    lines = split_csv_lines(content)[1:] if is_accepted(content) else []
    return [values for values in map(_parse_record, lines) if values]


def archive_records(content):
    """Return the valid records of an archive's CSV members, each prefixed with the member name."""
    members = [
        (name, data)
        for name, data in read_zip_members(content) or []
        if name.lower().endswith(".csv")
    ]
    return [(name, *values) for name, data in members for values in records_of(data)]


def _parse_record(line):
    fields = parse_csv_fields(line)
    if len(fields) != len(DEFAULT_CONTRACT.header) or re.search(
        r"[^0-9eE.+-]", "".join(fields)
    ):
        return None
    try:
        id_ = int(fields[0])
        label = int(fields[-1]) if fields[-1] else None
        features = [float(field) if field else None for field in fields[1:-1]]
    except ValueError:
        return None
    in_range = -(2**63) <= id_ < 2**63 and -(2**31) <= (label or 0) < 2**31
    return (
        (id_, *features, label)
        if in_range and all(math.isfinite(value or 0) for value in features)
        else None
    )
