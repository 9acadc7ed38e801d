"""Column expressions for parsing and validating CSV text.

Spark's built-in CSV reader accepts ``NaN``, ``Inf`` and padded numbers, and fails the whole job on a single bad
header. Input files need stricter per-line validation, so they are read as text and parsed with these expressions.

Lines end in LF or CRLF, and multiline fields are unsupported. Quoted fields may contain commas; the quotes are stripped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelens.schema import Contract

# Accepted format per SQL type: ASCII digits with an optional sign, plus an optional fraction and exponent for doubles.
_INTEGER = r"[+-]?+[0-9]++"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_TYPE_PATTERNS = {"bigint": _INTEGER, "int": _INTEGER, "double": _NUMBER}

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _maybe_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"{pattern}")'


def text_lines(text: Column) -> Column:
    """Split text into non-empty lines."""
    normalized = F.replace(F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    return F.array_remove(F.split(normalized, "\n"), "")


def file_lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping any byte order mark. Null content gives an empty array."""
    text = F.coalesce(content.cast("string"), F.lit(""))
    return text_lines(
        F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def header_names(header: Column) -> Column:
    """Extract the unquoted field names from a header line."""
    return F.transform(
        split_fields(header), lambda field: F.regexp_replace(field, r'\A"(.*)"\z', "$1")
    )


def is_standard_header(line: Column, contract: Contract) -> Column:
    """Check that the line matches the contract's field names exactly, including order and case."""
    name_patterns = (_maybe_quoted(rf"\Q{name}\E") for name in contract.header)
    return line.rlike(rf"\A{','.join(name_patterns)}\z")


def is_well_formed_record(line: Column, contract: Contract) -> Column:
    """Check that the line has the contract's fields, each in its type's format. Any field but the id may be empty."""
    feature_pattern = _maybe_quoted(f"(?:{_NUMBER})?+")
    label_pattern = _maybe_quoted(f"(?:{_INTEGER})?+")
    return line.rlike(
        rf"\A{_maybe_quoted(_INTEGER)}(?:,{feature_pattern}){{{len(contract.features)}}},{label_pattern}\z"
    )


def cast_field_sql(field: str, sql_type: str) -> str:
    """Build SQL that casts a field, returning null on malformed input or integer overflow.

    A value that overflows a double becomes infinite and, like any other infinity, is treated as missing.
    """
    pattern = _maybe_quoted(_TYPE_PATTERNS[sql_type])
    return rf"""if({field} rlike r'\A{pattern}\z', try_cast(btrim({field}, '"') as {sql_type}), null)"""
