"""Read CSV files and validate them against the schema contract.

Every reader first produces a DataFrame of lines: the file key columns, then ``refusal`` and ``line``. ``refusal`` is
the file-level rejection reason, and is null for a file with the standard header. Each file also has exactly one
placeholder row with a null ``line``, so files without records are not lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import materialize, union_all
from rarelens.functions.csv_text import (
    file_lines,
    header_names,
    is_well_formed_record,
    is_standard_header,
    split_fields,
    cast_field_sql,
)
from rarelens.functions.values import finite_or_null_sql
from rarelens.operators.joins import join_lookup
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.sources.files import (
    EMPTY_FILE,
    UNREAD,
    list_source_files,
    find_unread_files,
    decode_file_uri,
    create_source_reader,
)

WRONG_HEADER = "unexpected header"


def header_rejection_reason(header: Column, contract: Contract) -> Column:
    """Return the rejection reason for a file with this header, or null if the header is valid."""
    return _rejection_reason(is_standard_header(header, contract))


def _rejection_reason(starts_with_header: Column) -> Column:
    return F.when(starts_with_header.isNull(), EMPTY_FILE).when(
        ~starts_with_header, WRONG_HEADER
    )


def split_content_lines(
    files_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Split each file's ``content`` column into lines. All other columns are treated as file keys."""
    key_columns = files_df.drop("content").columns
    split_df = files_df.select(
        *key_columns, file_lines(F.col("content")).alias("lines")
    )
    validated_df = split_df.withColumn(
        "refusal", header_rejection_reason(F.get("lines", 0), contract)
    )
    records_sql = "if(refusal is null, slice(lines, 2, size(lines)), lines)"
    return validated_df.selectExpr(
        *key_columns,
        "refusal",
        f"explode(concat(array(string(null)), {records_sql})) as line",
    )


def read_file_lines(
    spark: SparkSession, source: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Read the lines of all source files, keyed by ``path``. Large files are split across tasks."""
    listing_df = list_source_files(spark, source)
    text_df = (
        create_source_reader(spark, source)
        .text(source, lineSep="\n")
        .select(*text_source_columns())
    )
    return validate_text_lines(text_df, contract, listing_df)


def reject_unread_files(unread_df: DataFrame) -> DataFrame:
    """Return a rejection row for each file that could not be read."""
    return unread_df.selectExpr("path", f"{UNREAD} as refusal", "string(null) as line")


def text_source_columns() -> list[Column]:
    """Return the columns `validate_text_lines` needs from Spark's batch or streaming text source."""
    return [
        F.expr("_metadata.file_path as uri"),
        F.expr("_metadata.file_block_start as block"),
        F.col("value"),
    ]


def normalized_line_column() -> Column:
    """Return the text source's value as ``line``, without a trailing carriage return. Empty lines become null."""
    return F.expr(
        r"nullif(if(endswith(value, '\r'), left(value, length(value) - 1), value), '') as line"
    )


def validate_text_lines(
    text_df: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    listing_df: DataFrame | None = None,
) -> DataFrame:
    """Tag each line with its file's rejection reason, and reject any file in ``listing_df`` that was not read.

    The first scan validates each file's header, and the second left-joins the lines to the rejected files.
    The second scan cannot distinguish a file's header from repeated headers, so it drops all of them. The repeats
    are then restored using a count from the first scan.
    """
    lines_df = text_df.select("uri", "block", normalized_line_column())
    lines_df = lines_df.withColumn(
        "is_header", is_standard_header(F.col("line"), contract)
    )
    files_df = materialize(_validate_file_headers(lines_df))
    rejected_df = files_df.filter("refusal is not null")
    records_df = join_lookup(
        lines_df.filter("not is_header"),
        rejected_df,
        ["uri"],
        "left",
        n_lookup=rejected_df.count(),
    )
    repeated_headers_df = files_df.withColumn(
        "line",
        F.explode(F.array_repeat(F.lit(",".join(contract.header)), F.col("n_copies"))),
    )
    result_df = union_all([files_df, repeated_headers_df, records_df]).select(
        decode_file_uri("uri"), "refusal", "line"
    )
    return (
        result_df
        if listing_df is None
        else result_df.union(
            reject_unread_files(
                find_unread_files(listing_df, files_df.select(decode_file_uri("uri")))
            )
        )
    )


def _validate_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``refusal`` and its count of standard headers, excluding a valid first line."""
    blocks_df = (
        lines_df.withColumn("number", F.monotonically_increasing_id())
        .groupBy("uri", "block")
        .agg(
            F.expr("min(if(line is not null, number, null)) as first_line"),
            F.expr("min(if(is_header, number, null)) as first_header"),
            F.expr("count_if(is_header) as n_headers"),
        )
    )
    files_df = blocks_df.groupBy("uri").agg(
        F.expr(
            "min_by(first_line <=> first_header, if(first_line is null, null, block)) as accepted"
        ),
        F.expr("int(sum(n_headers)) as n_headers"),
    )
    n_repeated_headers = F.expr("n_headers - if(accepted, 1, 0) as n_copies")
    return files_df.select(
        "uri", _rejection_reason(F.col("accepted")).alias("refusal"), n_repeated_headers
    )


def parse_lines(
    lines_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Parse lines into typed records with the file key columns, the contract's columns, ``line`` and ``reason``.

    ``reason`` says why a line or file is rejected. It is null for a well-formed record, which has an integer id, a
    finite number for each feature and an integer class. Any field except the id may be empty, and is parsed as null.
    """
    key_columns = lines_df.drop("refusal", "line").columns
    column_types = contract.column_types
    line = F.col("line")
    is_parseable = F.col("refusal").isNull() & is_well_formed_record(line, contract)
    split_df = lines_df.withColumn(
        "fields", F.when(is_parseable, F.split(F.replace(line, F.lit('"')), ","))
    )
    cast_exprs = (
        f"try_cast(get(fields, {index}) as {column_types[name]}) as {name}"
        for index, name in enumerate(column_types)
    )
    typed_df = split_df.selectExpr("*", *cast_exprs)

    # A syntactically valid value can still overflow its type.
    has_infinity_sql = f"arrays_overlap(array({', '.join(contract.features)}), array(double('inf'), double('-inf')))"
    has_overflow = F.expr(
        f"id is null or (class is null and get(fields, {len(column_types) - 1}) != '') or {has_infinity_sql}"
    )
    reason = (
        F.when(F.col("fields").isNotNull(), F.when(has_overflow, "value out of range"))
        .when(F.col("refusal").isNotNull() | line.isNull(), F.col("refusal"))
        .when(is_standard_header(line, contract), "repeated header")
        .when(F.size(split_fields(line)) != len(column_types), "wrong number of fields")
        .otherwise("unusable value")
    )
    return typed_df.select(*key_columns, *column_types, "line", reason.alias("reason"))


def select_features(
    files_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Select the contract's columns by header name from CSV files of any layout.

    Files are read from the ``content`` column, and those without an id field are skipped. Each record produces one
    row. A value is null when its column is missing, its record is too short, or it is invalid.
    """
    record_expr = F.explode(F.expr("if(positions[0] >= 0, records, null)"))
    records_df = _with_fields(_locate_columns(files_df, contract), record_expr)
    return cast_fields_by_position(
        records_df, files_df.drop("content").columns, contract
    )


def cast_fields_by_position(
    records_df: DataFrame, key_columns: list[str], contract: Contract
) -> DataFrame:
    """Return the key columns and the contract's columns, cast from ``fields`` using the file's `column_positions`."""
    features = contract.features
    feature_values_sql = f"transform(slice(positions, 2, {len(features)}), at -> {cast_field_sql('get(fields, at)', 'double')})"
    typed_df = records_df.selectExpr(
        *key_columns,
        f"{cast_field_sql('get(fields, positions[0])', 'bigint')} as id",
        f"transform({feature_values_sql}, number -> {finite_or_null_sql('number')}) as numbers",
        f"{cast_field_sql('get(fields, element_at(positions, -1))', 'int')} as class",
    )
    return typed_df.selectExpr(
        *key_columns,
        "id",
        *(f"numbers[{i}] as {name}" for i, name in enumerate(features)),
        "class",
    )


def check_schema(
    files_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Check that each required column is ``present`` in each file's header, and count its invalid values.

    Files are read from the ``content`` column. A value is invalid when it is missing, empty or of the wrong type.
    """
    key_columns = files_df.drop("content").columns
    n_required = len(contract.header) - 1
    cells_df = _with_fields(
        _locate_columns(files_df, contract), F.explode_outer("records")
    ).selectExpr(
        *key_columns,
        "fields",
        f"posexplode(slice(positions, 2, {n_required})) as (required, position)",
    )
    is_valid_sql = (
        f"if(required = {n_required - 1}, {cast_field_sql('field', 'int')} is not null,"
        f" coalesce(abs({cast_field_sql('field', 'double')}) < double('inf'), false))"
    )
    counts_df = (
        cells_df.withColumn("field", F.expr("get(fields, position)"))
        .groupBy(*key_columns, "required", "position")
        .agg(
            F.expr("count(fields) as n_records"),
            F.expr(f"count(fields) - count_if({is_valid_sql}) as n_unusable"),
        )
    )
    return counts_df.select(
        *key_columns,
        F.get(F.lit(list(contract.header[1:])), "required").alias("column_name"),
        "n_records",
        F.expr("position >= 0 as present"),
        F.expr("if(position >= 0, n_unusable, null) as n_unusable"),
        F.expr("position >= 0 and n_unusable = 0 as passed"),
    )


def _locate_columns(files_df: DataFrame, contract: Contract) -> DataFrame:
    """Add each file's ``records`` and `column_positions`."""
    split_df = files_df.withColumn("lines", file_lines(F.col("content")))
    with_header_df = split_df.withColumn(
        "names", header_names(F.coalesce(F.get("lines", 0), F.lit("")))
    )
    return with_header_df.select(
        "*",
        column_positions(contract),
        F.expr("slice(lines, 2, size(lines)) as records"),
    )


def column_positions(contract: Contract) -> Column:
    """Return the ``positions`` of the contract's columns in the header's ``names``: first match, or -1 if missing."""
    positions_sql = ", ".join(
        f"int(array_position(names, {name!r})) - 1" for name in contract.header
    )
    return F.expr(f"array({positions_sql}) as positions")


def _with_fields(files_df: DataFrame, record_expr: Column) -> DataFrame:
    return files_df.withColumn("line", record_expr).withColumn(
        "fields", split_fields(F.col("line"))
    )
