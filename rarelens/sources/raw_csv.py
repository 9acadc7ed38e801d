"""Reading raw CSV files of any layout and size, before ingestion filters are applied."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import materialize
from rarelens.functions.csv_text import header_names, split_fields
from rarelens.operators.joins import join_lookup
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.sources.csv_files import (
    column_positions,
    normalized_line_column,
    text_source_columns,
    cast_fields_by_position,
)
from rarelens.sources.files import (
    list_source_files,
    find_unread_files,
    decode_file_uri,
    create_source_reader,
)

# A file's header and column positions take about half a kilobyte.
MAX_BROADCAST_FILES = 50_000


@dataclass(frozen=True)
class RawTable:
    """Unfiltered CSV ``records``, with the number of files missing each contract column."""

    records: DataFrame
    files_lacking: dict[str, int]


def read_raw_csv(
    spark: SparkSession, source: str, contract: Contract = DEFAULT_CONTRACT
) -> RawTable:
    """Read every line after each file's header as a record, resolving the contract's columns by name.

    Missing columns and invalid values are read as null. Empty files and files that Spark skips because of their name
    count as missing every column. Large files are split across tasks. Raises ``FileNotFoundError`` if the source
    does not exist.
    """
    listing_df = list_source_files(spark, source)
    text_df = (
        create_source_reader(spark, source)
        .text(source, lineSep="\n")
        .select(*text_source_columns())
    )
    lines_df = text_df.select("uri", "block", normalized_line_column()).filter(
        "line is not null"
    )
    numbered_df = lines_df.withColumn("number", F.monotonically_increasing_id())
    headers_df = numbered_df.groupBy("uri").agg(
        F.min_by("line", F.struct("block", "number")).alias("header")
    )
    parsed_headers_df = headers_df.withColumn("names", header_names(F.col("header")))
    files_df = materialize(
        parsed_headers_df.select("uri", "header", column_positions(contract))
    )

    presence_aggs = (
        F.count_if(F.col("positions")[index] >= 0)
        for index in range(len(contract.header))
    )
    n_read, *n_present = files_df.agg(F.count("*"), *presence_aggs).first()
    n_files = (
        n_read
        + find_unread_files(listing_df, files_df.select(decode_file_uri("uri"))).count()
    )

    fields_df = join_lookup(
        lines_df, files_df, ["uri"], max_rows=MAX_BROADCAST_FILES, n_lookup=n_read
    ).withColumns(
        {
            "fields": split_fields(F.col("line")),
            "is_header": F.col("line") == F.col("header"),
        }
    )
    typed_df = materialize(cast_fields_by_position(fields_df, ["is_header"], contract))
    # Each file has one header. Duplicate header lines count as all-null records.
    null_rows_df = spark.range(typed_df.filter("is_header").count() - n_read).select()
    records_df = (
        typed_df.filter("not is_header")
        .drop("is_header")
        .unionByName(null_rows_df, allowMissingColumns=True)
    )
    return RawTable(
        records_df,
        {
            name: n_files - n
            for name, n in zip(contract.column_types, n_present, strict=True)
        },
    )
