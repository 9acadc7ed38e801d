"""JSON I/O for table exports, stage reports and bulk report loading.

A report is a document ``{"run": ..., "stage": ..., "metrics": [{"name", "subject", "value", "passed"}, ...]}`` that
may have additional fields.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelens import filesystem
from rarelens.functions.values import finite_or_null
from rarelens.sources.files import get_file_key_columns, read_files, unread_reason
from rarelens.sources.versions import overwrite_table, new_version

logger = logging.getLogger(__name__)

# Spark's default formats truncate timestamps to millisecond precision.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}

_METRIC_TYPE = "struct<name string, subject string, value double, passed boolean>"
_REPORT_FIELDS = f"run string, stage string, metrics array<{_METRIC_TYPE}>"

# Matches the next NaN outside a string literal, capturing the preceding text as group 1.
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write strict JSON Lines to a new directory. Null fields are kept, and NaN and infinity are written as null."""
    finite_columns = {
        name: finite_or_null(name)
        for name, sql_type in df.dtypes
        if sql_type in ("double", "float")
    }
    df.withColumns(finite_columns).write.options(**_TIME_FORMATS).json(
        path, ignoreNullFields=False
    )


def export_json(df: DataFrame, target: str) -> str:
    """Atomically overwrite the JSON Lines export at ``target``, and return its output directory."""
    with new_version(df.sparkSession, target) as version:
        write_json_lines(df, f"{version.path}/rows")
    return f"{version.path}/rows"


def read_json(
    spark: SparkSession, source: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read JSON Lines, or one document per file, with an explicit schema. A malformed document fails the job."""
    filesystem.require_source(spark, source)
    return spark.read.options(**_TIME_FORMATS).json(
        source, schema, multiLine=multiline, mode="FAILFAST"
    )


def write_json_document(
    spark: SparkSession, path: str, document: Mapping[str, Any]
) -> None:
    """Write one small document to a new file as strict, indented JSON."""
    filesystem.write_text(
        spark,
        path,
        json.dumps(_non_finite_to_none(document), indent=4, ensure_ascii=False) + "\n",
    )


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read one small JSON document."""
    return json.loads(filesystem.read_text(spark, path))


def _non_finite_to_none(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _non_finite_to_none(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_non_finite_to_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def load_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Parse the report files in ``source`` into a table at ``target``, and return their `report_metrics`.

    The table has one row per file. A malformed file produces no metrics; its row has an ``error`` instead.
    """
    parsed_df = overwrite_table(parse_reports(read_files(spark, source)), target)
    if n_malformed := parsed_df.filter("error is not null").count():
        logger.warning(
            "%d report files are malformed; the table at %s names each with its error",
            n_malformed,
            target,
        )
    return report_metrics(parsed_df)


def parse_reports(files_df: DataFrame, path_column: str = "path") -> DataFrame:
    """Replace each file's ``content`` with its parsed ``reports``, or with an ``error`` if any report is malformed.

    A .jsonl file contains one report per non-blank line; any other file contains a single report. An unquoted NaN is
    parsed as null.
    """
    text = F.col("content").cast("string")
    documents = F.when(
        F.col(path_column).endswith(".jsonl"), F.split(text, "\n")
    ).otherwise(F.array(text))
    reports = F.transform(
        F.filter(documents, lambda document: document.rlike(r"\S")), _parse_report
    )
    error = F.expr(
        "case when reports is null or size(reports) = 0 then 'empty file'"
        " when exists(reports, report -> report is null) then 'not a complete JSON report' end"
    )
    error = F.coalesce(unread_reason(files_df), error).alias("error")
    validated_df = files_df.withColumn("reports", reports).select(
        *get_file_key_columns(files_df), "reports", error
    )
    return validated_df.withColumn(
        "reports", F.expr("if(error is null, reports, null)")
    )


def report_metrics(parsed_df: DataFrame) -> DataFrame:
    """Flatten `parse_reports` output to one row per metric: file key columns, run, stage and the metric's fields."""
    key_columns = parsed_df.drop("reports", "error").columns
    return parsed_df.select(*key_columns, F.inline("reports")).select(
        *key_columns, "run", "stage", F.inline("metrics")
    )


def _parse_report(text: Column) -> Column:
    """Parse exactly one JSON object, or return null.

    Spark stops parsing after the first complete value. To detect trailing content, the text is wrapped in an array
    and followed by a sentinel. The array and the sentinel use a random key that the input cannot forge, so the
    sentinel is the array's second element only if the text is exactly one value.
    """
    sentinel_key = f"seal_{uuid.uuid4().hex}"
    sanitized_text = F.when(
        text.contains("NaN"), F.regexp_replace(text, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(text)
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{sentinel_key}":['),
            sanitized_text,
            F.lit(f',{{"{sentinel_key}":true}}]}}'),
        ),
        f"{sentinel_key} array<struct<{_REPORT_FIELDS}, {sentinel_key} boolean>>, fault string",
        {
            "columnNameOfCorruptRecord": "fault",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )

    def extract_report(parsed: Column) -> Column:
        return F.when(
            parsed.fault.isNull() & F.get(parsed[sentinel_key], 1)[sentinel_key],
            parsed[sentinel_key][0].dropFields(sentinel_key),
        )

    return F.transform(F.array(envelope), extract_report)[0]
