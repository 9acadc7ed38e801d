"""DuckDB reference queries for the CSV ingestion jobs."""

from rarelens.schema import DEFAULT_CONTRACT

_HEADER = list(DEFAULT_CONTRACT.header)
_TYPES = DEFAULT_CONTRACT.column_types


def _fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""[regexp_replace(field, '^"(.*)"$', '\\1') FOR field IN {raw_fields}]"""


def _cast_field_sql(field: str, sql_type: str) -> str:
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if sql_type == "double"
        else r"[+-]?\d+"
    )
    cast_expr = f"TRY_CAST({field} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') AND isfinite({cast_expr}::DOUBLE) THEN {cast_expr} END"


def _split_files_sql(files: str) -> str:
    lines = r"regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '\r?\n|\r$')"
    return f"""(
        SELECT * EXCLUDE (lines), coalesce({_fields("lines[1]")}, []) AS names, lines[2:] AS records
        FROM (SELECT * EXCLUDE (content), [line FOR line IN {lines} IF line <> ''] AS lines FROM {files})
    )"""


def _records_sql(files: str) -> str:
    lines = f"(SELECT * EXCLUDE (records), unnest(records) AS line FROM {_split_files_sql(files)})"
    return f"(SELECT *, {_fields('line')} AS fields FROM {lines})"


def well_formed_records_sql(files: str, keys: str) -> str:
    """Build SQL that selects the keys and typed values of the well-formed records in a table of CSV files."""
    cast_exprs = [
        f"{_cast_field_sql(f'fields[{index}]', sql_type)} AS {name}"
        for index, (name, sql_type) in enumerate(_TYPES.items(), 1)
    ]
    validity_checks = [
        f"(fields[{index}] = '' OR {name} IS NOT NULL)"
        for index, name in enumerate(_TYPES, 1)
    ]
    return f"""
        SELECT {keys}, {", ".join(cast_exprs)} FROM {_records_sql(files)}
        WHERE names = {_HEADER} AND len(fields) = {len(_HEADER)} AND id IS NOT NULL AND {" AND ".join(validity_checks)}
    """


_LATEST_FILES = """(
    SELECT *, string_split(file_path, '/')[-1] AS file_name FROM csv_files
    QUALIFY row_number() OVER (PARTITION BY source_id, file_name ORDER BY delivered_at DESC, file_id DESC) = 1
)"""

INGEST_CSV_UPSERT = well_formed_records_sql(
    _LATEST_FILES, "source_id, file_name, file_id"
)

_VALUES_BY_NAME = ", ".join(
    f"{_cast_field_sql(f'fields[list_position(names, {field!r})]', sql_type)} AS {name}"
    for field, (name, sql_type) in zip(_HEADER, _TYPES.items(), strict=True)
)

SELECT_FEATURES = f"SELECT file_id, {_VALUES_BY_NAME} FROM {_records_sql('csv_files')} WHERE list_contains(names, 'id')"

CHECK_SCHEMA = f"""
WITH required AS (
    SELECT file_id, column_name, len(records) AS n_records, list_position(names, column_name) AS place
    FROM {_split_files_sql("csv_files")}, unnest({_HEADER[1:]}) wanted(column_name)
),
usable AS (
    SELECT file_id, column_name,
           count(if(column_name = 'Class', {_cast_field_sql("fields[place]", "int")}, {_cast_field_sql("fields[place]", "double")})) AS n
    FROM required JOIN {_records_sql("csv_files")} USING (file_id) GROUP BY ALL
)
SELECT file_id, column_name, n_records, place IS NOT NULL AS present,
       CASE WHEN present THEN n_records - coalesce(n, 0) END AS n_unusable, present AND n_unusable = 0 AS passed
FROM required LEFT JOIN usable USING (file_id, column_name)
"""
