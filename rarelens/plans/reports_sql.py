"""DuckDB reference queries for the JSON jobs."""

EXPORT_SCORES_JSON = "SELECT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score) FROM model_scores"

REPORT_ENTRIES = r"""(
    WITH texts AS (
        SELECT report_id, source_id, written_at,
               unnest(if(suffix(file_path, '.jsonl'), string_split(content, chr(10)), [content])) AS text
        FROM report_files
    ),
    documents AS (
        SELECT *, TRY_CAST(text AS JSON) AS document FROM texts WHERE regexp_matches(text, '\S')
        QUALIFY bool_and(coalesce(json_type(document) = 'OBJECT', false)) OVER (PARTITION BY report_id)
    ),
    entries AS (SELECT *, unnest(json_extract(document, '$.metrics[*]')) AS entry FROM documents)
    SELECT report_id, source_id, written_at, document ->> 'run' AS run, document ->> 'stage' AS stage,
           entry ->> 'name' AS name, entry ->> 'subject' AS subject,
           nullif((entry ->> 'value')::DOUBLE, 'nan'::DOUBLE) AS value, (entry ->> 'passed')::BOOLEAN AS passed
    FROM entries
)"""

REPORT_METRIC_HISTORY = f"""
SELECT source_id, coalesce(stage, '') AS stage, coalesce(name, '') AS name, coalesce(subject, '') AS subject,
       count(*) AS n_entries, count(*) FILTER (NOT passed) AS n_failed, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, max(written_at::DATE) FILTER (NOT passed) AS last_failed_on
FROM {REPORT_ENTRIES} GROUP BY 1, 2, 3, 4
"""
