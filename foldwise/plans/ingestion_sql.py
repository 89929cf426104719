"""DuckDB reference queries that define the expected output of the ingestion jobs."""

from foldwise.plans.shared_sql import NUMBER_PATTERN, PARSED_LINES_CTE

LINE_STATUS_SQL = f"WITH {PARSED_LINES_CTE} SELECT * FROM parsed"

FIELD_TYPES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_id, field_no::INT AS field_no, count(*) AS n, count(*) FILTER (field = '') AS n_empty,
    count(*) FILTER (field != '' AND NOT regexp_full_match(field, {NUMBER_PATTERN})) AS n_text,
    CASE WHEN n_text > 0 THEN 'string'
        WHEN n_empty > 0 OR bool_or(contains(field, '.')) THEN 'double'
        ELSE 'integer' END AS inferred_type
FROM (
    SELECT file_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
    FROM split_lines WHERE len(fields) = 14)
GROUP BY file_id, field_no
"""
