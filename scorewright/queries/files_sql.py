"""DuckDB reference SQL for the file queries, run against the archived lines."""

from scorewright.queries.tables import UPLOAD_SCHEMA
from scorewright.queries.tables_sql import PREPARED_FIELDS, UPLOAD_FIELDS, try_cast_text


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


_TYPED_COLUMNS = ", ".join(
    f"{try_cast_text(_field(name), dtype)} AS {name}"
    for name, dtype in map(str.split, UPLOAD_SCHEMA.split(","))
)

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({try_cast_text('text', dtype)}) = count(text) THEN '{dtype}'"
    for dtype in ("int", "bigint", "double", "date", "boolean")
)

READ_DELIMITED = (
    f"SELECT dataset, {_TYPED_COLUMNS} FROM {UPLOAD_FIELDS} WHERE NOT is_blank"
)

INFER_FILE_SCHEMA = f"""
WITH inferred AS (
    SELECT dataset, column_name, ordinal,
        CASE WHEN count(text) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END
            AS data_type,
        count(text) AS value_count
    FROM (
        SELECT dataset, unnest(header) AS column_name,
            generate_subscripts(header, 1)::INT AS ordinal, unnest(fields[:len(header)]) AS text
        FROM {UPLOAD_FIELDS}
    )
    GROUP BY dataset, column_name, ordinal
)
SELECT inferred.*, dev.dataset IS NOT NULL AS matches_dev
FROM inferred LEFT JOIN (FROM inferred WHERE dataset = 'dev') AS dev USING (column_name, data_type)
"""

_TYPE_CAST_CASES = " ".join(
    f"WHEN '{dtype}' THEN ({try_cast_text('text', dtype)}{' + 0' * (dtype == 'double')})::VARCHAR"
    for dtype in ("int", "bigint", "double", "boolean")
)

MERGE_UPLOAD_FOLDER = f"""
WITH cells AS MATERIALIZED (
    SELECT file_name, unnest(header) AS column_name, unnest(fields[:len(header)]) AS text
    FROM {UPLOAD_FIELDS} WHERE NOT is_blank
),
types AS (
    SELECT column_name, CASE WHEN count(text) = 0 THEN NULL {_TYPE_INFERENCE_CASES} END AS kind
    FROM cells GROUP BY column_name
),
headers AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal
    FROM (SELECT *, string_split(lower(line_text), ',') AS names FROM upload_lines)
    WHERE line_no = 1
)
SELECT file_name, column_name, ordinal, coalesce(kind, 'string') AS data_type,
    count(cells.file_name) AS row_count, count(text) AS value_count,
    count(DISTINCT CASE kind {_TYPE_CAST_CASES} ELSE text END) AS distinct_count
FROM headers LEFT JOIN cells USING (file_name, column_name) LEFT JOIN types USING (column_name)
GROUP BY ALL
"""

AUDIT_UPLOAD_LINES = f"""
SELECT file_name, line_no, dataset,
    CASE
        WHEN is_blank THEN 'blank'
        WHEN len(fields) < len(header) THEN 'too_few_fields'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN {_field("churned")} IS NULL THEN 'no_target'
        WHEN {_field("churned")} NOT IN ('0', '1') THEN 'bad_target'
    END AS problem,
    if(is_blank, 0, len(fields))::INT AS field_count, line_text
FROM {UPLOAD_FIELDS} WHERE problem IS NOT NULL
"""

READ_PREPARED_FILES = f"""
SELECT dataset, field['row_id']::BIGINT AS row_id, field['churned']::INT AS churned,
    [field[name]::DOUBLE FOR name IN list_sort(map_keys(field))
        IF name NOT IN ('row_id', 'churned')] AS features
FROM {PREPARED_FIELDS}
"""
