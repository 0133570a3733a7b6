"""DuckDB SQL equivalents of the ingestion jobs."""

from deskroute.schemas import TASKS
from deskroute.sources.task_csv import FILE_COLUMNS, NULL_VALUES


def _cast_field_sql(name: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    if name == "task_id":
        return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"
    if name.endswith("_hours"):
        return f"CASE WHEN regexp_full_match({field}, '[-+.0-9eE]+') THEN TRY_CAST({field} AS DOUBLE) END"
    return f"CASE WHEN {field} NOT IN {NULL_VALUES} THEN {field} END"


CSV_RECORDS = rf"""
files AS (
    SELECT export_id, team, exported_at, [
        [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ]
        FOR line IN regexp_extract_all(ltrim(coalesce(csv_text, ''), chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM task_exports
),
numbered AS (
    SELECT *, lines[1] AS header, unnest(lines) AS fields, generate_subscripts(lines, 1) AS line_number FROM files
),
typed AS (
    SELECT export_id, team, exported_at, line_number, len(fields) <= len(header) AS fits,
           {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in FILE_COLUMNS)}
    FROM numbered WHERE line_number > 1
),
records AS (SELECT *, fits AND task_id IS NOT NULL AS accepted FROM typed)"""

TASK_CSV_INGEST = f"WITH {CSV_RECORDS} SELECT export_id, {', '.join(TASKS.names)} FROM records WHERE accepted"

TASK_EXPORT_AUDIT = f"""
WITH {CSV_RECORDS}
SELECT export_id, team,
       (SELECT count(*) FROM records r WHERE r.export_id = f.export_id AND accepted) AS accepted_records,
       (SELECT count(*) FROM records r WHERE r.export_id = f.export_id AND NOT accepted) AS rejected_records,
       coalesce(array_to_string([c FOR c IN {sorted(FILE_COLUMNS)} IF NOT list_contains(header, c)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([c FOR c IN header IF NOT list_contains({FILE_COLUMNS}, c)], ','), '')
           AS unknown_columns
FROM (SELECT *, list_sort(list_distinct(coalesce(lines[1], []))) AS header FROM files) f"""
