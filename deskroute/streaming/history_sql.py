"""DuckDB reference SQL for the final output of the history streams."""

from deskroute.plans import ingestion_sql, workforce_sql
from deskroute.schemas import TASKS

STREAM_AGENT_PROFILES = (
    f"SELECT * FROM ({workforce_sql.AGENT_PROFILES_BUILD}) WHERE category_tasks > 0"
)

TASK_EXPORTS_MERGE = f"""
WITH {ingestion_sql.CSV_RECORDS}
SELECT {", ".join(TASKS.names)}, export_id
FROM (SELECT * FROM records WHERE accepted UNION ALL BY NAME SELECT * FROM tasks)
QUALIFY 1 = row_number() OVER (
    PARTITION BY task_id ORDER BY exported_at DESC NULLS LAST, export_id DESC, line_number DESC
)"""
