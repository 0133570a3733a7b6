"""DuckDB reference SQL for the final output of the intake streams."""

from deskroute.plans.preparation_sql import HAS_TEXT

STREAM_INTAKE = f"""
SELECT DISTINCT submission_id, team, if({HAS_TEXT}, 'accepted', 'rejected') AS status,
       if({HAS_TEXT}, substring(description, 1, 40), NULL) AS title
FROM submissions"""

STREAM_DAILY_BREAKDOWN = f"""
SELECT submitted_at::DATE AS submitted_on, coalesce(category, '(none)') AS category,
       coalesce(priority, '(none)') AS priority, count(DISTINCT submission_id) AS submission_count
FROM submissions WHERE submitted_at IS NOT NULL AND {HAS_TEXT} GROUP BY 1, 2, 3"""
