"""DuckDB SQL equivalent of the summary report."""

from deskroute.plans.evaluation_sql import METRICS_PERCENT_TABLE, RUN_METRICS
from deskroute.plans.workforce_sql import HISTORY_PROFILES

METRICS_SUMMARY = f"""
WITH {HISTORY_PROFILES},
latest AS (
    SELECT * FROM ({RUN_METRICS}) JOIN ({METRICS_PERCENT_TABLE}) USING (run_id, experiment_id, model)
    WHERE job IN ('category', 'priority', 'tuning')
    QUALIFY experiment_id = max(experiment_id) OVER (PARTITION BY job)
)
SELECT 'dataset' AS section, unnest(['total_tasks', 'categories', 'priorities', 'team_members']) AS item,
       unnest([
           count(*)::TEXT, coalesce(string_agg(DISTINCT category, ', ' ORDER BY category), ''),
           coalesce(string_agg(DISTINCT priority, ', ' ORDER BY priority), ''), (SELECT count(*) FROM agents)::TEXT
       ]) AS value
FROM cleaned HAVING count(*) > 0
UNION ALL
SELECT 'workload', unnest(['min_load', 'max_load']), unnest([min(workload), max(workload)])::TEXT
FROM agents HAVING count(*) > 0
UNION ALL
SELECT job, run_id || ' ' || model, concat_ws(' / ', accuracy_pct, precision_pct, recall_pct, f1_pct) FROM latest
UNION ALL
SELECT job, 'best_model', first(model ORDER BY round(weighted_f1, 9) DESC, run_id) FROM latest GROUP BY job"""
