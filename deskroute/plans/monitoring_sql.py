"""DuckDB SQL equivalents of the monitoring jobs, using self-joins to compare tasks within each team."""

from deskroute.labels import CATEGORIES
from deskroute.plans.diagnostics_sql import CATEGORY_BAYES_PREDICT
from deskroute.plans.features_sql import SUBMISSION_WEIGHTS, task_weights
from deskroute.plans.preparation_sql import CLEANED, moment

_USED = f"""{CLEANED},
used AS (
    SELECT *, {moment("created_date")} AS created_at, date_trunc('month', created_at)::DATE AS month_start,
           coalesce(priority IN ('High', 'Urgent'), false) AS urgent
    FROM cleaned WHERE assignee IS NOT NULL AND created_at IS NOT NULL
)"""

ASSIGNMENT_BACKTEST = f"""
WITH {_USED},
candidates AS (
    SELECT t.task_id, t.team, t.month_start, t.assignee, t.urgent, past.assignee AS agent, count(*) AS workload,
           count(*) FILTER (past.category = t.category) / count(*) AS affinity
    FROM used t JOIN used past ON past.team = t.team AND past.month_start < t.month_start GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY task_id
        ORDER BY (affinity - workload / average)
                 - if(urgent AND workload > average * 1.15::DOUBLE, 0.6, 0)::DOUBLE DESC, agent
    ) AS place
    FROM (SELECT *, avg(workload::DOUBLE) OVER (PARTITION BY task_id) AS average FROM candidates)
),
judged AS (
    SELECT task_id, team, month_start, count(*) AS agents, min(place) FILTER (agent = assignee) AS real_place,
           min(affinity) FILTER (agent = assignee) AS real_affinity, arg_min(affinity, place) AS best_affinity
    FROM ranked GROUP BY ALL
)
SELECT team, month_start, agents, count(*) AS task_count, count(*) FILTER (real_place = 1) AS matched_tasks,
       count(*) FILTER (real_place IS NULL) AS newcomer_tasks, avg(coalesce(1 / real_place, 0)) AS mean_reciprocal_rank,
       avg(coalesce(real_affinity, 0)) AS actual_affinity, avg(best_affinity) AS recommended_affinity
FROM judged GROUP BY ALL"""

OVERLOAD_HISTORY_AUDIT = f"""
WITH {_USED},
pairs AS (
    SELECT t.task_id, t.team, t.assignee, t.priority, t.urgent, past.assignee AS agent,
           past.created_at < t.created_at AND coalesce(
               epoch(past.created_at) + round(past.resolution_hours * 3600) > epoch(t.created_at), true
           ) AS is_open
    FROM used t JOIN used past ON past.team = t.team AND past.created_at <= t.created_at
),
counted AS (
    SELECT task_id, team, assignee, priority, urgent, count(*) FILTER (is_open AND agent = assignee) AS open_tasks,
           count(*) FILTER (is_open) AS team_open_tasks, count(DISTINCT agent) AS agents
    FROM pairs GROUP BY ALL
)
SELECT * EXCLUDE (urgent), open_tasks > team_open_tasks / agents * 1.15::DOUBLE AS overloaded,
       overloaded AND urgent AS urgent_to_overloaded
FROM counted"""

CATEGORY_MODEL_MONITOR = f"""
WITH {task_weights(3000)}, {SUBMISSION_WEIGHTS},
coverage AS (
    SELECT id AS submission_id, sum(term_count) AS uses, sum(if(idf IS NULL, 0, term_count)) AS known
    FROM new_terms LEFT JOIN vocabulary USING (term) GROUP BY id
),
classified AS MATERIALIZED (
    SELECT *, date_trunc('week', received_at)::DATE AS week_start
    FROM ({CATEGORY_BAYES_PREDICT}) JOIN new_tasks USING (submission_id) LEFT JOIN coverage USING (submission_id)
),
trained AS (
    SELECT category AS label, count(*) / sum(count(*)) OVER () AS share
    FROM preprocessed WHERE category IN {CATEGORIES} GROUP BY category
),
gaps AS (
    SELECT week_start, abs(avg((predicted_category = label)::INT) - share) AS gap
    FROM classified, trained GROUP BY week_start, label, share
)
SELECT week_start, count(*) AS submission_count, sum(uses - known) / sum(uses) AS unknown_term_share,
       count(*) FILTER (coalesce(known, 0) = 0) AS unmatched_submissions, avg(probability) AS mean_probability,
       count(*) FILTER (category IN {CATEGORIES}) AS labelled_submissions,
       avg((predicted_category = category)::INT) FILTER (category IN {CATEGORIES}) AS agreement,
       (SELECT sum(gap) / 2 FROM gaps WHERE gaps.week_start IS NOT DISTINCT FROM c.week_start) AS category_shift
FROM classified c GROUP BY week_start"""
