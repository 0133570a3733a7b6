"""DuckDB SQL equivalents of the workforce jobs."""

from deskroute.plans.preparation_sql import CLEANED

# Each *_PROFILES fragment defines the CTEs agents(team, agent, workload, tie_break) and
# shares(team, agent, category, share).
HISTORY_PROFILES = f"""{CLEANED},
agents AS (
    SELECT team, assignee AS agent, count(*) AS workload, assignee AS tie_break
    FROM cleaned WHERE assignee IS NOT NULL GROUP BY team, assignee
),
shares AS (
    SELECT c.team, agent, category, count(*) AS tasks, count(*) / workload AS share
    FROM cleaned c JOIN agents a ON a.team = c.team AND agent = assignee
    WHERE category IS NOT NULL GROUP BY c.team, agent, category, workload
)"""

OPEN_TASK_PROFILES = f"""{CLEANED},
agents AS (
    SELECT team, assignee AS agent, count(*) FILTER (coalesce(isnan(resolution_hours), true)) AS workload,
           assignee AS tie_break
    FROM cleaned WHERE assignee IS NOT NULL GROUP BY team, assignee
),
shares AS (
    SELECT team, assignee AS agent, category, count(*) / sum(count(*)) OVER (PARTITION BY team, assignee) AS share
    FROM cleaned GROUP BY team, assignee, category
)"""

SAVED_PROFILES = """
documents AS (
    SELECT *, if(json_valid(json_text), json_text, '{}')::JSON AS document,
           document -> 'affinity' AS affinity_object, document -> 'workload' AS workload_object
    FROM profile_files
),
current_files AS (
    SELECT * FROM documents
    WHERE json_type(workload_object) = 'OBJECT' AND json_type(affinity_object) = 'OBJECT'
      AND list_distinct(json_type(workload_object, '$.*')) = ['UBIGINT']
      AND list_has_all(['OBJECT'], json_type(affinity_object, '$.*'))
      AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(affinity_object, '$.*.*'))
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY saved_at DESC, file_id DESC) = 1
),
agents AS (
    SELECT team, file_id, unnest(json_keys(workload_object)) AS agent,
           unnest(workload_object -> '$.*')::BIGINT AS workload,
           generate_subscripts(json_keys(workload_object), 1)::INT AS tie_break
    FROM current_files
),
listed AS (
    SELECT team, unnest(json_keys(affinity_object)) AS agent, unnest(affinity_object -> '$.*') AS stored
    FROM current_files
),
shares AS (
    SELECT team, agent, unnest(json_keys(stored)) AS category, unnest(stored -> '$.*')::DOUBLE AS share
    FROM listed SEMI JOIN agents USING (team, agent)
)"""

_DISPLAY_NAME = r"""array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(agent, '[\p{Ll}\p{Lu}\p{Lt}]+|(?s).')], '')"""

AGENT_PROFILES_BUILD = f"""
WITH {HISTORY_PROFILES}
SELECT team, agent, category, coalesce(tasks, 0) AS category_tasks, workload, coalesce(share, 0) AS affinity
FROM agents JOIN (SELECT DISTINCT team, category FROM cleaned WHERE category IS NOT NULL) USING (team)
LEFT JOIN shares USING (team, agent, category)"""

AGENT_WORKLOAD = f"""
WITH {HISTORY_PROFILES}
SELECT team, agent, workload,
       (sum(workload) OVER (PARTITION BY team))::DOUBLE / count(*) OVER (PARTITION BY team) AS team_average,
       workload / team_average AS normalized_load,
       CASE sign(workload - team_average) WHEN 1 THEN 'above' WHEN 0 THEN 'at' ELSE 'below' END AS versus_average,
       workload > team_average * 1.15::DOUBLE AS overloaded
FROM agents"""

TEAM_LOAD_SUMMARY = f"""
WITH {CLEANED}
SELECT team, count(agent) AS agents, assigned_tasks, unassigned_tasks, min(workload) AS min_load,
       max(workload) AS max_load, avg(workload) AS mean_load, stddev_pop(workload) AS load_std,
       count(*) FILTER (overloaded) AS overloaded_agents
FROM (
    SELECT team, count(assignee) AS assigned_tasks, count(*) - count(assignee) AS unassigned_tasks
    FROM cleaned GROUP BY team
)
LEFT JOIN ({AGENT_WORKLOAD}) USING (team)
GROUP BY team, assigned_tasks, unassigned_tasks"""

PROFILE_FILES_READ = f"""
WITH {SAVED_PROFILES}
SELECT team, agent, category, file_id, tie_break AS list_position, workload, coalesce(share, 0) AS affinity
FROM agents JOIN (SELECT DISTINCT team, category FROM shares) USING (team)
LEFT JOIN shares USING (team, agent, category)"""

TEAM_ROSTER = f"""
WITH {SAVED_PROFILES}
SELECT team, agent, {_DISPLAY_NAME} AS display_name, workload AS open_tasks,
       row_number() OVER (PARTITION BY team ORDER BY workload DESC, agent)::INT AS roster_rank
FROM agents"""

AGENT_AFFINITY_MATRIX = f"""
WITH {SAVED_PROFILES}
SELECT team, agent, {_DISPLAY_NAME} AS display_name, m['Backend'] AS backend, m['Bug'] AS bug, m['DevOps'] AS devops,
       m['Documentation'] AS documentation, m['Feature Request'] AS feature_request, m['Testing'] AS testing,
       m['UI/UX'] AS ui_ux
FROM (SELECT *, stored::MAP(TEXT, DOUBLE) AS m FROM listed)"""
