"""DuckDB reference queries for the assignment jobs, scoring every task against every agent in its team."""

from deskroute.labels import CATEGORIES, PRIORITIES
from deskroute.plans.workforce_sql import (
    HISTORY_PROFILES,
    OPEN_TASK_PROFILES,
    SAVED_PROFILES,
)

_URGENT = "coalesce(priority IN ('High', 'Urgent'), false)"
_REQUESTS = "requests AS (SELECT DISTINCT * FROM submissions)"

_SCORES = f"""
averaged AS (
    SELECT *, (sum(workload) OVER (PARTITION BY team))::DOUBLE / count(*) OVER (PARTITION BY team) AS average
    FROM agents
),
scores AS (
    SELECT *, coalesce(share, 0) AS affinity, if(average = 0, 0, workload / average) AS normalized_load,
           if({_URGENT} AND workload > average * 1.15::DOUBLE, 0.6, 0)::DOUBLE AS penalty,
           (affinity - normalized_load) - penalty AS score
    FROM requests JOIN averaged USING (team) LEFT JOIN shares USING (team, agent, category)
)"""


def _recommendations_sql(profile_ctes: str, prefix: str) -> str:
    return f"""
    WITH {profile_ctes}, {_REQUESTS}, {_SCORES},
    best AS (
        SELECT submission_id, agent AS assignee, score,
               printf('{prefix} handles %.0f%% of their tasks in ''%s'', ',
                      agent, affinity * 100, coalesce(category, ''))
               || printf(
                   'currently has %d open tasks (%s team average of %.1f)', workload,
                   CASE sign(workload - average) WHEN 1 THEN 'above' WHEN 0 THEN 'at' ELSE 'below' END, average
               ) AS reasoning
        FROM scores QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY score DESC, tie_break) = 1
    )
    SELECT submission_id, team, assignee, score, reasoning FROM requests LEFT JOIN best USING (submission_id)"""


def _decision_ctes(profile_ctes: str, start_load: str) -> str:
    """Build the CTEs up to ``decisions``. Each recursive step assigns one task per team."""
    return f"""RECURSIVE {profile_ctes}, {_REQUESTS}, {_SCORES},
    queue AS MATERIALIZED (
        SELECT team, submission_id, category, priority,
               row_number() OVER (PARTITION BY team ORDER BY received_at, submission_id) AS seq,
               list(agent ORDER BY agent) AS names, list(affinity ORDER BY agent) AS fits
        FROM scores GROUP BY team, submission_id, category, priority, received_at
    ),
    steps(team, seq, loads, chosen, score) AS (
        SELECT team, 0::BIGINT, list({start_load}::BIGINT ORDER BY agent), 0, 0::DOUBLE FROM agents GROUP BY team
        UNION ALL
        SELECT team, seq, list_transform(loads, lambda n, i: n + (i = chosen)::INT), chosen, list_max(options)
        FROM (
            SELECT *, list_position(options, list_max(options)) AS chosen
            FROM (
                SELECT q.team, q.seq, loads, list_transform(loads, lambda n, i:
                    (fits[i] - if(average = 0, 0, n / average))
                    - if({_URGENT} AND n > average * 1.15::DOUBLE, 0.6, 0)::DOUBLE) AS options
                FROM (SELECT *, list_sum(loads)::DOUBLE / len(loads) AS average FROM steps) s
                JOIN queue q ON q.team = s.team AND q.seq = s.seq + 1
            )
        )
    ),
    decisions AS (
        SELECT submission_id, team, seq, category, priority, names[chosen] AS assignee, score,
               loads[chosen] AS load_after
        FROM steps JOIN queue USING (team, seq)
    )"""


def _assigned_loads_sql(log_table: str) -> str:
    return f"""
    SELECT a.team, agent, workload, count(assignee) AS new_tasks, count(*) FILTER ({_URGENT}) AS urgent_tasks
    FROM agents a LEFT JOIN {log_table} l ON l.team = a.team AND assignee = agent GROUP BY a.team, agent, workload"""


ASSIGN_RECOMMEND = _recommendations_sql(HISTORY_PROFILES, "Assigned to %s —")

ASSIGN_BY_OPEN_TASKS = _recommendations_sql(OPEN_TASK_PROFILES, "Assigned to %s —")

ASSIGN_FROM_SAVED_PROFILES = _recommendations_sql(SAVED_PROFILES, "%s")

AGENT_SCORES = f"""
WITH {HISTORY_PROFILES}, {_REQUESTS}, {_SCORES}
SELECT submission_id, agent, team, affinity, normalized_load, penalty, score FROM scores"""

ASSIGNMENT_DECISION_TABLE = f"""
WITH {HISTORY_PROFILES},
requests AS (
    SELECT DISTINCT team, category, priority
    FROM agents, unnest({list(CATEGORIES)} || [NULL]) c(category), unnest({list(PRIORITIES)}) p(priority)
), {_SCORES},
best AS (
    SELECT team, coalesce(category, '(unknown)') AS category, priority, agent AS assignee, score,
           lead(agent) OVER ranking AS runner_up, lead(score) OVER ranking AS runner_up_score
    FROM scores WINDOW ranking AS (PARTITION BY team, category, priority ORDER BY score DESC, agent)
    QUALIFY row_number() OVER ranking = 1
)
SELECT best.*, best.assignee <> low.assignee AS penalty_changed_choice
FROM best JOIN best low USING (team, category) WHERE low.priority = 'Low'"""

ASSIGNMENT_WEIGHT_SWEEP = f"""
WITH {HISTORY_PROFILES}, {_REQUESTS}, {_SCORES},
settings AS (
    SELECT * FROM unnest([0.25, 1, 2]::DOUBLE[]) w(workload_weight), unnest([0, 0.6, 1.2]::DOUBLE[]) p(urgency_penalty),
                  unnest([1, 1.15, 1.3]::DOUBLE[]) t(overload_threshold)
),
winners AS (
    SELECT * FROM scores, settings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY submission_id, workload_weight, urgency_penalty, overload_threshold
        ORDER BY (affinity - workload_weight * normalized_load)
                 - if({_URGENT} AND workload > average * overload_threshold, urgency_penalty, 0) DESC, agent
    )
)
SELECT workload_weight, urgency_penalty, overload_threshold, count(agent) AS assigned,
       count(*) FILTER (agent <> assignee) AS changed,
       count(*) FILTER ({_URGENT} AND workload > average * 1.15::DOUBLE) AS urgent_to_overloaded,
       avg(affinity) AS mean_affinity
FROM settings LEFT JOIN winners USING (workload_weight, urgency_penalty, overload_threshold)
LEFT JOIN (SELECT submission_id, assignee FROM ({ASSIGN_RECOMMEND})) USING (submission_id)
GROUP BY workload_weight, urgency_penalty, overload_threshold"""

ASSIGN_GREEDY = f"WITH {_decision_ctes(HISTORY_PROFILES, '0')} SELECT * FROM decisions"

ASSIGN_GREEDY_FROM_LOADS = f"""
WITH {_decision_ctes(SAVED_PROFILES, "workload")}
SELECT team, agent, workload AS start_load, new_tasks, urgent_tasks, workload + new_tasks AS final_load
FROM ({_assigned_loads_sql("decisions")})"""

POLICY_AGENT_LOADS = f"""
WITH {_decision_ctes(HISTORY_PROFILES, "0")},
recommended AS (SELECT * FROM ({ASSIGN_RECOMMEND}) JOIN requests USING (submission_id, team))
SELECT team, agent, workload, s.new_tasks AS static_tasks, s.urgent_tasks AS static_urgent,
       g.new_tasks AS greedy_tasks, g.urgent_tasks AS greedy_urgent
FROM ({_assigned_loads_sql("recommended")}) s JOIN ({_assigned_loads_sql("decisions")}) g USING (team, agent, workload)"""
