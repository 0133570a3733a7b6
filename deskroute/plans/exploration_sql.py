"""DuckDB SQL equivalents of the exploration jobs."""

from deskroute.plans.preparation_sql import BREACH_FLAG, CLEANED, SPACE, moment

LEVELS = "levels(priority, priority_rank) AS (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Urgent', 4))"

_WORD_COUNTS = f"WITH {CLEANED} SELECT len(regexp_extract_all(description, '[^{SPACE}]+')) AS x FROM cleaned"

_OUTCOMES = f"""{CLEANED}, {LEVELS},
outcomes AS (
    SELECT *, {BREACH_FLAG} AS flag, CASE WHEN isfinite(resolution_hours) THEN resolution_hours END AS hours
    FROM cleaned JOIN levels USING (priority)
)"""

_OUTLIER_BOUNDS = f"""{_OUTCOMES},
quartiles AS (
    SELECT priority, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.5) AS median,
           quantile_cont(hours, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM outcomes GROUP BY priority
),
fenced AS (
    SELECT *, CASE WHEN hours < low_fence - 1e-9 THEN 'low' WHEN hours > high_fence + 1e-9 THEN 'high' END AS side
    FROM outcomes JOIN quartiles USING (priority)
)"""


def _histogram(values_sql: str) -> str:
    return f"""
    WITH xs AS ({values_sql}),
    extent AS (
        SELECT 2 * min(x) - (min(x) = max(x))::INT AS lo2, 2 * max(x) + (min(x) = max(x))::INT AS hi2
        FROM xs HAVING count(x) > 0
    ),
    counts AS (SELECT least(30 * (2 * x - lo2) // (hi2 - lo2) + 1, 30) AS bin, count(x) AS n FROM xs, extent GROUP BY 1)
    SELECT bin::INT AS bin, (lo2 + (bin - 1) * (hi2 - lo2) / 30) / 2 AS lower_edge,
           (lo2 + bin * (hi2 - lo2) / 30) / 2 AS upper_edge, coalesce(n, 0) AS task_count
    FROM (SELECT *, unnest(range(1, 31)) AS bin FROM extent) LEFT JOIN counts USING (bin)"""


TEAM_DATASET_OVERVIEW = f"""
WITH {CLEANED}
SELECT team, count(*) AS task_count,
       count(DISTINCT category) AS category_count,
       coalesce(string_agg(DISTINCT category, ', ' ORDER BY category), '') AS categories,
       count(DISTINCT priority) AS priority_count,
       coalesce(string_agg(DISTINCT priority, ', ' ORDER BY priority), '') AS priorities,
       count(DISTINCT assignee) AS member_count
FROM cleaned GROUP BY team"""

CATEGORY_DISTRIBUTION = f"""
WITH {CLEANED}
SELECT category, count(*) AS task_count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, category)::INT AS category_rank
FROM cleaned WHERE category IS NOT NULL GROUP BY category"""

PRIORITY_DISTRIBUTION = f"""
WITH {CLEANED}, {LEVELS}
SELECT team, l.priority, priority_rank, nullif(count(*) FILTER (c.priority = l.priority), 0) AS task_count
FROM cleaned c, levels l GROUP BY ALL"""

CATEGORY_PRIORITY_CROSSTAB = f"""
WITH {CLEANED}
SELECT category,
       count(*) FILTER (priority = 'Low') AS low_tasks, count(*) FILTER (priority = 'Medium') AS medium_tasks,
       count(*) FILTER (priority = 'High') AS high_tasks, count(*) FILTER (priority = 'Urgent') AS urgent_tasks,
       count(*) - low_tasks - medium_tasks - high_tasks - urgent_tasks AS other_tasks
FROM cleaned WHERE category IS NOT NULL AND priority IS NOT NULL GROUP BY category"""

SLA_BREACH_BY_PRIORITY = f"""
WITH {_OUTCOMES}
SELECT priority, priority_rank, count(flag) AS recognized_tasks, count(*) FILTER (flag = 1) AS breached_tasks,
       count(*) - count(flag) AS unrecognized_tasks, avg(flag) AS breach_rate
FROM outcomes GROUP BY priority, priority_rank"""

RESOLUTION_BOX_STATS = f"""
WITH {_OUTLIER_BOUNDS}
SELECT priority, count(hours) AS value_count, q1, median, q3,
       least(min(hours) FILTER (side IS NULL), q1) AS whisker_low,
       greatest(max(hours) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS outlier_count
FROM fenced GROUP BY priority, q1, median, q3"""

RESOLUTION_OUTLIERS = f"""
WITH {_OUTLIER_BOUNDS}
SELECT task_id, team, priority, resolution_hours, side, if(side = 'low', low_fence, high_fence) AS fence
FROM fenced WHERE side IS NOT NULL"""

PRIORITY_OUTCOME_CORRELATION = f"""
WITH {_OUTCOMES},
raw AS (
    SELECT team, count(hours) AS hours_tasks, nullif(corr(priority_rank, hours), 'NaN') AS hours_r,
           count(flag) AS flag_tasks, nullif(corr(priority_rank, flag), 'NaN') AS flag_r
    FROM outcomes GROUP BY team
)
SELECT team, hours_tasks, if(abs(hours_r) < 1e-9, 0, hours_r) AS hours_correlation,
       flag_tasks, if(abs(flag_r) < 1e-9, 0, flag_r) AS breach_correlation
FROM raw"""

DESCRIPTION_LENGTH_STATS = f"""
SELECT count(*) AS task_count, avg(x) AS mean_words, stddev_samp(x) AS std_words, min(x) AS min_words,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_words
FROM ({_WORD_COUNTS})"""

DESCRIPTION_LENGTH_HISTOGRAM = _histogram(_WORD_COUNTS)

DESCRIPTION_LENGTH_DENSITY = f"""
WITH xs AS ({_WORD_COUNTS}),
shape AS (SELECT min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM xs HAVING lo < hi),
grid AS (SELECT i::INT AS grid_point, lo + i * (hi - lo) / 199 AS words, h FROM shape, range(200) points(i)),
curve AS (
    SELECT grid_point, words, avg(exp(-pow((words - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
    FROM grid, xs GROUP BY grid_point, words
)
SELECT grid_point, words, if(d < 1e-12, 0, d) AS density FROM curve"""

TASK_DEADLINE_DAYS = f"""
WITH {CLEANED}
SELECT task_id, created::DATE AS created_on, due::DATE AS due_on,
       floor((epoch(due) - epoch(created)) / 86400)::INT AS days_given
FROM (SELECT task_id, {moment("created_date")} AS created, {moment("deadline")} AS due FROM cleaned)"""

_DEADLINE_DAYS = f"SELECT days_given::BIGINT AS x FROM ({TASK_DEADLINE_DAYS}) WHERE days_given IS NOT NULL"

DEADLINE_DAYS_HISTOGRAM = _histogram(_DEADLINE_DAYS)

_MIN_MEAN_MAX = "unnest(['min', 'mean', 'max']), unnest([min(x), avg(x), max(x)])"

TASKS_EXPLORE = f"""
WITH {CLEANED}, {LEVELS}
SELECT 'rows' AS section, 'raw' AS label, count(*)::DOUBLE AS value FROM tasks
UNION ALL SELECT 'rows', 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'category', category, task_count FROM ({CATEGORY_DISTRIBUTION})
UNION ALL SELECT 'priority', priority, count(*) FROM cleaned JOIN levels USING (priority) GROUP BY priority
UNION ALL SELECT 'sla_breach_rate', priority, breach_rate FROM ({SLA_BREACH_BY_PRIORITY})
UNION ALL SELECT 'resolution_median', priority, median FROM ({RESOLUTION_BOX_STATS})
UNION ALL SELECT 'description_words', {_MIN_MEAN_MAX} FROM ({_WORD_COUNTS})
UNION ALL SELECT 'deadline_days', {_MIN_MEAN_MAX} FROM ({_DEADLINE_DAYS})"""
