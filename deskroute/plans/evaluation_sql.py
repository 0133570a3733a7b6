"""DuckDB reference queries for the evaluation jobs."""

from deskroute.plans.exploration_sql import LEVELS

_LABELS = """
scored AS (SELECT DISTINCT * FROM holdout_log WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL),
run_labels AS (SELECT run_id, true_label AS label FROM scored UNION SELECT run_id, predicted_label FROM scored),
label_counts AS (
    SELECT run_id, label, count(*) FILTER (true_label = label) AS support,
           count(*) FILTER (predicted_label = label) AS predicted,
           count(*) FILTER (true_label = label AND predicted_label = label) AS correct
    FROM run_labels JOIN scored USING (run_id) GROUP BY run_id, label
),
label_scores AS (
    SELECT *, if(correct = 0, 0, correct / predicted) AS p, if(correct = 0, 0, correct / support) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f
    FROM label_counts
)"""

RUN_METRICS = f"""
WITH {_LABELS}
SELECT run_id, experiment_id, job, model, sum(support)::BIGINT AS scored_rows, sum(correct) / scored_rows AS accuracy,
       sum(p * support) / scored_rows AS weighted_precision, sum(r * support) / scored_rows AS weighted_recall,
       sum(f * support) / scored_rows AS weighted_f1
FROM model_runs JOIN label_scores USING (run_id) GROUP BY run_id, experiment_id, job, model"""

RUN_CLASS_REPORT = f"""
WITH {_LABELS}
SELECT run_id, 'label' AS kind, label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM label_scores
UNION ALL SELECT run_id, 'macro', '', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM label_scores GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', '', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM label_scores GROUP BY run_id"""

RUN_CONFUSION_MATRIX = f"""
WITH {_LABELS}, {LEVELS},
placed AS (
    SELECT run_id, label, row_number() OVER (PARTITION BY run_id ORDER BY priority_rank NULLS LAST, label)::INT AS place
    FROM run_labels LEFT JOIN levels ON priority = label
)
SELECT t.run_id, t.label AS true_label, p.label AS predicted_label, t.place AS true_position,
       p.place AS predicted_position, count(task_id) AS task_count
FROM placed t JOIN placed p USING (run_id)
LEFT JOIN scored s ON s.run_id = t.run_id AND s.true_label = t.label AND s.predicted_label = p.label
GROUP BY t.run_id, t.label, p.label, t.place, p.place"""

BEST_MODEL_PER_EXPERIMENT = f"""
SELECT experiment_id, run_id, model, weighted_f1, count(*) OVER (PARTITION BY experiment_id)::INT AS candidates,
       lead(weighted_f1) OVER ranking AS runner_up_f1
FROM ({RUN_METRICS})
WINDOW ranking AS (PARTITION BY experiment_id ORDER BY round(weighted_f1, 9) DESC, run_id)
QUALIFY row_number() OVER ranking = 1"""

TUNED_MODEL_PROMOTION = f"""
WITH firsts AS (
    SELECT * FROM ({RUN_METRICS}) WHERE job = 'tuning'
    QUALIFY row_number() OVER (PARTITION BY experiment_id, model ORDER BY run_id) = 1
)
SELECT e.experiment_id, b.weighted_f1 AS baseline_f1, t.weighted_f1 AS tuned_f1,
       coalesce(round(tuned_f1, 9) > round(baseline_f1, 9), false) AS promoted,
       if(promoted, t.run_id, b.run_id) AS kept_run_id
FROM (SELECT DISTINCT experiment_id FROM model_runs WHERE job = 'tuning') e
LEFT JOIN firsts b ON b.experiment_id = e.experiment_id AND b.model = 'baseline_forest'
LEFT JOIN firsts t ON t.experiment_id = e.experiment_id AND t.model = 'tuned_forest'"""


def _format_percent(ratio: str) -> str:
    return f"printf('%.1f%%', round_even(round({ratio} * 1e11) / 1e8, 0) / 10)"


METRICS_PERCENT_TABLE = f"""
SELECT run_id, experiment_id, model, {_format_percent("accuracy")} AS accuracy_pct,
       {_format_percent("weighted_precision")} AS precision_pct, {_format_percent("weighted_recall")} AS recall_pct,
       {_format_percent("weighted_f1")} AS f1_pct
FROM ({RUN_METRICS})"""

PRIORITY_ERROR_DISTANCE = f"""
WITH {_LABELS}, {LEVELS}
SELECT model, gap::INT AS level_gap, count(*) FILTER (p.priority_rank - t.priority_rank = gap) AS predictions,
       predictions / count(*) AS share
FROM scored JOIN model_runs USING (run_id)
JOIN levels t ON t.priority = true_label JOIN levels p ON p.priority = predicted_label, range(-3, 4) gaps(gap)
WHERE job IN ('priority', 'tuning') GROUP BY model, gap"""

TEAM_MODEL_ACCURACY = f"""
WITH {_LABELS}
SELECT *, correct / predictions AS accuracy,
       sum(correct) OVER pooled / sum(predictions) OVER pooled AS overall_accuracy
FROM (
    SELECT team, job, model, count(*) AS predictions, count(*) FILTER (true_label = predicted_label) AS correct
    FROM scored JOIN model_runs USING (run_id) JOIN (SELECT DISTINCT task_id, team FROM tasks) USING (task_id)
    GROUP BY team, job, model
)
WINDOW pooled AS (PARTITION BY job, model)"""
