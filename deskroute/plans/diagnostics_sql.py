"""DuckDB reference queries for the naive Bayes model and its predictions."""

from deskroute.labels import CATEGORIES
from deskroute.plans.features_sql import SUBMISSION_WEIGHTS, task_weights
from deskroute.plans.preparation_sql import HAS_TEXT

_BAYES = f"""{task_weights(3000)},
priors AS (
    SELECT category, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM preprocessed WHERE category IN {CATEGORIES} GROUP BY category
),
masses AS (SELECT category, term, sum(weight) AS mass FROM preprocessed JOIN task_weights USING (task_id) GROUP BY ALL),
bayes AS (
    SELECT category, term,
           ln((coalesce(mass, 0) + 1) / sum(coalesce(mass, 0) + 1) OVER (PARTITION BY category)) AS log_likelihood,
           log_prior
    FROM (SELECT * FROM priors, vocabulary) LEFT JOIN masses USING (category, term)
)"""

CATEGORY_BAYES_WEIGHTS = f"WITH {_BAYES} SELECT * FROM bayes"

CATEGORY_BAYES_PREDICT = f"""
WITH {_BAYES}, {SUBMISSION_WEIGHTS},
evidence AS (
    SELECT submission_id, category, log_prior AS part
    FROM (SELECT submission_id FROM new_tasks WHERE {HAS_TEXT}), priors
    UNION ALL SELECT submission_id, category, weight * log_likelihood FROM submission_weights JOIN bayes USING (term)
),
scores AS (
    SELECT submission_id, category, sum(part) AS score, max(sum(part)) OVER (PARTITION BY submission_id) AS log_score
    FROM evidence GROUP BY submission_id, category
)
SELECT submission_id, min(category) FILTER (score >= log_score - 1e-9) AS predicted_category, log_score,
       1 / sum(exp(score - log_score)) AS probability
FROM scores GROUP BY submission_id, log_score"""
