"""DuckDB SQL equivalents of the feature engineering jobs."""

from deskroute.labels import CATEGORIES, PRIORITIES
from deskroute.plans.preparation_sql import (
    CLEANED,
    CONTENT_WORDS,
    LETTER_RUNS,
    PREPROCESSED,
    stems,
    ordered_stems_sql,
)


def _term_counts_sql(stem_table: str) -> str:
    return f"""
    SELECT id, term, count(*)::INT AS term_count
    FROM (
        SELECT id, unnest([stem, stem || ' ' || lead(stem) OVER (PARTITION BY id ORDER BY place)]) AS term
        FROM {stem_table} WHERE len(stem) > 1
    )
    WHERE term IS NOT NULL GROUP BY id, term"""


def _tfidf_sql(term_table: str, row_id: str) -> str:
    return f"""
    SELECT id AS {row_id}, term, term_count,
           term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM {term_table} JOIN vocabulary USING (term)"""


def task_weights(vocabulary_size: int) -> str:
    """Build the CTEs for ``vocabulary`` and the TF-IDF ``task_weights``, including their dependencies."""
    return f"""{PREPROCESSED},
    task_terms AS ({_term_counts_sql("task_stems")}),
    counted AS (
        SELECT term, sum(term_count)::BIGINT AS occurrences, count(*) AS task_count FROM task_terms GROUP BY term
    ),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, task_count,
               ln((1 + (SELECT count(*) FROM preprocessed)) / (1 + task_count)) + 1 AS idf
        FROM (SELECT * FROM counted ORDER BY occurrences DESC, term LIMIT {vocabulary_size})
    ),
    task_weights AS ({_tfidf_sql("task_terms", "task_id")})"""


SUBMISSION_WEIGHTS = f"""
new_tasks AS (SELECT DISTINCT * FROM submissions),
new_stems AS ({ordered_stems_sql("new_tasks", "submission_id")}),
new_terms AS ({_term_counts_sql("new_stems")}),
submission_weights AS ({_tfidf_sql("new_terms", "submission_id")})"""

DESCRIPTION_TOKENS = f"""
WITH {CLEANED}
SELECT task_id, len(runs)::INT AS raw_token_count, len(tokens)::INT AS token_count, tokens
FROM (SELECT task_id, {LETTER_RUNS} AS runs, {CONTENT_WORDS} AS tokens FROM cleaned)"""

TOKEN_STEMS = f"""
WITH words AS (SELECT unnest(tokens) AS token FROM ({DESCRIPTION_TOKENS}))
SELECT token, stem, count(*) AS occurrences FROM words JOIN ({stems("words")}) USING (token) GROUP BY token, stem"""

TERM_COUNTS = f"""
WITH {task_weights(3000)}
SELECT term, len(string_split(term, ' '))::INT AS stem_count, occurrences, task_count FROM counted"""

TERM_VOCABULARY = f"WITH {task_weights(3000)} SELECT * FROM vocabulary"

TASK_TFIDF = f"WITH {task_weights(3000)} SELECT * FROM task_weights"

SUBMISSION_TFIDF = (
    f"WITH {task_weights(3000)}, {SUBMISSION_WEIGHTS} SELECT * FROM submission_weights"
)

PRIORITY_FEATURES = f"""
WITH {task_weights(2000)}
SELECT task_id, 'term:' || term AS feature, weight AS value FROM task_weights
UNION ALL SELECT task_id, 'category:' || category, 1 FROM preprocessed WHERE category IN {CATEGORIES}"""

CATEGORY_TOP_TERMS = f"""
WITH {task_weights(3000)},
sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM preprocessed WHERE category IN {CATEGORIES}),
means AS (
    SELECT category, term, count(*) AS task_count, sum(weight) / size AS mean_weight
    FROM sized JOIN task_weights USING (task_id) GROUP BY category, term, size
)
SELECT category, term, row_number() OVER (PARTITION BY category ORDER BY round(mean_weight, 9) DESC, term)::INT
           AS term_rank,
       task_count, mean_weight
FROM means QUALIFY term_rank <= 20"""

PRIORITY_CLASS_WEIGHTS = f"""
WITH {PREPROCESSED}
SELECT priority, (list_position({sorted(PRIORITIES)}, priority) - 1)::INT AS label_code, count(*) AS task_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM preprocessed WHERE priority IN {PRIORITIES} GROUP BY priority"""
