"""DuckDB SQL equivalents of the preparation jobs, including a separate regex-based stemmer."""

from deskroute.functions.stemming import (
    DERIVED_SUFFIXES,
    DOUBLE_SUFFIXES,
    IRREGULAR_STEMS,
    RESIDUAL_SUFFIXES,
)
from deskroute.functions.text import ENGLISH_STOP_WORDS
from deskroute.labels import CATEGORIES, PRIORITIES
from deskroute.schemas import TASKS

SPACE = r"\s\x0B\x85\p{Z}"
HAS_TEXT = f"coalesce(regexp_matches(description, '[^{SPACE}]'), false)"
CLEANED = f"cleaned AS (SELECT DISTINCT * FROM tasks WHERE {HAS_TEXT})"

# DuckDB lowercases İ to a plain i; full Unicode case mapping adds a combining dot, which ends the token.
LETTER_RUNS = (
    "regexp_extract_all(lower(replace(coalesce(description, ''), 'İ', 'i ')), '[a-z]+')"
)
CONTENT_WORDS = f"[run FOR run IN {LETTER_RUNS} IF len(run) > 2 AND NOT list_contains({list(ENGLISH_STOP_WORDS)}, run)]"

BREACH_FLAG = f"""CASE
    WHEN regexp_full_match(lower(sla_breached), '[{SPACE}]*(yes|true|1)[{SPACE}]*') THEN 1
    WHEN regexp_full_match(lower(sla_breached), '[{SPACE}]*(no|false|0)[{SPACE}]*') THEN 0 END"""


def moment(column: str) -> str:
    """Build a SQL expression that parses a string column as a timestamp, yielding null for invalid values."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    is_well_formed = f"regexp_full_match({column}, '{pattern}') AND {column} > '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({column} AS TIMESTAMP) END"


# Column w holds the word being stemmed. A y that acts as a consonant is encoded as Y.
_MEASURE_1 = "[aeiouy][^aeiouy]"
_MEASURE_2 = f"{_MEASURE_1}.*{_MEASURE_1}"
_SHORT_SYLLABLE = "([aeiouy][^aeiouy]|[^aeiouy]+[aeiouy][^aeiouywxY])"
_BASE = "regexp_replace(w, '(ed|ing)$', '')"


def _suffix_rules(replacements: dict[str, str], stem_pattern: str) -> str:
    return " ".join(
        f"WHEN w LIKE '%{suffix}' THEN CASE WHEN regexp_matches(w, '{stem_pattern}.*{suffix}$') "
        f"THEN left(w, -{len(suffix)}) || '{replacements[suffix]}' ELSE w END"
        for suffix in sorted(replacements, key=len, reverse=True)
    )


_STEMMING_STEPS = [
    "WHEN w LIKE '%sses' OR (w LIKE '%ies' AND len(w) <> 4) THEN left(w, -2) "
    "WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN left(w, -1)",
    f"""WHEN w LIKE '_ied' THEN left(w, -1) WHEN w LIKE '%ied' THEN left(w, -2)
    {_suffix_rules({"eed": "ee"}, _MEASURE_1)}
    WHEN regexp_full_match(w, '.*[aeiouy].*(ed|ing)') THEN CASE
        WHEN regexp_full_match({_BASE}, '.*(at|bl|iz)|{_SHORT_SYLLABLE}') THEN {_BASE} || 'e'
        WHEN regexp_matches({_BASE}, '[^aeiouylsz]$') AND lower({_BASE}[-1]) = {_BASE}[-2] THEN left({_BASE}, -1)
        ELSE {_BASE} END""",
    "WHEN regexp_matches(w, '.[^aeiouy]y$') THEN left(w, -1) || 'i'",
    _suffix_rules({"alli": "al"}, _MEASURE_1),
    f"WHEN regexp_matches(w, '[aeiouy].*logi$') THEN left(w, -1) {_suffix_rules(DOUBLE_SUFFIXES, _MEASURE_1)}",
    _suffix_rules(DERIVED_SUFFIXES, _MEASURE_1),
    f"WHEN regexp_matches(w, '[^st]ion$') THEN w {_suffix_rules(RESIDUAL_SUFFIXES | {'ion': ''}, _MEASURE_2)}",
    f"WHEN regexp_full_match(w, '{_SHORT_SYLLABLE}e') THEN w {_suffix_rules({'e': ''}, _MEASURE_1)}",
    f"WHEN w LIKE '%ll' AND regexp_matches(w, '{_MEASURE_2}') THEN left(w, -1)",
]


def stems(token_table: str) -> str:
    """Build a query that returns the ``stem`` of each distinct ``token`` in a table."""
    steps = [
        rf"SELECT DISTINCT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM {token_table}"
    ]
    for index, rules in enumerate(_STEMMING_STEPS):
        steps.append(f"SELECT token, CASE {rules} ELSE w END AS w FROM step_{index}")
    irregular_cases = " ".join(
        f"WHEN '{word}' THEN '{stem}'" for word, stem in IRREGULAR_STEMS.items()
    )
    return f"""
    WITH {", ".join(f"step_{index} AS MATERIALIZED ({step})" for index, step in enumerate(steps))}
    SELECT token, CASE token {irregular_cases} ELSE lower(w) END AS stem FROM step_{len(_STEMMING_STEPS)}"""


def ordered_stems_sql(table: str, row_id: str) -> str:
    """Build a query for the row ``id``, position (``place``) and ``stem`` of each content word in the descriptions."""
    return f"""
    WITH words AS (
        SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT {row_id} AS id, {CONTENT_WORDS} AS tokens FROM {table})
    )
    SELECT id, place, stem FROM words JOIN ({stems("words")}) USING (token)"""


PREPROCESSED = f"""{CLEANED},
task_stems AS ({ordered_stems_sql("cleaned", "task_id")}),
preprocessed AS (
    SELECT * FROM cleaned
    JOIN (SELECT id AS task_id, string_agg(stem, ' ' ORDER BY place) AS clean_text FROM task_stems GROUP BY id)
    USING (task_id)
)"""

TASKS_CLEAN = f"WITH {CLEANED} SELECT * FROM cleaned"

TASKS_PREPROCESS = f"WITH {PREPROCESSED} SELECT task_id, team, category, priority, clean_text FROM preprocessed"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{TASKS[name].dataType.simpleString()}' AS data_type,
           count(*) AS total_rows,
           count(*) FILTER ({name} IS NULL OR (typeof({name}) = 'DOUBLE' AND {name}::TEXT LIKE '%nan')) AS missing_rows,
           total_rows - missing_rows AS present_rows
    FROM tasks""" for position, name in enumerate(TASKS.names, start=1))

CLEANING_AUDIT = f"""
SELECT team, count(*) AS raw_rows, count(*) - count(DISTINCT task_id) AS repeated_rows,
       count(DISTINCT task_id) FILTER (NOT has_text) AS blank_rows,
       count(DISTINCT task_id) FILTER (has_text AND words = 0) AS wordless_rows,
       count(DISTINCT task_id) FILTER (words > 0) AS kept_rows
FROM (SELECT team, task_id, {HAS_TEXT} AS has_text, len({CONTENT_WORDS}) AS words FROM tasks)
GROUP BY team"""

TASK_VALUE_AUDIT = " UNION ".join(
    f"""
    SELECT task_id, '{name}' AS column_name, team, {name} AS raw_value
    FROM tasks WHERE {name} IS NOT NULL AND {is_invalid}"""
    for name, is_invalid in {
        "category": f"category NOT IN {CATEGORIES}",
        "priority": f"priority NOT IN {PRIORITIES}",
        "created_date": f"{moment('created_date')} IS NULL",
        "deadline": f"{moment('deadline')} IS NULL",
        "sla_breached": f"{BREACH_FLAG} IS NULL",
    }.items()
)
