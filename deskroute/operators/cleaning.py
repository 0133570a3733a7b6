"""Deduplicate tasks, filter out unusable ones and audit the dropped rows.

Rows with the same ID are exact duplicates, so jobs select only the columns they need before deduplicating. This
keeps long text out of the shuffle, and partial aggregation collapses heavily duplicated rows on the map side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from deskroute.functions.text import clean_text, has_content_word, has_text
from deskroute.functions.values import parse_flag, parse_timestamp
from deskroute.labels import has_valid_label


def _deduplicate_tasks(
    tasks: DataFrame, columns: tuple[Column | str, ...]
) -> DataFrame:
    return (tasks.select("task_id", *columns) if columns else tasks).distinct()


def cleaned(tasks: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated tasks with a non-blank description.

    Selects ``task_id`` and the given columns, or all columns if none are given.
    """
    return _deduplicate_tasks(tasks.filter(has_text("description")), columns)


def filter_tasks_with_content(tasks: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``cleaned``, but keep only tasks with at least one word left after text preprocessing."""
    return _deduplicate_tasks(tasks.filter(has_content_word("description")), columns)


def with_clean_text(tasks: DataFrame) -> DataFrame:
    """Add ``clean_text``, which is empty if the description has no content words."""
    return tasks.withColumn("clean_text", clean_text("description"))


def preprocess_tasks(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return ``task_id``, the given columns and ``clean_text`` for each distinct task with non-empty cleaned text."""
    return with_clean_text(
        filter_tasks_with_content(tasks, *columns, "description")
    ).drop("description")


def find_blank_submissions(submissions: DataFrame) -> DataFrame:
    """Return submissions that cannot be triaged due to a null or blank description, with the ``reason``."""
    reason = when(col("description").isNull(), "no description").otherwise(
        "blank description"
    )
    return submissions.filter(~has_text("description")).withColumn("reason", reason)


def audit_cleaning(tasks: DataFrame) -> DataFrame:
    """Break down each team's raw row count by outcome: duplicate, blank, no content words or kept."""
    status = (
        when(~has_text("description"), "blank")
        .when(has_content_word("description"), "kept")
        .otherwise("wordless")
    )
    row_counts = tasks.groupBy("task_id", "team", status.alias("fate")).count()
    return row_counts.groupBy("team").agg(
        F.sum("count").alias("raw_rows"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *(
            count_if(col("fate") == name).alias(f"{name}_rows")
            for name in ("blank", "wordless", "kept")
        ),
    )


def find_invalid_values(tasks: DataFrame) -> DataFrame:
    """Return one row per task and column containing an invalid label, date or flag."""
    checks = {
        "category": has_valid_label("category"),
        "priority": has_valid_label("priority"),
        "created_date": parse_timestamp("created_date").isNotNull(),
        "deadline": parse_timestamp("deadline").isNotNull(),
        "sla_breached": parse_flag("sla_breached").isNotNull(),
    }
    columns = [name for name in checks if name in tasks.columns]
    invalid_values = tasks.select(
        "task_id",
        "team",
        *(when(~checks[name], col(name)).alias(name) for name in columns),
    )
    violations = invalid_values.unpivot(
        ["task_id", "team"], columns, "column_name", "raw_value"
    ).dropna(subset="raw_value")
    return violations.select("task_id", "column_name", "team", "raw_value").distinct()
