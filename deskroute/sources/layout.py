"""Paths of the job outputs that downstream jobs depend on, relative to a common output folder."""

from pyspark.sql import SparkSession

from deskroute.sources.storage import new_shared_folder

IMPORTED = "imported"

CLEANED_TASKS = "cleaned_tasks"
CLEANED_TASKS_CSV = "cleaned_tasks_csv"
CLEANING_COUNTS = "cleaning_counts"

PREPROCESSED_TASKS = "preprocessed_tasks"
PREPROCESSING_COUNTS = "preprocessing_counts"
PREPROCESSING_PREVIEW = "preprocessing_preview"

VOCABULARY = "vocabulary"
CATEGORY_MODEL = "category_model"
PRIORITY_MODEL = "priority_model"
STARTER_MODELS = "starter_models"
METRICS = "metrics"
CATEGORY_COMPARISON = "category_comparison"
PRIORITY_COMPARISON = "priority_comparison"
TUNING_COMPARISON = "tuning_comparison"

AGENT_PROFILES = "agent_profiles"
POLICY_BALANCE = "policy_balance"
TASKS_PER_AGENT = "tasks_per_agent"
PREDICTIONS = "predictions"
PREDICTIONS_CSV = "predictions_csv"
REJECTED_SUBMISSIONS = "rejected_submissions"
REPORT = "report"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new shared folder for this job run."""
    return output_dir or new_shared_folder(spark, job_name)
