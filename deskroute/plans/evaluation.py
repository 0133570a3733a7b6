"""Jobs that evaluate past training runs from their logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from deskroute.operators import evaluation
from deskroute.sources import layout
from deskroute.sources.inputs import read_input, read_tasks
from deskroute.sources.storage import materialize, write_csv

__all__ = [
    "best_model_per_experiment",
    "metrics_percent_table",
    "priority_error_distance",
    "run_class_report",
    "run_confusion_matrix",
    "run_metrics",
    "team_model_accuracy",
    "tuned_model_promotion",
]

RUN_COLUMNS = ["run_id", "experiment_id", "job", "model"]
PRIORITY_JOBS = ("priority", "tuning")


def _read_scored_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    log = read_input(spark, input_dir, "holdout_log").select(
        "run_id", "task_id", "true_label", "predicted_label"
    )
    return log.filter(
        "run_id IS NOT NULL AND true_label IS NOT NULL AND predicted_label IS NOT NULL"
    ).distinct()


def _load_confusion_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_read_scored_rows(spark, input_dir), ["run_id"])


def _read_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "model_runs").select(*RUN_COLUMNS)


def run_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for every run that logged predictions.

    Returns one row per run. Log rows are deduplicated, rows with a null label are dropped, and a metric with a zero
    denominator is 0.
    """
    return _read_runs(spark, input_dir).join(
        evaluation.weighted_metrics(
            _load_confusion_counts(spark, input_dir), ["run_id"]
        ),
        "run_id",
    )


def run_class_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and support per label, with macro and weighted averages.

    ``kind`` distinguishes label rows from the two averages. A label seen only in predictions lowers the macro average.
    """
    return evaluation.class_report(_load_confusion_counts(spark, input_dir), ["run_id"])


def run_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each run's full confusion matrix with the display position of each label.

    Returns one row per pair of the run's labels, including zero counts. Priority levels sort first, by rank, followed
    by other labels by name.
    """
    return evaluation.confusion_matrix(
        _load_confusion_counts(spark, input_dir), ["run_id"]
    )


def best_model_per_experiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the best run of each experiment by weighted F1; ties go to the earlier run.

    Also returns the number of candidates and the runner-up's F1. Runs without logged predictions are excluded.
    """
    return evaluation.best_runs(run_metrics(spark, input_dir))


def tuned_model_promotion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decide for each tuning experiment whether to promote the tuned forest over the baseline.

    It is promoted only if both logged predictions and its weighted F1 is strictly higher. If a model has several
    runs, the first with logged predictions is used.
    """
    metrics = evaluation.weighted_metrics(
        _load_confusion_counts(spark, input_dir), ["run_id"]
    )
    runs = (
        _read_runs(spark, input_dir)
        .filter(col("job") == "tuning")
        .join(metrics, "run_id", "left")
    )
    return evaluation.promotions(
        runs, baseline="baseline_forest", challenger="tuned_forest"
    )


def metrics_percent_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format each run's metrics as percentages and export the table as CSV.

    Values are rounded half to even at one decimal place: 0.7125 becomes 71.2%.
    """
    path = f"{layout.resolve_output_folder(spark, output_dir, 'metrics_percent_table')}/metrics_percent"
    table = run_metrics(spark, input_dir).select(
        "run_id", "experiment_id", "model", *evaluation.percent_columns()
    )
    table = materialize(table)
    write_csv(table, path)
    return table


def priority_error_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each priority model's distribution of signed errors, measured in priority levels.

    Returns seven rows per model name, aggregated across runs, for a ``level_gap`` of -3 to 3. A positive gap means
    that urgency was overestimated.
    """
    runs = _read_runs(spark, input_dir).filter(col("job").isin(*PRIORITY_JOBS))
    return evaluation.level_gaps(
        _load_confusion_counts(spark, input_dir).join(runs, "run_id"), "model"
    )


def team_model_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model's holdout accuracy per team with its overall accuracy.

    Returns one row per team, job and model, aggregated across runs. Use it to find teams whose wording a model
    handles poorly.
    """
    task_teams = read_tasks(spark, input_dir).select("task_id", "team").distinct()
    scored = (
        _read_scored_rows(spark, input_dir)
        .join(_read_runs(spark, input_dir), "run_id")
        .join(task_teams, "task_id")
    )
    is_correct = col("true_label") == col("predicted_label")
    by_team = scored.groupBy("team", "job", "model")
    by_team = materialize(
        by_team.agg(
            count("*").alias("predictions"), count_if(is_correct).alias("correct")
        )
    )
    overall = by_team.groupBy("job", "model").agg(
        (F.sum("correct") / F.sum("predictions")).alias("overall_accuracy")
    )
    by_team = by_team.withColumn("accuracy", col("correct") / col("predictions"))
    return by_team.join(overall, ["job", "model"]).select(
        *by_team.columns, "overall_accuracy"
    )
