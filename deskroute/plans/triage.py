"""Triage of new tasks from their text alone: category, priority, assignee and the reason for the choice."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskroute.models.category import fit_naive_bayes
from deskroute.models.priority import (
    BASELINE_FOREST,
    ForestSettings,
    TrainingSet,
    fit_forest,
)
from deskroute.models.training import NoTrainingTasksError
from deskroute.models.triage import Triage
from deskroute.operators.cleaning import find_blank_submissions
from deskroute.operators.sampling import filter_train_set, with_train_test_split
from deskroute.plans.features import load_labelled_texts
from deskroute.plans.training import split_with_vocabulary
from deskroute.plans.workforce import agent_profiles_build
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.inputs import read_submissions
from deskroute.sources.storage import materialize, write_csv, write_table

__all__ = ["triage_batch"]


def save_starter_models(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    forest_settings: ForestSettings = BASELINE_FOREST,
) -> str:
    """Save the agent profiles and the faster model for each label, and return ``model_dir``.

    Trains naive Bayes for category and a random forest for priority.
    """
    texts = load_labelled_texts(spark, input_dir)

    def save_category_model() -> None:
        tasks, vocabulary = split_with_vocabulary(texts)
        model = fit_naive_bayes(filter_train_set(tasks), vocabulary)
        if not model.categories:
            raise NoTrainingTasksError("category")
        model.save(spark, f"{model_dir}/{layout.CATEGORY_MODEL}")

    def save_priority_model() -> None:
        training_set = TrainingSet.prepare(
            filter_train_set(with_train_test_split(texts, "priority"))
        )
        fit_forest(training_set, forest_settings).save(
            spark, f"{model_dir}/{layout.PRIORITY_MODEL}"
        )

    run_concurrently(
        spark,
        [
            save_priority_model,
            save_category_model,
            partial(agent_profiles_build, spark, input_dir, model_dir),
        ],
    )
    return model_dir


def triage_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Triage every new task with the models and profiles saved in ``model_dir``.

    The category is predicted from the text, the priority from the text and that category, and the assignee from
    both, with workloads held constant. The reporter's labels are ignored. Writes ``predictions`` as a table and as
    CSV, and writes blank submissions to ``rejected_submissions``. If ``model_dir`` is not given, starter models are
    first trained on the history.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "triage_batch")
    model_dir = model_dir or save_starter_models(
        spark, input_dir, f"{folder}/{layout.STARTER_MODELS}"
    )
    triage = Triage.load(spark, model_dir)
    submissions = read_submissions(spark, input_dir, "team", "description")
    classified, _ = run_concurrently(
        spark,
        [
            partial(materialize, triage.classify(submissions)),
            partial(
                write_table,
                find_blank_submissions(submissions),
                f"{folder}/{layout.REJECTED_SUBMISSIONS}",
            ),
        ],
    )
    predictions = write_table(
        triage.route(classified), f"{folder}/{layout.PREDICTIONS}"
    )
    write_csv(predictions, f"{folder}/{layout.PREDICTIONS_CSV}")
    return predictions
