"""Streaming jobs that triage and assign new tasks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.models.triage import Triage
from deskroute.operators.cleaning import find_blank_submissions
from deskroute.operators.greedy import (
    assign_in_order,
    reset_agent_loads,
    count_assigned_tasks,
)
from deskroute.operators.profiles import AGENT_KEYS
from deskroute.plans.triage import save_starter_models
from deskroute.plans.workforce import load_history_profiles
from deskroute.schemas import ARRIVAL_ORDER
from deskroute.sources.layout import resolve_output_folder
from deskroute.sources.storage import MissingResultError, materialize, persisted
from deskroute.streaming.copies import first_deliveries
from deskroute.streaming.intake import rejected_table
from deskroute.streaming.runner import StreamJob
from deskroute.streaming.tables import AppendTable, UpsertTable

__all__ = ["stream_assign_greedy", "stream_triage"]


def labels_table(folder: str) -> AppendTable:
    """Return the table of predicted labels. Routing reads it to avoid serializing the models with every stage."""
    return AppendTable(
        f"{folder}/labels",
        "submission_id long, team string, category string, priority string",
    )


def predictions_table(folder: str) -> AppendTable:
    """Return the table of triage results for non-blank submissions."""
    return AppendTable(
        f"{folder}/predictions",
        "submission_id long, team string, predicted_category string, predicted_priority string, "
        "recommended_assignee string, reasoning string",
    )


def assignment_log(folder: str) -> AppendTable:
    """Return the append-only log of the stream's assignment decisions."""
    return AppendTable(
        f"{folder}/assignment_log",
        "submission_id long, team string, seq long, category string, priority string, "
        "assignee string, score double, load_after long",
    )


def loads_table(folder: str) -> UpsertTable:
    """Return the table that tracks how many tasks the stream has assigned to each agent."""
    return UpsertTable(
        f"{folder}/loads", "team string, agent string, new_tasks long", keys=AGENT_KEYS
    )


def triage_job(folder: str, triage: Triage) -> StreamJob:
    """Build a job that triages submissions. Profiles are snapshotted first, so rebuilding them does not affect it."""
    profiles = materialize(triage.profiles)

    def predict_and_route(batch_df: DataFrame, batch_id: int) -> None:
        batch_triage = replace(
            triage,
            profiles=profiles.join(batch_df.select("team").distinct(), "team", "semi"),
        )
        labels_table(folder).append(triage.classify(batch_df), batch_id)
        classified = labels_table(folder).read_batches(
            batch_df.sparkSession, [batch_id]
        )
        predictions_table(folder).append(batch_triage.route(classified), batch_id)
        rejected_table(folder).append(find_blank_submissions(batch_df), batch_id)

    return StreamJob("submissions", folder, first_deliveries, predict_and_route)


def assignment_job(folder: str, profiles: DataFrame) -> StreamJob:
    """Build a job that assigns submissions in arrival order, tracking agent loads across micro-batches.

    Loads are stored in a table rather than in streaming state, so that one team's rows in a large batch can be
    split into blocks like any other long queue, and so that the loads can be queried externally.
    """
    log = assignment_log(folder)
    loads = loads_table(folder)

    def prepare_requests(submissions: DataFrame) -> DataFrame:
        return first_deliveries(
            submissions.select("team", *ARRIVAL_ORDER, "category", "priority")
        )

    def assign_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        teams = batch_df.select("team").distinct()
        with persisted(
            loads.read(spark, before=batch_id, matching=teams)
        ) as prior_loads:
            log.append(
                assign_in_order(
                    batch_df,
                    profiles.join(teams, "team", "semi"),
                    ARRIVAL_ORDER,
                    prior_loads,
                ),
                batch_id,
            )
            batch_loads = count_assigned_tasks(
                log.read_batches(spark, [batch_id])
            ).select(*prior_loads.columns)
            loads.upsert(
                batch_loads.union(prior_loads)
                .groupBy(*AGENT_KEYS)
                .agg(F.sum("new_tasks").alias("new_tasks")),
                batch_id,
            )

    return StreamJob("submissions", folder, prepare_requests, assign_batch)


def _load_or_train_starter_triage(
    spark: SparkSession, input_dir: str, model_dir: str
) -> Triage:
    """Load the starter models, training them on the first run only, since restarts must reuse the same models."""
    try:
        return Triage.load(spark, model_dir)
    except MissingResultError:
        return Triage.load(spark, save_starter_models(spark, input_dir, model_dir))


def stream_triage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Run streaming triage on new tasks. If ``model_dir`` is not given, starter models are trained first.

    The predictions match those of ``triage_batch`` with the same models. Blank submissions are rejected.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream_triage')}/live_triage"
    if model_dir:
        triage = Triage.load(spark, model_dir)
    else:
        triage = _load_or_train_starter_triage(
            spark, input_dir, f"{folder}/starter_models"
        )
    triage_job(folder, triage).run(spark, input_dir, ARRIVAL_ORDER, inbox)
    return predictions_table(folder).read(spark)


def stream_assign_greedy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Assign a stream of new tasks to agents. Loads start at zero and persist across batches and restarts.

    The log matches that of ``assign_greedy`` provided that tasks are first delivered in arrival order.
    Assignments are final, and duplicates do not affect loads.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream_assign_greedy')}/live_assignment"
    profiles = materialize(reset_agent_loads(load_history_profiles(spark, input_dir)))
    assignment_job(folder, profiles).run(spark, input_dir, ARRIVAL_ORDER, inbox)
    return assignment_log(folder).read(spark)
