"""Tests for triage from text to assignee in the batch, streaming and resumable end-to-end pipelines."""

import pytest
from pyspark.ml import PipelineModel

from deskroute.labels import VALID_LABELS
from deskroute.plans import end_to_end
from deskroute.plans.triage import triage_batch
from deskroute.plans.workforce import agent_profiles_build
from deskroute.sources.inputs import MissingInputError
from deskroute.sources.storage import MissingResultError
from deskroute.streaming.dispatch import stream_triage
from deskroute.streaming.intake_sql import STREAM_INTAKE
from tests import brute_force
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    collect_rows,
    read_parquet_rows,
    run_duckdb_query,
    write_inputs,
)


@pytest.fixture(scope="module")
def triaged(spark, sample_dir, tmp_path_factory):
    """Run batch triage with starter models and return the output directory and result rows."""
    output_dir = tmp_path_factory.mktemp("triage")
    return output_dir, collect_rows(triage_batch(spark, sample_dir, str(output_dir)))


@pytest.mark.parametrize("label, floor", [("category", 0.7), ("priority", 0.55)])
def test_predictions_meet_minimum_accuracy_on_reported_labels(
    sample_dir, triaged, label, floor
):
    reported_labels = {
        row["submission_id"]: row[label] for row in brute_force.submissions(sample_dir)
    }
    rows = [row | {label: reported_labels[row["submission_id"]]} for row in triaged[1]]
    labeled_rows = [row for row in rows if row[label] in VALID_LABELS[label]]
    assert brute_force.accuracy(labeled_rows, label, f"predicted_{label}") >= floor
    assert {row[f"predicted_{label}"] for row in rows} == set(VALID_LABELS[label])


def test_assignee_has_best_score_for_predicted_labels(sample_dir, triaged):
    team_profiles = brute_force.build_team_profiles(
        brute_force.cleaned_tasks(sample_dir)
    )
    for row in triaged[1]:
        if agents := team_profiles.get(row["team"]):
            loads = {
                name: agents[name].total()
                for name in sorted(
                    agents, key=lambda name: (-agents[name].total(), name)
                )
            }
            labels = {label: row[f"predicted_{label}"] for label in VALID_LABELS}
            name, _ = brute_force.rank_agents(labels, agents, loads)[0]
            assert row["recommended_assignee"] == name and row["reasoning"].startswith(
                f"{name} handles "
            )
        else:
            assert row["recommended_assignee"] is None and row["reasoning"] is None


def test_quarantines_blank_submissions_and_exports_valid_ones(sample_dir, triaged):
    (output_dir, _), by_status = triaged, group_rows(
        run_duckdb_query(sample_dir, STREAM_INTAKE), "status"
    )

    def get_sorted_ids(rows: list[dict]) -> list[int]:
        return sorted(int(row["submission_id"]) for row in rows)

    assert get_sorted_ids(
        read_csv_rows(output_dir / "predictions_csv")
    ) == get_sorted_ids(by_status["accepted"])
    assert get_sorted_ids(
        read_parquet_rows(output_dir / "rejected_submissions")
    ) == get_sorted_ids(by_status["rejected"])


def test_stream_matches_batch_and_ignores_reported_labels(
    spark, awkward_dir, triaged, tmp_path
):
    model_dir = f"{triaged[0]}/starter_models"
    submissions = [
        row | {"team": "central-desk"}
        for row in read_parquet_rows(f"{awkward_dir}/submissions.parquet")
    ]
    unlabeled = [row | {"category": None, "priority": None} for row in submissions]
    batch_df = triage_batch(
        spark,
        write_inputs(tmp_path / "labelled", submissions=submissions),
        model_dir=model_dir,
    )
    stream_df = stream_triage(
        spark,
        write_inputs(tmp_path / "unlabelled", submissions=unlabeled),
        model_dir=model_dir,
    )
    assert_same_rows(
        collect_rows(stream_df), collect_rows(batch_df.drop("description"))
    )
    assert all(None not in row.values() for row in collect_rows(batch_df))


def test_saved_models_avoid_row_by_row_tree_inference(
    spark, sample_dir, triaged, monkeypatch
):
    output_dir, expected = triaged
    monkeypatch.setattr(PipelineModel, "transform", None)
    assert_same_rows(
        collect_rows(
            triage_batch(spark, sample_dir, model_dir=f"{output_dir}/starter_models")
        ),
        expected,
    )


def test_missing_model_error_suggests_training_job(spark, tiny_dir, tmp_path):
    agent_profiles_build(spark, tiny_dir, str(tmp_path))
    with pytest.raises(MissingResultError, match="run category_training first"):
        triage_batch(spark, tiny_dir, model_dir=str(tmp_path))


def test_pipeline_validates_required_columns_before_writing(spark, tmp_path):
    (tmp_path / "tasks.csv").write_text("task_id,description,category\n")
    with pytest.raises(MissingInputError, match="priority, assignee"):
        end_to_end.triage_end_to_end(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
