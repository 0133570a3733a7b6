"""Tests for running jobs by name from the command line."""

import pytest

from deskroute.__main__ import main
from deskroute.jobs import discover_jobs
from deskroute.plans.workforce_sql import AGENT_PROFILES_BUILD
from tests.support import assert_same_rows, read_parquet_rows, run_duckdb_query


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_saves_outputs_and_result(spark, tiny_dir, tmp_path):
    path_args = [
        "--input-dir",
        tiny_dir,
        "--output-dir",
        str(tmp_path),
        "--save-result",
        f"{tmp_path}/result",
    ]
    main(["agent_profiles_build", *path_args])
    assert (tmp_path / "agent_profiles/_SUCCESS").exists()
    assert_same_rows(
        read_parquet_rows(tmp_path / "result"),
        run_duckdb_query(tiny_dir, AGENT_PROFILES_BUILD),
    )


def test_streaming_job_reports_missing_required_column(spark, tmp_path):
    (tmp_path / "submissions.csv").write_text("submission_id,description\n1,text\n")
    (tmp_path / "tasks.csv").write_text(
        "task_id,description,category,assignee\n1,text,Bug,ash\n"
    )
    with pytest.raises(SystemExit, match="lacks the columns: received_at"):
        main(["stream_assign_greedy", "--input-dir", str(tmp_path)])


def test_missing_upstream_output_reports_prerequisite_job(spark, tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="run agent_profiles_build first"):
        main(["triage_batch", "--input-dir", tiny_dir, "--model-dir", str(tmp_path)])
