"""Tests for the side outputs written by batch jobs."""

from collections import Counter
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from deskroute.plans import (
    evaluation,
    exploration,
    exploration_sql,
    ingestion,
    preparation,
    reporting,
    workforce,
)
from deskroute.plans.ingestion_sql import TASK_EXPORT_AUDIT
from deskroute.sources.profile_json import read_profiles
from tests import brute_force
from tests.awkward_tables import INVALID_PROFILES
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    collect_rows,
    read_parquet_rows,
    run_duckdb_query,
    write_inputs,
)


def test_cleaning_overwrites_table_and_preserves_text_in_csv(
    spark, tiny_dir, awkward_dir, tmp_path
):
    preparation.tasks_clean(spark, tiny_dir, str(tmp_path))
    preparation.tasks_clean(spark, awkward_dir, str(tmp_path))
    expected = brute_force.cleaned_tasks(awkward_dir)
    assert_same_rows(read_parquet_rows(tmp_path / "cleaned_tasks"), expected)
    exported = {
        int(row["task_id"]): row["description"]
        for row in read_csv_rows(tmp_path / "cleaned_tasks_csv")
    }
    assert exported == {task["task_id"]: task["description"] for task in expected}
    [counts] = read_csv_rows(tmp_path / "cleaning_counts")
    raw_count = len(read_parquet_rows(f"{awkward_dir}/tasks.parquet"))
    assert list(map(int, counts.values())) == [
        raw_count,
        len(expected),
        raw_count - len(expected),
    ]


def test_preprocessing_writes_dropped_row_count_and_preview(
    spark, awkward_dir, tmp_path
):
    preparation.tasks_preprocess(spark, awkward_dir, str(tmp_path))
    cleaned = brute_force.cleaned_tasks(awkward_dir)
    expected = brute_force.preprocessed_tasks(awkward_dir)
    assert list(read_parquet_rows(tmp_path / "preprocessed_tasks")[0]) == [
        *cleaned[0],
        "clean_text",
    ]
    assert (
        int(read_csv_rows(tmp_path / "preprocessing_counts")[0]["rows_dropped"])
        == len(cleaned) - len(expected)
        > 0
    )
    preview = [
        (int(row["task_id"]), row["clean_text"])
        for row in read_csv_rows(tmp_path / "preprocessing_preview")
    ]
    assert preview == [(task["task_id"], task["clean_text"]) for task in expected[:5]]


@pytest.mark.parametrize(
    ("description", "expected"),
    [(" ", [0, 0, 0]), ("the 42", [1, 0, 1]), ("crash", [1, 1, 0])],
)
def test_preprocessing_counts_duplicate_tasks_at_most_once(
    spark, tmp_path, description, expected
):
    input_dir = write_inputs(
        tmp_path, tasks=2 * [{"task_id": 1, "team": "desk", "description": description}]
    )
    preparation.tasks_preprocess(spark, input_dir, str(tmp_path / "results"))
    [counts] = read_csv_rows(tmp_path / "results" / "preprocessing_counts")
    assert list(map(int, counts.values())) == expected


def test_ingestion_quarantines_invalid_records_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingestion.task_csv_ingest(spark, awkward_dir, str(tmp_path))
    audit = run_duckdb_query(awkward_dir, TASK_EXPORT_AUDIT)
    for table, count_col in [
        ("ingested_tasks", "accepted_records"),
        ("rejected_records", "rejected_records"),
    ]:
        counts_by_export = Counter(
            row["export_id"] for row in read_parquet_rows(tmp_path / table)
        )
        assert counts_by_export == {
            export["export_id"]: export[count_col]
            for export in audit
            if export[count_col]
        }
    rejected = read_parquet_rows(tmp_path / "rejected_records")
    assert {row["reason"] for row in rejected} == {
        "more fields than the header",
        "no integer task_id",
    }
    assert all(row["record_text"] for row in rejected)


def test_exploration_saves_chart_data(spark, awkward_dir, tmp_path):
    exploration.tasks_explore(spark, awkward_dir, str(tmp_path))
    queries = {
        "category_counts": exploration_sql.CATEGORY_DISTRIBUTION,
        "category_priority_counts": exploration_sql.CATEGORY_PRIORITY_CROSSTAB,
        "description_words_histogram": exploration_sql.DESCRIPTION_LENGTH_HISTOGRAM,
        "deadline_days_histogram": exploration_sql.DEADLINE_DAYS_HISTOGRAM,
        "breach_rates": exploration_sql.SLA_BREACH_BY_PRIORITY,
        "resolution_boxes": exploration_sql.RESOLUTION_BOX_STATS,
    }
    for name, query in queries.items():
        assert_same_rows(
            read_parquet_rows(tmp_path / "exploration" / name),
            run_duckdb_query(awkward_dir, query),
        )
    assert not read_parquet_rows(tmp_path / "exploration/skipped")


def test_exploration_reports_outputs_skipped_for_missing_columns(
    spark, tiny_dir, tmp_path
):
    tasks = pq.read_table(f"{tiny_dir}/tasks.parquet").drop_columns(
        ["assignee", "deadline", "sla_breached"]
    )
    pq.write_table(tasks, tmp_path / "tasks.parquet")
    sections = {
        row.section
        for row in exploration.tasks_explore(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    }
    assert sections == {
        "rows",
        "category",
        "priority",
        "resolution_median",
        "description_words",
    }
    skipped = {
        row["result"]: row["absent"]
        for row in read_parquet_rows(tmp_path / "out/exploration/skipped")
    }
    assert skipped == {
        "assignee_counts": "assignee",
        "deadline_days": "deadline",
        "breach_rates": "sla_breached",
    }


def test_profiles_round_trip_and_overwrite_previous_output(
    spark, tiny_dir, awkward_dir, tmp_path
):
    workforce.agent_profiles_build(spark, tiny_dir, str(tmp_path))
    workforce.agent_profiles_build(spark, awkward_dir, str(tmp_path))
    expected = brute_force.build_team_profiles(brute_force.cleaned_tasks(awkward_dir))
    profiles = collect_rows(
        read_profiles(spark, f"{tmp_path}/agent_profiles").orderBy("list_position")
    )
    actual = brute_force.group_rows(profiles, "team")
    assert set(actual) == set(expected)
    for team, agents in expected.items():
        assert [row["agent"] for row in actual[team]] == sorted(
            agents, key=lambda name: (-agents[name].total(), name)
        )
    for row in profiles:
        counts = expected[row["team"]][row["agent"]]
        assert row["workload"] == counts.total()
        shares = {
            category: count / counts.total()
            for category, count in counts.items()
            if category is not None
        }
        assert {
            category: share for category, share in row["affinities"] if share
        } == shares


def test_invalid_profile_files_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path
):
    workforce.profile_files_read(spark, awkward_dir, str(tmp_path))
    rejected = read_parquet_rows(tmp_path / "rejected_profile_files")
    assert Counter(row["json_text"] for row in rejected) == Counter(
        INVALID_PROFILES * 2
    )
    assert all(row["reason"] for row in rejected)


def test_percent_table_is_exported(spark, tiny_dir, tmp_path):
    rows = collect_rows(
        evaluation.metrics_percent_table(spark, tiny_dir, str(tmp_path))
    )
    expected = [{name: str(value) for name, value in row.items()} for row in rows]
    assert_same_rows(read_csv_rows(tmp_path / "metrics_percent"), expected)


def test_report_skips_sections_with_missing_inputs(spark, tiny_dir, tmp_path):
    workforce.agent_profiles_build(spark, tiny_dir, str(tmp_path))
    (tmp_path / "cleaned_tasks").mkdir()
    assert {
        row.section for row in reporting.compile_report(spark, str(tmp_path)).collect()
    } == {"workload"}
    missing = read_parquet_rows(tmp_path / "report/missing_inputs")
    assert {row["section"] for row in missing} == {
        "dataset",
        "category",
        "priority",
        "tuning",
        "balance",
        "triage",
    }
    assert all(
        row["compiled_at"] for row in read_parquet_rows(tmp_path / "report/summary")
    )


def test_balance_report_builds_profiles_once_for_reporting_and_serving(
    spark, tmp_path, monkeypatch
):
    task = {
        "team": "t",
        "description": "login crash",
        "category": "Bug",
        "priority": "Low",
    }
    tasks = [
        task | {"task_id": i, "assignee": name}
        for i, name in enumerate(["ann"] * 7 + ["zoë\nb"] * 3)
    ]
    submissions = [{"submission_id": 1, "team": "t", "description": "crash"}]
    input_dir = write_inputs(tmp_path / "in", tasks=tasks, submissions=submissions)
    output_dir = f"{tmp_path}/out"
    monkeypatch.setattr(workforce, "save_profiles", Mock(wraps=workforce.save_profiles))
    [team] = reporting.triage_balance_report(spark, input_dir, output_dir).collect()
    workforce.save_profiles.assert_called_once()
    assert (team.agents, team.min_load, team.max_load, team.triaged) == (2, 3, 7, 1)
    report_df, serving_df = (
        read_profiles(spark, f"{path}/agent_profiles")
        for path in (output_dir, f"{output_dir}/starter_models")
    )
    assert report_df.collect() == serving_df.collect()
