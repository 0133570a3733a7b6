"""Tests for input directories, uploaded files and stored results. All file contents are synthetic."""

import csv
import io
import json
import os
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from deskroute.labels import CATEGORIES, PRIORITIES
from deskroute.plans import assignment, exploration, ingestion, preparation
from deskroute.sources import synthetic
from deskroute.sources.inputs import MissingInputError, read_input, read_tasks
from deskroute.sources.storage import materialize
from deskroute.sources.task_csv import NULL_VALUES, parse_exports
from tests.awkward_tables import START, make_csv_text
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, write_inputs


def test_upload_parsing_matches_csv_module(spark, tmp_path):
    rng = random.Random(11)
    files = [
        {
            "export_id": n,
            "team": "t",
            "exported_at": START,
            "csv_text": make_csv_text(rng),
        }
        for n in range(60)
    ]
    text_cols = ["title", "description", "assignee", "deadline"]
    expected = []
    for file in files:
        header, *records = filter(
            None,
            csv.reader(
                io.StringIO(file["csv_text"].removeprefix("\N{BOM}"), newline="")
            ),
        )
        for record_number, record in enumerate(records, start=1):
            fields = {
                name: value
                for name, value in zip(header, record, strict=False)
                if value not in NULL_VALUES
            }
            record_key = {
                "export_id": file["export_id"],
                "record_number": record_number,
            }
            expected.append(record_key | {name: fields.get(name) for name in text_cols})
    records = parse_exports(
        read_input(spark, write_inputs(tmp_path, task_exports=files), "task_exports")
    )
    assert_same_rows(
        collect_rows(records.select("export_id", "record_number", *text_cols)), expected
    )


def test_csv_without_team_column_uses_default_team(spark, tmp_path):
    (tmp_path / "tasks.csv").write_text(
        "description,task_id,category,assignee,estimated_hours,sprint\n"
        '"Said ""no"",\ntwice \\",1,Bug,ash,2.5,a\n'
        "NA,2,None,,soon,b\n"
    )
    assert [tuple(row) for row in read_tasks(spark, str(tmp_path)).collect()] == [
        ('Said "no",\ntwice \\', 1, "Bug", "ash", 2.5, "a", "all"),
        (None, 2, None, None, None, "b", "all"),
    ]


def test_raw_files_are_read_as_input_tables(spark, tmp_path):
    def write_file(path, text, mtime):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
        os.utime(tmp_path / path, (mtime, mtime))

    for name, agent, mtime in [("new", "birch", 2000), ("old", "ash", 1000)]:
        profile = {"affinity": {agent: {"Bug": 0.125}}, "workload": {agent: 3}}
        write_file(
            f"profile_files/night shift/{name}.json",
            json.dumps(profile, indent=2),
            mtime,
        )
    write_file(
        "task_exports/night shift/week.csv", "task_id,title\n1,one\nx,two\n", 1000
    )
    write_file(
        "submissions.csv",
        "submission_id,team,category,priority\n7,night shift,Bug,Low\n",
        1000,
    )

    [recommendation] = assignment.assign_from_saved_profiles(
        spark, str(tmp_path)
    ).collect()
    assert recommendation.reasoning.startswith(
        "birch handles 12% of their tasks in 'Bug', currently has 3 open tasks"
    )
    [audit] = ingestion.task_export_audit(spark, str(tmp_path)).collect()
    assert (audit.team, audit.accepted_records, audit.rejected_records) == (
        "night shift",
        1,
        1,
    )


def test_errors_list_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="tasks.parquet"):
        read_tasks(spark, str(tmp_path))
    (tmp_path / "tasks.csv").write_text("task_id\n1\n")
    with pytest.raises(MissingInputError, match="description, category"):
        read_input(
            spark, str(tmp_path), "tasks", ["task_id", "description", "category"]
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.fixture(scope="module")
def invented(spark):
    task_keys_df = spark.range(1, 30_001).select(
        col("id").alias("task_id"), lit("t").alias("team")
    )
    return collect_rows(synthetic.generate_synthetic_tasks(task_keys_df))


def infer_category(task: dict) -> str:
    """Return the category whose template matches the task description."""
    for category, templates in synthetic.DESCRIPTION_TEMPLATES.items():
        for template in templates:
            fragments = (
                template.lower()
                .replace("%1$s", "|")
                .replace("%2$s", "|")
                .replace("%3$s", "|")
                .split("|")
            )
            if all(fragment in task["description"].lower() for fragment in fragments):
                return category
    raise AssertionError(task["description"])


def test_synthetic_labels_match_configured_distribution_and_noise(invented):
    true_labels = [infer_category(task) for task in invented]
    mislabeled = [
        (label, task["category"])
        for label, task in zip(true_labels, invented)
        if label != task["category"]
    ]
    assert len(mislabeled) / len(invented) == pytest.approx(
        synthetic.MISLABEL_RATE, abs=0.006
    )
    assert all(
        noisy_label in synthetic.MISLABEL_TARGETS[label]
        for label, noisy_label in mislabeled
    )
    label_counts = Counter(true_labels)
    joint_counts = Counter(zip(true_labels, (task["priority"] for task in invented)))
    for label in CATEGORIES:
        assert label_counts[label] / len(invented) == pytest.approx(1 / 7, abs=0.01)
        percentages = [
            100 * joint_counts[label, priority] / label_counts[label]
            for priority in PRIORITIES
        ]
        assert percentages == pytest.approx(synthetic.PRIORITY_WEIGHTS[label], abs=3)


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_synthetic_mislabel_rate_is_configurable(spark, tiny_dir, share):
    tasks = collect_rows(
        preparation.synthetic_tasks_build(spark, tiny_dir, misfiled_share=share)
    )
    assert {infer_category(task) != task["category"] for task in tasks} == {bool(share)}


def test_synthetic_dates_hours_and_titles(invented):
    for task in invented:
        created = date.fromisoformat(task["created_date"])
        deadline = date.fromisoformat(task["deadline"])
        assert 0 <= (created - synthetic.START_DATE).days < synthetic.DATE_RANGE_DAYS
        assert (deadline - created).days - synthetic.SLA_DAYS[
            task["priority"]
        ] in synthetic.DAYS_JITTER
        assert task["title"] == task["description"][:40]
    assert sum(task["estimated_hours"] for task in invented) / len(
        invented
    ) == pytest.approx(6, abs=0.1)


def test_synthetic_table_is_deterministic_and_usable_as_input(
    spark, tiny_dir, reshuffled_dir, tmp_path
):
    tasks = collect_rows(
        preparation.synthetic_tasks_build(spark, tiny_dir, str(tmp_path))
    )
    assert len(tasks) == len(
        run_duckdb_query(tiny_dir, "SELECT DISTINCT task_id FROM tasks")
    )
    assert_same_rows(
        collect_rows(preparation.synthetic_tasks_build(spark, reshuffled_dir)), tasks
    )
    assert exploration.category_distribution(
        spark, f"{tmp_path}/synthetic"
    ).count() == len(CATEGORIES)
