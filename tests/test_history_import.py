"""Tests for importing and reporting on task history CSVs from external trackers."""

import csv

import pytest

from deskroute.__main__ import main
from deskroute.plans.end_to_end import triage_end_to_end
from deskroute.plans.ingestion import import_history
from deskroute.plans.reporting import build_team_report
from deskroute.sources.history_csv import CsvHistory, read_history
from deskroute.sources.inputs import MissingInputError
from tests.brute_force import group_rows
from tests.support import read_csv_rows, read_parquet_rows, session_settings

COLUMN_MAPPING = {
    "Ticket ID": "task_id",
    "Issue Text": "description",
    "Hrs. Open": "resolution_hours",
    "Queue": "team",
}


def write_export(
    path, header: list[str], rows: list[tuple], line_end: str = "\n"
) -> str:
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_import_casts_mapped_columns_and_preserves_text(spark, tmp_path, line_end):
    raw_text = ' say "hi",\\\r\n\n there '
    rows = [("NA", "decoy", "1.5", raw_text, 1)] * 2 + [
        ("", "", "1e999", "b", 2),
        ("q", "", "NaN", "None", 3),
    ]
    header = ["Queue", "description", "Hrs. Open", "Issue Text", "Ticket ID"]
    path = write_export(tmp_path / "export.csv", header, rows, line_end)
    tasks_df = import_history(
        spark,
        CsvHistory(path, COLUMN_MAPPING | {"Owner": "assignee"}),
        f"{tmp_path}/out",
    )
    assert tasks_df.columns == list(COLUMN_MAPPING.values())
    assert sorted(map(tuple, tasks_df.collect())) == [
        (1, raw_text, 1.5, "NA"),
        (2, "b", None, ""),
    ]
    [counts] = read_csv_rows(tmp_path / "out/cleaning_counts")
    assert counts == {"rows_before": "4", "rows_after": "2", "rows_dropped": "2"}
    assert {"column_name": "assignee"} in read_parquet_rows(
        tmp_path / "out/imported/absent_columns"
    )


def test_invalid_mapping_errors_list_the_columns(spark, tmp_path):
    path = write_export(tmp_path / "export.csv", ["Ticket ID", "issue text"], [])
    with pytest.raises(MissingInputError, match="lacks the columns: description"):
        read_history(spark, CsvHistory(path, COLUMN_MAPPING))
    with pytest.raises(ValueError, match="owner, team"):
        CsvHistory(path, COLUMN_MAPPING | {"Owner": "owner", "Group": "team"})


def test_csv_without_multiline_records_is_split_into_partitions(spark, tmp_path):
    path = write_export(
        tmp_path / "export.csv",
        list(COLUMN_MAPPING),
        [(i, "a, b", 1, "q") for i in range(2000)],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        tasks_df = read_history(
            spark, CsvHistory(path, COLUMN_MAPPING, line_breaks=False)
        )
        assert (
            tasks_df.rdd.getNumPartitions() > 3
            and tasks_df.filter("description = 'a, b'").distinct().count() == 2000
        )


def test_cli_runs_exploration_on_history_csv(spark, tmp_path):
    path = write_export(
        tmp_path / "export.csv",
        list(COLUMN_MAPPING),
        [(1, "two words", 1, "q"), (2, "", 1, "q")],
    )
    column_args = [
        arg for pair in COLUMN_MAPPING.items() for arg in ("--column", *pair)
    ]
    main(
        [
            "tasks_explore",
            "--input-dir",
            str(tmp_path),
            "--history",
            path,
            *column_args,
            "--save-result",
            f"{tmp_path}/r",
        ]
    )
    assert {"section": "rows", "label": "cleaned", "value": 1} in read_parquet_rows(
        tmp_path / "r"
    )


def test_team_report_is_empty_without_saved_results(spark, tmp_path):
    assert build_team_report(spark, str(tmp_path)).collect() == []
