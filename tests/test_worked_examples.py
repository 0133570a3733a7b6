"""Small test cases with expected results calculated by hand, independently of the SQL statements."""

from datetime import date, datetime
from math import exp, hypot, log, pi, sqrt

import pytest
from pytest import approx

from deskroute.plans import assignment, evaluation, exploration, features, monitoring
from tests.support import write_inputs


def records(
    columns: str, *rows: tuple, row_id: str | None = None, **constants
) -> list[dict]:
    return [
        constants
        | ({row_id: row_number} if row_id else {})
        | dict(zip(columns.split(), row, strict=True))
        for row_number, row in enumerate(rows, start=1)
    ]


def tasks(columns: str, *rows: tuple) -> list[dict]:
    return records(columns, *rows, row_id="task_id", team="t", description="text")


def submissions(columns: str, *rows: tuple) -> list[dict]:
    return records(columns, *rows, row_id="submission_id", team="t")


def collect_by_key(df, key_size: int = 1) -> dict:
    return {
        row[0] if key_size == 1 else row[:key_size]: row[key_size:]
        for row in df.collect()
    }


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory):
    """Runs 1 and 2 have weighted F1 scores of 0.375 and 1. Runs 3 and 4 tie at 1. Run 5 crashed."""
    runs = records(
        "experiment_id model",
        *(
            (experiment, model)
            for experiment in (10, 20, 30)
            for model in ("baseline_forest", "tuned_forest")
        ),
        row_id="run_id",
        job="tuning",
    )
    first_run_labels = [
        ("Low", "Low"),
        ("Low", "High"),
        ("Low", "P1"),
        ("High", "P1"),
        (None, "Urgent"),
    ]
    log_rows = [(1, *pair) for pair in first_run_labels] + [
        (run, "Low", "Low") for run in (2, 3, 4, 6)
    ]
    holdout_log = records(
        "run_id true_label predicted_label", *log_rows, row_id="task_id"
    )
    return write_inputs(
        tmp_path_factory.mktemp("runs"),
        model_runs=runs,
        holdout_log=holdout_log + holdout_log[:1],
    )


def test_class_report(spark, runs_dir):
    assert collect_by_key(
        evaluation.run_class_report(spark, runs_dir)
        .filter("run_id = 1")
        .drop("run_id"),
        2,
    ) == {
        ("label", "Low"): approx((1, 1 / 3, 1 / 2, 3)),
        ("label", "High"): (0, 0, 0, 1),
        ("label", "P1"): (0, 0, 0, 0),
        ("macro", ""): approx((1 / 3, 1 / 9, 1 / 6, 4)),
        ("weighted", ""): approx((3 / 4, 1 / 4, 3 / 8, 4)),
    }


def test_confusion_matrix(spark, runs_dir):
    labels = ["Low", "High", "P1"]
    counts = [[1, 1, 1], [0, 0, 1], [0, 0, 0]]
    assert collect_by_key(
        evaluation.run_confusion_matrix(spark, runs_dir)
        .filter("run_id = 1")
        .drop("run_id"),
        2,
    ) == {
        (labels[row], labels[column]): (row + 1, column + 1, counts[row][column])
        for row in range(3)
        for column in range(3)
    }


def test_best_model_and_promotion(spark, runs_dir):
    assert collect_by_key(evaluation.best_model_per_experiment(spark, runs_dir)) == {
        10: (2, "tuned_forest", 1, 2, 0.375),
        20: (3, "baseline_forest", 1, 2, 1),
        30: (6, "tuned_forest", 1, 1, None),
    }
    assert collect_by_key(evaluation.tuned_model_promotion(spark, runs_dir)) == {
        10: (0.375, 1, True, 2),
        20: (1, 1, False, 3),
        30: (None, 1, False, None),
    }


@pytest.fixture(scope="module")
def texts_dir(tmp_path_factory):
    """The vocabulary is "disk" (in two of three tasks), plus "crash", "disk crash" and "font" (in one each)."""
    history = tasks(
        "description category",
        ("Disk crash", "Bug"),
        ("the disk", "Bug"),
        ("font", "UI/UX"),
    )
    sunday = datetime(2026, 11, 8, 23, 59)
    monday = datetime(2026, 11, 9)
    incoming = submissions(
        "description category received_at",
        ("fonts", "UI/UX", sunday),
        ("disk zebra", "Bug", sunday),
        ("!", "bug", monday),
        (" ", "Bug", monday),
    )
    return write_inputs(
        tmp_path_factory.mktemp("texts"),
        tasks=history,
        submissions=incoming + incoming[:1],
    )


COMMON_IDF, RARE_IDF = log(4 / 3) + 1, log(2) + 1
DISK, CRASH = (
    idf / hypot(COMMON_IDF, RARE_IDF, RARE_IDF) for idf in (COMMON_IDF, RARE_IDF)
)
BUG_MASS = DISK + 2 * CRASH + 1 + 4
# Unnormalized posteriors (Bug, UI/UX) for texts containing only "font" and only "disk", respectively.
FONT_ODDS = (2 / 3 / BUG_MASS, 1 / 3 * 2 / 5)
DISK_ODDS = (2 / 3 * (DISK + 2) / BUG_MASS, 1 / 3 / 5)


def test_tfidf(spark, texts_dir):
    assert collect_by_key(features.task_tfidf(spark, texts_dir), 2) == {
        (1, "disk"): approx((1, DISK)),
        (1, "crash"): approx((1, CRASH)),
        (1, "disk crash"): approx((1, CRASH)),
        (2, "disk"): (1, 1),
        (3, "font"): (1, 1),
    }


def test_weekly_model_monitoring_metrics(spark, texts_dir):
    confidence = (FONT_ODDS[1] / sum(FONT_ODDS) + DISK_ODDS[0] / sum(DISK_ODDS)) / 2
    assert collect_by_key(monitoring.category_model_monitor(spark, texts_dir)) == {
        date(2026, 11, 2): approx((2, 2 / 4, 0, confidence, 2, 1, 1 / 6)),
        date(2026, 11, 9): approx((1, None, 1, 2 / 3, 0, None, 1 / 3)),
    }


def test_histograms_and_density(spark, tmp_path):
    rows = [
        ("a", "2026-01-01", "2026-01-03"),
        ("a " * 31, "2026-01-01 12:00:00", "2026-01-04"),
    ]
    rows.append(("a " * 61, "tbd", None))
    input_dir = write_inputs(
        tmp_path, tasks=tasks("description created_date deadline", *rows)
    )
    assert collect_by_key(
        exploration.description_length_histogram(spark, input_dir)
    ) == {
        bin_id: (2 * bin_id - 1, 2 * bin_id + 1, bin_id in (1, 16, 30))
        for bin_id in range(1, 31)
    }
    assert collect_by_key(exploration.deadline_days_histogram(spark, input_dir)) == {
        bin_id: approx((1.5 + (bin_id - 1) / 30, 1.5 + bin_id / 30, 2 * (bin_id == 16)))
        for bin_id in range(1, 31)
    }
    bandwidth = 30 * 3**-0.2
    edge_density = sum(exp(-((dist / bandwidth) ** 2) / 2) for dist in (0, 30, 60)) / (
        3 * bandwidth * sqrt(2 * pi)
    )
    curve = collect_by_key(exploration.description_length_density(spark, input_dir))
    assert (len(curve), curve[0], curve[199]) == (
        200,
        approx((1, edge_density)),
        approx((61, edge_density)),
    )


@pytest.fixture(scope="module")
def team_dir(tmp_path_factory):
    """Ash has three Bug tasks (1.5x the team average), one of them open. Birch has one Testing task."""
    rows = [
        ("ash", "Bug", 2.0),
        ("ash", "Bug", 3.0),
        ("ash", "Bug", float("nan")),
        ("birch", "Testing", -1.0),
    ]
    incoming = submissions("category priority", ("Bug", "Low"), ("Bug", "Urgent"))
    history = tasks("assignee category resolution_hours", *rows)
    return write_inputs(
        tmp_path_factory.mktemp("team"), tasks=history, submissions=incoming
    )


def test_decision_table(spark, team_dir):
    table = collect_by_key(
        assignment.assignment_decision_table(spark, team_dir).drop("team"), 2
    )
    assert len(table) == 32
    assert table["Bug", "Medium"] == ("ash", -0.5, "birch", -0.5, False)
    assert table["Bug", "High"] == ("birch", -0.5, "ash", approx(-1.1), True)
    assert table["(unknown)", "Urgent"] == ("birch", -0.5, "ash", approx(-2.1), False)


def test_weight_sweep(spark, team_dir):
    sweep = collect_by_key(assignment.assignment_weight_sweep(spark, team_dir), 3)
    assert len(sweep) == 27
    assert sweep[1, 0.6, 1.15] == (2, 0, 0, 0.5)
    assert sweep[0.25, 0.6, 1.3] == (2, 1, 1, 1)
    assert sweep[2, 0, 1] == (2, 1, 0, 0)


def test_task_with_nan_resolution_hours_counts_as_open(spark, team_dir):
    row = assignment.assign_by_open_tasks(spark, team_dir).first()
    assert (row.assignee, row.score) == ("birch", 0)
    assert row.reasoning.endswith("0 open tasks (below team average of 0.5)")


def test_backtest(spark, tmp_path):
    january = [
        ("ash", "Bug", "2026-01-05"),
        ("birch", "Testing", "2026-01-31 23:59:59"),
        (None, "Bug", "2026-01-09"),
    ]
    march = [(agent, "Bug", "2026-03-01") for agent in ("ash", "ash", "birch", "cedar")]
    input_dir = write_inputs(
        tmp_path, tasks=tasks("assignee category created_date", *january, *march)
    )
    assert collect_by_key(monitoring.assignment_backtest(spark, input_dir), 2) == {
        ("t", date(2026, 3, 1)): (2, 4, 2, 1, 2.5 / 4, 2 / 4, 1)
    }


def test_overload_audit(spark, tmp_path):
    rows = [
        ("ash", "Low", "2026-01-01", None),
        ("ash", "High", "2026-01-01", 23.9999),
        ("birch", "High", "2026-01-01 23:59:59", -1.0),
        ("ash", "High", "2026-01-02", float("nan")),
        ("ash", None, "2026-06-01", 0.0),
    ]
    input_dir = write_inputs(
        tmp_path, tasks=tasks("assignee priority created_date resolution_hours", *rows)
    )
    assert collect_by_key(
        monitoring.overload_history_audit(spark, input_dir).drop(
            "team", "assignee", "priority"
        )
    ) == {
        1: (0, 0, 1, False, False),
        2: (0, 0, 1, False, False),
        3: (0, 2, 2, False, False),
        4: (1, 1, 2, True, True),
        5: (2, 2, 2, True, False),
    }
