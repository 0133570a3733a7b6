"""Small input tables consisting entirely of edge cases. All names, texts and malformed files are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from deskroute.labels import CATEGORIES, PRIORITIES
from deskroute.sources.task_csv import FILE_COLUMNS
from tests.support import write_inputs

TEXTS = [
    None,
    "",
    "  ",
    "\t\n",
    " \u3000",
    "\u200b",
    "\x1f",
    "123 !!",
    "the of and",
    "数据库 错误",
    "ies ied oed",
    "Café2go crashes",
    "İSTANBUL Kelvin STRAẞE",
    'She said "retry", twice\r\nthen left\\',
    " padded text ",
    "😀" * 45 + " emoji title",
    "queue queue queue queue",
    "dying skies agreed additionally",
    "log line\n" * 3000,
    "Index the billing tables",
    "icons lack contrast",
    "The export throws an exception",
    "None",
]
TEAMS = ["big"] * 6 + ["Big", "équipe", "", "a,b/c"]
AGENTS = [None, "ash", "Ash", "d'elm-oak2x", "éri", "zed", "😀", "～", "100%s"]
CATEGORY_VALUES = [
    *CATEGORIES,
    *CATEGORIES,
    None,
    "",
    "bug",
    "Bug ",
    "(unknown)",
    "(none)",
    "Sécurité",
]
PRIORITY_VALUES = [*PRIORITIES, *PRIORITIES, None, "urgent", " High", ""]
DATES = [
    None,
    "",
    "tbd",
    "2026-02-30",
    "2024-02-29",
    "2026-3-8",
    " 2026-03-08",
    "2026-03-08\n",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31 23:59:59",
    "2026-03-08",
    "2026-03-07 23:00:00",
    "2026-03-08 02:30:00",
    "2026-03-09 01:00:00",
    "2026-03-08 24:00:00",
    "2026-03-08 23:59:60",
    "2026-03-08T10:00:00",
    "2026",
    "２０２６-03-08",
]
FLAGS = [
    None,
    "",
    " YES",
    "no ",
    "1",
    "0",
    "True",
    "\tFALSE\n",
    "1.0",
    "Y",
    "n o",
    "yes\u200b",
]
HOURS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -999.0,
    9999.0,
    1.5,
    2.0,
    2.0,
    3.25,
    4.0,
    7.5,
    8.0,
    12.0,
]
HOURS_AS_TEXT = [
    "1e2",
    ".5",
    "5.",
    "-0.25",
    "3h",
    "1,5",
    "1d",
    " 2",
    "0x10",
    "Infinity",
]

INVALID_PROFILES = [
    None,
    "",
    " ",
    "{}",
    "null",
    "[]",
    "7",
    '{"affinity": {}, "workload": {"a": 1}',
    '{"affinity": {}, "workload": {"a": 1}} trailing',
    '{"affinity": {}, "workload": {"a": 1}}]',
    '{"affinity": {}, "workload": {"a": 1}}, {}',
    '[{"affinity": {}, "workload": {"a": 1}}]',
    "{'affinity': {}, 'workload': {'a': 1}}",
    '{"workload": {"a": 1}}',
    *(f'{{"affinity": {{}}, "workload": {loads}}}' for loads in ("{}", "[1]", "null")),
    *(
        f'{{"affinity": {{}}, "workload": {{"a": 2, "b": {load}}}}}'
        for load in ("-1", "1.5", '"3"', "true", "null")
    ),
    *(
        f'{{"affinity": {shares}, "workload": {{"a": 1}}}}'
        for shares in ("[]", "null", '{"a": null}', '{"a": 1}')
    ),
    *(
        f'{{"affinity": {{"x": {{"Bug": {share}}}}}, "workload": {{"a": 1}}}}'
        for share in ("null", '"0.5"', '"NaN"', "[]")
    ),
]

START = datetime(2026, 11, 1)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add duplicates, skew the data so that one row makes up a third of the table, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_task(rng: random.Random, task_id: int) -> dict:
    values_by_column = {
        "title": TEXTS[:12],
        "description": TEXTS,
        "category": CATEGORY_VALUES,
        "priority": PRIORITY_VALUES,
        "assignee": AGENTS,
        "created_date": DATES,
        "deadline": DATES,
        "estimated_hours": HOURS,
        "sla_breached": FLAGS,
        "resolution_hours": HOURS,
        "team": TEAMS,
    }
    return {"task_id": task_id} | {
        name: rng.choice(values) for name, values in values_by_column.items()
    }


def _tasks(rng: random.Random) -> list[dict]:
    base_task = {
        "description": "Plain words",
        "category": "Bug",
        "priority": "High",
        "resolution_hours": 0.1,
    }
    edge_cases = [
        {**base_task, "team": "big", "assignee": "ash"},
        {**base_task, "team": "nobody assigned"},
        {**base_task, "team": "no categories", "assignee": "solo", "category": None},
        {**base_task, "team": "only blanks", "assignee": "ghost", "description": " "},
        *({**base_task, "team": "twins", "assignee": name} for name in ("b", "a")),
        *(
            {**base_task, "team": "on the threshold", "assignee": name}
            for name in "a" * 23 + "b" * 17
        ),
    ]
    tasks = [{"task_id": -index, **task} for index, task in enumerate(edge_cases)]
    return _with_duplicates(
        rng,
        tasks + [_make_task(rng, task_id) for task_id in [*range(1, 400), 2**63 - 1]],
    )


def _make_submissions(rng: random.Random) -> list[dict]:
    teams = [
        *TEAMS,
        "nobody assigned",
        "no categories",
        "twins",
        "on the threshold",
        "unheard of",
    ]
    submit_times = [
        None,
        datetime(1, 1, 1),
        datetime(2026, 3, 8, 2, 30),
        START,
        START - timedelta(microseconds=1),
    ]
    submissions = [
        {
            "submission_id": submission_id,
            "team": rng.choice(teams),
            "description": rng.choice(TEXTS),
            "category": rng.choice(CATEGORY_VALUES),
            "priority": rng.choice(PRIORITY_VALUES),
            "submitted_at": rng.choice(submit_times),
            "received_at": START + timedelta(minutes=30 * rng.randrange(12)),
        }
        for submission_id in range(-5, 250)
    ]
    return _with_duplicates(rng, submissions)


def make_csv_text(rng: random.Random) -> str:
    """Generate CSV with a shuffled, incomplete header, missing or extra fields, duplicate records and invalid IDs."""
    header = rng.sample(
        [*FILE_COLUMNS, "sprint", "team", "Title", "a,b"], rng.randrange(9, 16)
    )
    buffer = io.StringIO()
    newline = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=newline,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "\ufeff", "\ufeff" + newline]))
    writer.writerow(header)
    ids = [
        *range(395, 410),
        "",
        "NA",
        "T-1",
        "1.0",
        " 7",
        "+8",
        "-9",
        "007",
        2**63 - 1,
        2**63,
    ]
    for _ in range(rng.randrange(12)):
        task = _make_task(rng, rng.choice(ids))
        task["estimated_hours"] = rng.choice(HOURS_AS_TEXT)
        fields = [task.get(name, "extra") for name in header] + ["surplus"]
        writer.writerows(
            [fields[: len(header) + rng.choice([0, 0, 0, 1, -3])]]
            * rng.choice([1, 1, 2])
        )
        buffer.write(rng.choice(["", "", newline]))
    return buffer.getvalue().removesuffix(rng.choice(["", newline]))


def _make_exports(rng: random.Random) -> list[dict]:
    files = [
        None,
        "",
        "\ufeff",
        "\n\n",
        "task_id",
        'task_id\n""\n \n5',
        *(make_csv_text(rng) for _ in range(25)),
    ]
    return [
        {
            "export_id": export_id,
            "team": rng.choice(TEAMS),
            "exported_at": START + timedelta(days=rng.randrange(4)),
            "csv_text": text,
        }
        for export_id, text in enumerate(files)
    ]


def _make_profile_json(rng: random.Random) -> str:
    names = [name for name in AGENTS if name]
    shares = [0, 1, 0.125, 0.375, 0.005, 0.145, 0.5]
    affinity = {
        name: {
            category: rng.choice(shares)
            for category in rng.sample([*CATEGORIES, "bug"], rng.randrange(8))
        }
        for name in rng.sample(names, 5)
    }
    loads = rng.choice([[0], [3], [0, 1, 2, 9]])
    workload = {name: rng.choice(loads) for name in rng.sample(names, 4)}
    return json.dumps(
        {"note": [1, {}], "workload": workload, "affinity": affinity},
        indent=rng.choice([None, 2]),
    )


def _make_profile_files(rng: random.Random) -> list[dict]:
    files = [
        (team, rng.randrange(2), _make_profile_json(rng))
        for team in [*TEAMS, "twins", "twins", "no submissions"]
    ]
    files.append(
        (
            "unheard of",
            0,
            json.dumps(
                {"affinity": {}, "workload": {f"n{i}": int(i < 3) for i in range(20)}}
            ),
        )
    )
    files += [
        (team, 9, text)
        for text in INVALID_PROFILES
        for team in ("big", "no categories")
    ]
    return [
        {
            "file_id": file_id,
            "team": team,
            "saved_at": START + timedelta(days=day),
            "json_text": text,
        }
        for file_id, (team, day, text) in enumerate(rng.sample(files, len(files)))
    ]


def _make_model_runs(rng: random.Random) -> list[dict]:
    run_types = [("category", "svm"), ("priority", "random_forest"), ("other", "svm")]
    run_types += [("tuning", "baseline_forest"), ("tuning", "tuned_forest")] * 2
    return [
        {"run_id": run_id, "experiment_id": run_id // 4, "job": job, "model": model}
        for run_id, (job, model) in enumerate(rng.choices(run_types, k=48))
    ]


def _make_holdout_log(rng: random.Random) -> list[dict]:
    """Generate predictions for identical run pairs to force ties; some runs are unknown and some have no rows."""
    rows = []
    for first_run_id in rng.sample(range(0, 52, 2), 21):
        labels = rng.choice(
            [PRIORITY_VALUES, CATEGORY_VALUES, [*PRIORITIES, "Bug"], ["Low"], [None]]
        )
        for task_id in rng.sample(range(420), rng.choice([1, 16, 80])):
            prediction = {
                "task_id": task_id,
                "true_label": rng.choice(labels),
                "predicted_label": rng.choice(labels),
            }
            rows += [
                {"run_id": run_id, **prediction}
                for run_id in (first_run_id, first_run_id + 1)
            ]
    return _with_duplicates(rng, rows)


def write_edge_case_tables(output_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_inputs(
        output_dir,
        tasks=_tasks(rng),
        submissions=_make_submissions(rng),
        task_exports=_make_exports(rng),
        profile_files=_make_profile_files(rng),
        model_runs=_make_model_runs(rng),
        holdout_log=_make_holdout_log(rng),
    )
