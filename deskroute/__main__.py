"""Run a job from the command line: ``python -m deskroute JOB --input-dir DIR``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from deskroute.jobs import discover_jobs, summary
from deskroute.models.training import NoTrainingTasksError
from deskroute.models.tuning import FULL_GRID
from deskroute.session import get_session
from deskroute.sources.history_csv import CsvHistory
from deskroute.sources.inputs import MissingInputError
from deskroute.sources.storage import MissingResultError

_PATH_OPTIONS = {
    "input_dir": "folder with the input tables",
    "output_dir": "folder for what the job saves (default: a new one under spark.checkpoint.dir)",
    "model_dir": "output folder of the training jobs (default: train starter models first)",
    "inbox": "folder of arriving Parquet files to catch up with (default: stream the input table)",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskroute", description="Task triage on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        command = subparsers.add_parser(
            name, help=summary(job).replace("%", "%%"), description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for option, help_text in _PATH_OPTIONS.items():
            if option in parameters:
                command.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=option == "input_dir",
                    help=help_text,
                )
        if "tuning" in parameters:
            command.add_argument(
                "--tuning",
                action="store_const",
                const=FULL_GRID,
                help="also tune the forest",
            )
        if "fit_rows" in parameters:
            default = parameters["fit_rows"].default
            command.add_argument(
                "--fit-rows",
                type=int,
                default=default,
                help="most tasks that trees are grown on",
            )
        if "history" in parameters:
            command.add_argument(
                "--history",
                metavar="CSV",
                help="another tracker's export, in place of the tasks",
            )
            command.add_argument(
                "--column",
                nargs=2,
                action="append",
                default=[],
                metavar=("HEADER", "TASK_COLUMN"),
            )
            command.add_argument(
                "--no-line-breaks",
                action="store_true",
                help="no field spans lines: split the file",
            )
        command.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save_result")
    column_mapping = dict(options.pop("column", []))
    no_line_breaks = options.pop("no_line_breaks", False)
    if options.get("history"):
        options["history"] = CsvHistory(
            options["history"], column_mapping, line_breaks=not no_line_breaks
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deskroute").setLevel(logging.INFO)
    try:
        result_df = job(get_session(), **options)
    except (MissingInputError, MissingResultError, NoTrainingTasksError) as error:
        raise SystemExit(str(error)) from error
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=120)


if __name__ == "__main__":
    main()
