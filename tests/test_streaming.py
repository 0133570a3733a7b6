"""Tests that streaming matches batch results despite late duplicates, restarts and mid-batch failures."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from deskroute.operators.greedy import reset_agent_loads
from deskroute.plans.workforce import load_history_profiles
from deskroute.schemas import ARRIVAL_ORDER
from deskroute.sources.inputs import read_input, create_small_df
from deskroute.streaming import (
    dispatch,
    dispatch_sql,
    history,
    history_sql,
    intake,
    intake_sql,
    tables,
)
from deskroute.streaming.tables import UpsertTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_parquet_rows,
    run_duckdb_query,
    write_rows,
)

# (job, reference SQL, source table, arrival order of new rows)
STREAMS = [
    (
        intake.stream_intake,
        intake_sql.STREAM_INTAKE,
        "submissions",
        "hash(submission_id)",
    ),
    (
        intake.stream_daily_breakdown,
        intake_sql.STREAM_DAILY_BREAKDOWN,
        "submissions",
        "submitted_at DESC",
    ),
    (
        dispatch.stream_assign_greedy,
        dispatch_sql.STREAM_ASSIGN_GREEDY,
        "submissions",
        "received_at, submission_id",
    ),
    (
        history.stream_agent_profiles,
        history_sql.STREAM_AGENT_PROFILES,
        "tasks",
        "hash(task_id)",
    ),
    (
        history.task_exports_merge,
        history_sql.TASK_EXPORTS_MERGE,
        "task_exports",
        "exported_at DESC",
    ),
]


def write_uncommitted_rows(df, path: str) -> None:
    """Write Parquet files without the _SUCCESS marker that signals a completed write."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


def make_failing_writer(write_table):
    """Wrap write_table to simulate a crash while batch 1 writes its last table."""

    def write(df, path, partition_by=None):
        if path.endswith(("/changes/batch=1", "/rejected/batch=1")):
            write_uncommitted_rows(df, path)
            raise OSError("made-up crash")
        return write_table(df, path, partition_by)

    return write


@pytest.mark.parametrize(
    "job, statement, table, order",
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_stream_matches_batch_after_late_duplicates_and_crash(
    spark, awkward_dir, tmp_path, job, statement, table, order
):
    rng = random.Random(9)
    rows = run_duckdb_query(
        awkward_dir, f"FROM (SELECT DISTINCT * FROM {table}) ORDER BY {order}"
    )

    def write_input_batch(batch_id: int) -> None:
        start = batch_id * len(rows) // 3
        end = (batch_id + 1) * len(rows) // 3
        batch_rows = rows[start:end] + rng.choices(rows[:end], k=len(rows) // 4)
        write_rows(
            tmp_path / f"inbox/{batch_id}.parquet",
            table,
            rng.sample(batch_rows, len(batch_rows)),
        )

    def run_stream():
        return job(spark, awkward_dir, f"{tmp_path}/out", inbox=f"{tmp_path}/inbox")

    write_input_batch(0)
    run_stream()
    write_input_batch(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(tables, "write_table", make_failing_writer(tables.write_table))
        run_stream()
    write_input_batch(2)
    assert_same_rows(
        collect_rows(run_stream()), run_duckdb_query(awkward_dir, statement)
    )


def test_backfill_resumes_after_written_but_uncommitted_batch(
    spark, awkward_dir, tmp_path
):
    job = dispatch.assignment_job(
        str(tmp_path), reset_agent_loads(load_history_profiles(spark, awkward_dir))
    )
    submissions_df = read_input(spark, awkward_dir, "submissions")
    log = dispatch.assignment_log(str(tmp_path))

    def store_then_fail(df, batch_id):
        job.store(df, batch_id)
        if batch_id == 1:
            raise OSError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, store=store_then_fail).backfill(submissions_df, ARRIVAL_ORDER)
    for _ in range(2):
        job.backfill(submissions_df, ARRIVAL_ORDER)
    assert log.batches(spark) == [0, 1, 2]
    assert_same_rows(
        collect_rows(log.read(spark)),
        run_duckdb_query(awkward_dir, dispatch_sql.STREAM_ASSIGN_GREEDY),
    )


def test_batch_recomputes_same_rows_after_cache_eviction(spark, awkward_dir, tmp_path):
    job = intake.daily_breakdown_job(str(tmp_path))
    uncached_job = replace(
        job, store=lambda df, batch_id: job.store(df.unpersist(blocking=True), batch_id)
    )
    uncached_job.backfill(read_input(spark, awkward_dir, "submissions"), ARRIVAL_ORDER)
    counts = collect_rows(intake.daily_counts_table(str(tmp_path)).read(spark))
    assert_same_rows(
        counts, run_duckdb_query(awkward_dir, intake_sql.STREAM_DAILY_BREAKDOWN)
    )


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    rows = brute_force.submissions(awkward_dir)
    output_dir = f"{tmp_path}/out"
    write_rows(tmp_path / "inbox/0.parquet", "submissions", rows[:100])
    write_rows(tmp_path / "1.parquet", "submissions", rows[50:])
    query = intake.daily_breakdown_job(output_dir).start(spark, f"{tmp_path}/inbox")
    try:
        query.processAllAvailable()
        (tmp_path / "inbox/1.parquet").hardlink_to(tmp_path / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    counts = collect_rows(intake.daily_counts_table(output_dir).read(spark))
    assert_same_rows(
        counts, run_duckdb_query(awkward_dir, intake_sql.STREAM_DAILY_BREAKDOWN)
    )


def test_upserts_across_snapshots_and_uncommitted_batches(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), "key string, value long", keys=["key"], changes_per_snapshot=2
    )
    expected = {"kept": -1, "a": -1, None: -1}
    table.initialize(create_small_df(spark, expected.items(), table.schema))
    for batch_id, changes in enumerate(
        [{"a": 0, "b": 0}, {None: 1, "b": None}, {}, {"a": 3}, {"c": 4}]
    ):
        table.upsert(create_small_df(spark, changes.items(), table.schema), batch_id)
        assert dict(table.read(spark, before=batch_id).collect()) == expected
        expected |= changes
    write_uncommitted_rows(
        create_small_df(spark, [("a", 99)], table.schema), f"{tmp_path}/changes/batch=5"
    )
    assert sorted(map(tuple, table.read(spark).collect()), key=str) == sorted(
        expected.items(), key=str
    )


def test_backlog_is_processed_in_bounded_batches_oldest_first(
    spark, awkward_dir, tmp_path
):
    rows = brute_force.submissions(awkward_dir)
    output_dir = f"{tmp_path}/out"
    for i in range(9):
        path = tmp_path / f"inbox/{9 - i}.parquet"
        write_rows(
            path, "submissions", rows[i * len(rows) // 9 : (i + 1) * len(rows) // 9]
        )
        os.utime(path, (path.stat().st_mtime - 100 + i,) * 2)
    job = dispatch.assignment_job(
        output_dir, reset_agent_loads(load_history_profiles(spark, awkward_dir))
    )
    replace(job, files_per_batch=4).catch_up(spark, f"{tmp_path}/inbox")
    log = dispatch.assignment_log(output_dir)
    assert log.batches(spark) == [0, 1, 2]
    assert_same_rows(
        collect_rows(log.read(spark)),
        run_duckdb_query(awkward_dir, dispatch_sql.STREAM_ASSIGN_GREEDY),
    )


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = UpsertTable(str(tmp_path), "key string, value long", keys=["key"])
    table.initialize(
        create_small_df(spark, [(f"key{i}", i) for i in range(200)], table.schema)
    )
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if 7 not in [row["value"] for row in read_parquet_rows(file)]
    ]
    assert len(other_files) == table.buckets - 1
    for file in other_files:
        # Corrupt the file so that the lookup fails if it reads this bucket.
        file.write_bytes(b"not a table")
    assert table.read(
        spark, matching=create_small_df(spark, [("key7",)], "key string")
    ).collect() == [("key7", 7)]


def test_cleanup_deletes_superseded_snapshots_from_current_run_only(spark, tmp_path):
    previous_table, table = (
        UpsertTable(str(tmp_path), "key long", keys=["key"], changes_per_snapshot=1)
        for _ in range(2)
    )
    previous_table.initialize(create_small_df(spark, [(-1,)], table.schema))
    for batch_id in range(4):
        table.upsert(create_small_df(spark, [(batch_id,)], table.schema), batch_id)
    remaining_dirs = {
        str(batch_dir.relative_to(tmp_path)) for batch_dir in tmp_path.glob("*/batch=*")
    }
    assert remaining_dirs == {
        "snapshots/batch=-1",
        "snapshots/batch=2",
        "snapshots/batch=3",
        "changes/batch=3",
    }
    assert [table.read(spark, before=batch_id).count() for batch_id in (3, 4)] == [4, 5]
