"""Sequential greedy task assignment, where each decision uses the agent loads from all previous assignments.

Teams are independent and run in parallel. Within a team, assignment is a recurrence with no exact shortcut, so only
that step runs serially: a long queue is sorted and packed into blocks in parallel, one Spark task streams through
the blocks' labels with just the load vector as state, and the assignments are exploded back into rows in parallel.
Loads are checkpointed after each round of blocks, so a failure loses at most one round of work.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    map_entries,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from deskroute.labels import is_urgent
from deskroute.operators.profiles import AGENT_KEYS
from deskroute.operators.recurrence import ASSIGNMENT_RESULT_TYPE, assign_block
from deskroute.operators.scoring import DEFAULT_RULE, ScoringRule
from deskroute.session import pickle_module_by_value
from deskroute.sources.storage import (
    materialize,
    read_table,
    new_scratch_folder,
    write_table,
)

pickle_module_by_value(__name__)

BLOCK_SIZE = 100_000
BLOCKS_PER_ROUND = 1_000

_BLOCK_RESULT_SCHEMA = pa.schema(
    {
        "team": pa.string(),
        "block": pa.int32(),
        "handed_out": pa.int64(),
        "outcome": ASSIGNMENT_RESULT_TYPE,
    }
)


def _build_team_states(
    profiles: DataFrame, previous_counts: DataFrame | None
) -> DataFrame:
    """Build one row per team: sorted ``agents``, ``affinities``, ``loads`` and assignment count (``handed_out``)."""
    if previous_counts is None:
        profiles = profiles.withColumn("new_tasks", lit(0))
    else:
        profiles = profiles.join(
            previous_counts.select(*AGENT_KEYS, "new_tasks"), AGENT_KEYS, "left"
        ).fillna(0, "new_tasks")
    load = (col("workload") + col("new_tasks")).cast("long")
    # Maps are not orderable, so convert the affinities to an array of entries.
    member = struct(
        "agent", load.alias("load"), map_entries("affinities").alias("shares")
    )
    teams = profiles.groupBy("team").agg(
        sort_array(collect_list(member)).alias("members"),
        F.sum("new_tasks").alias("handed_out"),
    )
    return teams.select(
        "team",
        col("members.agent").alias("agents"),
        col("members.shares").alias("affinities"),
        col("members.load").alias("loads"),
        "handed_out",
    )


def _build_queues(
    requests: DataFrame, order_cols: list[str], *group_keys: str
) -> DataFrame:
    request = struct(
        *order_cols, "category", "priority", is_urgent("priority").alias("urgent")
    )
    return requests.groupBy(*group_keys).agg(
        sort_array(collect_list(request)).alias("queue")
    )


def _queue_label_columns() -> list[Column]:
    return [
        col("queue.category").alias("categories"),
        col("queue.urgent").alias("urgencies"),
    ]


def _process_short_queues(
    requests: DataFrame, states: DataFrame, order_cols: list[str], weights: dict
) -> DataFrame:
    """Process queues that fit in one block, returning each team's state with its ``queue`` and ``outcome``."""

    @arrow_udf(from_arrow_type(ASSIGNMENT_RESULT_TYPE))
    def assign_queues(teams: pa.Array) -> pa.Array:
        return pa.array(
            [assign_block(team, team["loads"].as_py(), weights) for team in teams],
            ASSIGNMENT_RESULT_TYPE,
        )

    queues = _build_queues(requests, order_cols, "team").join(states, "team")
    return queues.withColumn(
        "outcome", assign_queues(struct("affinities", "loads", *_queue_label_columns()))
    )


def _process_round(blocks: DataFrame, states: DataFrame, weights: dict) -> DataFrame:
    """Process each team's blocks in order, carrying agent loads from one block to the next.

    Returns each block's ``outcome`` and the number of tasks assigned before it (``handed_out``).
    """

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team, loads, assigned_count = None, [], 0
        for block in (row for batch in batches for row in batch.to_struct_array()):
            if block["team"].as_py() != team:
                team, loads, assigned_count = (
                    block[name].as_py() for name in ("team", "loads", "handed_out")
                )
            outcome = assign_block(block, loads, weights)
            yield pa.record_batch(
                [[team], [block["block"].as_py()], [assigned_count], [outcome]],
                schema=_BLOCK_RESULT_SCHEMA,
            )
            loads = outcome["loads"]
            assigned_count = assigned_count + len(outcome["picks"])

    labels = blocks.select("team", "block", *_queue_label_columns()).join(
        states.drop("agents"), "team"
    )
    sorted_blocks = labels.repartition("team").sortWithinPartitions("team", "block")
    return sorted_blocks.mapInArrow(
        assign_partition, from_arrow_schema(_BLOCK_RESULT_SCHEMA)
    )


def _process_long_queues(
    blocks: DataFrame, states: DataFrame, weights: dict, blocks_per_turn: int
) -> DataFrame:
    """Like ``_process_short_queues``, but for materialized blocks. Each round resumes from the last saved state."""
    spark = blocks.sparkSession
    join_keys = ["team", "block"]
    block_rank = row_number().over(Window.partitionBy("team").orderBy("block"))
    rounds = materialize(
        blocks.select(*join_keys, ceil(block_rank / blocks_per_turn).alias("turn"))
    )
    scratch_dir = new_scratch_folder(spark)
    current_states = states
    for round_number in range(1, rounds.agg(F.max("turn")).first()[0] + 1):
        round_blocks = blocks.join(
            rounds.where(col("turn") == round_number), join_keys, "semi"
        )
        results = write_table(
            _process_round(round_blocks, current_states, weights),
            f"{scratch_dir}/turn={round_number}",
        )
        end_state = struct(
            "outcome.loads",
            (col("handed_out") + size("outcome.picks")).alias("handed_out"),
        )
        latest_states = (
            results.groupBy("team")
            .agg(max_by(end_state, "block").alias("after"))
            .select("team", "after.*")
        )
        current_states = states.drop("loads", "handed_out").join(latest_states, "team")
    outcomes = read_table(
        spark, scratch_dir, from_arrow_schema(_BLOCK_RESULT_SCHEMA)
    ).drop("turn")
    return blocks.join(
        outcomes.join(states.select("team", "agents"), "team"), join_keys
    )


def _build_assignment_log(results: DataFrame, order_cols: list[str]) -> DataFrame:
    assignments = arrays_zip(
        "queue", "outcome.picks", "outcome.scores", "outcome.loads_after"
    )
    return results.select(
        "team", "agents", "handed_out", posexplode(assignments).alias("index", "step")
    ).select(
        f"step.queue.{order_cols[-1]}",
        "team",
        (col("handed_out") + col("index") + 1).alias("seq"),
        "step.queue.category",
        "step.queue.priority",
        get("agents", col("step.picks")).alias("assignee"),
        col("step.scores").alias("score"),
        col("step.loads_after").alias("load_after"),
    )


def assign_in_order(
    requests: DataFrame,
    profiles: DataFrame,
    order_cols: list[str],
    previous_counts: DataFrame | None = None,
    rule: ScoringRule = DEFAULT_RULE,
    block_size: int = BLOCK_SIZE,
    blocks_per_turn: int = BLOCKS_PER_ROUND,
) -> DataFrame:
    """Assign each request, in order, to its team's current best-scoring agent and return the assignment log.

    ``order_cols`` lists the sort columns for a team's requests and must end with the request ID. Each agent's load
    starts at their profile's ``workload``. To resume from a previous call, pass its per-agent ``new_tasks`` as
    ``previous_counts``. Requests for teams without agents are dropped.

    ``requests`` is counted before the queues are built, so materialize or cache it if it is expensive to compute.
    Neither ``block_size`` nor ``blocks_per_turn`` affects the assignments.
    """
    requests = requests.select("team", *order_cols, "category", "priority")
    states = _build_team_states(profiles, previous_counts)
    weights = asdict(rule)
    long_queues = requests.groupBy("team").count().where(col("count") > block_size)
    long_queue_row_count = long_queues.agg(F.sum("count")).first()[0]
    if not long_queue_row_count:
        return _build_assignment_log(
            _process_short_queues(requests, states, order_cols, weights), order_cols
        )

    long_queues = materialize(long_queues)
    states = materialize(states)
    partitioned = requests.join(long_queues, "team", "semi").repartitionByRange(
        math.ceil(long_queue_row_count / block_size), "team", *order_cols
    )
    # Range boundaries are sampled and can change on recomputation, so materialize the blocks before reusing them.
    blocks = materialize(
        _build_queues(
            partitioned.withColumn("block", spark_partition_id()),
            order_cols,
            "team",
            "block",
        )
    )
    short_results = _process_short_queues(
        requests.join(long_queues, "team", "anti"), states, order_cols, weights
    )
    return _build_assignment_log(short_results, order_cols).union(
        _build_assignment_log(
            _process_long_queues(blocks, states, weights, blocks_per_turn), order_cols
        )
    )


def reset_agent_loads(profiles: DataFrame) -> DataFrame:
    """Return the profiles with every agent's ``workload`` reset to zero."""
    return profiles.withColumn("workload", lit(0).cast("long"))


def count_assigned_tasks(assignments: DataFrame) -> DataFrame:
    """Count ``new_tasks`` and ``urgent_tasks`` for each ``assignee`` in the assignment log."""
    return assignments.groupBy("team", col("assignee").alias("agent")).agg(
        count("*").alias("new_tasks"),
        count_if(is_urgent("priority")).alias("urgent_tasks"),
    )


def final_loads(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each agent's initial and final load, including agents with no assignments."""
    agents = profiles.select(*AGENT_KEYS, col("workload").alias("start_load"))
    loads = agents.join(count_assigned_tasks(assignments), AGENT_KEYS, "left").fillna(
        0, ["new_tasks", "urgent_tasks"]
    )
    return loads.withColumn("final_load", col("start_load") + col("new_tasks"))
