"""Tests for query plan scalability problems that small datasets would not reveal."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from deskroute.models.vocabulary import build_vocabulary_table
from deskroute.operators import routing
from deskroute.operators.cleaning import preprocess_tasks
from deskroute.operators.profiles import build_profiles
from deskroute.plans import (
    assignment,
    evaluation,
    exploration,
    features,
    ingestion,
    monitoring,
    preparation,
    workforce,
)
from deskroute.sources.inputs import read_tasks
from tests.support import get_physical_plan, session_settings

# Simulate planning at cluster scale, where no table is small enough to broadcast.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize(
    "job",
    [
        assignment.agent_scores,
        assignment.assign_by_open_tasks,
        assignment.assign_from_saved_profiles,
        assignment.assign_random,
        assignment.assign_recommend,
        assignment.assignment_decision_table,
        assignment.assignment_weight_sweep,
        evaluation.best_model_per_experiment,
        evaluation.run_confusion_matrix,
        exploration.task_sample,
        exploration.team_dataset_overview,
        features.term_counts,
        monitoring.assignment_backtest,
        monitoring.overload_history_audit,
        preparation.cleaning_audit,
        workforce.team_roster,
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_row_udf(
    spark, tiny_dir, job
):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Cartesian|Broadcast|SinglePartition|BatchEvalPython",
            get_physical_plan(job(spark, tiny_dir)),
        )


def test_crosstab_prunes_columns_and_does_not_shuffle_descriptions(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            exploration.category_priority_crosstab(spark, tiny_dir)
        )
    assert (
        "ReadSchema: struct<task_id:bigint,description:string,category:string,priority:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(description)" in plan
    assert not re.search("Exchange.*description", plan)


def test_large_tables_have_no_redundant_scans(spark, tiny_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            get_physical_plan(assignment.assign_recommend(spark, tiny_dir)).count(
                "FileScan parquet [submission_id"
            )
            == 2
        )
        assert (
            get_physical_plan(
                build_vocabulary_table(
                    preprocess_tasks(read_tasks(spark, tiny_dir)), 10
                )
            ).count("FileScan")
            == 1
        )


def test_uploads_are_parsed_without_shuffle_or_python_udf(spark, tiny_dir):
    assert not re.search(
        "Exchange|Python",
        get_physical_plan(ingestion.task_export_audit(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "route", [routing.recommend, routing.score_every_agent, routing.assign_at_random]
)
def test_hot_team_key_does_not_cause_partition_skew(spark, route):
    row_id = col("id")
    requests_df = spark.range(30_000).select(
        row_id.alias("submission_id"),
        when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 1000).cast("string"))
        .alias("team"),
        lit("Bug").alias("category"),
        lit("Low").alias("priority"),
    )
    profiles_df = build_profiles(requests_df.withColumn("assignee", lit("solo")))
    with session_settings(spark, NO_BROADCAST_CONF):
        result = (
            route(requests_df, profiles_df)
            .withColumn("partition", spark_partition_id())
            .toArrow()
        )
    assert len(result) == 30_000
    assert (
        max(result["partition"].value_counts().field("counts").to_pylist())
        < 2 * 30_000 / 16
    )
