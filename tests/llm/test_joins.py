"""Tests for skewed joins, where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from deskroute.llm.corpus import salted_join, broadcast_or_salted_join
from tests.llm.made_up import to_multiset
from tests.support import session_settings

ROWS, PARTITIONS = 300_000, 16


def create_skewed_df(spark, num_rows: int):
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 1000 != 1, row_id % 5000)
    return spark.range(num_rows).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcast_or_salted_join_matches_plain_join(spark, joins, how):
    skewed_df = create_skewed_df(spark, 90)
    lookup_df = spark.range(50).select(
        nullif(col("id") % 40, lit(7)).alias("key"), col("id").alias("entry")
    )
    actual = broadcast_or_salted_join(skewed_df, lookup_df, "key", ["id"], how)
    expected = skewed_df.join(lookup_df, "key", how)
    assert actual.columns == expected.columns
    assert to_multiset(actual) == to_multiset(expected)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
    }
    with session_settings(spark, settings):
        joined = salted_join(
            create_skewed_df(spark, ROWS),
            spark.range(5000).toDF("key"),
            "key",
            ["id"],
            "left",
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < 2 * ROWS / PARTITIONS
