"""Test the helpers that handle key skew and limit broadcast size."""

from __future__ import annotations

from pyspark.sql.functions import col, spark_partition_id

from claimsieve.llm.frames import split_into_blocks, join_skewed_aggregate
from tests.support import settings


def test_skewed_aggregate_join_splits_hot_key_across_tasks(spark, as_on_a_cluster):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, -1) as key", "xxhash64(id) as value"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, small_partition_conf):
        joined = join_skewed_aggregate(df, df.groupBy("key").count(), "key").withColumn(
            "task", spark_partition_id()
        )
        hot_key_rows = [row for row in joined.collect() if row.key == -1]
    assert len(hot_key_rows) == hot_key_rows[0]["count"] == 57_000
    assert len({row.task for row in hot_key_rows}) >= 4


def test_splits_by_cumulative_size_with_each_row_in_one_block(spark):
    df = spark.range(1, 11).withColumn("size", col("id"))
    blocks = [
        sorted(row.id for row in block.collect())
        for block in split_into_blocks(df, ["id"], col("size"), 20)
    ]
    assert blocks == [[1, 2, 3, 4, 5, 6], [7, 8, 9], [10]]
