"""Data skew tests: a hot key with half of all rows must be spread across multiple tasks."""

import pytest
from pyspark.sql import functions as F

from millrace.operators import cells
from millrace.operators.entities import reject_duplicate_keys
from millrace.operators.ordering import max_before
from millrace.operators.parents import require_parents
from millrace.session import temporary_settings
from millrace.sinks.files import write_to_folders
from millrace.sinks.keyed_log import append_records

ROW_COUNT = 60_000

# Scale partition sizes to the test data and disable broadcast joins, which would mask skew.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    with temporary_settings(spark, SMALL_CLUSTER_CONF):
        yield spark.range(ROW_COUNT, numPartitions=8).select("id", key)


def max_task_share(df, task_id, weight=1):
    sizes = (
        df.select(task_id.alias("task"), F.lit(weight).alias("size"))
        .groupBy("task")
        .sum("size")
    )
    return max(total for _, total in sizes.collect()) / ROW_COUNT


@pytest.mark.parametrize("block_size", [None, 500])
def test_running_max_handles_skew(skewed, block_size):
    block = block_size and F.floor(F.col("id") / block_size)
    result_df = max_before(skewed, ["key"], [F.col("id")], "id", block)
    assert max_task_share(result_df.checkpoint(), F.spark_partition_id()) < 0.3


def test_duplicate_key_check_handles_skew(skewed):
    validated_df = reject_duplicate_keys(skewed, ["key"])
    assert max_task_share(validated_df.checkpoint(), F.spark_partition_id()) < 0.3


def test_parent_key_check_handles_skew(spark, skewed):
    mutation = F.struct("key", F.lit(False).alias("_deleted")).alias("mutation")
    children = skewed.select(mutation, F.md5(F.col("id").cast("string")))
    validated_df = require_parents(
        children, ["key"], spark.range(ROW_COUNT // 2), ["id"]
    )
    assert max_task_share(validated_df.checkpoint(), F.spark_partition_id()) < 0.3


def test_keyed_log_append_handles_skew(spark, scratch, skewed):
    records = skewed.selectExpr(
        "'t' AS topic",
        "string(key) AS record_key",
        "'' AS record_value",
        "timestamp_millis(id) AS time",
    )
    append_records(records, scratch.path("log"), 4)
    assert (
        max_task_share(spark.read.parquet(scratch.path("log")), F.input_file_name())
        < 0.3
    )


def test_wide_row_splitting_handles_skew(skewed):
    cells_df = skewed.selectExpr(
        "binary(string(key)) AS row_key",
        "'f' AS family",
        "binary('q') AS qualifier",
        "id AS ts_micros",
        "binary('') AS cell_value",
    )
    wide_rows = cells.cells_to_wide_rows(cells_df, split_above=500)
    assert max_task_share(wide_rows, F.spark_partition_id(), F.size("cells")) < 0.3


def test_partitioned_writes_handle_skew(spark, scratch, skewed):
    df = skewed.select("id", (F.col("key") % 2).cast("string").alias("folder"))
    write_to_folders(df, scratch.path("out"), "parquet")
    scratch.table().append(df, partition_column="folder")
    for output_df in (
        spark.read.parquet(scratch.path("out/[01]")),
        scratch.table().read(spark),
    ):
        assert max_task_share(output_df, F.input_file_name()) < 0.3
