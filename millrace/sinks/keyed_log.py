"""Append records to the partitioned topics of a file-backed keyed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.operators.frames import cached, union_inputs
from millrace.sinks.files import append_files
from millrace.sources.messages import (
    LOG_PARTITION_COLUMNS,
    LOG_RECORD_SCHEMA,
    KeyedLog,
    read_keyed_log,
)
from millrace.streaming.runs import Batch
from millrace.tables import Table

_BLOCK_KEYS = [*LOG_PARTITION_COLUMNS, "second"]


def append_records(
    df: DataFrame, location: str, num_partitions: int, batch: Batch | None = None
) -> None:
    """Append rows of ``topic``, ``record_key``, ``record_value`` and ``time``, oldest first.

    Records are hash-partitioned by key, so ``num_partitions`` must stay fixed for a log. Records
    with a null key are hashed by time and value. Concurrent writers are not supported.
    """
    spark = df.sparkSession
    offsets_table = Table(storage.join(storage.make_folder(location), "_next_offsets"))
    if offsets_table.version().holds(batch):
        return
    if not offsets_table.exists():
        existing_df = read_keyed_log(spark, KeyedLog(location, topic_prefix=""))
        offsets_table.replace(
            existing_df.groupBy(LOG_PARTITION_COLUMNS).agg(
                (F.max("log_offset") + 1).alias("count")
            )
        )

    key = F.col("record_key")
    record_hash = F.when(key.isNull(), F.xxhash64("time", "record_value")).otherwise(
        F.xxhash64(key)
    )
    bucket_cols = {
        "partition_id": F.pmod(record_hash, num_partitions),
        "second": F.unix_seconds("time"),
    }
    with cached(df.withColumns(bucket_cols)) as bucketed_df:
        # Assign offsets in one-second buckets so a skewed partition is not sorted by a single task.
        # The existing end offset acts as a bucket with a null time, which sorts first.
        counts_df = union_inputs(
            bucketed_df.groupBy(_BLOCK_KEYS).count(), offsets_table.read(spark)
        )
        running_total = F.sum("count").over(
            Window.partitionBy(LOG_PARTITION_COLUMNS).orderBy("second")
        )
        start_offsets_df = counts_df.select(
            *_BLOCK_KEYS, (running_total - F.col("count")).alias("start")
        )
        rank = F.row_number().over(Window.partitionBy(_BLOCK_KEYS).orderBy("time"))
        output_df = (
            bucketed_df.withColumn("rank", rank)
            .join(start_offsets_df, _BLOCK_KEYS)
            .withColumns(
                {
                    "log_offset": F.col("start") + F.col("rank") - 1,
                    "create_time": F.date_trunc("millisecond", "time"),
                    "append_time": F.current_timestamp(),
                }
            )
        )
        append_files(
            output_df.select(StructType.fromDDL(LOG_RECORD_SCHEMA).names),
            location,
            "parquet",
            batch,
        )
        offsets_table.replace(
            counts_df.groupBy(LOG_PARTITION_COLUMNS).agg(F.sum("count").alias("count")),
            batch,
        )
