"""Session settings suited to running these jobs over very large tables.

The jobs give the same results under any settings; these only shape how
Spark executes them. Apply them to a builder before ``getOrCreate``:

    builder = SparkSession.builder.appName("grocery-features")
    spark = large_data_settings(builder, cores=4000).getOrCreate()
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def large_data_settings(builder: SparkSession.Builder, cores: int,
                        partition_mb: int = 256) -> SparkSession.Builder:
    """Adaptive execution, partition sizing and streaming state for ``cores`` executor cores.

    * Shuffles start with several partitions per core and adaptive execution
      coalesces them to about ``partition_mb`` each, so a stage fits memory
      at any data size without hand-tuning.
    * Skewed join partitions (a hot user, order or product) are split at run
      time; joins switch to broadcast when a measured side is small.
    * File scans read about ``partition_mb`` per task.
    * Streaming state (the per-file deduplication of arrival notices) lives
      in RocksDB, off the JVM heap, so it can grow with the number of files.
    """
    size = f"{partition_mb}m"
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(max(200, 4 * cores)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.parquet.compression.codec": "snappy",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
