"""Session settings the warehouse jobs are designed for.

The jobs are correct under any settings; these make them fast on a cluster:
adaptive execution coalesces small shuffle partitions and splits skewed
ones, scan splits and shuffle partitions are sized to fit executor memory,
and session-time-zone-free types are used throughout, so the zone only
affects display.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # frees checkpoints of finished jobs
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED` to a session builder.  ``checkpoint_dir``
    should be a folder every executor can reach; ``shuffle_partitions`` is
    the starting width of shuffles before adaptive coalescing (about the
    shuffled bytes divided by 256 MB)."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def start(builder: SparkSession.Builder, warehouse: str) -> SparkSession:
    """A session in which the stored tables of the warehouse folder ``warehouse``
    can be queried by name, such as ``gold.fact_sales``, from the start."""
    from starhouse.sources.warehouse import Warehouse

    spark = builder.getOrCreate()
    Warehouse(spark, warehouse).attach()
    return spark
