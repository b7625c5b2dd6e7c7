"""Streaming reads of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.tables import LANDING_SCHEMA, RAW_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """Stream the Parquet files of table ``name`` stored as
    ``<folder>/<name>.parquet`` (a file, or a folder receiving new files).
    The glob matches that one name only, and files are read oldest first, as many in
    one batch as ``max_bytes_per_trigger`` allows: each batch has fixed costs, which a
    table of many small files must not pay per file.
    A file that arrives with an old modification time is still read: the
    source's default would ignore files a week older than the newest one."""
    schema = LANDING_SCHEMA if name == "landing_lines" else RAW_SCHEMAS[name]
    folder = folder.rstrip("/")
    return (
        spark.readStream.schema(schema)
        .option("basePath", folder)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(f"{folder}/{name}.parque[t]")
    )
