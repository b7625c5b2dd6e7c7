"""Stream of customer records into the stored cleaned customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse import DEFAULT_AS_OF
from starhouse.operators import latest_per_key
from starhouse.plans.silver import clean_customers

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status",
                    "cst_gndr", "cst_create_date", "dwh_create_date"]


def start_latest_customers(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                           as_of: str = DEFAULT_AS_OF) -> StreamingQuery:
    """Upsert streamed raw customer records into the cleaned table at
    ``out``, merged on read: each micro-batch writes its cleaned records (one
    per id) to a partition of its own, overwritten if the batch is replayed,
    and :func:`read_latest_customers` keeps, per id, the record with the
    latest create date, whenever it arrived.  No batch rewrites stored rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_customers(batch, as_of).withColumn("batch", F.lit(batch_id))
        (cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(out))

    return records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(
        **(trigger or {"availableNow": True})).start()


def read_latest_customers(spark: SparkSession, out: str) -> DataFrame:
    """The current record per customer over every batch written to ``out``."""
    stored = spark.read.parquet(out).drop("batch")
    return latest_per_key(stored, ["cst_id"], ["cst_create_date"]).select(*CUSTOMER_COLUMNS)
