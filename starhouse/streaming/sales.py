"""Streams over order lines and landed sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse import DEFAULT_AS_OF
from starhouse.functions import first_of_month
from starhouse.plans.checks import sales_rules
from starhouse.plans.silver import clean_sales
from starhouse.sources.landing import SOURCES, accepted_rows, parse_lines, rejected_rows

STREAM_RULES = ("order_date_missing", "ship_before_order", "due_before_order", "amount_mismatch",
                "quantity_not_positive", "all_lines")


def _versioned_writer(out: str):
    """foreachBatch sink that writes each batch's full result to its own
    version folder; readers take the highest version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/v={batch_id:012d}")
    return write


def read_latest_version(spark, out: str) -> DataFrame:
    """The newest complete result written by a versioned sink."""
    versions = spark.read.parquet(out)
    latest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == latest).drop("v")


def monthly_sales_totals(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Running lines and repaired sales per order month.  No watermark: a late
    line for an old month updates that month.  The state holds one row per
    calendar month."""
    cleaned = clean_sales(lines, as_of).where(F.col("sls_order_dt").isNotNull())
    return cleaned.groupBy(first_of_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("sales_amount"))


def start_monthly_sales(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        as_of: str = DEFAULT_AS_OF) -> StreamingQuery:
    """Keep monthly totals of streamed order lines in ``out``."""
    totals = monthly_sales_totals(lines, as_of)
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(_versioned_writer(out)).trigger(**(trigger or {"availableNow": True})).start()


def quality_counts(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Running count of cleaned lines breaking each row-level rule (one
    aggregate row; the state is that row)."""
    rules = sales_rules(unknown_keys=False)
    cleaned = clean_sales(lines, as_of)
    return cleaned.agg(*[F.count_if(rules[r]).alias(r) for r in STREAM_RULES])


def _stack_rules(batch: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in STREAM_RULES)
    return batch.selectExpr(f"stack({len(STREAM_RULES)}, {pairs}) AS (rule, violations)")


def start_quality_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                         as_of: str = DEFAULT_AS_OF) -> StreamingQuery:
    """Keep running rule-violation counts of streamed order lines in ``out``."""
    write = _versioned_writer(out)
    writer = quality_counts(lines, as_of).writeStream.outputMode("complete").option(
        "checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda b, i: write(_stack_rules(b), i)).trigger(
        **(trigger or {"availableNow": True})).start()


def start_ingest_sales_files(landed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
                             ) -> StreamingQuery:
    """Parse landed sales lines as they arrive: accepted rows go to
    ``<out>/accepted``, rejected lines to ``<out>/quarantine``, each batch to
    its own folder so a replayed batch overwrites itself."""
    src = SOURCES["crm_sales_details"]

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, src).persist()
        try:
            accepted_rows(parsed, src).write.mode("overwrite").parquet(f"{out}/accepted/batch={batch_id:012d}")
            rejected_rows(parsed, src).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id:012d}")
        finally:
            parsed.unpersist()

    of_source = landed.where(F.col("file_path").startswith(src.prefix))
    return of_source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(
        **(trigger or {"availableNow": True})).start()
