"""Structured Streaming versions of the warehouse's continuous jobs.

Each ``start_*`` function takes a streaming DataFrame (from any source), a
sink folder and a checkpoint folder, and returns the running query.  Sinks are
written in ``foreachBatch`` so that every micro-batch is idempotent: replaying
a batch after a failure rewrites the same output instead of adding to it, and
the checkpoint makes a restarted query continue where it stopped.
"""

from starhouse.streaming.sales import (
    start_ingest_sales_files,
    start_monthly_sales,
    start_quality_counts,
)
from starhouse.streaming.customers import read_latest_customers, start_latest_customers

__all__ = [
    "read_latest_customers",
    "start_ingest_sales_files",
    "start_latest_customers",
    "start_monthly_sales",
    "start_quality_counts",
]
