"""New full extracts of the sources, taken in by their differences.

A source that delivers its whole table each time does not say what changed.  Here each
new extract is compared with the stored one, row by row.  Only tables with a difference
are written anew, with the silver and gold tables that follow from them, and all of
them change in one commit.  A run that stops before has changed nothing: run it again.

A deleted record leaves silver and gold too, which loads of landed files never do.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.plans import gold
from starhouse.plans.silver import CLEANERS
from starhouse.sources.shared import shared_dir
from starhouse.sources.warehouse import Commit, Warehouse, new_run_id

REPORT = "table_name string, rows_before bigint, removed bigint, added bigint, rows_after bigint"
#: the silver tables that each dimension is built from, in the order its builder takes them
DIMENSIONS = {
    "dim_customers": (gold.dim_customers_from, ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")),
    "dim_products": (gold.dim_products_from, ("crm_prd_info", "erp_px_cat_g1v2")),
}


def _fingerprint(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart, as two columns.  The hashes skip NULLs, so which
    columns are NULL is hashed too."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("_one"), F.xxhash64(*reversed(columns), nulls).alias("_two")]


def count_changes(old: DataFrame, new: DataFrame) -> tuple[int, int, int, int]:
    """Rows of ``old``, rows only there, rows only in ``new``, rows of ``new``.

    Rows are equal if all columns are, NULL to NULL.  Copies count: of 3 old and 1 new
    ones, 2 are removed.  Only fingerprints of the rows move, and equal ones are added up
    before that, so a row that is repeated very often costs no more than others."""
    prints = _fingerprint(old.columns)
    both = old.select(*prints, F.lit(-1).alias("_more")).unionByName(new.select(*prints, F.lit(1).alias("_more")))
    more = F.col("_more")
    changes = both.groupBy("_one", "_two").agg(F.sum(more).alias("_more")).agg(
        *[F.coalesce(F.sum(n), F.lit(0)) for n in (F.greatest(-more, F.lit(0)), F.greatest(more, F.lit(0)))])
    removed, added = changes.first()
    before = old.count()
    return before, removed, added, before - removed + added


def take_in_extracts(wh: Warehouse, extracts: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF,
                     hook: Callable[[str, str], None] | None = None) -> DataFrame:
    """Bring the warehouse to the state of a full load of ``extracts``, one for each of
    the six sources.  Into an empty warehouse, this is the first load.

    Returns table_name, rows_before, removed, added and rows_after per source.
    ``hook(layer, name)`` is called after each table is written and before anything is
    published."""
    shared_dir(wh.spark)
    run_id, began = new_run_id(), time.monotonic()
    before = wh.current(refresh=True)
    staged: dict[tuple[str, str], Commit] = {}

    def stage(layer: str, name: str, rows: DataFrame) -> DataFrame:
        commit = staged[layer, name] = wh.stage(layer, name, rows, run_id)
        if hook:
            hook(layer, name)
        return wh.read_commit(commit)

    def now(layer: str, name: str) -> DataFrame:
        return wh.read_commit(staged.get((layer, name)) or before[layer, name])

    def take_in(table: str) -> tuple[int, int, int, int]:
        """Store the extract, which reads it once, and keep it if it differs."""
        held, new = before.get(("bronze", table)), wh.stage("bronze", table, extracts[table], run_id)
        counts = count_changes(wh.read_commit(held), wh.read_commit(new)) if held else (0, 0, new.rows, new.rows)
        if counts[1] or counts[2] or ("silver", table) not in before:
            staged["bronze", table] = new
            if hook:
                hook("bronze", table)
            stage("silver", table, CLEANERS[table](wh.read_commit(new), as_of))
        else:
            wh.discard(new)
        return counts

    with ThreadPoolExecutor(max_workers=len(CLEANERS)) as pool:  # the sources are independent
        changes = dict(zip(CLEANERS, pool.map(take_in, CLEANERS)))
    changed = {name for layer, name in staged if layer == "silver"}
    for name, (build, sources) in DIMENSIONS.items():
        if not set(sources).isdisjoint(changed) or ("gold", name) not in before:
            stage("gold", name, build(*[now("silver", table) for table in sources]))
    if staged or ("gold", "fact_sales") not in before:
        stage("gold", "fact_sales", gold.fact_sales_from(
            now("silver", "crm_sales_details"), now("gold", "dim_customers"), now("gold", "dim_products")))
        wh.publish(staged.values())
    wh.audit(run_id, "run", "take_in_extracts", "ok", None, time.monotonic() - began)
    return wh.spark.createDataFrame([(table, *counts) for table, counts in changes.items()], REPORT)
