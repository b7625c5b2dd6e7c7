"""The daily update: landed files of all six sources into a loaded warehouse.

All tables change in one commit, so readers see either yesterday's star schema or
today's, and an update that stops half-way has changed nothing: run it again.  The
commit also covers what the next update needs, in the layer ``landed``:

* ``applied_files``, so that each file is applied once;
* ``rejected_lines``, with the reason;
* ``crm_prd_info``, the product versions as delivered, which validity ranges are
  derived from;
* for each ERP source the newest landed rows of every key, cleaned, so that a file that
  arrives late does not undo a newer one.

Sales lines are appended.  While no customer or product changes, the dimensions
keep their keys and the sales fact is appended to as well.  A full load replaces the
silver tables; the next update then applies all files again.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import match_key
from starhouse.operators import broadcast_if_bounded, latest_per_key
from starhouse.plans import gold
from starhouse.plans.loads import GOLD_TABLES, load_gold_into, load_silver_into, warehouse_for
from starhouse.plans.silver import CLEANERS, SILVER_TABLES, clean_customers, clean_products, clean_sales
from starhouse.sources.landing import SOURCES, accepted_rows, parse_lines, rejected_rows
from starhouse.sources.shared import shared_dir
from starhouse.sources.tables import read_raw
from starhouse.sources.warehouse import Commit, Warehouse, new_run_id

SALES, CUSTOMERS, PRODUCTS = "crm_sales_details", "crm_cust_info", "crm_prd_info"
KEY_OF = {"erp_cust_az12": "cst_cid", "erp_loc_a101": "loc_cid", "erp_px_cat_g1v2": "px_id"}
FILE = "file_path string, delivery string, modified_at timestamp"
REPORT = "layer string, table_name string, rows_before bigint, rows_after bigint"


def _keyed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the key that all spellings of a customer number or category id
    share.  A missing one is a key too."""
    return rows.withColumn("_key", F.coalesce(F.concat(F.lit("="), match_key(name)), F.lit("")))


def newest_rows(landed: DataFrame, key: str) -> DataFrame:
    """Of rows that share a key, those from the file modified last and, of files
    modified at the same time, from the one with the highest path."""
    file = F.struct("modified_at", "file_path")
    keyed = _keyed(landed, key)
    return keyed.join(keyed.groupBy("_key").agg(F.max(file).alias("_last")), "_key").where(file == F.col("_last")).select(
        *landed.columns)


def replace_keys(stored: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """``stored`` with all rows of a key replaced by the landed ones."""
    keys = broadcast_if_bounded(_keyed(landed, key).select("_key").distinct())
    return _keyed(stored, key).join(keys, "_key", "left_anti").select(*stored.columns).unionByName(landed.select(*stored.columns))


def unapplied_files(lines: DataFrame, applied: DataFrame) -> DataFrame:
    """The files of ``lines`` not applied yet, one row each.  ``first`` marks those
    that are no second copy: ``X_resent.csv`` delivers the same as ``X.csv``."""
    files = lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at")).withColumn(
        "delivery", F.regexp_replace("file_path", r"_resent\.csv$", ".csv"))
    new = files.join(applied.select("file_path"), "file_path", "left_anti")
    # of a file and its resent copy, the original has the shorter name
    chosen = new.groupBy("delivery").agg(F.min_by("file_path", F.length("file_path")).alias("file_path")).join(
        applied.select("delivery"), "delivery", "left_anti").select("file_path", F.lit(True).alias("first"))
    return new.join(chosen, "file_path", "left").select("file_path", "delivery", "modified_at", F.coalesce("first", F.lit(False)).alias("first"))


class Update:
    """One update of ``wh``: tables are staged, and published together."""

    def __init__(self, wh: Warehouse, as_of: str, hook: Callable[[str, str], None] | None):
        self.wh, self.as_of, self.hook = wh, as_of, hook
        self.run_id, self.before = new_run_id(), wh.current(refresh=True)
        self.staged: dict[tuple[str, str], Commit] = {}
        applied = self.before.get(("landed", "applied_files"))
        #: the silver tables still are those that the last update published
        self.follows = applied is not None and all(self.before["silver", t].run_id == applied.run_id for t in SILVER_TABLES)

    def held(self, name: str) -> Commit | None:
        return self.before.get(("landed", name)) if self.follows else None

    def stage(self, layer: str, name: str, rows: DataFrame, onto: Commit | None = None) -> DataFrame:
        """Write a table's new version and return its content."""
        began = time.monotonic()
        commit = self.staged[layer, name] = self.wh.stage(layer, name, rows, self.run_id, onto)
        if self.hook:
            self.hook(layer, name)
        self.wh.audit(self.run_id, layer, name, "staged", commit.rows, time.monotonic() - began)
        return self.wh.read_commit(commit)

    def now(self, layer: str, name: str) -> DataFrame:
        return self.wh.read_commit(self.staged.get((layer, name)) or self.before[layer, name])

    # ------------------------------------------------------------ silver

    def silver(self, table: str, parsed: DataFrame, raw_products: DataFrame) -> None:
        """Bring one silver table up to date with its parsed new lines, which also
        have the columns of :func:`unapplied_files`."""
        columns = [name for name, _ in SOURCES[table].columns]
        accepted = parsed.where(F.col("reason").isNull())
        stored = self.before["silver", table]
        if table == SALES:
            self.stage("silver", table, clean_sales(accepted.where("first").select(*columns), self.as_of), stored)
        elif table == CUSTOMERS:
            both = self.wh.read_commit(stored).unionByName(clean_customers(accepted.select(*columns), self.as_of))
            self.stage("silver", table, latest_per_key(both, ["cst_id"], ["cst_create_date"]))
        elif table == PRODUCTS:
            history = self.wh.read_commit(held) if (held := self.held(table)) else raw_products.select(*columns)
            landed = accepted.select(*columns).distinct().subtract(history)
            self.stage("silver", table, clean_products(self.stage("landed", table, history.unionByName(landed)), self.as_of))
        else:
            landed = CLEANERS[table](accepted, self.as_of, ("modified_at", "file_path"))
            if held := self.held(table):
                landed = self.wh.read_commit(held).unionByName(landed)
            newest = self.stage("landed", table, newest_rows(landed, KEY_OF[table]))
            self.stage("silver", table, replace_keys(self.wh.read_commit(stored), newest, KEY_OF[table]))

    # ------------------------------------------------------------ gold

    def gold(self) -> None:
        """Bring the star schema up to date with the staged silver tables."""
        changed = {name for layer, name in self.staged if layer == "silver"}
        if changed - {SALES}:
            silver = {name: self.now("silver", name) for name in SILVER_TABLES}
            self.stage("gold", "dim_customers", gold.dim_customers_from(
                silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]))
            self.stage("gold", "dim_products", gold.dim_products_from(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))
            sales, onto = silver[SALES], None
        elif changed:  # only sales landed: the keys stay, so the fact is appended to
            commit, before = self.staged["silver", SALES], self.before["silver", SALES]
            added = tuple(path for path in commit.paths if path not in before.paths)
            whole = len(added) == len(commit.paths)
            sales, onto = self.wh.read_commit(replace(commit, paths=added)), None if whole else self.before["gold", "fact_sales"]
        else:
            return
        self.stage("gold", "fact_sales", gold.fact_sales_from(
            sales, self.now("gold", "dim_customers"), self.now("gold", "dim_products")), onto)

    # ------------------------------------------------------------ all

    def apply(self, lines: DataFrame, raw_products: DataFrame) -> None:
        shared_dir(self.wh.spark)
        applied = self.held("applied_files")
        nothing = self.wh.spark.createDataFrame([], FILE)
        files = unapplied_files(lines, self.wh.read_commit(applied) if applied else nothing).checkpoint()
        found = {table: source for table, source in SOURCES.items()
                 if not files.where(F.col("file_path").startswith(source.prefix)).isEmpty()}
        if not found:
            return
        known = broadcast_if_bounded(files)
        parsed = {table: parse_lines(lines, source).join(known, "file_path") for table, source in found.items()}
        with ThreadPoolExecutor(max_workers=len(found)) as pool:  # the sources are independent
            list(pool.map(lambda table: self.silver(table, parsed[table], raw_products), found))
        self.gold()
        self.stage("landed", "rejected_lines", reduce(DataFrame.unionByName, (
            rejected_rows(parsed[table], source) for table, source in found.items())), self.held("rejected_lines"))
        self.stage("landed", "applied_files", files.drop("first"), applied)
        # tables without news are published again as they are, so that all carry the number of this update
        kept = {table: commit for table, commit in self.before.items()
                if table not in self.staged and (table[0] in ("silver", "gold") or table[0] == "landed" and self.follows)}
        self.wh.publish([*self.staged.values(), *(replace(commit, run_id=self.run_id) for commit in kept.values())])


def apply_landed_files_into(wh: Warehouse, lines: DataFrame, raw_products: DataFrame, as_of: str = DEFAULT_AS_OF,
                            hook: Callable[[str, str], None] | None = None) -> DataFrame:
    """Apply the files of ``lines`` that a loaded warehouse does not have yet to its
    silver and gold tables.  ``raw_products`` is the extract that the warehouse was
    loaded from; it is read in the first update after a full load only.

    Returns layer, table_name, rows_before and rows_after of the nine tables.  The
    same files again change nothing.  ``hook(layer, name)`` is called after each
    table is written and before anything is published."""
    update = Update(wh, as_of, hook)
    began = time.monotonic()
    try:
        update.apply(lines, raw_products)
    except BaseException as exc:
        wh.audit(update.run_id, "run", "apply_landed_files", "failed", None, time.monotonic() - began, repr(exc))
        raise
    wh.audit(update.run_id, "run", "apply_landed_files", "ok", None, time.monotonic() - began)
    after = wh.current()
    tables = [("silver", name) for name in SILVER_TABLES] + [("gold", name) for name in GOLD_TABLES]
    return wh.spark.createDataFrame([(*t, update.before[t].rows, after[t].rows) for t in tables], REPORT)


def apply_landed_files(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load a warehouse from the raw tables of ``folder``, then update it with all
    landed files.  A warehouse that is loaded already is updated each day with
    :func:`apply_landed_files_into`."""
    wh = warehouse_for(spark, f"{folder.rstrip('/')}/updated")
    load_silver_into(wh, {name: read_raw(spark, folder, name) for name in SILVER_TABLES}, as_of)
    load_gold_into(wh)
    return apply_landed_files_into(wh, read_raw(spark, folder, "landing_lines"), read_raw(spark, folder, PRODUCTS), as_of)
