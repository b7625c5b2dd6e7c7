"""Load jobs: bronze from landed files, silver from raw or stored bronze tables,
gold from silver, the end-to-end refresh with its checks, and the restart of a
refresh that stopped part way.

Every table is written through the versioned :class:`Warehouse` store, so a
table is replaced whole and atomically for readers, a failed table keeps its
previous content, and each step leaves an audit row with its status, rows and
seconds.  The gold fact is always built from the dimensions *as written*, so
its keys refer to rows that exist.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.operators import distinct_values, key_repeats, leading_space_rows
from starhouse.plans import checks, gold
from starhouse.plans.silver import CLEANERS, SILVER_TABLES
from starhouse.sources.landing import (
    SOURCES,
    accepted_rows,
    parse_lines,
    read_landed_files,
    rejected_rows,
    without_resent_copies,
)
from starhouse.sources.shared import scratch_path, shared_dir
from starhouse.sources.tables import read_raw
from starhouse.sources.warehouse import Commit, Warehouse, new_run_id

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
REFRESH_CHECKS = (
    "check_product_id_unique", "check_category_whitespace", "check_product_cost", "profile_maintenance",
    "check_sales_date_order", "check_birthdate_range", "check_raw_due_dates", "check_customer_key_unique",
    "check_product_key_unique", "check_referential_integrity",
)
QUARANTINE_TABLE = "rejected_lines"
LINES_TABLE = "landing_lines"


class LoadError(RuntimeError):
    """A load step failed; earlier tables are written, the failed ones keep
    their previous content."""


# Version of the stored layout (tables, logs, stream state).  A change that
# old stored data cannot follow raises it, so such data is never read.
LAYOUT_VERSION = "v2"


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of the raw tables in ``folder``, kept in the session's
    shared checkpoint folder (``spark.checkpoint.dir``)."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, f"{shared_dir(spark)}/starhouse-warehouse/{LAYOUT_VERSION}/{digest}")


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _timed_write(wh: Warehouse, run_id: str, layer: str, name: str, build: Callable[[], DataFrame],
                 hook: Callable | None = None) -> int:
    """Build and write one table and audit its outcome, with the time both took;
    re-raises after recording a failure."""
    t0 = time.monotonic()
    try:
        if hook is not None:
            hook(layer, name, "before_write")
        rows = wh.write(layer, name, build(), run_id,
                        before_commit=(lambda lay, nam: hook(lay, nam, "before_commit")) if hook else None)
    except BaseException as exc:
        wh.audit(run_id, layer, name, "failed", None, time.monotonic() - t0, repr(exc))
        raise
    wh.audit(run_id, layer, name, "ok", rows, time.monotonic() - t0)
    return rows


# ---------------------------------------------------------------- bronze


def load_bronze_into(wh: Warehouse, lines: DataFrame, run_id: str | None = None) -> DataFrame:
    """Parse every landed file and replace the six bronze tables with the
    accepted rows; write the rejected lines to the quarantine table.  Returns
    table_name, files, rows_loaded and rows_rejected per source."""
    spark = wh.spark
    run_id = run_id or new_run_id()
    wh.create_layers()

    # Files per source in one pass over the file paths (one row per file).
    folder_of = F.regexp_extract("file_path", r"^landing/([^/]+/[^/]+)/", 1)
    file_counts = dict(lines.select(folder_of.alias("folder"), "file_path").distinct()
                       .groupBy("folder").count().collect())

    def one(item):
        table, src = item
        parsed = parse_lines(lines, src)
        try:
            loaded = _timed_write(wh, run_id, "bronze", table, lambda: accepted_rows(parsed, src, with_position=False))
        except Exception as exc:
            return table, None, None, exc
        return table, (table, file_counts.get(src.folder, 0), loaded), rejected_rows(parsed, src), None

    # The six sources are independent: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:
        results = list(pool.map(one, SOURCES.items()))
    loaded = [r for _, r, _, exc in results if exc is None]
    rejects = [bad for _, _, bad, exc in results if exc is None]
    failures = [(table, exc) for table, _, _, exc in results if exc is not None]
    if failures and ("bronze", QUARANTINE_TABLE) in wh.current():
        # a failed table keeps its rows, so its rejected lines stay with them
        kept = [SOURCES[table].folder for table, _ in failures]
        rejects.append(wh.read("bronze", QUARANTINE_TABLE).where(F.col("source").isin(kept)))
    rejected = {}
    if rejects:
        _timed_write(wh, run_id, "bronze", QUARANTINE_TABLE, lambda: reduce(DataFrame.unionByName, rejects))
        rejected = dict(wh.read("bronze", QUARANTINE_TABLE).groupBy("source").count().collect())
    report = [(table, files, rows, rejected.get(SOURCES[table].folder, 0)) for table, files, rows in loaded]
    # Rejected lines per source, next to the bronze rows of the same run.
    wh.audit_many(run_id, [("quarantine", table, "ok", bad, None, None) for table, _, _, bad in report])
    if failures:
        raise LoadError(f"bronze tables failed: {[t for t, _ in failures]}") from failures[0][1]
    return _report(spark, report, "table_name string, files bigint, rows_loaded bigint, rows_rejected bigint")


def load_bronze_files_into(wh: Warehouse, path: str, run_id: str | None = None, resent_again: bool = False) -> DataFrame:
    """Replace the bronze tables with the CSV extract files under ``path``
    (``<system>/<source>/<name>.csv``).  The files are read once: their lines
    are stored as a bronze table of their own, which the six sources are parsed
    from.  A file that was delivered twice counts once, or twice with
    ``resent_again``.  Returns the report of :func:`load_bronze_into`."""
    run_id = run_id or new_run_id()
    _timed_write(wh, run_id, "bronze", LINES_TABLE, lambda: read_landed_files(wh.spark, path))
    lines = wh.read("bronze", LINES_TABLE)
    return load_bronze_into(wh, lines if resent_again else without_resent_copies(lines), run_id)


def stored_bronze(wh: Warehouse) -> dict[str, DataFrame]:
    """The six bronze tables as last written, the input of a refresh."""
    return {name: wh.read("bronze", name) for name in SILVER_TABLES}


# ---------------------------------------------------------------- silver


def load_silver_into(wh: Warehouse, raw: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF,
                     run_id: str | None = None, reuse: dict | None = None, hook: Callable | None = None
                     ) -> list[tuple[str, int]]:
    """Clean the six raw tables and replace the six silver tables.  The tables
    are independent: a failure is recorded, the others are still written, and
    then :class:`LoadError` is raised."""
    run_id = run_id or new_run_id()
    reuse = reuse or {}

    def one(name: str):
        if ("silver", name) in reuse:
            return name, reuse[("silver", name)].rows, None
        try:
            return name, _timed_write(wh, run_id, "silver", name, lambda: CLEANERS[name](raw[name], as_of), hook), None
        except Exception as exc:
            return name, None, exc

    # The six tables are independent: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(SILVER_TABLES)) as pool:
        results = list(pool.map(one, SILVER_TABLES))
    written = [(name, rows) for name, rows, exc in results if exc is None]
    failures = [(name, exc) for name, _, exc in results if exc is not None]
    if failures:
        raise LoadError(f"silver tables failed: {[t for t, _ in failures]}") from failures[0][1]
    return written


# ---------------------------------------------------------------- gold


def load_gold_into(wh: Warehouse, run_id: str | None = None, reuse: dict | None = None,
                   hook: Callable | None = None) -> list[tuple[str, int]]:
    """Build both dimensions from the written silver tables and write each
    once, then build the fact from the written dimensions."""
    run_id = run_id or new_run_id()
    reuse = reuse or {}
    s = {name: wh.read("silver", name) for name in SILVER_TABLES}
    written = []
    builders = {
        "dim_customers": lambda: gold.dim_customers_from(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products_from(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
    }

    def one(name: str) -> tuple[str, int]:
        if ("gold", name) in reuse:
            return name, reuse[("gold", name)].rows
        return name, _timed_write(wh, run_id, "gold", name, builders[name], hook)

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        written.extend(pool.map(one, builders))
    if ("gold", "fact_sales") in reuse:
        written.append(("fact_sales", reuse[("gold", "fact_sales")].rows))
    else:
        written.append(("fact_sales", _timed_write(wh, run_id, "gold", "fact_sales", lambda: gold.fact_sales_from(
            s["crm_sales_details"], wh.read("gold", "dim_customers"), wh.read("gold", "dim_products")), hook)))
    return written


# ---------------------------------------------------------------- checks


def refresh_checks(wh: Warehouse, raw: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The ten checks of a refresh, over the written silver and gold tables
    (three of them read raw tables, as they check delivered values)."""
    def s(name: str) -> DataFrame:
        return wh.read("silver", name)

    def g(name: str) -> DataFrame:
        return wh.read("gold", name)

    return {
        "check_product_id_unique": checks.product_id_repeats(s("crm_prd_info")),
        "check_category_whitespace": leading_space_rows(
            raw["erp_px_cat_g1v2"], ["px_id", "px_subcat", "px_maintenance"]).select(
            "px_id", "px_subcat", "px_maintenance"),
        "check_product_cost": checks.negative_or_missing_cost(s("crm_prd_info")),
        "profile_maintenance": distinct_values(raw["erp_px_cat_g1v2"], ["px_maintenance"]),
        "check_sales_date_order": checks.sales_out_of_order(s("crm_sales_details")),
        "check_birthdate_range": checks.implausible_birthdates(s("erp_cust_az12"), as_of),
        "check_raw_due_dates": checks.raw_due_date_defects(raw["crm_sales_details"]),
        "check_customer_key_unique": key_repeats(g("dim_customers"), ["customer_key"]),
        "check_product_key_unique": key_repeats(g("dim_products"), ["product_key"]),
        "check_referential_integrity": checks.referential_breaks(g("fact_sales")),
    }


# ---------------------------------------------------------------- refresh


REFRESH_SCHEMA = "layer string, name string, row_count bigint, status string"


def refresh(wh: Warehouse, raw: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF,
            reuse: dict | None = None, hook: Callable | None = None) -> DataFrame:
    """Create the layers, load silver and gold, run the ten checks and return
    one row per written table and per check.  ``hook(layer, name, stage)``
    is called around each write (used to stop a run on purpose in tests)."""
    spark = wh.spark
    run_id = new_run_id()
    wh.audit(run_id, "run", "warehouse_refresh", "started", error=f"as_of={as_of}")
    t0 = time.monotonic()
    try:
        wh.create_layers()
        silver_rows = load_silver_into(wh, raw, as_of, run_id, reuse, hook)
        gold_rows = load_gold_into(wh, run_id, reuse, hook)
        rows = [("silver", n, c, "ok") for n, c in silver_rows] + [("gold", n, c, "ok") for n, c in gold_rows]

        def run_check(item: tuple[str, DataFrame]) -> tuple[str, int, float]:
            c0 = time.monotonic()
            return item[0], item[1].count(), time.monotonic() - c0

        with ThreadPoolExecutor(max_workers=4) as pool:
            results = list(pool.map(run_check, refresh_checks(wh, raw, as_of).items()))
        wh.audit_many(run_id, [("check", name, "ok", n, secs, None) for name, n, secs in results])
        rows += [("check", name, n, "ok") for name, n, _ in results]
    except BaseException as exc:
        wh.audit(run_id, "run", "warehouse_refresh", "failed", None, time.monotonic() - t0, repr(exc))
        raise
    wh.audit(run_id, "run", "warehouse_refresh", "ok", None, time.monotonic() - t0, f"as_of={as_of}")
    return _report(spark, rows, REFRESH_SCHEMA)


def interrupted_runs(wh: Warehouse) -> list[str]:
    """Refresh runs that started but never recorded an outcome."""
    log = wh.audit_log().where((F.col("layer") == "run") & (F.col("name") == "warehouse_refresh"))
    per = log.groupBy("run_id").agg(
        F.count_if(F.col("status") == "started").alias("started"),
        F.count_if(F.col("status").isin("ok", "failed")).alias("ended"))
    return sorted(r.run_id for r in per.where((F.col("started") > 0) & (F.col("ended") == 0)).collect())


def resume(wh: Warehouse, raw: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Finish a refresh that stopped part way.

    The stopped attempts are recorded as failed (with their dangling steps),
    tables they committed are reused (they were built from the same inputs
    and ``as_of``), and everything else is rebuilt, so the result equals one
    uninterrupted refresh.  With nothing to resume it is a plain refresh.
    """
    reuse: dict[tuple[str, str], Commit] = {}
    stopped = interrupted_runs(wh)
    if stopped:
        last = stopped[-1]
        started = wh.audit_log().where(
            (F.col("run_id") == last) & (F.col("layer") == "run") & (F.col("status") == "started")
        ).select("error").first()
        if started is not None and started.error == f"as_of={as_of}":
            reuse = wh.commits_of_run(last)
        for run_id in stopped:
            wh.audit(run_id, "run", "warehouse_refresh", "failed", error="stopped; resumed by a later run")
    return refresh(wh, raw, as_of, reuse)


TABLE_COUNTS = "layer string, table_name string, row_count bigint"


def star_from_files(wh: Warehouse, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build a whole warehouse from the CSV extract files under ``path``: bronze
    from the files, silver from the stored bronze tables, gold from the stored
    silver tables.  Every file counts, resent ones too.  Returns layer, table_name
    and row_count of the 16 tables; a second run replaces them."""
    run_id = new_run_id()
    wh.create_layers()
    load_bronze_files_into(wh, path, run_id, resent_again=True)
    load_silver_into(wh, stored_bronze(wh), as_of, run_id)
    load_gold_into(wh, run_id)
    return _report(wh.spark, [(layer, name, commit.rows) for (layer, name), commit in sorted(wh.current().items())
                              if name != LINES_TABLE], TABLE_COUNTS)


def stored_versions(wh: Warehouse) -> DataFrame:
    """The stored versions of the silver and gold tables: layer, table_name, as_of
    (that of the refresh that wrote it) and row_count, counted from the files."""
    runs = wh.audit_log().where((F.col("layer") == "run") & (F.col("status") == "started")).select("run_id", "error").collect()
    as_of = {r.run_id: r.error.removeprefix("as_of=") for r in runs}
    rows = [(layer, name, as_of.get(commit.run_id), wh.read_commit(commit).count())
            for (layer, name), commits in sorted(wh.versions().items()) if layer != "bronze" for commit in commits]
    return _report(wh.spark, rows, "layer string, table_name string, as_of string, row_count bigint").withColumn(
        "as_of", F.col("as_of").cast("timestamp_ntz"))


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name) for name in SILVER_TABLES}


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six bronze tables from the landed files of ``folder``."""
    return load_bronze_into(warehouse_for(spark, folder), read_raw(spark, folder, "landing_lines"))


def refresh_from_landing(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the landed files of ``folder`` into bronze, then rebuild silver and
    gold from the stored bronze tables and run the ten checks.  A file that was
    delivered twice counts once.  This warehouse holds what has landed and
    nothing else, apart from the one of the raw tables; sales of customers or
    products that never landed count as breaks in the last check."""
    wh = warehouse_for(spark, f"{folder.rstrip('/')}/{LINES_TABLE}")
    load_bronze_into(wh, without_resent_copies(read_raw(spark, folder, LINES_TABLE)))
    return refresh(wh, stored_bronze(wh), as_of)


def load_silver(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean the raw tables of ``folder`` into the six silver tables."""
    wh = warehouse_for(spark, folder)
    wh.create_layers()
    rows = load_silver_into(wh, _raw(spark, folder), as_of)
    return _report(spark, rows, "table_name string, row_count bigint")


def load_gold(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load silver, then build and store the star schema."""
    wh = warehouse_for(spark, folder)
    wh.create_layers()
    run_id = new_run_id()
    load_silver_into(wh, _raw(spark, folder), as_of, run_id)
    return _report(spark, load_gold_into(wh, run_id), "table_name string, row_count bigint")


def warehouse_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild silver and gold from the raw tables of ``folder`` and run the
    ten checks."""
    return refresh(warehouse_for(spark, folder), _raw(spark, folder), as_of)


def purge_replaced_versions(spark: SparkSession, folder: str, keep: int = 1) -> DataFrame:
    """Refresh a new warehouse on two days in a row, free the versions that the
    second refresh replaced, except for the ``keep`` newest of each table, and
    return what is still stored."""
    wh = Warehouse(spark, scratch_path(spark, "refreshed-warehouse"))
    for as_of in ("2026-01-01 00:00:00", "2026-01-02 00:00:00"):
        refresh(wh, _raw(spark, folder), as_of)
    wh.purge(keep)
    return stored_versions(wh)


def resume_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Finish a stopped refresh of ``folder``'s warehouse (or run one)."""
    return resume(warehouse_for(spark, folder), _raw(spark, folder), as_of)


def load_audit(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run a refresh of ``folder``'s warehouse and return the audit rows it
    wrote: one per written table, per check and for the run, with status,
    rows and seconds."""
    wh = warehouse_for(spark, folder)
    refresh(wh, _raw(spark, folder), as_of).count()
    log = wh.audit_log()
    last = log.where((F.col("layer") == "run") & (F.col("status") == "ok")).agg(F.max("run_id")).first()[0]
    return log.where(F.col("run_id") == last).select("run_id", "layer", "name", "status", "rows", "seconds", "error")
