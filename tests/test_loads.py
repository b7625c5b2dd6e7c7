"""Load jobs over the versioned store: bronze from landed files, the refresh,
failures that keep old content, and resuming a stopped refresh."""

import os
import subprocess
import sys
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.plans import checks, gold, loads
from starhouse.plans.silver import SILVER_TABLES, silver_table
from starhouse.sources.landing import SOURCES, ingest, quarantine, read_landed_files
from starhouse.sources.tables import LANDING_SCHEMA, read_raw
from starhouse.sources.warehouse import Warehouse
from tests.conftest import data_dir

FOLDER = "sf0.001"


def bag(rows):
    """Rows as a multiset (NULLs make them unsortable)."""
    return Counter(tuple(r) for r in rows)


def fresh_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="starhouse-wh-"))


def raw_tables(spark):
    return {n: read_raw(spark, data_dir(FOLDER), n) for n in SILVER_TABLES}


def test_load_bronze_counts_and_rerun(spark):
    wh = fresh_warehouse(spark)
    lines = read_raw(spark, data_dir(FOLDER), "landing_lines")
    report = {r.table_name: r for r in loads.load_bronze_into(wh, lines).collect()}
    assert set(report) == set(SOURCES)
    rejected = quarantine(lines).groupBy("source").count().collect()
    rejected = {r.source: r["count"] for r in rejected}
    for table, src in SOURCES.items():
        expected = ingest(lines, table).count()
        assert report[table].rows_loaded == expected == wh.read("bronze", table).count()
        assert report[table].rows_rejected == rejected.get(src.folder, 0)
        files = lines.where(F.col("file_path").startswith(src.prefix)).select("file_path").distinct().count()
        assert report[table].files == files
    first = {t: bag(wh.read("bronze", t).collect()) for t in SOURCES}
    loads.load_bronze_into(wh, lines)
    assert {t: bag(wh.read("bronze", t).collect()) for t in SOURCES} == first
    assert wh.read("bronze", loads.QUARANTINE_TABLE).count() == sum(rejected.values())


def _expected_refresh_counts(spark):
    folder = data_dir(FOLDER)
    star = gold.build_star(spark, folder)
    counts = {("silver", n): silver_table(spark, folder, n).count() for n in SILVER_TABLES}
    counts[("gold", "dim_customers")] = star.dim_customers.count()
    counts[("gold", "dim_products")] = star.dim_products.count()
    counts[("gold", "fact_sales")] = star.fact_sales.count()
    for name in loads.REFRESH_CHECKS:
        counts[("check", name)] = getattr(checks, name)(spark, folder).count()
    return counts


def test_refresh_reports_every_table_and_check(spark):
    wh = fresh_warehouse(spark)
    out = loads.refresh(wh, raw_tables(spark)).collect()
    assert len(out) == 19 and all(r.status == "ok" for r in out)
    assert {(r.layer, r.name): r.row_count for r in out} == _expected_refresh_counts(spark)
    # every fact key names a written dimension row
    fact = wh.read("gold", "fact_sales")
    dim_c = wh.read("gold", "dim_customers").select("customer_key")
    assert fact.where(F.col("customer_key").isNotNull()).join(dim_c, "customer_key", "left_anti").count() == 0
    # a new session finds the tables again
    other = spark.newSession()
    names = Warehouse(other, wh.root).attach()
    assert "gold.fact_sales" in names
    assert other.table("gold.fact_sales").count() == fact.count()


def test_failed_silver_table_keeps_previous_content(spark):
    wh = fresh_warehouse(spark)
    raw = raw_tables(spark)
    loads.load_silver_into(wh, raw)
    before = wh.read("silver", "crm_prd_info").count()

    def fail_products(layer, name, stage):
        if name == "crm_prd_info" and stage == "before_commit":
            raise RuntimeError("simulated failure")

    with pytest.raises(loads.LoadError):
        loads.load_silver_into(wh, raw, hook=fail_products)
    assert wh.read("silver", "crm_prd_info").count() == before
    statuses = {r.status for r in wh.audit_log().where(F.col("name") == "crm_prd_info").collect()}
    assert {"ok", "failed"} <= statuses


class Stop(BaseException):
    """Stands for the process being killed mid-run."""


def test_resume_after_stop_during_write(spark):
    raw = raw_tables(spark)
    clean = fresh_warehouse(spark)
    expected = bag(loads.refresh(clean, raw).collect())

    wh = fresh_warehouse(spark)

    def stop_in_dim_products(layer, name, stage):
        if name == "dim_products" and stage == "before_commit":
            raise Stop()

    with pytest.raises(Stop):
        loads.refresh(wh, raw, hook=stop_in_dim_products)
    # the half-written table is invisible: no committed dim_products yet
    assert ("gold", "dim_products") not in wh.current()
    resumed = bag(loads.resume(wh, raw).collect())
    assert resumed == expected
    for name in SILVER_TABLES:
        assert bag(wh.read("silver", name).collect()) == bag(clean.read("silver", name).collect())
    fact = wh.read("gold", "fact_sales")
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        keys = wh.read("gold", dim).select(key)
        assert fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti").count() == 0
    failed = wh.audit_log().where(F.col("status") == "failed").select("layer", "name").collect()
    assert ("run", "warehouse_refresh") in {(r.layer, r.name) for r in failed}
    assert loads.interrupted_runs(wh) == []


def test_load_audit_lists_every_step_of_the_refresh(spark):
    folder = data_dir(FOLDER)
    audit = loads.load_audit(spark, folder).collect()
    steps = {(r.layer, r.name): r for r in audit}
    expected = _expected_refresh_counts(spark)
    for (layer, name), rows in expected.items():
        assert steps[(layer, name)].status == "ok"
        assert steps[(layer, name)].rows == rows
    assert ("run", "warehouse_refresh") in steps
    assert all(r.status in ("started", "ok") for r in audit)
    assert len({r.run_id for r in audit}) == 1


def test_reports_over_the_written_star_match_a_fresh_build(spark):
    from starhouse.plans import reports

    wh = fresh_warehouse(spark)
    loads.refresh(wh, raw_tables(spark))
    written = reports.sales_by_country_year_from(gold.star_from_warehouse(wh))
    fresh = reports.sales_by_country_year_from(gold.build_star(spark, data_dir(FOLDER)))
    assert bag(written.collect()) == bag(fresh.collect())


def test_define_table_and_reset_layers(spark):
    from starhouse.sources.tables import RAW_SCHEMAS

    wh = fresh_warehouse(spark)
    wh.create_layers(reset=True)
    wh.define_table("bronze", "crm_sales_details", RAW_SCHEMAS["crm_sales_details"])
    table = spark.table("bronze.crm_sales_details")
    assert table.count() == 0
    assert [f.name for f in table.schema.fields][:2] == ["sls_ord_num", "sls_prd_key"]
    wh.create_layers(("bronze",), reset=True)
    assert not spark.catalog.tableExists("bronze.crm_sales_details")
    assert "bronze.crm_sales_details" in wh.attach()
    assert spark.table("bronze.crm_sales_details").count() == 0


def test_csv_files_to_sales_fact(spark):
    """From extract files on disk through bronze and silver to the fact."""
    files = {  # made-up extracts; the second sales line has a decimal quantity
        "crm/cust_info/a.csv": ["h", "7,C7, Ann ,Lee,M,F,2025-01-02"],
        "crm/prd_info/a.csv": ["h", "1,AB-CD-P1,Bike,10,R,2025-01-01,"],
        "crm/sales_details/a.csv": ["h", "S1,P1,7,20250301,20250302,20250303,10,2,5",
                                    "S2,P1,7,20250301,20250302,20250303,10,1.5,5"],
        "crm/sales_details/b.csv": ["h", "S3,P9,7,20250301,20250302,20250303,,3,4"],
        "crm/sales_details/b_resent.csv": ["h", "S3,P9,7,20250301,20250302,20250303,,3,4"],
        "erp/cust_az12/a.csv": ["h", "NASC7,1990-05-05,F"],
        "erp/loc_a101/a.csv": ["h", "C-7,DE"],
        "erp/px_cat_g1v2/a.csv": ["h", "AB_CD,Bikes,Road,Yes"],
    }
    landing = tempfile.mkdtemp(prefix="landing-")
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w", newline="") as out:
            out.write("\r\n".join(lines) + "\r\n")
    wh = fresh_warehouse(spark)
    report = {r.table_name: r for r in loads.load_bronze_files_into(wh, landing).collect()}
    assert tuple(report["crm_sales_details"])[1:] == (2, 2, 1)
    bad = wh.read("bronze", loads.QUARANTINE_TABLE).collect()
    assert [(r.file_path, r.line_no, r.reason) for r in bad] == [("landing/crm/sales_details/a.csv", 3, "bad_value")]
    loads.refresh(wh, loads.stored_bronze(wh))
    fact = wh.read("gold", "fact_sales").select("order_number", "customer_key", "product_key", "sales_amount", "quantity")
    assert bag(fact.collect()) == bag([("S1", 1, 1, 10, 2), ("S3", 1, None, 12, 3)])
    customer = wh.read("gold", "dim_customers").first()
    assert (customer.first_name, customer.country, customer.gender) == ("Ann", "Germany", "Female")


def test_landed_files_number_lines_across_blocks(spark):
    """Files larger than a read block keep their line numbers."""
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{landing}/crm/cust_info")
    expected = set()
    for name, n in (("a", 5000), ("b", 1), ("c", 3000)):
        with open(f"{landing}/crm/cust_info/{name}.csv", "w") as out:
            out.writelines(f"{name}{i}\n" for i in range(1, n + 1))
        expected |= {(f"landing/crm/cust_info/{name}.csv", i, f"{name}{i}") for i in range(1, n + 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_landed_files(spark, landing).select("file_path", "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_last_commit_wins_over_last_start(spark):
    wh = fresh_warehouse(spark)

    def newer_run(layer, name):
        Warehouse(spark, wh.root).write(layer, name, spark.range(2), "newer")

    wh.write("silver", "overlap", spark.range(5), "older", before_commit=newer_run)
    assert Warehouse(spark, wh.root).read("silver", "overlap").count() == 5


def small_raw(spark):
    return {n: read_raw(spark, data_dir(FOLDER), n).limit(20) for n in SILVER_TABLES}


def folders_on_disk(wh):
    return {f"{layer}/{name}/{v}" for layer in ("silver", "gold") for name in os.listdir(f"{wh.root}/{layer}")
            for v in os.listdir(f"{wh.root}/{layer}/{name}")}


def test_purge_keeps_the_newest_versions(spark):
    wh, raw = fresh_warehouse(spark), small_raw(spark)
    sizes = []
    for day in (1, 2, 3):
        loads.refresh(wh, raw, f"2026-01-0{day} 00:00:00")
        assert wh.purge(2) == (9 if day == 3 else 0)
        sizes.append(len(folders_on_disk(wh)))
    assert sizes == [9, 18, 18]
    assert {(r.layer, r.as_of.day) for r in loads.stored_versions(wh).collect()} == {
        (layer, day) for layer in ("silver", "gold") for day in (2, 3)}

    def fail(layer, name):
        raise RuntimeError("simulated failure")

    with pytest.raises(RuntimeError):  # a failed write leaves a folder behind
        wh.write("gold", "fact_sales", spark.range(3), "failed", before_commit=fail)
    assert wh.purge() == 10 and wh.purge() == 0 and len(folders_on_disk(wh)) == 9
    current = {(r.layer, r.table_name): r.row_count for r in loads.stored_versions(wh).collect()}
    assert current == {t: wh.read(*t).count() for t in current} and len(current) == 9
    assert wh.audit_log().where("status = 'ok' and layer = 'run'").count() == 3
    # versions written by another job stay
    other = Warehouse(spark, wh.root)
    other.write("gold", "fact_sales", spark.range(3), "other")
    assert other.purge() == 0 and wh.read("gold", "fact_sales").count() == current["gold", "fact_sales"]


def test_names_of_stored_tables_in_a_new_application(spark):
    wh = fresh_warehouse(spark)
    wh.write("gold", "fact_sales", spark.range(7), "run")
    program = (
        "import sys\n"
        "from pyspark.sql import SparkSession\n"
        "from starhouse.session import start\n"
        "builder = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')\n"
        "print('rows', start(builder, sys.argv[1]).sql('SELECT * FROM gold.fact_sales').count())\n")
    done = subprocess.run([sys.executable, "-c", program, wh.root], capture_output=True, text=True,
                          cwd=tempfile.mkdtemp(prefix="application-"), env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert "rows 7" in done.stdout, done.stderr[-2000:]


def test_a_failed_source_keeps_its_rejected_lines(spark, monkeypatch):
    wh = fresh_warehouse(spark)
    # lines made up for this test; each file has one that is rejected
    lines = lambda *bad: spark.createDataFrame(
        [(f"landing/{source}/a.csv", 2, line, None) for source, line in zip(("erp/loc_a101", "erp/cust_az12"), bad)], LANDING_SCHEMA)
    loads.load_bronze_into(wh, lines("old", "old"))
    stage = wh.stage

    def failing(layer, name, *rest):
        if name == "erp_loc_a101":
            raise RuntimeError("simulated failure")
        return stage(layer, name, *rest)

    monkeypatch.setattr(wh, "stage", failing)
    with pytest.raises(loads.LoadError):
        loads.load_bronze_into(wh, lines("new", "new"))
    got = {(r.source, r.line) for r in wh.read("bronze", loads.QUARANTINE_TABLE).collect()}
    assert got == {("erp/loc_a101", "old"), ("erp/cust_az12", "new")}
