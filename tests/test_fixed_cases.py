"""Small cases with results worked out by hand."""

import datetime as dt
import shutil

import pytest

from starhouse.plans import gold, loads
from starhouse.sources.landing import SOURCES, accepted_rows, parse_lines
from starhouse.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_a_carriage_return_inside_a_line_rejects_its_number(spark):
    src = SOURCES["crm_sales_details"]
    file = f"{src.prefix}made_up.csv"
    good = "SO1,BK-1,7,20250101,20250102,20250103,10,1,10"
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landing_lines.parquet")
    header = ",".join(name for name, _ in src.columns)
    texts = [(1, header), (2, f"{good}\r"), (3, f"{good}\r\r")]
    made = spark.createDataFrame([{"file_path": file, "line_no": n, "line": t} for n, t in texts],
                                 lines.select("file_path", "line_no", "line").schema)
    assert accepted_rows(parse_lines(made, src), src).count() == 1


def test_a_dimension_opens_only_its_own_tables(spark, tmp_path):
    for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path)
    assert gold.dim_customers(spark, str(tmp_path)).count() > 0


def test_a_table_that_fails_while_computed_is_recorded(spark, tmp_path):
    raw = {name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in loads.SILVER_TABLES}
    raw["crm_prd_info"] = raw["crm_prd_info"].selectExpr(
        "* except (prd_cost)", "cast(raise_error('made up') as int) as prd_cost")
    wh = Warehouse(spark, f"{tmp_path}/w")
    wh.create_layers()
    with pytest.raises(loads.LoadError):
        loads.load_silver_into(wh, raw, run_id="r")
    status = {r.name: r.status for r in wh.audit_log().where("run_id = 'r'").collect()}
    assert status.pop("crm_prd_info") == "failed"
    assert set(status.values()) == {"ok"} and len(status) == 5
