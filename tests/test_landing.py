"""Parsing of landed CSV lines, against reference SQL and hand-made lines."""

import datetime as dt

import pytest

from starhouse.plans import ingest
from starhouse.sources import landing_sql
from starhouse.sources.landing import SOURCES, parse_lines
from tests.compare import assert_same, duck_connection
from tests.conftest import data_dir

CASES = {
    "ingest_cust_info_lines": (ingest.ingest_cust_info_lines, landing_sql.INGEST_CUST_INFO_LINES_SQL),
    "ingest_prd_info_lines": (ingest.ingest_prd_info_lines, landing_sql.INGEST_PRD_INFO_LINES_SQL),
    "ingest_sales_details_lines": (ingest.ingest_sales_details_lines,
                                   landing_sql.INGEST_SALES_DETAILS_LINES_SQL),
    "ingest_loc_a101_lines": (ingest.ingest_loc_a101_lines, landing_sql.INGEST_LOC_A101_LINES_SQL),
    "ingest_cust_az12_lines": (ingest.ingest_cust_az12_lines, landing_sql.INGEST_CUST_AZ12_LINES_SQL),
    "ingest_px_cat_lines": (ingest.ingest_px_cat_lines, landing_sql.INGEST_PX_CAT_LINES_SQL),
    "quarantine_landing_lines": (ingest.quarantine_landing_lines, landing_sql.QUARANTINE_LANDING_LINES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(folder)), duck_connection(data_dir(folder)), sql)


def test_hand_made_lines(spark):
    path = "landing/crm/prd_info/batch_1.csv"
    rows = [
        (path, 1, "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r"),
        (path, 2, "1,AB-CD-X1,Bike, ,M ,2025-01-02,\r"),          # a space is a bad number
        (path, 3, "2,AB-CD-X1,Bike,10,M,2025-01-02 10:11:12,\r"),
        (path, 4, "3,AB-CD-X1,Bike,10,M,2025-02-30,\r"),          # impossible date
        (path, 5, "4,AB-CD-X1,\"Bike, red\",10,M,2025-01-02,\r"),  # embedded comma
        (path, 6, "\r"),
        (path, 7, "5,AB-CD-X1,,1.5,,2025-01-02,"),                 # decimal in an integer
        (path, 8, "6,,,,,,\r\r"),
        (path, 9, "-7,AB-CD-X1,Bike,-3,T,2025-01-02 24:00:00,"),   # hour out of range
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = {r.line_no: r for r in parse_lines(lines, SOURCES["crm_prd_info"]).collect()}
    assert set(got) == {2, 3, 4, 5, 7, 8, 9}
    assert got[2].reason == "bad_value"
    assert got[3].reason is None and got[3].prd_start_dt == dt.datetime(2025, 1, 2, 10, 11, 12)
    assert got[4].reason == "bad_value"
    assert got[5].reason == "field_count"
    assert got[7].reason == "bad_value"
    assert got[8].reason == "bad_value" and got[8].line == "6,,,,,,\r\r"
    assert got[9].reason == "bad_value"
