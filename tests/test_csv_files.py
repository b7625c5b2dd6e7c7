"""CSV extract files: exact round trips of the raw tables, a failing strict
read and a permissive read that keeps bad lines aside."""

import tempfile
from collections import Counter

import pytest

from starhouse.sources.csv_files import accepted, read_extract_csv, write_extract_csv
from starhouse.sources.tables import RAW_TABLES, read_raw
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table", RAW_TABLES)
def test_round_trip_of_raw_tables(spark, table):
    raw = read_raw(spark, data_dir("sf0.001"), table)
    # fields with commas cannot travel unquoted, and an empty string reads back as NULL
    from pyspark.sql import functions as F
    ok = raw
    for name, dtype in raw.dtypes:
        if dtype == "string":
            ok = ok.where(F.col(name).isNull() | (~F.col(name).contains(",") & (F.col(name) != "")))
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_extract_csv(ok, path)
    assert bag(read_extract_csv(spark, path, table)) == bag(ok)


def _write_lines(lines):
    path = tempfile.mkdtemp(prefix="csv-")
    with open(f"{path}/batch_1.csv", "w", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    return path


def test_strict_read_fails_on_bad_value(spark):
    # made-up extract lines; the second has a decimal in an integer field
    path = _write_lines(["loc,x", "SO1,K-1,7,20250101,20250102,20250103,10,2,5",
                         "SO2,K-1,7,20250101,20250102,20250103,1.5,2,5"])
    with pytest.raises(Exception):
        read_extract_csv(spark, path, "crm_sales_details").collect()


def test_permissive_read_keeps_bad_lines_aside(spark):
    # made-up extract lines with a padded key and a bad number
    path = _write_lines(["h", "SO1, K-1 ,7,20250101,20250102,20250103,10,2,5",
                         "SO2,K-1,x,20250101,20250102,20250103,1,2,5"])
    df = read_extract_csv(spark, path, "crm_sales_details", mode="PERMISSIVE").cache()
    good = accepted(df).collect()
    assert len(good) == 1 and good[0].sls_prd_key == " K-1 " and good[0].sls_cust_id == 7
    assert df.where("_rejected_line IS NOT NULL").count() == 1
