"""Cleaning rules on hand-made values, with the expected results worked out
from the source systems' rules (values are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.functions import (
    CRM_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    decode_int_date,
    map_codes,
    map_country,
    map_erp_gender,
    remove_all,
    repair_price,
    repair_sales,
    strip_prefix,
)
from starhouse.plans.silver import clean_demographics

# sales, quantity, price -> repaired sales, repaired price
REPAIRS = [
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (0, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (25, 2, None, 25, 12),
    (20, 2, -10, 20, 10),
    (25, 2, -10, 20, 12),
    (None, 2, -10, 20, None),
    (20, 2, 0, 0, 10),
    (-25, 2, None, None, -12),
    (20, 0, None, 20, None),
    (20, 0, 10, 0, 10),
    (20, -2, 10, 20, 10),
    (20, None, 10, 20, 10),
    (None, 2, None, None, None),
]


def test_sales_and_price_repair(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "s int, q int, p int")
    out = df.select(repair_sales("s", "q", "p").alias("rs"), repair_price("s", "q", "p").alias("rp")).collect()
    assert [(r.rs, r.rp) for r in out] == [(r[3], r[4]) for r in REPAIRS]


def _map(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_code_mappings(spark):
    assert _map(spark, [" m", "S ", "D", None], lambda c: map_codes(c, MARITAL_STATUS)) == [
        "Married", "Single", "N/A", "N/A"]
    assert _map(spark, [" f", "M", "Male", None], lambda c: map_codes(c, CRM_GENDER)) == [
        "Female", "Male", "N/A", "N/A"]
    assert _map(spark, ["M ", "r", "S ", "T", None], lambda c: map_codes(c, PRODUCT_LINE)) == [
        "Mountain", "Road", "Other Sales", "Touring", "N/A"]
    assert _map(spark, ["f", "M ", " ", " F", "Male ", None], map_erp_gender) == [
        "Female", "Male", "N/A", " F", "Male ", "N/A"]
    assert _map(spark, ["de", " USA", "UK", " France ", " ", None], map_country) == [
        "Germany", "United States", "United Kingdom", "France", "N/A", "N/A"]


def test_key_rules(spark):
    assert _map(spark, ["NASAW1", "nasAW1", "NASNAS1", "NAS", "AW1"], lambda c: strip_prefix(c, "NAS")) == [
        "AW1", "AW1", "NAS1", "", "AW1"]
    assert _map(spark, ["AW-00-1", None], lambda c: remove_all(c, "-")) == ["AW001", None]

    def cat(c):
        return F.replace(F.substring(c, 1, 5), F.lit("-"), F.lit("_"))

    assert _map(spark, ["AB-CD-XY-1", "AB", None], cat) == ["AB_CD", "AB", None]
    assert _map(spark, ["AB-CD-XY-1", "AB-CD", None], lambda c: F.substr(c, F.lit(7))) == ["XY-1", "", None]


@pytest.mark.parametrize("value, expected", [
    (20240229, dt.date(2024, 2, 29)), (0, None), (5489, None), (202301011, None), (20230230, None),
    (-2023011, None), (None, None),
])
def test_integer_dates(spark, value, expected):
    df = spark.createDataFrame([(value,)], "d int")
    assert df.select(decode_int_date("d")).first()[0] == expected


def test_future_birthdates_become_null(spark):
    rows = [("A1", "2026-01-02", "F"), ("A2", "2026-01-01", "F"), ("A3", "1916-02-10", "F"), ("A4", "junk", "F")]
    df = spark.createDataFrame(rows, "cst_cid string, cst_bdate string, cst_gen string")
    out = [r.cst_bdate for r in clean_demographics(df).collect()]
    assert out == [None, "2026-01-01", "1916-02-10", "junk"]


def test_shared_product_number_multiplies_fact_rows(spark):
    from starhouse.plans import gold
    from starhouse.plans.silver import clean_products, clean_sales

    products = spark.createDataFrame(
        [(1, "AA-BB-X1", "a", 1, "M", dt.datetime(2020, 1, 1), None),
         (2, "CC-DD-X1", "b", 1, "M", dt.datetime(2020, 1, 1), None)],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    cats = spark.createDataFrame([("AA_BB", "c", "s", "Yes")], "px_id string, px_cat string, px_subcat string, "
                                 "px_maintenance string")
    sales = spark.createDataFrame([("SO1", "x1 ", 7, 20200101, 20200102, 20200103, 10, 1, 10)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
                                  "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    dim_p = gold.dim_products_from(clean_products(products), cats).checkpoint()
    assert dim_p.count() == 2
    assert {r.category for r in dim_p.collect()} == {"c", None}
    customers = spark.createDataFrame([], "customer_id bigint, customer_key bigint")
    fact = gold.fact_sales_from(clean_sales(sales), customers, dim_p).collect()
    assert len(fact) == 2 and all(r.customer_key is None for r in fact)


def test_customer_enrichment_rules(spark):
    from starhouse.plans import gold

    crm = spark.createDataFrame(
        [(1, "AW1", "a", "b", "Single", "Male", None, None), (2, "AW2", "a", "b", "Single", "N/A", None, None),
         (3, "AW3", "a", "b", "Single", "N/A", None, None)],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_material_status string, "
        "cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz")
    demo = spark.createDataFrame([("AW1", None, "Female"), ("aw2 ", None, "Female")],
                                 "cst_cid string, cst_bdate string, cst_gen string")
    loc = spark.createDataFrame([("AW2", "N/A")], "loc_cid string, loc_cntry string")
    rows = {r.customer_id: r for r in gold.customer_rows(crm, demo, loc).collect()}
    assert (rows[1].gender, rows[2].gender, rows[3].gender) == ("Male", "Female", "N/A")
    assert rows[1].country is None and rows[2].country == "N/A"


def test_check_cases(spark):
    from starhouse.operators import key_repeats, leading_space_rows
    from starhouse.plans.checks import raw_due_date_defects

    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "prd_id bigint")
    assert sorted(map(tuple, key_repeats(ids, ["prd_id"], flag_null_keys=True).collect()),
                  key=lambda t: (t[0] is not None, t[0])) == [(None, 1), (1, 2)]
    spaces = spark.createDataFrame([(" a",), ("a ",)], "px_id string")
    assert [r.px_id for r in leading_space_rows(spaces, ["px_id"]).collect()] == [" a"]
    dues = spark.createDataFrame([(0,), (19981231,), (19990101,), (20500101,), (20500102,), (None,)],
                                 "sls_due_dt int")
    assert sorted(r.sls_due_dt or 0 for r in raw_due_date_defects(dues).collect()) == [0, 19981231, 20500102]
