"""One job per building block of the warehouse.

The silver, gold and check jobs compose many small operations; each job here
applies one of them to a whole raw or silver table, so every operation can be
run, inspected and timed on its own, and checked against its reference SQL.
Projections keep a key column next to the input and output values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import (
    CRM_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    as_of_date,
    as_of_timestamp,
    decode_int_date,
    map_codes,
    map_country,
    map_erp_gender,
    match_key,
    parse_iso_date,
    remove_all,
    repair_price,
    repair_sales,
    space_trim,
    strip_prefix,
    visible_length,
)
from starhouse.functions.measures import truncating_divide
from starhouse.operators import close_intervals, current_versions, dense_key, distinct_values, latest_per_key
from starhouse.plans import gold
from starhouse.plans.silver import silver_table
from starhouse.sources.tables import read_raw


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_raw(spark, folder, table)


# ---------------------------------------------------------------- sources and sinks


def audit_column(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw product versions stamped with the load time ``dwh_create_date``."""
    return _raw(spark, folder, "crm_prd_info").withColumn("dwh_create_date", as_of_timestamp(as_of))


def full_refresh(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replace the stored silver locations twice and read the table back: a
    rerun replaces rows instead of adding them."""
    from starhouse.plans.loads import warehouse_for

    wh = warehouse_for(spark, folder)
    wh.create_layers(("silver",))
    cleaned = silver_table(spark, folder, "erp_loc_a101", as_of)
    wh.write("silver", "erp_loc_a101", cleaned, "full_refresh")
    wh.write("silver", "erp_loc_a101", cleaned, "full_refresh")
    return wh.read("silver", "erp_loc_a101")


def publish_view(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the star schema as session views and read the fact through its
    view name."""
    star = gold.build_star(spark, folder, as_of)
    gold.publish_views(star)
    return spark.table("fact_sales")


def table_scan(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the silver customers, then read them back by catalog name."""
    from starhouse.plans.loads import warehouse_for

    wh = warehouse_for(spark, folder)
    wh.create_layers(("silver",))
    wh.write("silver", "crm_cust_info", silver_table(spark, folder, "crm_cust_info", as_of), "table_scan")
    return spark.table("silver.crm_cust_info")


# ---------------------------------------------------------------- projections and predicates


def project_rename(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver customers with the dimension's column names and order."""
    c = silver_table(spark, folder, "crm_cust_info", as_of)
    return c.select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
                    F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
                    F.col("cst_material_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
                    F.col("cst_create_date").alias("create_date"))


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer records without an id (the ones silver drops)."""
    return _raw(spark, folder, "crm_cust_info").where(F.col("cst_id").isNull())


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines whose amount is not positive or differs from quantity
    times price; a comparison with NULL flags nothing."""
    s = F.col("sls_sales")
    return _raw(spark, folder, "crm_sales_details").where(
        (s <= 0) | (s != F.col("sls_quantity") * F.col("sls_price")))


def in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Raw locations whose country code is one of the United States codes."""
    loc = _raw(spark, folder, "erp_loc_a101")
    return loc.where(F.upper(space_trim("loc_cntry")).isin("US", "USA"))


def like_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Raw demographics whose customer number starts with 'NAS' in any case."""
    return _raw(spark, folder, "erp_cust_az12").where(F.col("cst_cid").ilike("NAS%"))


def case_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product line codes with their spelled-out line."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_line", map_codes("prd_line", PRODUCT_LINE).alias("product_line"))


def case_searched(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ERP genders through the first matching condition."""
    d = _raw(spark, folder, "erp_cust_az12")
    return d.select("cst_cid", "cst_gen", map_erp_gender("cst_gen").alias("gender"))


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total exceeds the mean order total, filtered on a derived
    table of per-order totals."""
    totals = _raw(spark, folder, "crm_sales_details").where(F.col("sls_ord_num").isNotNull()).groupBy(
        "sls_ord_num").agg(F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("order_total"))
    mean = totals.agg(F.avg("order_total")).first()[0]
    return totals.where(F.col("order_total") > F.lit(mean if mean is not None else 0.0)).select(
        F.col("sls_ord_num").alias("order_number"), "order_total")


# ---------------------------------------------------------------- joins


def enrich(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver customers with ERP birthdate, gender and country, not numbered."""
    s = {t: silver_table(spark, folder, t, as_of) for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")}
    return gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current products with their category attributes, not numbered."""
    return gold.product_rows(silver_table(spark, folder, "crm_prd_info", as_of),
                             silver_table(spark, folder, "erp_px_cat_g1v2", as_of))


# ---------------------------------------------------------------- aggregation


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines per customer id; NULL ids form one group."""
    return _raw(spark, folder, "crm_sales_details").groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("line_count"))


def having(spark: SparkSession, folder: str, min_lines: int = 5) -> DataFrame:
    """Raw order numbers with at least ``min_lines`` lines."""
    per = _raw(spark, folder, "crm_sales_details").groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"))
    return per.where(F.col("line_count") >= min_lines)


def distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw combinations of marital status and gender codes."""
    return distinct_values(_raw(spark, folder, "crm_cust_info"), ["cst_material_status", "cst_gndr"])


# ---------------------------------------------------------------- windows


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """The latest raw record per customer id (uncleaned; NULL ids dropped)."""
    raw = _raw(spark, folder, "crm_cust_info").where(F.col("cst_id").isNotNull())
    return latest_per_key(raw, ["cst_id"], ["cst_create_date"])


def derived_end_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product versions with the end date derived from the next version."""
    p = _raw(spark, folder, "crm_prd_info")
    dated = close_intervals(p, ["prd_key"], "prd_start_dt", "derived_end_dt",
                            ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"])
    return dated.select("prd_id", "prd_key", "prd_start_dt", "derived_end_dt")


def surrogate_key(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver customers numbered 1..N by id."""
    c = silver_table(spark, folder, "crm_cust_info", as_of).select("cst_id", "cst_key")
    return dense_key(c, ["cst_id", "cst_key"], "customer_key").select("customer_key", "cst_id", "cst_key")


# ---------------------------------------------------------------- scalar functions


def fn_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Raw first names with spaces trimmed at both ends (tabs stay)."""
    c = _raw(spark, folder, "crm_cust_info")
    return c.select("cst_id", "cst_firstname", space_trim("cst_firstname").alias("trimmed"))


def fn_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CRM gender codes upper-cased."""
    c = _raw(spark, folder, "crm_cust_info")
    return c.select("cst_id", "cst_gndr", F.upper("cst_gndr").alias("upper_gndr"))


def fn_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product keys with every '-' replaced by '_'."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_key", F.replace("prd_key", F.lit("-"), F.lit("_")).alias("replaced"))


def fn_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product keys sliced into the first five characters and the rest from character 7."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_key", F.substring("prd_key", 1, 5).alias("head"),
                    F.substr(F.col("prd_key"), F.lit(7)).alias("tail"))


def fn_len(spark: SparkSession, folder: str) -> DataFrame:
    """Lengths of raw due dates and product numbers written as text, trailing spaces not counted."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_due_dt", visible_length("sls_due_dt").alias("due_length"),
                    visible_length("sls_prd_key").alias("key_length"))


def fn_isnull(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product costs with a missing cost replaced by 0."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_cost", F.coalesce("prd_cost", F.lit(0)).alias("cost"))


def fn_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Raw countries with a missing country replaced by 'N/A'."""
    loc = _raw(spark, folder, "erp_loc_a101")
    return loc.select("loc_cid", "loc_cntry", F.coalesce("loc_cntry", F.lit("N/A")).alias("country"))


def fn_nullif(spark: SparkSession, folder: str) -> DataFrame:
    """Raw due dates with 0 shown as NULL."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_due_dt", F.nullif("sls_due_dt", F.lit(0)).alias("due"))


def fn_abs(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute values of raw quantities and prices."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_quantity", "sls_price", F.abs("sls_quantity").alias("abs_quantity"),
                    F.abs("sls_price").alias("abs_price"))


def fn_multiply(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quantity times price as a 32-bit product (overflow raises)."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_quantity", "sls_price",
                    (F.col("sls_quantity") * F.col("sls_price")).alias("product"))


def fn_int_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Raw amount divided by quantity, truncated toward zero; NULL for a zero quantity."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_sales", "sls_quantity",
                    truncating_divide("sls_sales", F.nullif("sls_quantity", F.lit(0))).alias("quotient"))


def fn_cast_string(spark: SparkSession, folder: str) -> DataFrame:
    """Raw integer order dates written as text."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_order_dt", F.col("sls_order_dt").cast("string").alias("order_text"))


def fn_parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw yyyyMMdd order dates read as dates; impossible or malformed ones give NULL."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_order_dt", decode_int_date("sls_order_dt").alias("order_date"))


def fn_cast_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product start times cut to their date."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_start_dt", F.col("prd_start_dt").cast("date").alias("start_date"))


def fn_dateadd(spark: SparkSession, folder: str) -> DataFrame:
    """The day before each raw product start date."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_start_dt",
                    F.date_sub(F.col("prd_start_dt").cast("date"), 1).alias("day_before"))


def fn_now(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales lines whose order date lies after the run's "now"."""
    s = _raw(spark, folder, "crm_sales_details").withColumn("order_date", decode_int_date("sls_order_dt"))
    return s.where(F.col("order_date") > as_of_date(as_of)).select("sls_ord_num", "sls_order_dt", "order_date")


def fn_text_date_compare(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw birthdates whose text reads as a date after the run's "now"."""
    d = _raw(spark, folder, "erp_cust_az12")
    return d.where(parse_iso_date("cst_bdate") > as_of_date(as_of)).select("cst_cid", "cst_bdate")


# ---------------------------------------------------------------- cleaning rules


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw first and last names trimmed of spaces."""
    c = _raw(spark, folder, "crm_cust_info")
    return c.select("cst_id", space_trim("cst_firstname").alias("cst_firstname"),
                    space_trim("cst_lastname").alias("cst_lastname"))


def map_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Raw marital status codes with their standard spelling."""
    c = _raw(spark, folder, "crm_cust_info")
    return c.select("cst_id", "cst_material_status",
                    map_codes("cst_material_status", MARITAL_STATUS).alias("marital_status"))


def map_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CRM gender codes with their standard spelling."""
    c = _raw(spark, folder, "crm_cust_info")
    return c.select("cst_id", "cst_gndr", map_codes("cst_gndr", CRM_GENDER).alias("gender"))


def split_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product keys split into category id and product number."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_key",
                    F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
                    F.substr(F.col("prd_key"), F.lit(7)).alias("product_number"))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product costs with missing costs set to 0."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_cost").fillna({"prd_cost": 0})


def map_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product line codes with their standard names."""
    p = _raw(spark, folder, "crm_prd_info")
    return p.select("prd_id", "prd_line", map_codes("prd_line", PRODUCT_LINE).alias("product_line"))


def decode_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order, ship and due dates decoded from yyyyMMdd integers."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", *[decode_int_date(c).alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")])


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with the repaired amount."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                    repair_sales("sls_sales", "sls_quantity", "sls_price").alias("repaired_sales"))


def repair_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with the repaired unit price."""
    s = _raw(spark, folder, "crm_sales_details")
    return s.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                    repair_price("sls_sales", "sls_quantity", "sls_price").alias("repaired_price"))


def strip_number_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ERP customer numbers without one leading 'NAS'."""
    d = _raw(spark, folder, "erp_cust_az12")
    return d.select("cst_cid", strip_prefix("cst_cid", "NAS").alias("customer_number"))


def null_future_dates(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw birthdates with dates after the run's "now" set to NULL."""
    d = _raw(spark, folder, "erp_cust_az12")
    b = F.col("cst_bdate")
    return d.select("cst_cid", "cst_bdate", F.when(parse_iso_date(b) > as_of_date(as_of), F.lit(None).cast("string"))
                    .otherwise(b).alias("birthdate"))


def map_erp_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ERP genders with their standard spelling."""
    d = _raw(spark, folder, "erp_cust_az12")
    return d.select("cst_cid", "cst_gen", map_erp_gender("cst_gen").alias("gender"))


def remove_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Raw location customer numbers without '-'."""
    loc = _raw(spark, folder, "erp_loc_a101")
    return loc.select("loc_cid", remove_all("loc_cid", "-").alias("customer_number"))


def map_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw countries with codes spelled out and blanks as 'N/A'."""
    loc = _raw(spark, folder, "erp_loc_a101")
    return loc.select("loc_cid", "loc_cntry", map_country("loc_cntry").alias("country"))


def prefer_source(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """CRM gender, ERP gender and the resolved gender per customer row."""
    c = silver_table(spark, folder, "crm_cust_info", as_of).withColumn("_k", match_key("cst_key"))
    d = silver_table(spark, folder, "erp_cust_az12", as_of).select(match_key("cst_cid").alias("_dk"), "cst_gen")
    j = c.join(d, F.col("_k") == F.col("_dk"), "left")
    return j.select("cst_id", F.col("cst_gndr").alias("crm_gender"), F.col("cst_gen").alias("erp_gender"),
                    F.when(F.col("cst_gndr") != "N/A", F.col("cst_gndr"))
                    .otherwise(F.coalesce(F.col("cst_gen"), F.lit("N/A"))).alias("gender"))


def current_product_versions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver product versions that no later version closes."""
    return current_versions(silver_table(spark, folder, "crm_prd_info", as_of), "prd_end_dt")
