"""Gold layer: the star schema.

``dim_customers`` joins CRM customers to ERP demographics and locations;
``dim_products`` keeps current product versions with their category;
``fact_sales`` carries every cleaned order line with the surrogate keys of its
customer and product.  Text keys match ignoring case and trailing spaces.

Surrogate keys are dense (1..N) and valid within one build.  The fact must be
built from the same numbering it references, which :func:`build_star`
guarantees: each dimension is numbered once and checkpointed, and both the
fact and the caller read that result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import match_key, parse_iso_date
from starhouse.functions.codes import NOT_AVAILABLE
from starhouse.operators import broadcast_if_bounded, current_versions, dense_key, skew_safe_left_join, stored_left_join
from starhouse.plans.silver import CLEANERS
from starhouse.sources.tables import read_raw

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance_required", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "customer_key", "product_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birthdate, gender and country,
    before numbering.  Every matching combination gives a row."""
    demo = demographics.select(match_key("cst_cid").alias("_demo_key"), "cst_bdate", "cst_gen")
    loc = locations.select(match_key("loc_cid").alias("_loc_key"), "loc_cntry")
    base = customers.withColumn("_cust_key", match_key("cst_key"))
    joined = skew_safe_left_join(base, demo, "_cust_key", "_demo_key")
    joined = skew_safe_left_join(joined, loc, "_cust_key", "_loc_key")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("loc_cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != F.lit(NOT_AVAILABLE), F.col("cst_gndr"))
        .otherwise(F.coalesce(F.col("cst_gen"), F.lit(NOT_AVAILABLE)))
        .alias("gender"),
        parse_iso_date("cst_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers_from(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, numbered by ascending customer id (rows sharing an
    id, multiplied by the ERP joins, take consecutive keys)."""
    rows = customer_rows(customers, demographics, locations)
    order = ["customer_id"] + [c for c in rows.columns if c != "customer_id"]
    return dense_key(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, before numbering.
    The category table is broadcast once a bounded count proves it small."""
    cats = broadcast_if_bounded(
        categories.select(match_key("px_id").alias("_px_key"), "px_cat", "px_subcat", "px_maintenance")
    )
    current = current_versions(products, "prd_end_dt").withColumn("_cat_key", match_key("cat_id"))
    joined = current.join(cats, F.col("_cat_key") == F.col("_px_key"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("px_cat").alias("category"),
        F.col("px_subcat").alias("subcategory"),
        F.col("px_maintenance").alias("maintenance_required"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products_from(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension, numbered by start date, then product number compared
    upper-cased, NULLs first."""
    rows = product_rows(products, categories)
    order = [F.col("start_date"), F.upper(F.col("product_number"))] + [
        F.col(c) for c in rows.columns if c not in ("start_date",)
    ]
    return dense_key(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales_from(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Every cleaned order line with its customer and product keys; a line
    with no match keeps a NULL key, a repeated natural key multiplies it.  The
    dimensions are stored tables or checkpoints."""
    cust = dim_customers.select(F.col("customer_id").alias("_dim_cust_id"), "customer_key")
    prod = dim_products.select(match_key("product_number").alias("_dim_prd_key"), "product_key")
    # products first: there are fewer, and a short key replaces their numbers before lines move to their customers
    lines = sales.withColumn("_sls_prd_key", match_key("sls_prd_key")).drop("sls_prd_key", "dwh_create_date")
    joined = stored_left_join(lines, prod, "_sls_prd_key", "_dim_prd_key").drop("_sls_prd_key", "_dim_prd_key")
    joined = stored_left_join(joined, cust, "sls_cust_id", "_dim_cust_id")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "customer_key",
        "product_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


@dataclass
class Star:
    """The silver tables and the gold star schema of one build."""

    silver: dict[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def silver_tables(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                  names: Iterable[str] = tuple(CLEANERS)) -> dict[str, DataFrame]:
    """The silver tables ``names`` (all six by default) computed from the raw
    tables of ``folder``; no other raw table is opened."""
    return {name: CLEANERS[name](read_raw(spark, folder, name), as_of) for name in names}


def build_star(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
               silver: dict[str, DataFrame] | None = None) -> Star:
    """Silver plus gold for the raw tables of ``folder``.  The dimensions are
    numbered once and checkpointed: the fact's keys refer to exactly the
    returned dimension rows, and the size checks, the fact joins and the
    caller all read the checkpoint instead of numbering again."""
    silver = silver or silver_tables(spark, folder, as_of)
    dim_c = dim_customers_from(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dim_c = dim_c.checkpoint(eager=True)
    dim_p = dim_products_from(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]).checkpoint(eager=True)
    fact = fact_sales_from(silver["crm_sales_details"], dim_c, dim_p)
    return Star(silver, dim_c, dim_p, fact)


def star_from_warehouse(wh) -> Star:
    """The silver and gold tables as last written to a warehouse store
    (``starhouse.sources.warehouse.Warehouse``), for reports over a loaded
    warehouse instead of a fresh build."""
    silver = {name: wh.read("silver", name) for name in CLEANERS}
    return Star(silver, wh.read("gold", "dim_customers"), wh.read("gold", "dim_products"),
                wh.read("gold", "fact_sales"))


def publish_views(star: Star, prefix: str = "") -> list[str]:
    """Publish the three gold tables of ``star`` as session views named
    ``<prefix>dim_customers``, ``<prefix>dim_products`` and
    ``<prefix>fact_sales``; publishing again replaces them."""
    names = []
    for name, df in (("dim_customers", star.dim_customers), ("dim_products", star.dim_products),
                     ("fact_sales", star.fact_sales)):
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def dim_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension of the raw tables in ``folder``."""
    return dim_customers_from(*silver_tables(
        spark, folder, as_of, ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")).values())


def dim_products(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product dimension of the raw tables in ``folder``."""
    return dim_products_from(*silver_tables(spark, folder, as_of, ("crm_prd_info", "erp_px_cat_g1v2")).values())


def fact_sales(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact of the raw tables in ``folder``, keyed by dimensions built
    in the same call."""
    return build_star(spark, folder, as_of).fact_sales
