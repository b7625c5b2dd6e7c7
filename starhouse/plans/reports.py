"""Reports over the cleaned sales lines and over the star schema.

Fact rows are aggregated on their surrogate keys *before* they meet a
dimension, so each join moves one row per key (and period) instead of one row
per order line, and a customer or product holding a large share of the lines
is collapsed by the map-side combine first.  Ranks within a group are filtered
right after the window, which Spark turns into a per-partition limit before
the shuffle.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import as_of_date, first_of_month, match_key
from starhouse.operators import broadcast_if_bounded, current_versions, rank_by, stored_left_join
from starhouse.plans import gold
from starhouse.plans.silver import silver_table


def _sum0(c: str | Column, name: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("long")), F.lit(0).cast("long")).alias(name)


# ---------------------------------------------------------------- silver based


def customer_report(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per silver customer: orders, lines, sales, quantity, products and the
    first and last order date; customers without lines get zeros."""
    per = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.countDistinct("sls_ord_num").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        _sum0("sls_sales", "sales_amount"),
        _sum0("sls_quantity", "quantity"),
        F.countDistinct(match_key("sls_prd_key")).alias("product_count"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
    )
    joined = customers.join(per, F.col("cst_id") == F.col("sls_cust_id"), "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.coalesce("order_count", zero).alias("order_count"),
        F.coalesce("line_count", zero).alias("line_count"),
        F.coalesce("sales_amount", zero).alias("sales_amount"),
        F.coalesce("quantity", zero).alias("quantity"),
        F.coalesce("product_count", zero).alias("product_count"),
        "first_order_date",
        "last_order_date",
    )


def product_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product number sold: orders, customers, quantity, sales, whether a
    current version carries it, and its rank by sales."""
    per = (
        sales.withColumn("product_number", match_key("sls_prd_key"))
        .where(F.col("product_number").isNotNull())
        .groupBy("product_number")
        .agg(
            F.countDistinct("sls_ord_num").alias("order_count"),
            F.countDistinct("sls_cust_id").alias("customer_count"),
            _sum0("sls_quantity", "quantity"),
            _sum0("sls_sales", "sales_amount"),
        )
    )
    current = broadcast_if_bounded(
        current_versions(products, "prd_end_dt")
        .select(match_key("prd_key").alias("_cur"))
        .where(F.col("_cur").isNotNull())
        .distinct()
    )
    flagged = per.join(current, F.col("product_number") == F.col("_cur"), "left").withColumn(
        "is_current", F.col("_cur").isNotNull()).drop("_cur")
    ranked = rank_by(flagged, "sales_amount", "sales_rank", descending=True)
    return ranked.select("product_number", "order_count", "customer_count", "quantity",
                         "sales_amount", "is_current", "sales_rank")


def monthly_sales_report(sales: DataFrame) -> DataFrame:
    """Per calendar month with lines: totals, distinct orders and customers,
    the running total and the change from the previous calendar month."""
    monthly = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(first_of_month("sls_order_dt").alias("order_month"))
        .agg(
            _sum0("sls_sales", "sales_amount"),
            F.countDistinct("sls_ord_num").alias("order_count"),
            F.countDistinct("sls_cust_id").alias("customer_count"),
            _sum0("sls_quantity", "quantity"),
        )
    )
    # One row per month: a calendar-sized window, never a line-sized one.
    by_month = Window.orderBy("order_month")
    prev = F.lag("order_month").over(by_month)
    prev_sales = F.lag("sales_amount").over(by_month)
    return monthly.select(
        "order_month", "sales_amount", "order_count", "customer_count", "quantity",
        F.sum("sales_amount").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("running_sales"),
        F.when(prev.isNull(), F.lit(None).cast("long"))
        .when(prev == F.add_months("order_month", -1), F.col("sales_amount") - prev_sales)
        .otherwise(F.col("sales_amount"))
        .alias("change_from_previous"),
    )


def report_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer report over silver customers and sales lines."""
    return customer_report(silver_table(spark, folder, "crm_cust_info", as_of),
                           silver_table(spark, folder, "crm_sales_details", as_of))


def report_products(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product report over silver sales lines and product versions."""
    return product_report(silver_table(spark, folder, "crm_sales_details", as_of),
                          silver_table(spark, folder, "crm_prd_info", as_of))


def report_sales_monthly(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly sales trend over silver sales lines."""
    return monthly_sales_report(silver_table(spark, folder, "crm_sales_details", as_of))


# ---------------------------------------------------------------- star based


def _fact_by(fact: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Fact rows collapsed to (keys): lines and summed amounts."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("sales_amount").cast("long")).alias("_sales"),
        F.sum(F.col("quantity").cast("long")).alias("_qty"),
    )


def _dim_join(agg: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach dimension attributes to per-key aggregates (left join, so a
    NULL or unknown key keeps NULL attributes)."""
    d = dim.select(F.col(key).alias("_dim_key"), *cols)
    return stored_left_join(agg, d, key, "_dim_key").drop("_dim_key")


def sales_by_country_year_from(star: gold.Star) -> DataFrame:
    agg = _fact_by(star.fact_sales, ["customer_key", F.year("order_date").alias("order_year")])
    rows = _dim_join(agg, star.dim_customers, "customer_key", ["country", "customer_id"])
    return rows.groupBy("country", "order_year").agg(
        F.sum("_lines").alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        _sum0("_sales", "sales_amount"),
    )


def sales_by_category_month_from(star: gold.Star) -> DataFrame:
    agg = _fact_by(star.fact_sales, ["product_key", first_of_month("order_date").alias("order_month")])
    rows = _dim_join(agg, star.dim_products, "product_key", ["category", "subcategory"])
    return rows.groupBy("category", "subcategory", "order_month").agg(
        F.sum("_lines").alias("lines"), _sum0("_qty", "quantity"), _sum0("_sales", "sales_amount"))


def product_line_mix_from(star: gold.Star) -> DataFrame:
    fact = star.fact_sales.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    agg = _fact_by(fact, ["product_key", F.year("order_date").alias("order_year")])
    rows = _dim_join(agg, star.dim_products, "product_key", ["product_line"])
    per = rows.groupBy("order_year", "product_line").agg(_sum0("_sales", "sales_amount"))
    year_total = F.sum("sales_amount").over(Window.partitionBy("order_year"))
    return per.select("order_year", "product_line", "sales_amount",
                      F.when(year_total == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("sales_amount") / year_total).alias("share"))


AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def age_band(birthdate: Column, as_of: str) -> Column:
    """Band of whole years from ``birthdate`` to ``as_of``; 'unknown' for a
    missing or future birthdate."""
    ref = as_of_date(as_of)
    years = F.year(ref) - F.year(birthdate) - F.when(
        (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(birthdate) * 100 + F.dayofmonth(birthdate)), 1
    ).otherwise(0)
    expr = F.when(birthdate.isNull() | (birthdate > ref), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(years < upper, F.lit(label))
    return expr.otherwise(F.lit("65 and over"))


def _customers_with_fact(star: gold.Star, group_cols: list[Column]) -> DataFrame:
    """Dimension rows with their fact lines and sales, grouped."""
    agg = _fact_by(star.fact_sales.where(F.col("customer_key").isNotNull()), ["customer_key"])
    agg = agg.select(F.col("customer_key").alias("_fk"), "_lines", "_sales")
    dim = star.dim_customers
    joined = dim.join(agg, F.col("customer_key") == F.col("_fk"), "left")
    return joined.groupBy(*group_cols).agg(
        F.countDistinct("customer_id").alias("customers"),
        _sum0("_lines", "lines"),
        _sum0("_sales", "sales_amount"),
    )


def customer_age_bands_from(star: gold.Star, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _customers_with_fact(star, [age_band(F.col("birthdate"), as_of).alias("age_band")])


def gender_marital_sales_from(star: gold.Star) -> DataFrame:
    return _customers_with_fact(star, [F.col("gender"), F.col("marital_status")])


def top_per_group(per: DataFrame, group: str, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` by descending ``value`` within ``group`` is at
    most ``k``; ties at the edge are all kept."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return per.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def top_products_per_category_from(star: gold.Star, k: int = 5) -> DataFrame:
    agg = _fact_by(star.fact_sales.where(F.col("product_key").isNotNull()), ["product_key"])
    rows = _dim_join(agg, star.dim_products, "product_key", ["category", "product_number"])
    per = rows.groupBy("category", "product_number").agg(_sum0("_sales", "sales_amount"))
    return top_per_group(per, "category", "sales_amount", k).select(
        "category", "product_number", "sales_amount", F.col("rank").cast("int"))


def top_customers_per_country_from(star: gold.Star, k: int = 10) -> DataFrame:
    agg = _fact_by(star.fact_sales.where(F.col("customer_key").isNotNull()), ["customer_key"])
    rows = _dim_join(agg, star.dim_customers, "customer_key", ["country", "customer_id"])
    per = rows.groupBy("country", "customer_id").agg(_sum0("_sales", "sales_amount"))
    return top_per_group(per, "country", "sales_amount", k).select(
        "country", "customer_id", "sales_amount", F.col("rank").cast("int"))


PIVOT_LINES = (("Mountain", "mountain"), ("Road", "road"), ("Other Sales", "other_sales"),
               ("Touring", "touring"), ("N/A", "na"))


def sales_pivot_country_line_from(star: gold.Star) -> DataFrame:
    fact = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull())
    lines = broadcast_if_bounded(
        star.dim_products.select(F.col("product_key").alias("_pk"), "product_line"))
    with_line = fact.join(lines, F.col("product_key") == F.col("_pk"), "left")
    agg = _fact_by(with_line, ["customer_key", "product_line"])
    rows = _dim_join(agg, star.dim_customers, "customer_key", ["country"])
    pivoted = rows.groupBy("country").pivot("product_line", [v for v, _ in PIVOT_LINES]).agg(
        F.sum("_sales"))
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(n) for v, n in PIVOT_LINES]
    out = pivoted.select("country", *cols)
    return out.withColumn("total", sum((F.col(n) for _, n in PIVOT_LINES), F.lit(0).cast("long")))


def yoy_category_growth_from(star: gold.Star) -> DataFrame:
    fact = star.fact_sales.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    agg = _fact_by(fact, ["product_key", F.year("order_date").alias("order_year")])
    rows = _dim_join(agg, star.dim_products, "product_key", ["category"])
    per = rows.groupBy("category", "order_year").agg(_sum0("_sales", "sales_amount"))
    prev = per.select(F.col("category").alias("_pc"), (F.col("order_year") + 1).alias("_py"),
                      F.col("sales_amount").alias("_ps"))
    cond = F.col("category").eqNullSafe(F.col("_pc")) & (F.col("order_year") == F.col("_py"))
    joined = per.join(prev, cond, "left")
    previous = F.coalesce(F.col("_ps"), F.lit(0).cast("long"))
    return joined.select(
        "category", "order_year", "sales_amount", previous.alias("previous_sales"),
        F.when(previous == 0, F.lit(None).cast("double"))
        .otherwise(100.0 * (F.col("sales_amount") - previous) / previous).alias("growth_pct"),
    )


#: The columns that each level of a drill-down is grouped by.
PRODUCT_LEVELS = {"all": (), "category": ("category",), "subcategory": ("category", "subcategory")}
CUSTOMER_LEVELS = {"all": (), "country": ("country",)}
TIME_LEVELS = {"all": (), "year": ("year",), "month": ("year", "month")}
#: Column orders of which every combination of these levels is a beginning.
DRILL_ORDERS = (
    ("country", "category", "subcategory", "year", "month"),
    ("country", "year", "category", "subcategory", "month"),
    ("category", "subcategory", "year", "country", "month"),
    ("category", "year", "month", "subcategory", "country"),
    ("year", "month", "country", "category", "subcategory"),
)


def sales_drilldown_from(star: gold.Star) -> DataFrame:
    """Sales, orders and customers at every level of product, country and time.

    Sales add up from level to level, orders and customers do not.  So the finest groups
    of each order and customer are sorted, and at each level only the first row of a
    coarser group counts.  With that, all three add up, and just the sums per finest
    group are rolled up to the 18 level combinations."""
    lines = stored_left_join(star.fact_sales, star.dim_products.select(
        F.col("product_key").alias("_pk"), "category", "subcategory"), "product_key", "_pk")
    lines = stored_left_join(lines, star.dim_customers.select(
        F.col("customer_key").alias("_ck"), "customer_id", "country"), "customer_key", "_ck")
    leaves = ["category", "subcategory", "country", "month"]
    lines = lines.withColumn("month", first_of_month("order_date"))
    sales = lines.groupBy(*leaves).agg(F.sum(F.col("sales_amount").cast("long")).alias("sales_amount"))
    members = lines.select(*leaves, F.inline(F.array(
        F.struct(F.lit("order").alias("kind"), F.col("order_number").alias("member")),
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("member"))))).where(
        F.col("member").isNotNull()).distinct()

    counted = members.withColumn("year", F.trunc("month", "year"))
    firsts = {}
    for number, order in enumerate(DRILL_ORDERS):
        before = f"_before_{number}"
        counted = counted.withColumn(before, F.lag(F.struct(*order)).over(Window.partitionBy("kind", "member").orderBy(*order)))
        first = F.col(before).isNull()
        firsts[frozenset()] = first
        for size, column in enumerate(order, 1):
            first = first | ~F.col(f"{before}.{column}").eqNullSafe(F.col(column))
            firsts[frozenset(order[:size])] = first
    combinations = [(levels, frozenset(sum(columns, ()))) for levels, columns in (
        zip(*chosen) for chosen in itertools.product(PRODUCT_LEVELS.items(), CUSTOMER_LEVELS.items(), TIME_LEVELS.items()))]
    counts = counted.select(*leaves, "kind", *[firsts[columns].alias(f"_{i}") for i, (_, columns) in enumerate(combinations)]).groupBy(
        *leaves, "kind").agg(*[F.count_if(f"_{i}").alias(f"_{i}") for i in range(len(combinations))])

    amounts = sales.select(*leaves, F.lit("sales").alias("kind"), *[F.col("sales_amount").alias(f"_{i}") for i in range(len(combinations))])

    def at_level(i: int, levels: tuple[str, ...], columns: frozenset[str]) -> Column:
        kept = {c: F.when(F.lit(c in columns), F.col(c)) for c in (*leaves, "year")}
        return F.struct(*[F.lit(level).alias(f"{axis}_level") for axis, level in zip(("product", "customer", "time"), levels)],
                        *[kept[c].alias(c) for c in ("category", "subcategory", "country")],
                        F.coalesce(kept["month"], kept["year"]).alias("period_start"), F.col(f"_{i}").alias("value"))

    rolled = amounts.unionByName(counts).withColumn("year", F.trunc("month", "year")).select(
        "kind", F.inline(F.array(*[at_level(i, *combination) for i, combination in enumerate(combinations)])))
    of_kind = lambda kind: F.when(F.col("kind") == kind, F.col("value"))
    return rolled.groupBy("product_level", "customer_level", "time_level", "category", "subcategory", "country", "period_start").agg(
        _sum0(of_kind("order"), "orders"), _sum0(of_kind("customer"), "customers"), _sum0(of_kind("sales"), "sales_amount"))


def sales_by_country_year(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales by customer country and order year."""
    return sales_by_country_year_from(gold.build_star(spark, folder, as_of))


def sales_by_category_month(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales by product category, subcategory and order month."""
    return sales_by_category_month_from(gold.build_star(spark, folder, as_of))


def product_line_mix(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each product line in each year's sales."""
    return product_line_mix_from(gold.build_star(spark, folder, as_of))


def customer_age_bands(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers and sales by age band at ``as_of``."""
    return customer_age_bands_from(gold.build_star(spark, folder, as_of), as_of)


def gender_marital_sales(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers and sales by gender and marital status."""
    return gender_marital_sales_from(gold.build_star(spark, folder, as_of))


def top_products_per_category(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The five best-selling product numbers of each category."""
    return top_products_per_category_from(gold.build_star(spark, folder, as_of))


def top_customers_per_country(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ten customers with the most sales in each country."""
    return top_customers_per_country_from(gold.build_star(spark, folder, as_of))


def sales_pivot_country_line(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales by customer country against product line."""
    return sales_pivot_country_line_from(gold.build_star(spark, folder, as_of))


def yoy_category_growth(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Year-over-year sales growth of each product category."""
    return yoy_category_growth_from(gold.build_star(spark, folder, as_of))


def sales_drilldown(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales, orders and customers at every level of product, country and time, for
    dashboards that drill down."""
    return sales_drilldown_from(gold.build_star(spark, folder, as_of))
