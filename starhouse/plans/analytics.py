"""Sales analytics over the cleaned order lines: orders, calendars,
customer behaviour, pricing, product history and approximate statistics.

Per-customer and per-order figures are computed by grouping lines on their
keys (map-side combined, so a customer holding a large share of the lines
costs no more than another), and only the small per-key results are joined.
Windows run over per-month, per-day or per-distinct-value rows, never over
raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import as_of_date, first_of_month, match_key
from starhouse.operators import (
    adjacent_in_key,
    current_versions,
    dense_key,
    lower_median,
    running_total,
    stored_left_join,
)
from starhouse.plans.silver import clean_products, silver_table
from starhouse.sources.tables import read_raw


def _sum0(c: str | Column, name: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("long")), F.lit(0).cast("long")).alias(name)


def _sales(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    return silver_table(spark, folder, "crm_sales_details", as_of)


# ---------------------------------------------------------------- orders


def order_summary_from(sales: DataFrame) -> DataFrame:
    """One row per order number: lines, customer, dates, lead time, totals."""
    per = sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("sls_cust_id").alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("ship_date"),
        _sum0("sls_sales", "sales_amount"),
        _sum0("sls_quantity", "quantity"),
    )
    return per.select(
        F.col("sls_ord_num").alias("order_number"), "line_count", "customer_id", "order_date",
        "ship_date", F.datediff("ship_date", "order_date").alias("days_to_ship"),
        "sales_amount", "quantity",
    )


def order_size_distribution_from(sales: DataFrame) -> DataFrame:
    """Orders by their number of lines, with the mean order value."""
    per = sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines_per_order"), _sum0("sls_sales", "value"))
    return per.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("value").alias("avg_order_value"))


def late_shipments_from(sales: DataFrame) -> DataFrame:
    """Lines shipped after their due date, with the days late."""
    late = sales.where(F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return late.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_ship_dt", "sls_due_dt",
                       F.datediff("sls_ship_dt", "sls_due_dt").alias("days_late"))


def shipping_delay_stats_from(sales: DataFrame) -> DataFrame:
    """Lead time from order to shipment per order month: mean, exact lower
    median, maximum, late and early shipments."""
    lines = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()).select(
        first_of_month("sls_order_dt").alias("order_month"),
        F.datediff("sls_ship_dt", "sls_order_dt").alias("delay"),
        "sls_ship_dt", "sls_due_dt",
    )
    stats = lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("sls_due_dt") < F.col("sls_ship_dt")).alias("late_lines"),
        F.count_if(F.col("delay") < 0).alias("early_ship_lines"),
    )
    median = lower_median(lines, ["order_month"], "delay", "median_delay")
    return stats.join(median, "order_month", "left").select(
        "order_month", "lines", "avg_delay", "median_delay", "max_delay", "late_lines",
        "early_ship_lines")


# ---------------------------------------------------------------- calendar


def daily_sales_calendar_from(sales: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, with sales, lines and
    orders (zero on days without lines).  The calendar has one row per day,
    so it is small whatever the number of lines."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    daily = dated.groupBy(F.col("sls_order_dt").alias("order_day")).agg(
        _sum0("sls_sales", "sales_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sls_ord_num").alias("orders"),
    )
    span = daily.agg(F.min("order_day").alias("_lo"), F.max("order_day").alias("_hi"))
    days = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("order_day"))
    zero = F.lit(0).cast("long")
    return days.join(daily, "order_day", "left").select(
        "order_day",
        F.coalesce("sales_amount", zero).alias("sales_amount"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("orders", zero).alias("orders"),
    )


def moving_average_sales_from(sales: DataFrame) -> DataFrame:
    """Trailing 7- and 28-day mean daily sales on the gap-free calendar."""
    cal = daily_sales_calendar_from(sales)
    by_day = Window.orderBy("order_day")
    return cal.select(
        "order_day", "sales_amount",
        F.avg("sales_amount").over(by_day.rowsBetween(-6, 0)).alias("avg_7d"),
        F.avg("sales_amount").over(by_day.rowsBetween(-27, 0)).alias("avg_28d"),
    )


# ---------------------------------------------------------------- customers


def _buying_lines(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())


def customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs, each with the customer's first
    month."""
    pairs = _buying_lines(sales).select(
        "sls_cust_id", first_of_month("sls_order_dt").alias("order_month")).distinct()
    first = pairs.groupBy("sls_cust_id").agg(F.min("order_month").alias("first_month"))
    return pairs.join(first, "sls_cust_id")


def new_customers_per_month_from(sales: DataFrame) -> DataFrame:
    """First-time and returning buyers per month."""
    cm = customer_months(sales)
    return cm.groupBy("order_month").agg(
        F.count_if(F.col("order_month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("order_month") > F.col("first_month")).alias("returning_customers"),
        F.count(F.lit(1)).alias("active_customers"),
    )


def customer_cohort_retention_from(sales: DataFrame) -> DataFrame:
    """Customers of each first-order month still buying n months later."""
    cm = customer_months(sales).withColumn(
        "months_since", F.months_between("order_month", "first_month").cast("int"))
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = active.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return active.join(size, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def repeat_purchase_rate_from(sales: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, by year of first order."""
    lines = _buying_lines(sales).where(F.col("sls_ord_num").isNotNull())
    per = lines.groupBy("sls_cust_id").agg(
        F.year(F.min("sls_order_dt")).alias("first_year"),
        F.countDistinct("sls_ord_num").alias("orders"))
    return per.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def _worse_counts(per: DataFrame, value: str, worse_is_smaller: bool, name: str) -> DataFrame:
    """Add ``name``: the number of rows of ``per`` strictly worse on
    ``value``.  Distinct values are counted and accumulated in value order by
    :func:`running_total`, then joined back on the value."""
    counts = per.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value) if worse_is_smaller else -F.col(value)
    acc = running_total(counts, [order], "_upto", "_n")
    worse = acc.select(F.col(value).alias("_v"), (F.col("_upto") - F.col("_n")).alias(name))
    return per.join(worse, F.col(value) == F.col("_v"), "left").drop("_v")


def customer_rfm_scores_from(sales: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, each scored
    1 to 5 by the share of customers strictly worse on it."""
    per = _buying_lines(sales).groupBy("sls_cust_id").agg(
        F.datediff(as_of_date(as_of), F.max("sls_order_dt")).alias("recency_days"),
        F.countDistinct("sls_ord_num").alias("frequency"),
        _sum0("sls_sales", "monetary"),
    ).checkpoint(eager=True)
    n = per.count()
    per = _worse_counts(per, "recency_days", worse_is_smaller=False, name="_wr")
    per = _worse_counts(per, "frequency", worse_is_smaller=True, name="_wf")
    per = _worse_counts(per, "monetary", worse_is_smaller=True, name="_wm")

    def score(c: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(max(n, 1)))).cast("int")

    scored = per.select(
        F.col("sls_cust_id").alias("customer_id"), "recency_days", "frequency", "monetary",
        score("_wr").alias("r_score"), score("_wf").alias("f_score"), score("_wm").alias("m_score"))
    return scored.withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))


def lapsed_customers_from(sales: DataFrame, as_of: str = DEFAULT_AS_OF, factor: float = 2.0) -> DataFrame:
    """Customers whose days since their last order exceed ``factor`` times
    their usual gap between orders.  The mean gap between consecutive distinct
    order days telescopes to (last - first) / (days - 1), so one grouped
    aggregate suffices; customers with fewer than two order days have no
    usual gap and are left out."""
    per = _buying_lines(sales).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.countDistinct("sls_order_dt").alias("order_days"),
    ).where(F.col("order_days") >= 2)
    gap = F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1)
    since = F.datediff(as_of_date(as_of), F.col("last_order_date"))
    return per.select("customer_id", "first_order_date", "last_order_date", "order_days",
                      gap.alias("usual_gap_days"), since.alias("days_since_last")).where(
        F.col("days_since_last") > F.lit(factor) * F.col("usual_gap_days"))


def customers_without_orders_from(customers: DataFrame, sales: DataFrame) -> DataFrame:
    buyers = sales.select(F.col("sls_cust_id").alias("_buyer")).where(F.col("_buyer").isNotNull()).distinct()
    return customers.join(buyers, F.col("cst_id") == F.col("_buyer"), "left_anti").select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_create_date").alias("create_date"))


# ---------------------------------------------------------------- products


def products_never_sold_from(products: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sales.select(match_key("sls_prd_key").alias("_sold")).where(F.col("_sold").isNotNull()).distinct()
    current = current_versions(products, "prd_end_dt")
    return current.join(sold, match_key("prd_key") == F.col("_sold"), "left_anti").select(
        "prd_id", F.col("prd_key").alias("product_number"), F.col("prd_nm").alias("product_name"),
        F.col("prd_start_dt").alias("start_date"))


def price_outlier_lines_from(sales: DataFrame) -> DataFrame:
    """Lines whose positive price is more than half the median away from the
    product's exact lower median price."""
    lines = sales.withColumn("product_number", match_key("sls_prd_key")).where(
        F.col("product_number").isNotNull() & (F.col("sls_price") > 0))
    medians = lower_median(lines, ["product_number"], "sls_price", "median_price").withColumnRenamed(
        "product_number", "_mp").checkpoint()
    joined = stored_left_join(lines, medians, "product_number", "_mp")
    outliers = joined.where(F.abs(F.col("sls_price") - F.col("median_price")) * 2 > F.col("median_price"))
    return outliers.select("sls_ord_num", "product_number", "sls_cust_id", "sls_price",
                           F.col("median_price").cast("int").alias("median_price"))


def pareto_products_from(sales: DataFrame) -> DataFrame:
    """ABC classes of product numbers by cumulative share of sales."""
    per = sales.withColumn("product_number", match_key("sls_prd_key")).where(
        F.col("product_number").isNotNull()).groupBy("product_number").agg(_sum0("sls_sales", "sales_amount"))
    acc = running_total(per, [-F.col("sales_amount"), F.col("product_number")], "_cum", "sales_amount")
    # The grand total is one number: read it once and use it as a literal.
    total = acc.agg(F.coalesce(F.sum("sales_amount"), F.lit(0))).first()[0]
    joined = acc.withColumn("_total", F.lit(total).cast("long"))
    share_before = (F.col("_cum") - F.col("sales_amount")) / F.col("_total")
    return joined.select(
        "product_number", "sales_amount",
        F.when(F.col("_total") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_cum") / F.col("_total")).alias("cumulative_share"),
        F.when(F.col("_total") == 0, F.lit("C"))
        .when(share_before < 0.8, F.lit("A")).when(share_before < 0.95, F.lit("B"))
        .otherwise(F.lit("C")).alias("abc_class"),
    )


def product_cost_history_from(raw_products: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each silver product row with the cost of the row before it among the
    versions of the same raw key (ordered by start date, then id, NULLs
    first), and the relative change.  The raw key is kept from the raw table
    because silver splits it."""
    rows = clean_products(raw_products.withColumn("_raw_key", F.col("prd_key")), as_of, ("_raw_key",))
    order = [F.col("prd_start_dt"), F.col("prd_id"), F.col("prd_cost"), F.col("prd_key")]
    rows = adjacent_in_key(rows, ["_raw_key"], order, "prd_cost", "_previous_cost", which="previous")
    prev = F.col("_previous_cost")
    return rows.select(
        "prd_id", F.col("prd_key").alias("product_number"), F.col("prd_start_dt").alias("start_date"),
        F.col("prd_cost").alias("cost"), prev.alias("previous_cost"),
    ).withColumn(
        "change_pct",
        F.when(F.col("previous_cost").isNull() | (F.col("previous_cost") == 0), F.lit(None).cast("double"))
        .otherwise(100.0 * (F.col("cost") - F.col("previous_cost")) / F.col("previous_cost")),
    )


def sales_at_version_cost_from(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly margin with each line costed at the product version valid on
    its order date.  Versions are matched per distinct (product, order date)
    pair, so the range condition never runs per line."""
    lines = sales.where(F.col("sls_order_dt").isNotNull()).withColumn("_pk", match_key("sls_prd_key"))
    pairs = lines.select("_pk", "sls_order_dt").where(F.col("_pk").isNotNull()).distinct()
    versions = products.select(match_key("prd_key").alias("_vk"), "prd_start_dt", "prd_end_dt", "prd_cost")
    matched = pairs.join(versions, F.col("_pk") == F.col("_vk")).where(
        (F.col("prd_start_dt") <= F.col("sls_order_dt"))
        & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("sls_order_dt"))))
    chosen = matched.groupBy("_pk", "sls_order_dt").agg(
        F.max(F.struct("prd_start_dt", "prd_cost")).getField("prd_cost").alias("_cost")
    ).select(F.col("_pk").alias("_ck"), F.col("sls_order_dt").alias("_cd"), "_cost", F.lit(True).alias("_hit"))
    cond = (F.col("_pk") == F.col("_ck")) & (F.col("sls_order_dt") == F.col("_cd"))
    costed = lines.join(chosen, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cost = F.when(hit, F.coalesce(F.col("sls_quantity").cast("long"), F.lit(0)) * F.col("_cost").cast("long"))
    per = costed.groupBy(first_of_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(hit).alias("matched_lines"),
        _sum0("sls_sales", "sales_amount"),
        _sum0(cost, "cost_amount"),
        _sum0(F.when(hit, F.col("sls_sales")), "_matched_sales"),
    )
    return per.select("order_month", "lines", "matched_lines", "sales_amount", "cost_amount",
                      (F.col("_matched_sales") - F.col("cost_amount")).alias("margin"))


def product_version_sales_from(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, sales and margin per product version, each dated line
    attributed to the one version valid on its order date (latest start,
    then highest cost, id and end date).  Lines with no valid version form one
    row with NULL version columns, so the totals match all dated lines."""
    lines = sales.where(F.col("sls_order_dt").isNotNull()).withColumn("_pk", match_key("sls_prd_key"))
    pairs = lines.select("_pk", "sls_order_dt").where(F.col("_pk").isNotNull()).distinct()
    versions = products.select(match_key("prd_key").alias("_vk"), "prd_id", F.col("prd_key").alias("_number"),
                               "prd_start_dt", "prd_end_dt", "prd_cost")
    valid = pairs.join(versions, F.col("_pk") == F.col("_vk")).where(
        (F.col("prd_start_dt") <= F.col("sls_order_dt"))
        & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("sls_order_dt"))))
    chosen = valid.groupBy("_pk", "sls_order_dt").agg(
        F.max(F.struct("prd_start_dt", "prd_cost", "prd_id", "prd_end_dt", "_number")).alias("_v")
    ).select(F.col("_pk").alias("_ck"), F.col("sls_order_dt").alias("_cd"), "_v")
    cond = (F.col("_pk") == F.col("_ck")) & (F.col("sls_order_dt") == F.col("_cd"))
    attributed = lines.join(chosen, cond, "left")
    cost = F.col("_v.prd_cost").cast("long")
    per = attributed.groupBy(
        F.col("_v.prd_id").alias("prd_id"), F.col("_v._number").alias("product_number"),
        F.col("_v.prd_start_dt").alias("start_date"), F.col("_v.prd_end_dt").alias("end_date"),
        F.col("_v.prd_cost").alias("cost"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("sls_quantity", "quantity"),
        _sum0("sls_sales", "sales_amount"),
        _sum0(F.coalesce(F.col("sls_quantity").cast("long"), F.lit(0)) * cost, "_cost_amount"),
    )
    return per.select("prd_id", "product_number", "start_date", "end_date", "cost", "lines", "quantity",
                      "sales_amount",
                      F.when(F.col("cost").isNull(), F.lit(None).cast("long"))
                      .otherwise(F.col("sales_amount") - F.col("_cost_amount")).alias("margin"))


def sales_line_numbers_from(sales: DataFrame) -> DataFrame:
    """Every cleaned line with a dense key 1..N in a fixed column order."""
    cols = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
            "sls_sales", "sls_quantity", "sls_price"]
    order = ["sls_order_dt", "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_ship_dt", "sls_due_dt",
             "sls_sales", "sls_quantity", "sls_price"]
    return dense_key(sales.select(*cols), order, "line_key").select("line_key", *cols)


def market_basket_pairs_from(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with
    support, confidence both ways and lift."""
    from starhouse.operators.basket import basket_rules

    lines = sales.select("sls_ord_num", match_key("sls_prd_key").alias("_item"))
    rules = basket_rules(lines, "sls_ord_num", "_item", min_orders)
    return rules.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("together").alias("orders"), "support", "confidence_a_b", "confidence_b_a", "lift")


# ---------------------------------------------------------------- approximate


def approx_distinct_customers_monthly_from(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month; with the
    default relative standard deviation of 1% the 5% bound is five standard
    deviations away."""
    return sales.where(F.col("sls_order_dt").isNotNull()).groupBy(
        first_of_month("sls_order_dt").alias("order_month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("long").alias("customers_estimate"))


def approx_sales_quantiles_from(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile estimates of line amounts per order year;
    the rank error is at most n / accuracy."""
    lines = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull())
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], accuracy)
    per = lines.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per.select("order_year", "lines", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_top_products_from(raw_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product numbers on at least ``share`` of the lines.  Counts are summed
    with a map-side combine, so the shuffle carries one row per product and
    partition; the counts returned are exact, well inside the allowed error."""
    lines = raw_sales.where(F.col("sls_prd_key").isNotNull())
    per = lines.groupBy(F.col("sls_prd_key").alias("product_key")).agg(
        F.count(F.lit(1)).alias("estimated_lines"))
    n = lines.count()
    return per.where(F.col("estimated_lines") >= F.lit(share * n)).select("product_key", "estimated_lines")


# ---------------------------------------------------------------- jobs


def order_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per order: lines, totals, customer and shipping lead time."""
    return order_summary_from(_sales(spark, folder, as_of))


def order_size_distribution(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many orders have one, two or more lines, and their mean value."""
    return order_size_distribution_from(_sales(spark, folder, as_of))


def late_shipments(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines shipped after their due date."""
    return late_shipments_from(_sales(spark, folder, as_of))


def shipping_delay_stats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shipping lead time and late shipments per order month."""
    return shipping_delay_stats_from(_sales(spark, folder, as_of))


def daily_sales_calendar(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gap-free daily sales across the whole order date range."""
    return daily_sales_calendar_from(_sales(spark, folder, as_of))


def moving_average_sales(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trailing 7- and 28-day mean daily sales."""
    return moving_average_sales_from(_sales(spark, folder, as_of))


def new_customers_per_month(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First-time and returning buyers per month."""
    return new_customers_per_month_from(_sales(spark, folder, as_of))


def customer_cohort_retention(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    return customer_cohort_retention_from(_sales(spark, folder, as_of))


def repeat_purchase_rate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of customers who order again, by year of first order."""
    return repeat_purchase_rate_from(_sales(spark, folder, as_of))


def customer_rfm_scores(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary tiers of each buying customer."""
    return customer_rfm_scores_from(_sales(spark, folder, as_of), as_of)


def lapsed_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers overdue for an order by more than twice their usual gap."""
    return lapsed_customers_from(_sales(spark, folder, as_of), as_of)


def customers_without_orders(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customers that never bought anything."""
    return customers_without_orders_from(silver_table(spark, folder, "crm_cust_info", as_of),
                                         _sales(spark, folder, as_of))


def products_never_sold(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current products whose number is on no sales line."""
    return products_never_sold_from(silver_table(spark, folder, "crm_prd_info", as_of),
                                    _sales(spark, folder, as_of))


def price_outlier_lines(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines priced far from the product's median price."""
    return price_outlier_lines_from(_sales(spark, folder, as_of))


def pareto_products(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ABC classes of product numbers by cumulative sales share."""
    return pareto_products_from(_sales(spark, folder, as_of))


def product_cost_history(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cost changes between consecutive versions of each product."""
    return product_cost_history_from(read_raw(spark, folder, "crm_prd_info"), as_of)


def sales_at_version_cost(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly margin at the cost valid on each order date."""
    return sales_at_version_cost_from(_sales(spark, folder, as_of),
                                      silver_table(spark, folder, "crm_prd_info", as_of))


def product_version_sales(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales per product version valid on each line's order date."""
    return product_version_sales_from(_sales(spark, folder, as_of),
                                      silver_table(spark, folder, "crm_prd_info", as_of))


def sales_line_numbers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A dense 1..N key over all cleaned sales lines."""
    return sales_line_numbers_from(_sales(spark, folder, as_of))


def market_basket_pairs(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift."""
    return market_basket_pairs_from(_sales(spark, folder, as_of))


def approx_distinct_customers_monthly(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return approx_distinct_customers_monthly_from(_sales(spark, folder, as_of))


def approx_sales_quantiles(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line amounts per year."""
    return approx_sales_quantiles_from(_sales(spark, folder, as_of))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product numbers on at least one percent of the raw sales lines."""
    return approx_top_products_from(read_raw(spark, folder, "crm_sales_details"))
