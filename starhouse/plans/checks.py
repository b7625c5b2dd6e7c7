"""Data-quality checks and profiles of the warehouse.

Each check returns the offending rows (or, for profiles, the values to read),
so an empty result means the rule holds.  The ten checks of a refresh are
listed in :data:`REFRESH_CHECKS`; the others catch defects those ten cannot
see, such as dimension rows multiplied by repeated natural keys.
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
    first_of_month,
    map_codes,
    map_country,
    map_erp_gender,
    match_key,
    parse_iso_date,
    visible_length,
)
from starhouse.operators import (
    broadcast_if_bounded,
    current_versions,
    distinct_values,
    drop_exact_duplicates,
    exact_duplicates,
    key_repeats,
    leading_space_rows,
    rule_counts,
    skew_safe_left_join,
)
from starhouse.plans import gold
from starhouse.plans.silver import silver_table, undated_products
from starhouse.sources.tables import RAW_SCHEMAS, read_raw

# ---------------------------------------------------------------- over silver


def product_id_repeats(products: DataFrame) -> DataFrame:
    """Product version ids that repeat, and the group of NULL ids."""
    return key_repeats(products, ["prd_id"], flag_null_keys=True)


def negative_or_missing_cost(products: DataFrame) -> DataFrame:
    return products.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def sales_out_of_order(sales: DataFrame) -> DataFrame:
    """Lines ordered after they were shipped or due; NULL dates flag nothing."""
    cond = (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))
    return sales.where(cond)


def implausible_birthdates(demographics: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct birthdates sorting before 1920-01-01 as text, or readable and
    later than ``as_of``."""
    b = F.col("cst_bdate")
    cond = b.isNotNull() & ((b < F.lit("1920-01-01")) | (parse_iso_date(b) > as_of_date(as_of)))
    return distinct_values(demographics.where(cond), ["cst_bdate"])


def sales_equation_breaks(sales: DataFrame) -> DataFrame:
    """Lines where amount, quantity and price still do not agree."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    cond = s.isNull() | q.isNull() | p.isNull() | (s != q * p)
    return sales.where(cond).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price"
    )


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products whose category id matches no category row."""
    cats = broadcast_if_bounded(
        categories.select(match_key("px_id").alias("_px_key")).where(F.col("_px_key").isNotNull()).distinct()
    )
    current = current_versions(products, "prd_end_dt")
    return current.join(cats, match_key("cat_id") == F.col("_px_key"), "left_anti").select(
        "prd_id", "prd_key", "cat_id"
    )


def flag_unknown_keys(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with two flags: ``_unknown_customer`` (no silver customer
    has the id) and ``_unknown_product`` (no current silver product has the
    number, ignoring case and trailing spaces).  The known key sets are
    distinct, so the joins never multiply lines."""
    known_c = customers.select(F.col("cst_id").alias("_known_cust")).where(
        F.col("_known_cust").isNotNull()).distinct()
    known_p = (
        current_versions(products, "prd_end_dt")
        .select(match_key("prd_key").alias("_known_prd"))
        .where(F.col("_known_prd").isNotNull())
        .distinct()
    )
    lines = sales.withColumn("_line_prd", match_key("sls_prd_key"))
    lines = skew_safe_left_join(lines, known_c, "sls_cust_id", "_known_cust")
    lines = skew_safe_left_join(lines, known_p, "_line_prd", "_known_prd")
    return lines.withColumns({
        "_unknown_customer": F.col("_known_cust").isNull(),
        "_unknown_product": F.col("_known_prd").isNull(),
    }).drop("_known_cust", "_known_prd", "_line_prd")


def sales_rules(unknown_keys: bool = True) -> dict:
    """Row-level rules of a cleaned sales line, as conditions."""
    o, s = F.col("sls_order_dt"), F.col("sls_ship_dt")
    d, q, p, a = F.col("sls_due_dt"), F.col("sls_quantity"), F.col("sls_price"), F.col("sls_sales")
    rules = {
        "order_date_missing": o.isNull(),
        "ship_before_order": s < o,
        "due_before_order": d < o,
        "amount_mismatch": a.isNull() | q.isNull() | p.isNull() | (a != q * p),
        "quantity_not_positive": q.isNull() | (q <= 0),
    }
    if unknown_keys:
        rules["unknown_customer"] = F.col("_unknown_customer")
        rules["unknown_product"] = F.col("_unknown_product")
    rules["all_lines"] = F.lit(True)
    return rules


def quality_summary_from(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Violations per rule, counted in one pass over the flagged lines."""
    return rule_counts(flag_unknown_keys(sales, customers, products), sales_rules())


def orphan_sales_by_month_from(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    flagged = flag_unknown_keys(sales, customers, products)
    return flagged.groupBy(first_of_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_unknown_customer")).alias("unknown_customer"),
        F.count_if(F.col("_unknown_product")).alias("unknown_product"),
    )


def customer_source_match_from(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How CRM customers line up with the ERP tables, as eight counts."""
    demo = demographics.groupBy(match_key("cst_cid").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    loc = locations.groupBy(match_key("loc_cid").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    cust = customers.select(match_key("cst_key").alias("_ck"))
    per_customer = (
        skew_safe_left_join(cust, demo.withColumnRenamed("_k", "_dk").withColumnRenamed("_n", "_nd"), "_ck", "_dk")
    )
    per_customer = skew_safe_left_join(
        per_customer, loc.withColumnRenamed("_k", "_lk").withColumnRenamed("_n", "_nl"), "_ck", "_lk"
    ).select(F.coalesce("_nd", F.lit(0)).alias("nd"), F.coalesce("_nl", F.lit(0)).alias("nl"))
    keys = cust.where(F.col("_ck").isNotNull()).distinct()

    def unmatched(counts: DataFrame, metric: str) -> DataFrame:
        return counts.join(keys, F.col("_k") == F.col("_ck"), "left_anti").agg(
            F.lit(metric).alias("metric"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("value"))

    per_customer_names = ["crm_customers", "with_demographics", "with_location", "with_both",
                          "demographics_multi", "locations_multi"]
    counts = per_customer.agg(
        F.count(F.lit(1)).alias("crm_customers"),
        F.count_if(F.col("nd") >= 1).alias("with_demographics"),
        F.count_if(F.col("nl") >= 1).alias("with_location"),
        F.count_if((F.col("nd") >= 1) & (F.col("nl") >= 1)).alias("with_both"),
        F.count_if(F.col("nd") >= 2).alias("demographics_multi"),
        F.count_if(F.col("nl") >= 2).alias("locations_multi"),
    )
    pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in per_customer_names)
    stacked = counts.selectExpr(f"stack({len(per_customer_names)}, {pairs}) AS (metric, value)")
    return stacked.unionByName(unmatched(demo, "demographics_unmatched")).unionByName(
        unmatched(loc, "locations_unmatched"))


# ---------------------------------------------------------------- over raw


def raw_due_date_defects(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates at most 0, not 8 characters, or outside 19990101 to
    20500101; 0 shown as NULL, NULL not flagged."""
    d = F.col("sls_due_dt")
    cond = (d <= 0) | (visible_length(d) != 8) | (d > 20500101) | (d < 19990101)
    return raw_sales.where(cond).select(F.nullif(d, F.lit(0)).alias("sls_due_dt"))


CODED_COLUMNS = (
    ("crm_cust_info", "cst_material_status", lambda c: map_codes(c, MARITAL_STATUS)),
    ("crm_cust_info", "cst_gndr", lambda c: map_codes(c, CRM_GENDER)),
    ("crm_prd_info", "prd_line", lambda c: map_codes(c, PRODUCT_LINE)),
    ("erp_cust_az12", "cst_gen", map_erp_gender),
    ("erp_loc_a101", "loc_cntry", map_country),
    ("erp_px_cat_g1v2", "px_maintenance", lambda c: c),
)


def profile_code_values_from(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw spelling of each coded column, its row count and the standard
    value silver maps it to.  Values are counted before mapping, so the
    mapping runs once per distinct spelling."""
    parts = []
    for table, column, standard in CODED_COLUMNS:
        counts = raw[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows",
            standard(F.col("raw_value")).alias("standard"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_nulls_from(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and blank strings of every column of every raw table; one
    aggregation pass per table."""
    parts = []
    for table, df in raw.items():
        types = dict(df.dtypes)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            blank = F.count_if(F.trim(F.col(c)) == F.lit("")) if types[c] == "string" else F.lit(0)
            aggs.append(blank.cast("long").alias(f"_b{i}"))
        wide = df.agg(*aggs)
        pairs = ", ".join(f"'{c}', _n{i}, _b{i}" for i, c in enumerate(df.columns))
        parts.append(wide.selectExpr(
            f"'{table}' AS table_name", "_rows AS row_count",
            f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count, blank_count)",
        ).select("table_name", "column_name", "row_count", "null_count", "blank_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def check_product_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product version ids that repeat or are missing."""
    return product_id_repeats(undated_products(read_raw(spark, folder, "crm_prd_info")))


def check_category_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category rows whose id, subcategory or flag starts with a space."""
    raw = read_raw(spark, folder, "erp_px_cat_g1v2")
    return leading_space_rows(raw, ["px_id", "px_subcat", "px_maintenance"]).select(
        "px_id", "px_subcat", "px_maintenance")


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product versions with a negative or missing cost."""
    return negative_or_missing_cost(undated_products(read_raw(spark, folder, "crm_prd_info")))


def profile_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct spellings of the raw maintenance flag."""
    return distinct_values(read_raw(spark, folder, "erp_px_cat_g1v2"), ["px_maintenance"])


def check_sales_date_order(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned sales lines ordered after they were shipped or due."""
    return sales_out_of_order(silver_table(spark, folder, "crm_sales_details", as_of))


def check_birthdate_range(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct silver birthdates that are implausibly old or in the future."""
    return implausible_birthdates(silver_table(spark, folder, "erp_cust_az12", as_of), as_of)


def check_raw_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw due dates that are zero, malformed or outside 1999 to 2050."""
    return raw_due_date_defects(read_raw(spark, folder, "crm_sales_details"))


def check_customer_key_unique(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Surrogate customer keys held by more than one dimension row."""
    return key_repeats(gold.dim_customers(spark, folder, as_of), ["customer_key"])


def check_product_key_unique(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Surrogate product keys held by more than one dimension row."""
    return key_repeats(gold.dim_products(spark, folder, as_of), ["product_key"])


def referential_breaks(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_key").isNull() | F.col("product_key").isNull())


def check_referential_integrity(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows with no known customer or no known product, each once."""
    return referential_breaks(gold.build_star(spark, folder, as_of).fact_sales)


def check_customer_id_repeats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer ids multiplied in the customer dimension by the ERP joins."""
    return key_repeats(gold.dim_customers(spark, folder, as_of), ["customer_id"])


def check_product_number_repeats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product numbers held by more than one current product row."""
    dim = gold.dim_products(spark, folder, as_of)
    return key_repeats(dim, [match_key("product_number").alias("product_number")])


def check_products_without_category(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current products whose category id matches no category row."""
    return products_without_category(
        silver_table(spark, folder, "crm_prd_info", as_of), read_raw(spark, folder, "erp_px_cat_g1v2"))


def check_sales_equation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned lines whose amount is still not quantity times price."""
    return sales_equation_breaks(silver_table(spark, folder, "crm_sales_details", as_of))


def quality_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every row-level rule violation of the cleaned sales lines, counted."""
    return quality_summary_from(
        silver_table(spark, folder, "crm_sales_details", as_of),
        silver_table(spark, folder, "crm_cust_info", as_of),
        silver_table(spark, folder, "crm_prd_info", as_of),
    )


def orphan_sales_by_month(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per order month, lines with no known customer or product."""
    return orphan_sales_by_month_from(
        silver_table(spark, folder, "crm_sales_details", as_of),
        silver_table(spark, folder, "crm_cust_info", as_of),
        silver_table(spark, folder, "crm_prd_info", as_of),
    )


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines delivered more than once, with how often."""
    return exact_duplicates(read_raw(spark, folder, "crm_sales_details"), "occurrences")


def dedupe_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales extract without exact repeats."""
    return drop_exact_duplicates(read_raw(spark, folder, "crm_sales_details"))


def customer_source_match(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How well CRM customers line up with the two ERP tables."""
    return customer_source_match_from(
        silver_table(spark, folder, "crm_cust_info", as_of),
        silver_table(spark, folder, "erp_cust_az12", as_of),
        silver_table(spark, folder, "erp_loc_a101", as_of),
    )


def profile_code_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings of the coded columns with counts and standard values."""
    return profile_code_values_from({t: read_raw(spark, folder, t) for t in RAW_SCHEMAS})


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and blank values in every column of the six raw tables."""
    return profile_nulls_from({t: read_raw(spark, folder, t) for t in RAW_SCHEMAS})
