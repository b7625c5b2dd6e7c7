"""Which customers will order again: a logistic model of order history.

The model learns from the half year before the cutoff: what was known of each
customer when it began, and who ordered in it.  It is then applied to what is
known at the cutoff, so later lines influence no probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.silver import clean_sales
from starhouse.sources.shared import shared_dir
from starhouse.sources.tables import read_raw

FEATURES = ["past_orders", "orders_in_half_year", "orders_in_year", "days_since_last", "days_since_first"]


def order_histories(lines: DataFrame, days: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """customer_id and, under each name in ``days``, what is known of the customer on the
    morning of its first day, with ``ordered``: whether a line follows from then to
    before its second day.  NULL for a customer without an earlier line.  ``lines`` has
    customer_id, order_number and order_date, and is read once for all days."""
    day, numbered = F.col("order_date"), F.col("order_number").isNotNull()
    # one row per order first, so that a customer with many lines is spread over tasks
    orders = lines.groupBy("customer_id", "order_number").agg(
        F.min(day).alias("first"),
        *[F.max(F.when(day < F.lit(begin), day)).alias(f"{name}_last") for name, (begin, _) in days.items()],
        *[F.max((day >= F.lit(begin)) & (day < F.lit(end))).alias(f"{name}_ordered") for name, (begin, end) in days.items()])

    def known(name: str, begin: dt.date) -> list[Column]:
        age = F.date_diff(F.lit(begin), f"{name}_last")  # NULL for an order of later lines only
        return [F.count_if(numbered & age.isNotNull()).alias("past_orders"),
                F.count_if(numbered & (age <= 182)).alias("orders_in_half_year"),
                F.count_if(numbered & (age <= 365)).alias("orders_in_year"), F.min(age).alias("days_since_last"),
                F.date_diff(F.lit(begin), F.min("first")).alias("days_since_first"), F.max(f"{name}_ordered").alias("ordered")]

    return orders.groupBy("customer_id").agg(*[
        F.when(F.min("first") < F.lit(begin), F.struct(*known(name, begin))).alias(name) for name, (begin, _) in days.items()])


def predict_buyers(lines: DataFrame, cutoff: dt.date, end: dt.date) -> DataFrame:
    """customer_id, past_orders, purchase_probability and ordered for each customer
    with a line before ``cutoff``; the chance is that of a line from ``cutoff`` to before
    ``end``.  With no earlier history to learn from it is 0.5 for all."""
    shared_dir(lines.sparkSession)
    begin = cutoff - (end - cutoff)
    histories = order_histories(lines, {"before": (begin, cutoff), "now": (cutoff, end)}).checkpoint()
    scale = {f"_{f}": F.log1p(f) for f in FEATURES}
    known = VectorAssembler(inputCols=list(scale), outputCol="features").transform(
        histories.where(F.col("before").isNotNull()).select("before.*").withColumns(scale)).select(
        "features", F.col("ordered").cast("double").alias("label"))
    chance = F.lit(0.5)
    if not known.isEmpty():
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(known)
        # as an expression, so that the rows returned do not depend on the fitted object
        margin = sum((F.lit(float(weight)) * value for weight, value in zip(model.coefficients, scale.values())),
                     F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-margin))
    return histories.where(F.col("now").isNotNull()).select("customer_id", "now.*").select(
        "customer_id", "past_orders", chance.alias("purchase_probability"), "ordered")


def next_half_year_buyers(spark: SparkSession, folder: str, cutoff: str = "2025-07-01", end: str = "2026-01-01") -> DataFrame:
    """For every customer with an order before ``cutoff``, the chance of another one
    before ``end``."""
    lines = clean_sales(read_raw(spark, folder, "crm_sales_details")).select(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date")).dropna(subset=["customer_id", "order_date"])
    return predict_buyers(lines, dt.date.fromisoformat(cutoff), dt.date.fromisoformat(end))
