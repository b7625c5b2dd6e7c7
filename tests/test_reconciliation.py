"""Reconciliation reports against reference SQL, and the model of returning
customers against plain order counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.plans import buyers
from tests.conftest import data_dir


def share_of_ordered_pairs(rows, score):
    """How often one who ordered scores above one who did not; ties count half."""
    yes, no = ([score(r) for r in rows if r.ordered == o] for o in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_returning_customers(spark):
    folder = data_dir("sf0.01")
    rows = buyers.next_half_year_buyers(spark, folder).collect()
    assert len(rows) > 1000 and len({r.customer_id for r in rows}) == len(rows)
    assert all(0 <= r.purchase_probability <= 1 for r in rows)
    assert share_of_ordered_pairs(rows, lambda r: r.purchase_probability) > share_of_ordered_pairs(
        rows, lambda r: r.past_orders) - 0.02


def test_later_lines_change_no_probability(spark):
    day = dt.date
    lines = spark.createDataFrame(
        [(c, f"S{c}-{i}", day(2024, 1, 1) + dt.timedelta(days=37 * i * (1 + c % 3))) for c in range(60) for i in range(14 if c % 4 else 4)]
        + [(99, None, day(2025, 3, 1))], "customer_id long, order_number string, order_date date")
    cutoff, end = day(2025, 7, 1), day(2026, 1, 1)
    chances = lambda rows: {r.customer_id: r.purchase_probability for r in buyers.predict_buyers(rows, cutoff, end).collect()}
    got = chances(lines)
    assert got.keys() == {*range(60), 99} and got[4] < 0.5 < got[3]
    assert got == pytest.approx(chances(lines.where(F.col("order_date") < F.lit(cutoff))))
    new = buyers.predict_buyers(lines.where("customer_id = 99"), cutoff, end).collect()
    assert [tuple(r) for r in new] == [(99, 0, 0.5, False)]


def test_predictions_do_not_carry_the_fitted_model(spark):
    lines = spark.createDataFrame([(c, f"S{c}-{i}", dt.date(2024, 1, 1) + dt.timedelta(days=60 * i)) for c in range(9) for i in range(c + 1)],
                                  "customer_id long, order_number string, order_date date")
    rows = buyers.predict_buyers(lines, dt.date(2025, 1, 1), dt.date(2025, 7, 1))
    assert rows.count() == 9 and "UDF" not in rows._jdf.queryExecution().toString()


def test_predictions_read_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=30 * i) for i in range(20)]

    def line(number):
        read.add(1)
        return number % 7, f"S{number}", days[number % len(days)]

    lines = spark.createDataFrame(spark.sparkContext.range(100).map(line), "customer_id long, order_number string, order_date date")
    assert len(buyers.predict_buyers(lines, dt.date(2025, 1, 1), dt.date(2025, 7, 1)).collect()) == 7
    assert read.value == 100
