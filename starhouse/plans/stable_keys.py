"""Surrogate keys that stay the same from load to load.

The dimensions of :mod:`starhouse.plans.gold` are numbered anew in every build, so a
fact refers to the dimension rows of its own build only.  Here the keys are stored.
A load adds the members that it sees for the first time, numbered on from the highest
key.  A member that is missing from a later load keeps its key, and no key is given
to another member, so stored facts, exports and reports stay valid.

Keys are assigned by commits to an :class:`IncrementalStore`: of two loads at the same
time, the second numbers its members again after those of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import match_key
from starhouse.operators import current_versions, dense_key
from starhouse.plans import gold
from starhouse.plans.incremental import CUSTOMERS, PRODUCTS, SALES, IncrementalStore, State
from starhouse.plans.silver import clean_customers, clean_products, clean_sales
from starhouse.sources.landing import ingest
from starhouse.sources.shared import scratch_path
from starhouse.sources.tables import read_raw

KEYS = "member string, surrogate_key bigint, first_load int"
FACT = ("order_number string, customer_key bigint, product_key bigint, order_date date, shipping_date date, "
        "due_date date, sales_amount int, quantity int, price int")


def customer_members(customers: DataFrame) -> DataFrame:
    """The customers of a silver table, in the order of their ids."""
    ids = customers.where(F.col("cst_id").isNotNull()).select("cst_id").distinct()
    return ids.select(F.col("cst_id").cast("string").alias("member"), F.struct("cst_id").alias("place"))


def product_members(products: DataFrame) -> DataFrame:
    """The product numbers of a silver table, in the order in which their current
    versions started; an unknown start comes first."""
    start = F.col("prd_start_dt")
    numbers = current_versions(products, "prd_end_dt").groupBy(match_key("prd_key").alias("member")).agg(
        F.when(F.count_if(start.isNull()) == 0, F.min(start)).alias("start")).where(F.col("member").isNotNull())
    return numbers.select("member", F.struct("start", "member").alias("place"))


def stored_keys(store: IncrementalStore, dimension: str, held: State | None = None) -> DataFrame:
    """member, surrogate_key and first_load of every member seen so far."""
    held = held or store.state(f"keys-{dimension}")
    return store.read(held.folders.get("data", []), KEYS)


def assign_keys(store: IncrementalStore, dimension: str, members: DataFrame, load: int) -> DataFrame:
    """Give the ``members`` (member, place) that have no key yet the next ones, in
    ascending order of ``place``, and return all keys.  ``load`` is the number that
    new members are marked with.  The same load again changes nothing."""
    def attempt(held: State) -> None:
        known = stored_keys(store, dimension, held)
        new = members.join(known, "member", "left_anti")
        last = known.agg(F.coalesce(F.max("surrogate_key"), F.lit(0))).first()[0]
        numbered = dense_key(new, ["place"], "n")
        if not numbered.isEmpty():
            rows = numbered.select("member", (F.col("n") + F.lit(last)).cast("long").alias("surrogate_key"),
                                   F.lit(load).alias("first_load"))
            store.commit(f"keys-{dimension}", held, {"data": [*held.folders.get("data", []), *store.write("keys", rows)]})

    store.load(f"keys-{dimension}", attempt)
    return stored_keys(store, dimension)


def store_keyed_sales(store: IncrementalStore, sales: DataFrame) -> DataFrame:
    """Replace the stored sales fact by the silver ``sales`` with the stored keys, and
    return it.  Every line appears once, as a member has one key."""
    customers = stored_keys(store, "customer").select(
        F.col("member").cast("long").alias("customer_id"), F.col("surrogate_key").alias("customer_key"))
    products = stored_keys(store, "product").select(
        F.col("member").alias("product_number"), F.col("surrogate_key").alias("product_key"))
    fact = gold.fact_sales_from(sales, customers, products)
    store.load("fact_sales", lambda held: store.commit("fact_sales", held, {"data": store.write("fact_sales", fact)}))
    return keyed_sales(store)


def keyed_sales(store: IncrementalStore) -> DataFrame:
    """The stored sales fact."""
    return store.read(store.state("fact_sales").folders.get("data", []), FACT)


def load_with_stable_keys(store: IncrementalStore, raw_customers: DataFrame, raw_products: DataFrame,
                          raw_sales: DataFrame, load: int, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One load: keys for new customers and products, then the sales fact with them.
    Returns dimension, member, surrogate_key and first_load.  A load that stopped is
    run again; keys that it stored already stay."""
    keys = {"customer": assign_keys(store, "customer", customer_members(clean_customers(raw_customers, as_of)), load),
            "product": assign_keys(store, "product", product_members(clean_products(raw_products, as_of)), load)}
    store_keyed_sales(store, clean_sales(raw_sales, as_of))
    both = [rows.select(F.lit(name).alias("dimension"), *rows.columns) for name, rows in keys.items()]
    return both[0].unionByName(both[1])


def stable_dimension_keys(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The keys of all customers and products after a load of the raw tables and a
    second one that also has the landed rows."""
    store = IncrementalStore(spark, scratch_path(spark, "stable-keys"))
    lines, sales = read_raw(spark, folder, "landing_lines"), read_raw(spark, folder, SALES)
    first = {name: read_raw(spark, folder, name) for name in (CUSTOMERS, PRODUCTS)}
    second = {name: raw.unionByName(ingest(lines, name).select(*raw.columns)) for name, raw in first.items()}
    load_with_stable_keys(store, first[CUSTOMERS], first[PRODUCTS], sales, 1, as_of)
    return load_with_stable_keys(store, second[CUSTOMERS], second[PRODUCTS], sales, 2, as_of)
