"""Incremental loads of landed extract files into stored silver tables.

Parquet has no MERGE, so a stored table is a list of folders that are each
written once.  A batch writes new folders and then appends one row to the commit
log.  That row names every folder that counts from then on: the data, the
rejected lines and the lists of applied files.  A run that stops before it has
changed nothing, and the next run does the whole batch again.

* Cleaned sales lines are appended, one folder per batch.
* Cleaned customers are merged on read: an upsert adds a folder and rewrites no
  stored row; reading keeps the latest record per id.
* Product history (raw rows) and the silver versions derived from it are split
  by a hash bucket of the raw product key.  Landed versions are appended to the
  history, and only the silver buckets that they touch are derived again.

A delivery is applied once, also when it comes again as ``X_resent.csv`` before
or after ``X.csv``.  The raw extract is the first batch of a store; later changes
arrive as landed files, and a new raw extract needs a new store.

Several jobs may load into one table at the same time.  Each commit follows a certain
version, and only one can follow it.  A job whose commit comes second deletes what it
wrote, reads the new state and loads what is still missing.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starhouse import DEFAULT_AS_OF
from starhouse.operators import broadcast_if_bounded, latest_per_key
from starhouse.plans.loads import warehouse_for
from starhouse.plans.silver import clean_customers, clean_products, clean_sales
from starhouse.sources.landing import SOURCES, accepted_rows, parse_lines, rejected_rows
from starhouse.sources.shared import delete_own, move_to_new, scratch_path, shared_dir
from starhouse.sources.tables import RAW_SCHEMAS, read_raw

RAW_EXTRACT = "(raw extract)"
COMMIT_SCHEMA = ("name string, version long, folders map<string,array<string>>, buckets int, "
                 "committed_at timestamp_ntz")
DEFAULT_BUCKETS = 64

SALES, CUSTOMERS, PRODUCTS = "crm_sales_details", "crm_cust_info", "crm_prd_info"
SILVER_SCHEMAS = {
    SALES: "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
           "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz",
    CUSTOMERS: "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
               "cst_material_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz",
    PRODUCTS: "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
              "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz",
}


@dataclass(frozen=True)
class State:
    """What the last commit of a table says: its folders by purpose (``data``,
    ``history``, ``rejected``, ``applied``) and its number of hash buckets."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    buckets: int | None = None


class CommitConflict(Exception):
    """Another job committed to the table since its state was read."""


class IncrementalStore:
    """Stored tables under ``root``, each with a log of one folder per commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        shared_dir(spark)
        self._uncommitted: dict[int, list[str]] = {}  # folders written by each thread

    def state(self, name: str) -> State:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits/{name}/*")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return State()  # nothing was committed yet
        last = log.orderBy(F.desc("version")).first()
        return State(last.version, last.folders, last.buckets) if last else State()

    def commit(self, name: str, held: State, folders: dict[str, list[str]], buckets: int | None = None) -> State:
        """Make ``folders`` the content of ``name``; purposes not given stay as
        in ``held``.  Raises :class:`CommitConflict` if ``held`` is no longer the
        last state."""
        new = State(held.version + 1, held.folders | folders, buckets or held.buckets)
        row = self.spark.createDataFrame([(name, new.version, new.folders, new.buckets, dt.datetime.now())], COMMIT_SCHEMA)
        staged = f"{self.root}/_staged/{uuid.uuid4().hex}"
        row.coalesce(1).write.parquet(staged)
        if not move_to_new(self.spark, staged, f"{self.root}/_commits/{name}/{new.version:012d}"):
            delete_own(self.spark, [staged])
            raise CommitConflict(f"{name} has a version {new.version} by another job")
        self._uncommitted.pop(threading.get_ident(), None)
        return new

    def load(self, name: str, attempt: Callable[[State], object]) -> None:
        """Run ``attempt``, which takes the table's state and commits to it, again
        as long as other jobs come first.  Each repetition means that another job's
        load is complete, so the jobs do not hold each other up."""
        while True:
            try:
                attempt(self.state(name))
                return
            except CommitConflict:
                delete_own(self.spark, self._uncommitted.pop(threading.get_ident(), []))

    def _new_folder(self, purpose: str) -> str:
        path = f"{self.root}/{purpose}/{uuid.uuid4().hex}"
        self._uncommitted.setdefault(threading.get_ident(), []).append(path)
        return path

    def write(self, purpose: str, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder, which counts once it is committed."""
        path = self._new_folder(purpose)
        df.write.parquet(path)
        return [path]

    def write_buckets(self, purpose: str, df: DataFrame) -> list[str]:
        """As :meth:`write`, with one folder per value of ``_bucket``."""
        path = self._new_folder(purpose)
        df.write.partitionBy("_bucket").parquet(path)
        made = self.spark.read.schema(df.schema).parquet(path).select("_bucket").distinct().collect()
        return [f"{path}/_bucket={b}" for b, in made]

    def read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def table(self, name: str) -> DataFrame:
        """The silver columns of all committed data of ``name``."""
        return self.read(self.state(name).folders.get("data", []), SILVER_SCHEMAS[name])


def store_for(spark: SparkSession, folder: str) -> IncrementalStore:
    return IncrementalStore(spark, f"{warehouse_for(spark, folder).root}/incremental-versions")


def _delivery(path: str) -> Column:
    """What a file delivers: its path without the mark of a resent copy."""
    return F.regexp_replace(path, r"_resent\.csv$", ".csv").alias("delivery")


def _landed(store: IncrementalStore, name: str, held: State, lines: DataFrame
            ) -> tuple[DataFrame, dict[str, list[str]]] | None:
    """The parsed lines of deliveries not yet applied to ``name``, with the
    folders of rejected lines and applied files that their commit names; None
    if there is nothing new."""
    source = SOURCES[name]
    own = lines.where(F.col("file_path").startswith(source.prefix))
    # of a file and its resent copy, the original has the shorter name
    files = own.groupBy(_delivery("file_path")).agg(F.min_by("file_path", F.length("file_path")).alias("file_path"))
    applied = store.read(held.folders.get("applied", []), "delivery string, file_path string")
    new = files.join(applied.select("delivery"), "delivery", "left_anti").checkpoint()
    if new.isEmpty():
        return None
    parsed = parse_lines(own.join(broadcast_if_bounded(new.select("file_path")), "file_path", "left_semi"), source)
    added = {"rejected": store.write(f"{name}-rejected", rejected_rows(parsed, source)),
             "applied": store.write(f"{name}-applied", new)}
    return parsed, {purpose: held.folders.get(purpose, []) + paths for purpose, paths in added.items()}


# ---------------------------------------------------------------- sales


def append_landed_sales_into(store: IncrementalStore, raw_sales: DataFrame, lines: DataFrame,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append the cleaned lines of every sales file not yet applied; the raw
    extract is the first batch.  Returns the stored table."""

    def attempt(held: State) -> None:
        if not held.version:
            first = raw_sales.withColumn("source_file", F.lit(RAW_EXTRACT))
            held = store.commit(SALES, held, {"data": store.write(SALES, clean_sales(first, as_of, ("source_file",)))})
        if landed := _landed(store, SALES, held, lines):
            parsed, folders = landed
            rows = accepted_rows(parsed, SOURCES[SALES]).withColumnRenamed("file_path", "source_file")
            data = store.write(SALES, clean_sales(rows, as_of, ("source_file",)))
            store.commit(SALES, held, folders | {"data": held.folders["data"] + data})

    store.load(SALES, attempt)
    return store.table(SALES)


def sales_lines_per_file(store: IncrementalStore, lines: DataFrame) -> DataFrame:
    """How many stored sales lines came from each landed sales file, 0 for a file
    that brought none, and under NULL how many came from the raw extract."""
    stored = store.read(store.state(SALES).folders.get("data", []), f"{SILVER_SCHEMAS[SALES]}, source_file string")
    found = stored.select(F.nullif("source_file", F.lit(RAW_EXTRACT)).alias("file_path"), F.lit(1).alias("n"))
    files = lines.where(F.col("file_path").startswith(SOURCES[SALES].prefix)).select("file_path")
    named = files.unionByName(store.spark.range(1).select(F.lit(None).cast("string").alias("file_path")))
    return found.unionByName(named.withColumn("n", F.lit(0))).groupBy("file_path").agg(F.sum("n").alias("lines"))


# ---------------------------------------------------------------- customers


def upsert_customers_into(store: IncrementalStore, raw_customers: DataFrame, lines: DataFrame,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merge landed customer records into the stored silver customers by
    ``cst_id``: per id the record with the latest create date wins.

    Every batch adds its cleaned records, one per id, and rewrites nothing.
    :func:`compact_customers` folds the batches together when they grow.
    """

    def attempt(held: State) -> None:
        if not held.version:
            held = store.commit(CUSTOMERS, held, {"data": store.write(CUSTOMERS, clean_customers(raw_customers, as_of))})
        if landed := _landed(store, CUSTOMERS, held, lines):
            parsed, folders = landed
            rows = accepted_rows(parsed, SOURCES[CUSTOMERS], with_position=False)
            data = store.write(CUSTOMERS, clean_customers(rows, as_of))
            store.commit(CUSTOMERS, held, folders | {"data": held.folders["data"] + data})

    store.load(CUSTOMERS, attempt)
    return current_customers(store)


def current_customers(store: IncrementalStore, held: State | None = None) -> DataFrame:
    """The latest record per customer over all batches (of the state ``held``, if
    given)."""
    held = held or store.state(CUSTOMERS)
    batches = store.read(held.folders.get("data", []), SILVER_SCHEMAS[CUSTOMERS])
    return latest_per_key(batches, ["cst_id"], ["cst_create_date"])


def compact_customers(store: IncrementalStore) -> int:
    """Fold all batches into one folder with one record per id, and return its
    rows.  The old folders stay, so tables read before remain valid."""
    store.load(CUSTOMERS, lambda held: store.commit(
        CUSTOMERS, held, {"data": store.write(CUSTOMERS, current_customers(store, held))}))
    return store.table(CUSTOMERS).count()


# ---------------------------------------------------------------- products


def merge_product_versions_into(store: IncrementalStore, raw_products: DataFrame, lines: DataFrame,
                                as_of: str = DEFAULT_AS_OF, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add landed product versions to the stored history (a landed row equal
    to one already present is added once) and derive the silver versions of
    the buckets they touch again.  ``buckets`` counts for a new store only."""
    store.load(PRODUCTS, lambda held: _merge_products(store, held, raw_products, lines, as_of, held.buckets or buckets))
    return store.table(PRODUCTS)


def _merge_products(store: IncrementalStore, held: State, raw_products: DataFrame, lines: DataFrame, as_of: str,
                    buckets: int) -> None:
    raw_schema = RAW_SCHEMAS[PRODUCTS]

    def bucketed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bucket", F.pmod(F.xxhash64("prd_key"), F.lit(buckets)).cast("int"))

    def derived(history: DataFrame) -> list[str]:
        return store.write_buckets(PRODUCTS, clean_products(bucketed(history), as_of, ("_bucket",)))

    columns = [c.split(" ")[0] for c in raw_schema.split(", ")]
    if not held.version:
        history = raw_products.select(*columns)
        held = store.commit(PRODUCTS, held, {"history": store.write_buckets("product_history", bucketed(history)),
                                             "data": derived(history)}, buckets)
    if landed := _landed(store, PRODUCTS, held, lines):
        parsed, folders = landed
        rows = bucketed(accepted_rows(parsed, SOURCES[PRODUCTS], with_position=False).distinct()).checkpoint()
        touched = {f"_bucket={b}" for b, in rows.select("_bucket").distinct().collect()}  # at most `buckets` numbers
        in_touched = lambda path: path.rsplit("/", 1)[1] in touched
        past = [path for path in held.folders["history"] if in_touched(path)]
        fresh = rows.select(*columns).subtract(store.read(past, raw_schema))
        added = store.write_buckets("product_history", bucketed(fresh))
        data = derived(store.read(past + added, raw_schema))
        store.commit(PRODUCTS, held, folders | {
            "history": held.folders["history"] + added,
            "data": [path for path in held.folders["data"] if not in_touched(path)] + data})


# ---------------------------------------------------------------- jobs


def append_landed_sales(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned sales of the raw extract plus every landed sales file, each
    applied once."""
    return append_landed_sales_into(store_for(spark, folder), read_raw(spark, folder, SALES),
                                    read_raw(spark, folder, "landing_lines"), as_of)


def upsert_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customers with landed customer records merged in."""
    return upsert_customers_into(store_for(spark, folder), read_raw(spark, folder, CUSTOMERS),
                                 read_raw(spark, folder, "landing_lines"), as_of)


def merge_product_versions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product history with landed versions added and validity derived again."""
    return merge_product_versions_into(store_for(spark, folder), read_raw(spark, folder, PRODUCTS),
                                       read_raw(spark, folder, "landing_lines"), as_of)


def concurrent_sales_loads(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, jobs: int = 2) -> DataFrame:
    """Load all landed sales files into a new store by several jobs at once, and count
    the stored lines of each file: each is there once, whichever job was faster."""
    store = IncrementalStore(spark, scratch_path(spark, "concurrent-loads"))
    raw, lines = read_raw(spark, folder, SALES), read_raw(spark, folder, "landing_lines")
    append_landed_sales_into(store, raw, lines.limit(0), as_of)
    with ThreadPoolExecutor(max_workers=jobs) as pool:
        # each job has a store object of its own, as in separate applications
        list(pool.map(lambda _: append_landed_sales_into(IncrementalStore(spark, store.root), raw, lines, as_of), range(jobs)))
    return sales_lines_per_file(store, lines)
