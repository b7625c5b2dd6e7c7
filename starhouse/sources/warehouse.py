"""A versioned table store for the warehouse layers.

Every write of a table goes to a new version folder
``<root>/<layer>/<name>/<version>``; only after the write job has committed is
a row appended to the commit log ``<root>/_commits``.  A table's current
content is its last committed version.  A version may also take over the folders
of an earlier one and add its own, so appending rewrites nothing.  One commit can
cover several tables, which then change together.  So:

* readers never see a half-written table: an interrupted write leaves a
  version folder that no commit row names;
* a failed write keeps the previous content current;
* a rerun simply commits another version (idempotent for equal inputs);
* a new session finds every table again through :meth:`Warehouse.attach`,
  which re-registers ``<layer>.<name>`` in the session catalog.

The audit log ``<root>/_audit`` receives one row per step and attempt
(started, ok or failed, rows, seconds, error), also by appending.  Both logs
are small Parquet tables written with Spark, so the store works on any file
system Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starhouse.sources.shared import delete_own

COMMIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

REMOVED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("removed_at", T.TimestampNTZType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class Commit:
    layer: str
    name: str
    version: str
    paths: tuple[str, ...]
    rows: int
    schema_json: str
    run_id: str

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))


#: A version that would have more folders than this is written anew as one.
MOST_FOLDERS = 50


def _commit(row) -> Commit:
    return Commit(row.layer, row.name, row.version, tuple(row.paths), row.rows, row.schema_json, row.run_id)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned tables under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[tuple[str, str], Commit] | None = None
        self._made: set[str] = set()  # version folders written by this object
        # Appends to one log folder must not overlap: each Spark write job
        # cleans up the folder's temporary area when it commits.
        self._log_lock = threading.Lock()

    # ------------------------------------------------------------ logs

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def _append(self, path: str, schema: T.StructType, rows: list[tuple]) -> None:
        with self._log_lock:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def _read_log(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # nothing was logged yet

    def audit(self, run_id: str, layer: str, name: str, status: str, rows: int | None = None,
              seconds: float | None = None, error: str | None = None) -> None:
        """Append one audit row."""
        self._append(self.audit_path, AUDIT_SCHEMA,
                     [(run_id, layer, name, status, rows, seconds, error, dt.datetime.now())])

    def audit_many(self, run_id: str, rows: list[tuple[str, str, str, int | None, float | None, str | None]]
                   ) -> None:
        """Append several (layer, name, status, rows, seconds, error) rows at once."""
        now = dt.datetime.now()
        self._append(self.audit_path, AUDIT_SCHEMA, [(run_id, *r, now) for r in rows])

    def audit_log(self) -> DataFrame:
        return self._read_log(self.audit_path, AUDIT_SCHEMA)

    def commit_log(self) -> DataFrame:
        return self._read_log(self.commits_path, COMMIT_SCHEMA)

    # ------------------------------------------------------------ tables

    def current(self, refresh: bool = False) -> dict[tuple[str, str], Commit]:
        """The last committed version of every table.  Read from the commit log
        once per store object and kept up to date by its own writes; pass
        ``refresh`` to see commits made by other processes."""
        if self._current is None or refresh:
            self._current = self._latest_commits()
        return dict(self._current)

    def _latest_commits(self) -> dict[tuple[str, str], Commit]:
        latest = self.commit_log().groupBy("layer", "name").agg(
            F.max_by(F.struct(*COMMIT_SCHEMA.names), F.struct("committed_at", "version")).alias("c"))
        return {(r.layer, r.name): _commit(r) for r in latest.select("c.*").collect()}

    def commits_of_run(self, run_id: str) -> dict[tuple[str, str], Commit]:
        rows = self.commit_log().where(F.col("run_id") == run_id).collect()
        return {(r.layer, r.name): _commit(r) for r in rows}

    def stage(self, layer: str, name: str, df: DataFrame, run_id: str, onto: Commit | None = None) -> Commit:
        """Write ``df`` as a new version of ``<layer>.<name>`` that nobody reads
        until it is published.  With ``onto`` the new version also holds the rows
        of that one, which must have the same columns."""
        if onto and len(onto.paths) >= MOST_FOLDERS:
            df, onto = self.read_commit(onto).unionByName(df), None
        version = new_run_id()
        path = f"{self.root}/{layer}/{name}/{version}"
        self._made.add(path)
        obs = Observation(f"{layer}_{name}_{version}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        rows = int(obs.get["rows"])
        return Commit(layer, name, version, (*(onto.paths if onto else ()), path), rows + (onto.rows if onto else 0),
                      onto.schema_json if onto else df.schema.json(), run_id)

    def discard(self, commit: Commit) -> None:
        """Delete what :meth:`stage` wrote for a version that will not be published."""
        path = commit.paths[-1]
        if path in self._made:
            delete_own(self.spark, [path])
            self._made.discard(path)

    def publish(self, commits: Iterable[Commit]) -> None:
        """Make staged versions current, all at once: their rows reach the commit
        log in one file."""
        commits, now = list(commits), dt.datetime.now()
        self._append(self.commits_path, COMMIT_SCHEMA, [
            (c.layer, c.name, c.version, list(c.paths), c.rows, c.schema_json, c.run_id, now) for c in commits])
        with self._log_lock:
            for c in commits:
                if self._current is not None:
                    self._current[(c.layer, c.name)] = c
                self.register(c)

    def write(self, layer: str, name: str, df: DataFrame, run_id: str, before_commit=None) -> int:
        """Write ``df`` as a new version of ``<layer>.<name>`` and commit it;
        returns the rows written, counted during the write.  ``before_commit``
        is called after the data is written and before it is committed."""
        commit = self.stage(layer, name, df, run_id)
        if before_commit is not None:
            before_commit(layer, name)
        self.publish([commit])
        return commit.rows

    def read(self, layer: str, name: str) -> DataFrame:
        """Current content of ``<layer>.<name>``."""
        commit = self.current().get((layer, name))
        if commit is None:
            raise KeyError(f"{layer}.{name} has no committed version in {self.root}")
        return self.read_commit(commit)

    def read_commit(self, commit: Commit) -> DataFrame:
        return self.spark.read.schema(commit.schema).parquet(*commit.paths)

    # ------------------------------------------------------------ old versions

    def versions(self) -> dict[tuple[str, str], list[Commit]]:
        """The versions of every table that are still stored, newest first."""
        removed = {r.path for r in self._read_log(f"{self.root}/_removed", REMOVED_SCHEMA).collect()}
        found: dict[tuple[str, str], dict[str, Commit]] = defaultdict(dict)
        for row in self.commit_log().orderBy(F.desc("committed_at"), F.desc("version")).collect():
            if removed.isdisjoint(row.paths):
                found[(row.layer, row.name)].setdefault(row.version, _commit(row))
        return {table: list(own.values()) for table, own in found.items()}

    def purge(self, keep: int = 1) -> int:
        """Delete version folders that none of the ``keep`` newest versions of a
        table needs, with those that a failed write left behind, and return how
        many.  Only folders that this object wrote are touched; older ones belong
        to whoever runs the storage.  No job of this object may be writing.

        Folders are logged as removed first, so a purge that stops half-way never
        leaves a version that looks whole."""
        if keep < 1:
            raise ValueError("keep must be at least 1")
        needed = {path for own in self.versions().values() for commit in own[:keep] for path in commit.paths}
        gone = sorted(self._made - needed)
        if gone:
            now = dt.datetime.now()
            self._append(f"{self.root}/_removed", REMOVED_SCHEMA, [(path, now) for path in gone])
        for path in gone:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.discard(path)
        return len(gone)

    # ------------------------------------------------------------ catalog

    def create_layers(self, layers=("bronze", "silver", "gold"), reset: bool = False) -> None:
        """Create the layer namespaces in the session catalog if missing.
        With ``reset`` the namespaces are dropped first, with every table
        registered in them; the stored versions stay on disk and
        :meth:`attach` registers them again."""
        for layer in layers:
            if reset:
                self.spark.sql(f"DROP NAMESPACE IF EXISTS {layer} CASCADE")
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")

    def define_table(self, layer: str, name: str, schema: str | T.StructType, run_id: str = "define") -> None:
        """Commit an empty version of ``<layer>.<name>`` with ``schema`` (a
        DDL string or a StructType): the table exists, empty, from now on."""
        empty = self.spark.createDataFrame([], schema)
        self.write(layer, name, empty, run_id)

    def register(self, commit: Commit) -> None:
        """Point ``<layer>.<name>`` in the session catalog at a version (with the
        known schema, so no file needs to be read).  A catalog kept in a metastore
        shows it to later applications too."""
        table = f"{commit.layer}.{commit.name}"
        self.create_layers((commit.layer,))
        if self.spark.catalog.tableExists(table):
            kind = "VIEW" if self.spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {table}")
        if len(commit.paths) == 1:
            self.spark.catalog.createTable(table, path=commit.paths[0], source="parquet", schema=commit.schema)
        else:
            columns = ", ".join(f"`{c}`" for c in commit.schema.names)
            parts = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in commit.paths)
            self.spark.sql(f"CREATE VIEW {table} AS {parts}")

    def attach(self) -> list[str]:
        """Register every current table of the store in this session."""
        commits = sorted(self.current(refresh=True).items())
        for _, commit in commits:
            self.register(commit)
        return [f"{layer}.{name}" for (layer, name), _ in commits]
