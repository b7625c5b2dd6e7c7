"""Landed CSV extract lines: parsing, typing and quarantine.

Extract files land under ``landing/<system>/<source>/`` and arrive here as
rows of (file_path, line_no, line, modified_at).  Each source has a fixed
field layout; a line is parsed entirely with Spark expressions:

* one trailing carriage return is dropped;
* line 1 (the header, bound by position) and lines that are then empty are
  skipped;
* the line is split on every comma (quote marks are plain text);
* the wrong number of fields rejects the line as ``field_count``;
* an empty field is NULL, other text keeps its spaces and case;
* numbers must be an optional '-' and digits within the column's range, dates
  a real ``yyyy-MM-dd`` date, timestamps such a date optionally followed by
  `` HH:mm:ss``; anything else rejects the line as ``bad_value``.

Rejected lines are kept with their reason, so accepted plus rejected plus
skipped lines always account for every line of a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.sources.shared import shared_dir
from starhouse.sources.tables import RAW_SCHEMAS

LANDING_ROOT = "landing/"

# \z, unlike $, does not match before a final carriage return
_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

_KIND_OF_TYPE = {"BIGINT": "int64", "INT": "int32", "DATE": "date", "TIMESTAMP_NTZ": "timestamp",
                 "STRING": "text"}


@dataclass(frozen=True)
class LineSource:
    """One extract source: its landing folder, raw table and typed columns."""

    folder: str
    table: str

    @property
    def prefix(self) -> str:
        return f"{LANDING_ROOT}{self.folder}/"

    @property
    def columns(self) -> list[tuple[str, str]]:
        out = []
        for col_def in RAW_SCHEMAS[self.table].split(", "):
            name, dtype = col_def.split(" ", 1)
            out.append((name, _KIND_OF_TYPE[dtype]))
        return out


SOURCES = {
    "crm_cust_info": LineSource("crm/cust_info", "crm_cust_info"),
    "crm_prd_info": LineSource("crm/prd_info", "crm_prd_info"),
    "crm_sales_details": LineSource("crm/sales_details", "crm_sales_details"),
    "erp_loc_a101": LineSource("erp/loc_a101", "erp_loc_a101"),
    "erp_cust_az12": LineSource("erp/cust_az12", "erp_cust_az12"),
    "erp_px_cat_g1v2": LineSource("erp/px_cat_g1v2", "erp_px_cat_g1v2"),
}


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the extract files ``<path>/<system>/<source>/<name>.csv``:
    file_path (``landing/<system>/<source>/<name>.csv``), line_no, line and
    modified_at.

    Large files are read in blocks by many tasks.  A line's number is its place
    in its block plus the lines of the file's earlier blocks, which are counted
    first."""
    lines = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(path)
        .select(F.concat(F.lit(LANDING_ROOT), F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+/[^/]+)\z", 1)).alias("file_path"),
                F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"),
                F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("modified_at"))
    )
    shared_dir(spark)
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_path", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines")).select(
        "file_path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift")
    ).checkpoint(eager=True)
    from starhouse.operators.joins import broadcast_if_bounded

    return lines.join(broadcast_if_bounded(blocks), ["file_path", "_block"]).select(
        "file_path", (F.col("_at") + F.col("_shift")).alias("line_no"), "line", "modified_at")


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(converted value, whether the text is acceptable) for one field; a
    NULL field is always acceptable."""
    if kind == "text":
        return value, F.lit(True)
    if kind in ("int64", "int32"):
        converted = value.try_cast("bigint" if kind == "int64" else "int")
        ok = value.rlike(_INTEGER) & converted.isNotNull()
    elif kind == "date":
        converted = F.try_to_date(value, "yyyy-MM-dd")
        ok = value.rlike(_DATE) & converted.isNotNull()
    elif kind == "timestamp":
        date_ok = value.rlike(_TIMESTAMP) & F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd").isNotNull()
        converted = F.when(date_ok, value.cast("timestamp_ntz"))
        ok = date_ok
    else:
        raise ValueError(kind)
    return F.when(ok, converted), value.isNull() | ok


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def parse_lines(lines: DataFrame, source: LineSource) -> DataFrame:
    """Parse the data lines of one source's files.

    Returns file_path, line_no, the typed columns of the source, the stored
    ``line`` and ``reason`` (NULL for an accepted line, else 'field_count' or
    'bad_value').  Header and empty lines are not returned.
    """
    cols = source.columns
    of_source = lines.where(F.col("file_path").startswith(source.prefix))
    text = strip_carriage_return(F.col("line"))
    data = of_source.where((F.col("line_no") != 1) & (text != F.lit(""))).withColumn(
        "_fields", F.split(text, ",", -1))
    converted, checks = {}, []
    for i, (name, kind) in enumerate(cols):
        raw = F.col("_fields").getItem(i)
        value = F.when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw)
        conv, ok = _typed(value, kind)
        converted[name] = conv
        checks.append(ok)
    right_count = F.size("_fields") == F.lit(len(cols))
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    reason = (
        F.when(~right_count, F.lit("field_count"))
        .when(~all_ok, F.lit("bad_value"))
        .otherwise(F.lit(None).cast("string"))
    )
    return data.select(
        "file_path", "line_no",
        *[F.when(right_count, converted[n]).alias(n) for n, _ in cols],
        "line",
        reason.alias("reason"),
    )


def accepted_rows(parsed: DataFrame, source: LineSource, with_position: bool = True) -> DataFrame:
    """The accepted lines as typed raw rows."""
    names = [n for n, _ in source.columns]
    keep = (["file_path", "line_no"] if with_position else []) + names
    return parsed.where(F.col("reason").isNull()).select(*keep)


def rejected_rows(parsed: DataFrame, source: LineSource) -> DataFrame:
    """The rejected lines: file_path, line_no, source folder, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", F.lit(source.folder).alias("source"), "line", "reason")


def ingest(lines: DataFrame, table: str) -> DataFrame:
    """Accepted, typed rows of raw table ``table`` from landed lines."""
    src = SOURCES[table]
    return accepted_rows(parse_lines(lines, src), src)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line of the six sources, with its reason."""
    out = None
    for src in SOURCES.values():
        part = rejected_rows(parse_lines(lines, src), src)
        out = part if out is None else out.unionByName(part)
    return out


def without_resent_copies(lines: DataFrame) -> DataFrame:
    """Drop the lines of ``X_resent.csv`` files when ``X.csv`` was delivered
    too, so each delivered file counts once."""
    resent = F.col("file_path").endswith("_resent.csv")
    originals = lines.select(F.col("file_path").alias("_orig")).distinct()
    candidates = lines.withColumn(
        "_orig_name", F.when(resent, F.regexp_replace("file_path", "_resent\\.csv$", ".csv")))
    from starhouse.operators.joins import broadcast_if_bounded

    # One row per file: broadcast once a bounded count proves the file list small.
    return candidates.join(
        broadcast_if_bounded(originals), F.col("_orig_name") == F.col("_orig"), "left_anti"
    ).drop("_orig_name")
