"""Extract files as CSV: the source systems' delivery format.

Files carry one header line and comma-separated fields with no quoting: quote
marks are plain text and spaces are kept.  An empty field is NULL.  Reading
always uses the table's explicit raw schema; by default a malformed file fails
the read, and ``mode="PERMISSIVE"`` keeps bad rows aside in a rejects column
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.tables import RAW_SCHEMAS

REJECTS_COLUMN = "_rejected_line"


def read_extract_csv(spark: SparkSession, path: str, table: str, mode: str = "FAILFAST") -> DataFrame:
    """Read the CSV extract files of raw table ``table`` under ``path``.

    With ``mode="PERMISSIVE"`` the result has an extra column
    ``_rejected_line`` holding the text of every line that does not convert
    (its other columns are then unreliable); accepted rows have NULL there.
    """
    schema = RAW_SCHEMAS[table]
    reader = (
        spark.read.option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss]")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", mode)
    )
    if mode == "PERMISSIVE":
        schema = f"{schema}, {REJECTS_COLUMN} STRING"
        reader = reader.option("columnNameOfCorruptRecord", REJECTS_COLUMN)
    return reader.schema(schema).csv(path)


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as extract files: header line, no quoting, spaces kept,
    NULL as an empty field.  Dates are written ``yyyy-MM-dd`` and timestamps
    ``yyyy-MM-dd HH:mm:ss``."""
    (df.write.mode("errorifexists").option("header", True).option("quote", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
     .option("emptyValue", "").option("nullValue", "").csv(path))


def accepted(df: DataFrame) -> DataFrame:
    """Rows of a permissive read that converted cleanly."""
    return df.where(F.col(REJECTS_COLUMN).isNull()).drop(REJECTS_COLUMN)
