"""Where data comes from and where it goes: raw table readers, landed CSV
line parsing, CSV files, and the versioned warehouse store."""

from starhouse.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_raw, read_table
from starhouse.sources.shared import shared_dir

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "read_raw", "read_table", "shared_dir"]
