"""Reference SQL for parsing landed lines (DuckDB, ``landing_lines`` as a
view), generated from the same source layouts as the Spark parser."""

from starhouse.sources.landing import SOURCES, LineSource

_RE = {
    "int64": "-?[0-9]+",
    "int32": "-?[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def _value(c: str, kind: str) -> tuple[str, str]:
    if kind == "text":
        return c, "TRUE"
    if kind in ("int64", "int32"):
        t = "BIGINT" if kind == "int64" else "INTEGER"
        conv = f"try_cast({c} AS {t})"
    elif kind == "date":
        conv = f"try_strptime({c}, '%Y-%m-%d')::DATE"
    else:
        conv = f"try_cast({c} AS TIMESTAMP)"
    date_ok = f"try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL" if kind == "timestamp" else "TRUE"
    ok = f"({c} IS NULL OR (regexp_full_match({c}, '{_RE[kind]}') AND {conv} IS NOT NULL AND {date_ok}))"
    return f"CASE WHEN {ok} THEN {conv} END", ok


def _parsed(src: LineSource) -> str:
    cols = src.columns
    fields = ", ".join(f"nullif(f[{i + 1}], '') AS {name}" for i, (name, _) in enumerate(cols))
    return f"""
    SELECT file_path, line_no, line, len(f) AS n, {fields}
    FROM (SELECT *, string_split(txt, ',') AS f FROM (
            SELECT file_path, line_no, line,
                   CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
            FROM landing_lines WHERE starts_with(file_path, '{src.prefix}')) t
          WHERE line_no <> 1 AND txt <> '') d
    """


def ingest_sql(table: str) -> str:
    src = SOURCES[table]
    cols = src.columns
    values, oks = zip(*[_value(name, kind) for name, kind in cols])
    select = ", ".join(f"{v} AS {name}" for v, (name, _) in zip(values, cols))
    return (f"SELECT file_path, line_no, {select} FROM ({_parsed(src)}) p "
            f"WHERE n = {len(cols)} AND {' AND '.join(oks)}")


def quarantine_sql() -> str:
    parts = []
    for src in SOURCES.values():
        cols = src.columns
        oks = [_value(name, kind)[1] for name, kind in cols]
        parts.append(
            f"SELECT file_path, line_no, '{src.folder}' AS source, line, "
            f"CASE WHEN n <> {len(cols)} THEN 'field_count' ELSE 'bad_value' END AS reason "
            f"FROM ({_parsed(src)}) p WHERE n <> {len(cols)} OR NOT ({' AND '.join(oks)})"
        )
    return "\nUNION ALL\n".join(parts)


INGEST_CUST_INFO_LINES_SQL = ingest_sql("crm_cust_info")
INGEST_PRD_INFO_LINES_SQL = ingest_sql("crm_prd_info")
INGEST_SALES_DETAILS_LINES_SQL = ingest_sql("crm_sales_details")
INGEST_LOC_A101_LINES_SQL = ingest_sql("erp_loc_a101")
INGEST_CUST_AZ12_LINES_SQL = ingest_sql("erp_cust_az12")
INGEST_PX_CAT_LINES_SQL = ingest_sql("erp_px_cat_g1v2")
QUARANTINE_LANDING_LINES_SQL = quarantine_sql()
