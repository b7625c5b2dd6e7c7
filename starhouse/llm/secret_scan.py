"""Secret scans that read each piece of content once.

Texts are content-addressed by SHA-256.  A ledger records which blobs were
scanned under which version of the rules, with what was found.  A scan picks
one path per blob that the ledger lacks, searches only those texts, appends to
the ledger and joins the findings back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starhouse.llm.filters import contains, key_filter, may_hold, sort_out
from starhouse.llm.tables import join_counted, per_row, read_table, stored, unused_name
from starhouse.sources.shared import shared_dir

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules_version string, findings {FINDINGS}"

# kind, pattern, group that must reach the length, its least length; in the order kinds are listed
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
    ("github", re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 0, 40),
    ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 32),
    # up to the END line; if that is missing, over the headers of an encrypted key up to the next hyphen
    ("private_key", re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY-----)(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END \1"
                               r"|(?:\s*(?:Proc-Type|DEK-Info):[^\n]*)*[^-]*)"), 0, 32),
]
#: changes with every rule, so that texts are scanned again
RULES_VERSION = hashlib.sha256(repr([(kind, p.pattern, p.flags, *rest) for kind, p, *rest in RULES]).encode()).hexdigest()[:16]
BASE_KINDS = ("assign", "access", "hex")
ORDER = {kind: at for at, (kind, *_) in enumerate(RULES)}
# a text without any of these, in lower case, has no match of the rule
HINTS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",), "hex": ("",),
         "github": ("gh",), "jwt": ("eyj",), "private_key": ("private key",)}


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points with the end
    exclusive, ordered by start and then by kind as listed."""
    if not text:
        return []
    lower = text.lower()
    found = []
    for kind, pattern, group, least in RULES:
        if any(hint in lower for hint in HINTS[kind]):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda f: (f[1], ORDER[f[0]]))


def mask_secrets(text: Column, findings: Column) -> Column:
    """``text`` with every found span replaced by ``[SECRET]``; overlapping
    spans become one."""
    def mask(texts, found):
        out = []
        for t, spans in zip(texts, found):
            parts, at = [], 0
            for span in spans or ():
                if span["start"] >= at:
                    parts += [t[at:span["start"]], "[SECRET]"]
                at = max(at, span["end"])
            out.append(t if not parts else "".join([*parts, t[at:]]))
        return [{"text": t} for t in out]
    return per_row(mask, "text string", text, findings)["text"]


def scan_versions(docs: DataFrame, path: str = "doc_id", text: str = "text", ledger: DataFrame | None = None,
                  rules_version: str = RULES_VERSION) -> tuple[DataFrame, DataFrame]:
    """Scan the texts of ``docs`` that ``ledger`` has not seen under these rules.

    Returns ``docs`` with a column ``findings`` (an array of kind, start and
    end, empty if the text is clean or missing), and the new ledger rows
    (``blob``, ``rules_version``, ``findings``) to append to the ledger.  A
    missing text counts as the empty one.  A path may be missing or repeat, and
    so may a blob of the ledger."""
    blob, spans = unused_name(docs, "blob"), unused_name(docs, "spans")
    blobs = docs.withColumn(blob, F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    places = stored(blobs.select(F.col(blob).alias("blob"), F.col(path).alias("at")), "places")
    versions = stored(places.groupBy("blob").agg(F.min("at").alias("_path"), F.count("*").alias("rows")), "versions")
    pick = versions.drop("rows")
    if ledger is not None:
        known = ledger.where(F.col("rules_version") == rules_version)
        pick = pick.join(known.select("blob"), "blob", "left_anti")
    pick = stored(pick, "unseen-blobs").withColumnRenamed("blob", "_new")
    picked = lambda at, blob: F.col(at).eqNullSafe(F.col("_path")) & (F.col(blob) == F.col("_new"))
    own = pick.select(F.col("_new").alias("blob"), F.col("_path").alias("at"))
    texts = blobs.select(F.col(blob).alias("_blob"), F.col(path).alias("_at"), F.col(text).alias("_text")).where(
        F.lit(not pick.isEmpty()))  # else no text is read
    # few texts move, however many are new
    place = F.xxhash64("_blob", "_at")
    seen, rest = sort_out(texts, place, own, places.join(pick, picked("at", "blob"), "left_anti"), F.xxhash64("blob", "at"))

    def scan(batch: list, skip: list) -> list[dict]:
        return [{"findings": None if known else [dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t)]}
                for t, known in zip(batch, skip)]

    def scan_unseen(batch: list, hashes: list) -> list[dict]:
        return scan(batch, contains(seen.value, np.array([h % (1 << 64) for h in hashes], np.uint64)))

    findings = lambda work, by: per_row(work, f"findings {FINDINGS}", F.col("_text"), by)["findings"].alias("findings")
    scanned = texts.select(F.col("_blob").alias("blob"), findings(scan_unseen, place)).where("findings is not null").union(
        rest.join(pick, picked("_at", "_blob"), "left_semi").select("_blob", findings(scan, F.lit(False))))
    # rows that repeat both path and text were all read: keep one
    fresh = stored(scanned.groupBy("blob").agg(F.first("findings").alias("findings")).select(
        "blob", F.lit(rules_version).alias("rules_version"), "findings"), "secret-ledger")
    everything = fresh if ledger is None else fresh.unionByName(known.select(*fresh.columns))
    dirty = stored(everything.where(F.size("findings") > 0).groupBy("blob").agg(F.first("findings").alias(spans)).join(
        versions.select("blob", "rows"), "blob").select(F.col("blob").alias(blob), spans, "rows"), "found-secrets")
    rows = unused_name(blobs, "rows")
    # texts without findings stay where they are
    unclean = may_hold(key_filter(dirty, F.xxhash64(blob)), F.xxhash64(blob))
    joined = blobs.where(~unclean).withColumn(spans, F.lit(None).cast(FINDINGS)).unionByName(join_counted(
        stored(blobs.where(unclean), "unclean-documents"), dirty.withColumnRenamed("rows", rows), blob, rows, "left", places.count()))
    findings = F.coalesce(F.col(spans), F.array().cast(FINDINGS))
    return joined.withColumn("findings", findings).select(*docs.drop("findings").columns, "findings"), fresh


def ledger_folder(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/starhouse-ledger/secrets"


def read_ledger(spark: SparkSession) -> DataFrame | None:
    """What earlier scans found, or None before the first one."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{ledger_folder(spark)}/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_new_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``findings``, of which only texts are scanned that the
    ledger in the shared folder lacks.  Each scan adds a folder of its own to
    it, so scans may run at the same time."""
    spark = docs.sparkSession
    found, fresh = scan_versions(docs, ledger=read_ledger(spark))
    if not fresh.isEmpty():
        fresh.write.parquet(f"{ledger_folder(spark)}/{uuid.uuid4().hex}")
    return found


def spans_text(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, with the spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_new_texts(docs)
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")
    base = F.filter("findings", lambda f: f.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("findings")).alias("spans"))
