"""Document quality rules that take the host's record into account.

Every document is measured once.  Two base rules reject it outright: too few
words, and text that mostly repeats its own word triples.  Three softer rules
(symbols, repeated lines, word length) are noisier, so they are weighed against
where a document comes from.  Failures are counted by host, each host's rate is
shrunk towards the corpus with a beta prior fitted to the hosts, and the record is
joined back.  The rate gives the odds against any document of the host, and each
soft failure raises them; a document goes once they exceed one.  On a host that
does far worse than all others one soft failure is enough.  A document without
failures is kept whatever its host.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import per_row, read_table, stored, unused_name

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long")
JUNK_WEIGHT = 4  # in log odds, in which a soft failure counts 1: text far beyond a soft limit
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered[at:at + 3] = b"\1\1\1"
    return sum(covered)


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text.  Words are runs of anything but ASCII white
    space; a missing text has none."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(raw.translate(None, SPACES).decode()), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def host_records(judged: DataFrame, max_rate: float) -> DataFrame:
    """``host``, ``host_rate`` and ``host_bad`` from rows with ``host``,
    ``docs`` and ``failed`` per host.  The prior's mean and strength come from
    the mean and spread of the hosts' own rates (method of moments), so a host
    with few documents stays near the corpus rate.  A host is bad if its rate is
    twice that of the other hosts and 0.1 above it, or above ``max_rate``."""
    rate = F.col("failed") / F.col("docs")
    corpus = judged.agg(F.sum("failed").alias("all_failed"), F.sum("docs").alias("all_docs"),
                        (F.sum("failed") / F.sum("docs")).alias("mean"), F.var_pop(rate).alias("spread"),
                        F.avg(1 / F.col("docs")).alias("noise"))
    mean = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), "mean"))
    # the spread between hosts beyond what counting few documents explains
    between = F.greatest(F.col("spread") - mean * (1 - mean) * F.col("noise"), F.lit(1e-6))
    prior = corpus.select("all_failed", "all_docs", mean.alias("mean"), F.greatest(mean * (1 - mean) / between - 1, F.lit(1.0)).alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("docs") + F.col("weight"))
    # without the host itself, as a large one would raise the rate it is held against; a sole host has no others
    other_docs = F.col("all_docs") - F.col("docs")
    others = F.when(other_docs > 0, (F.col("all_failed") - F.col("failed")) / other_docs)
    limit = F.least(F.lit(max_rate), F.greatest(2 * others, others + 0.1))
    return judged.join(F.broadcast(prior)).select("host", shrunk.alias("host_rate"), (shrunk > limit).alias("host_bad"))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 50,
                    max_repeat_share: float = 0.5, max_host_rate: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, ``base_failed``,
    ``soft_failures``, ``host_rate`` and ``kept``.

    A missing text has no words and fails.  Rows without a host share one
    record.  Columns of ``docs`` other than ``quality`` keep their names and
    values; repeated rows are judged alike; an empty table gives none."""
    q = F.col("quality")
    words = F.greatest(q.n_words, F.lit(1))
    measured = docs.withColumn("quality", per_row(lambda texts: [measure(t) for t in texts], MEASURES, F.col(text)))
    base = (q.n_words < min_words) | (q.n_repeat_words > max_repeat_share * q.n_words)
    symbols = q.n_symbols / words
    lines = q.n_dup_lines / F.greatest(q.n_lines, F.lit(1))
    length = q.word_chars / words
    soft = ((symbols > 0.1).cast("int") + (lines > 0.3).cast("int") + ((length < 2.5) | (length > 15)).cast("int"))
    junk = (symbols > 0.5) | (lines > 0.8)
    judged = measured.withColumn("quality", F.struct("quality.*", base.alias("base_failed"),
                                                     soft.alias("soft_failures"), junk.alias("_junk")))
    failed = (q.base_failed | (q.soft_failures > 0)).cast("long")
    by_host = judged.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("docs"), F.sum(failed).alias("failed"))
    own_host, own_record = unused_name(docs, "host"), unused_name(docs, "record")
    # a row per host, written so that the join knows its size and small tables are broadcast
    records = stored(host_records(by_host, max_host_rate), "host-records").select(
        F.col("host").alias(own_host), F.struct("host_rate", "host_bad").alias(own_record))
    record = F.col(own_record)
    odds = F.ln(record.host_rate / (1 - record.host_rate)) + q.soft_failures + F.when(q["_junk"], JUNK_WEIGHT).otherwise(0)
    kept = ~q.base_failed & ((q.soft_failures == 0) | ~(record.host_bad | (odds > 0)))
    return judged.join(records, judged[host].eqNullSafe(records[own_host]), "left").withColumn(
        "quality", q.dropFields("_junk").withField("host_rate", record.host_rate).withField("kept", kept)
    ).select(*docs.drop("quality").columns, "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    q = F.col("quality")
    return judge_documents(docs).select(
        "doc_id", q.n_words.alias("n_words"), q.word_chars.alias("word_chars"), q.n_symbols.alias("n_symbols"),
        q.n_dup_lines.alias("n_dup_lines"), q.n_repeat_words.alias("n_repeat_words"),
        q.base_failed.alias("base_failed"), q.kept.alias("kept"), q.host_rate.alias("host_rate"))
