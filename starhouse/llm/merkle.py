"""Document fingerprints that are trees of hashes, built from column functions.

A text is cut into sections of paragraphs (lines), and each paragraph into
short blocks.  Every node hashes its children.  Equal roots mean equal texts;
where roots differ, only branches with different hashes need a look to find the
edited paragraphs.  The fingerprint string holds the root and the blocks' short
hashes, from which two fingerprints' likeness follows without their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.tables import read_table, stored


def _joint_hash(nodes: Column) -> Column:
    """The hash of a list of nodes, from their own.  All have 128 bits, so that no two
    of many billions of texts share a root by chance."""
    return F.md5(F.concat_ws("", F.transform(nodes, lambda n: n.hash)))


def tree(text: Column, block: int = 32, section: int = 8) -> Column:
    """``root`` and ``sections`` of a text (missing: empty); each section has a
    ``hash`` and ``paragraphs`` with a ``hash`` and the hashes of its ``blocks``."""
    def paragraph(line: Column) -> Column:
        blocks = F.transform(F.regexp_extract_all(line, F.lit(f"(?s).{{1,{block}}}"), F.lit(0)), lambda b: F.xxhash64(b))
        return F.struct(F.md5(line).alias("hash"), blocks.alias("blocks"))

    hashed = lambda node: F.struct(_joint_hash(node).alias("hash"), node.alias("own"))
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph)
    return F.transform(F.array(paragraphs), lambda ps: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(ps) - 1) / section).cast("int")),
        lambda n: hashed(F.slice(ps, n * section + 1, section))))[0]


def root(sections: Column) -> Column:
    return _joint_hash(sections)


def fingerprint(sections: Column) -> Column:
    """The root and the short hashes of all blocks, as one string."""
    blocks = F.flatten(F.transform(F.flatten(F.transform(sections, lambda s: s.own)), lambda p: p.blocks))
    short = F.transform(blocks, lambda b: F.lower(F.substring(F.hex(b), -6, 6)))
    return F.concat_ws(",", root(sections), short)


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1: the share of distinct blocks that two fingerprints have in
    common, of the larger one's; 1 exactly if their roots are equal."""
    blocks = lambda f: F.array_distinct(F.slice(F.split(f, ","), 2, 1 << 30))
    a, b = blocks(left), blocks(right)
    shared = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b), F.lit(1))
    return F.when(F.substring_index(left, ",", 1) == F.substring_index(right, ",", 1), 1.0).otherwise(
        F.least(shared, F.lit(0.999)))


def edited_paragraphs(left: Column, right: Column, section: int = 8) -> Column:
    """The numbers (from 0) of paragraphs that differ between two trees, by
    place.  Sections with equal hashes are skipped whole."""
    def changed(n: Column) -> Column:
        own = lambda sections: F.coalesce(F.get(sections, n).own, F.array().cast("array<struct<hash:string,blocks:array<long>>>"))
        a, b = own(left), own(right)
        inside = F.filter(F.sequence(F.lit(0), F.lit(section - 1)),
                          lambda i: ~F.get(a, i).hash.eqNullSafe(F.get(b, i).hash))
        return F.when(F.get(left, n).hash.eqNullSafe(F.get(right, n).hash), F.array().cast("array<int>")).otherwise(
            F.transform(inside, lambda i: n * section + i))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size(left), F.size(right)) - 1), changed))


def neighbours(ids: DataFrame) -> DataFrame:
    """``at`` and ``next`` for distinct values ``at``: the next smaller one, and
    the largest after the smallest.  Values are sorted in ranges; of these, only
    the ends (one row per range) meet in one place."""
    spread = stored(ids.repartitionByRange("at").select("*", F.spark_partition_id().alias("_range")), "ordered-ids")
    ends = spread.groupBy("_range").agg(F.min("at").alias("_low"), F.max("at").alias("_high"))
    order = Window.orderBy("_low")
    after = ends.select("_range", F.coalesce(F.lag("_high").over(order), F.max("_high").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_after"))
    inside = F.lag("at").over(Window.partitionBy("_range").orderBy("at"))
    return spread.withColumn("_inside", inside).join(F.broadcast(after), "_range").withColumn(
        "next", F.coalesce("_inside", "_after")).drop("_range", "_inside", "_after")


def compare_with_edits(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint beside that of an edited text, whose last half
    is replaced by the start of the next document (by descending id; the first
    one follows the last).

    Missing texts are empty.  Documents without an id come last.  Rows that share
    an id stand at one place; its neighbour takes the smallest of their texts."""
    at = F.coalesce(F.col(doc), F.lit(-(1 << 63)))
    own = docs.select(F.col(doc).alias("doc"), at.alias("at"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    places = neighbours(own.groupBy("at").agg(F.max(F.char_length("text")).alias("n")))
    wanted = stored(places.select(F.col("at").alias("for"), F.col("next").alias("at"), F.floor(F.col("n") / 2).alias("n")),
                    "next-documents")
    # only the start that the neighbour needs travels on, with the fingerprint; both joins below read the
    # same columns of the documents, so Spark shuffles the texts once
    starts = own.join(wanted, "at").select("for", F.struct(
        F.expr("substring(text, 1, int(n))").alias("start"), fingerprint(tree(F.col("text"))).alias("print"), "doc").alias("next"))
    starts = starts.groupBy(F.col("for").alias("at")).agg(F.min("next").alias("next"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    both = own.join(starts, "at").withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.col("next.start"), F.lit(1), half)))
    made = both.select("doc", "n_chars", "edited", F.col("next.doc").alias("next_doc"), F.col("next.print").alias("next"),
                       tree(F.col("text")).alias("own_tree"), tree(F.col("edited")).alias("edited_tree")).select(
        "doc", "n_chars", "edited", "next_doc", "next", fingerprint(F.col("own_tree")).alias("fingerprint"),
        fingerprint(F.col("edited_tree")).alias("edited_fingerprint"))
    return made.withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint"))).withColumn(
        "near_next", likeness(F.col("fingerprint"), F.col("next"))).drop("next")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    compared = compare_with_edits(read_table(spark, folder, "documents").select("doc_id", "text"))
    return compared.select(F.col("doc").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")
