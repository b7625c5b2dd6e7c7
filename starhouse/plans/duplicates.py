"""Customers who are probably registered twice under different ids.

Two names are one edit apart if they differ in one character, or if one is the other
with a character left out.  So each distinct name is filed under the hashes of itself
and of all its shortened forms, and names that meet there are compared exactly.  Names
that have little in common never meet, however many begin or end alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import match_key, parse_iso_date, space_trim
from starhouse.plans.silver import silver_table
from starhouse.sources.tables import read_raw


def names_one_edit_apart(names: DataFrame) -> DataFrame:
    """All pairs (name, other), in both directions, of the distinct values of the
    column ``name`` that one inserted, removed or replaced character tells apart."""
    distinct = names.where(F.col("name").isNotNull()).select("name").distinct()
    size = F.length("name")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size))).alias("form")))
    forms = distinct.where(size > 0).select("name", F.inline(shorter))
    others = forms.withColumnRenamed("name", "other")
    # every name meets itself under each of its forms, so it is left out before anything is compared
    replaced = forms.join(others, ["form", "at"]).where(F.col("name") != F.col("other")).select("name", "other")
    removed = distinct.select(F.col("name").alias("other"), F.xxhash64("name").alias("form")).join(forms, "form").select("name", "other")
    met = replaced.unionByName(removed).unionByName(removed.select(F.col("other").alias("name"), F.col("name").alias("other")))
    return met.distinct().where(F.levenshtein("name", "other", 1) == 1)  # gives up after one edit


def probable_duplicates(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Pairs of customers with nearly the same name and no contradicting birthdate,
    from raw customer records and silver demographics.

    A customer has the names and birthdates of all its records.  Pairs are found by
    name and birthdate together; only customers without a birthdate are compared by
    name alone."""
    records = customers.where(F.col("cst_id").isNotNull())
    first, last = F.lower(space_trim("cst_firstname")), F.lower(space_trim("cst_lastname"))
    names = records.where((first != "") & (last != "")).select(
        "cst_id", F.concat_ws(" ", first, last).alias("name")).distinct()
    births = records.select("cst_id", match_key("cst_key").alias("key")).distinct().join(
        demographics.select(match_key("cst_cid").alias("key"), parse_iso_date("cst_bdate").alias("born")), "key").where(
        F.col("born").isNotNull()).select("cst_id", "born").distinct()
    known = names.join(births, "cst_id", "left").checkpoint()

    near = names_one_edit_apart(known).withColumn("edits", F.lit(1)).unionByName(
        known.select("name", F.col("name").alias("other"), F.lit(0).alias("edits")).distinct())
    one = known.join(near, "name").select(F.col("cst_id").alias("a"), "other", "edits", F.col("born").alias("born_a"))
    two = known.select(F.col("cst_id").alias("b"), F.col("name").alias("other"), F.col("born").alias("born_b"))
    same_name, in_order = F.col("other") == F.col("same"), F.col("a") < F.col("b")
    two = two.withColumnRenamed("other", "same")
    no_a, no_b = F.col("born_a").isNull(), F.col("born_b").isNull()
    pairs = [
        one.join(two, same_name & (F.col("born_a") == F.col("born_b")) & in_order).withColumn("born_alike", F.lit(True)),
        one.where(no_a).join(two, same_name & in_order).withColumn("born_alike", F.lit(False)),
        one.where(~no_a).join(two.where(no_b), same_name & in_order).withColumn("born_alike", F.lit(False)),
    ]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).groupBy(
        F.col("a").alias("customer_id_a"), F.col("b").alias("customer_id_b")).agg(
        F.min("edits").alias("name_edits"), F.max("born_alike").alias("same_birthdate"))


def probable_duplicate_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers of the raw tables in ``folder`` who are probably registered twice."""
    return probable_duplicates(read_raw(spark, folder, "crm_cust_info"), silver_table(spark, folder, "erp_cust_az12", as_of))
