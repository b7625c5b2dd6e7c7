"""Customer identities across CRM and ERP records.

A record's customer number is cleaned the way the silver layer lines the
sources up (one leading 'NAS' removed in any case, '-' removed, spaces trimmed,
upper-cased).  Records sharing a cleaned number, and CRM records sharing a
``cst_id``, are linked; an identity is a connected group of linked records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import remove_all, strip_prefix
from starhouse.operators.graph import connected_components
from starhouse.sources.tables import read_raw

# Vertex names: numbers sort before ids, so a component's smallest vertex is
# its smallest number whenever it has one.
_NUMBER, _ID = "0", "1"


def clean_customer_number(c: Column) -> Column:
    """The number used to link records; NULL when nothing is left."""
    cleaned = F.upper(F.trim(remove_all(strip_prefix(c, "NAS"), "-")))
    return F.when(cleaned == F.lit(""), F.lit(None).cast("string")).otherwise(cleaned)


def identity_clusters_from(crm: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per identity that has a customer number: its smallest number,
    how many numbers and ids it holds, and its records per source table."""
    records = (
        crm.select(F.lit("crm").alias("src"), clean_customer_number(F.col("cst_key")).alias("num"),
                   F.col("cst_id").alias("cid"))
        .unionByName(demographics.select(F.lit("demo").alias("src"),
                                         clean_customer_number(F.col("cst_cid")).alias("num"),
                                         F.lit(None).cast("bigint").alias("cid")))
        .unionByName(locations.select(F.lit("loc").alias("src"),
                                      clean_customer_number(F.col("loc_cid")).alias("num"),
                                      F.lit(None).cast("bigint").alias("cid")))
    )
    num_v = F.concat(F.lit(_NUMBER), F.col("num"))
    id_v = F.concat(F.lit(_ID), F.col("cid").cast("string"))
    records = records.withColumn("vertex", F.coalesce(num_v, id_v)).checkpoint(eager=True)
    vertices = records.where(F.col("num").isNotNull()).select(num_v.alias("v")).unionByName(
        records.where(F.col("cid").isNotNull()).select(id_v.alias("v")))
    edges = records.where(F.col("num").isNotNull() & F.col("cid").isNotNull()).select(
        num_v.alias("src"), id_v.alias("dst"))
    labels = connected_components(vertices, edges)
    members = labels.where(F.col("component").startswith(_NUMBER))
    per_vertex = members.groupBy("component").agg(
        F.count_if(F.col("v").startswith(_NUMBER)).alias("numbers"),
        F.count_if(F.col("v").startswith(_ID)).alias("customer_ids"))
    per_record = records.join(members, F.col("vertex") == F.col("v")).groupBy("component").agg(
        F.count_if(F.col("src") == "crm").alias("crm_rows"),
        F.count_if(F.col("src") == "demo").alias("demographic_rows"),
        F.count_if(F.col("src") == "loc").alias("location_rows"))
    return per_vertex.join(per_record, "component", "left").select(
        F.substring("component", 2, 1 << 30).alias("identity_number"), "numbers", "customer_ids",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("crm_rows", "demographic_rows", "location_rows")])


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Identities linking all CRM and ERP customer records of ``folder``."""
    return identity_clusters_from(read_raw(spark, folder, "crm_cust_info"),
                                  read_raw(spark, folder, "erp_cust_az12"),
                                  read_raw(spark, folder, "erp_loc_a101"))
