"""All texts and credentials here are made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm import filters
from starhouse.llm.filters import contains, key_filter, may_hold, sort_out
from starhouse.llm.line_dedup import drop_repeated_lines
from starhouse.llm.secret_scan import scan_versions
from starhouse.llm.simhash import one_of_each

from .odd_rows import SHARED, documents

STEPS = {
    "lines": lambda docs: drop_repeated_lines(docs).withColumn("text", F.col("lines.text")).drop("lines"),
    "copies": one_of_each,
    "secrets": lambda docs: scan_versions(docs)[0].withColumn("findings", F.to_json("findings")),
}


def test_a_filter_misses_no_key(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("k"))
    hashes = np.array([r.k for r in keys.collect()]).view(np.uint64)
    bits = key_filter(keys.limit(0), F.col("k")).value
    assert not contains(bits, hashes).any()
    assert contains(key_filter(keys, F.col("k")).value, hashes).all()


def test_rows_are_sorted_out_without_a_join(spark):
    ids = spark.range(60_000)
    key = F.xxhash64("id")
    others, rest = sort_out(ids, key, ids.where("id % 3 = 0 or id = 1"), ids.where("id % 3 > 0"), key)
    certain, unsure = ({r.id for r in part.collect()} for part in (ids.where(~may_hold(others, key)), rest))
    assert all(i % 3 == 0 for i in certain) and not certain & unsure
    assert certain | unsure >= {1, *range(0, 60_000, 3)} and len(unsure) < 3000


@pytest.mark.parametrize("step", STEPS)
def test_full_filters_change_no_result(spark, monkeypatch, step):
    docs = documents(spark)
    want = Counter(STEPS[step](docs).collect())
    monkeypatch.setattr(filters, "MAX_BITS", 64)
    assert Counter(STEPS[step](docs).collect()) == want


@pytest.mark.parametrize("step", STEPS)
def test_texts_stay_where_they_are(spark, tmp_path, step):
    """Even where no list is short enough to broadcast."""
    text = lambda i: " ".join(f"w{i * j % 9973}" for j in range(1, 80))
    rows = [(i, f"{SHARED}\n{text(i - i % 10 // 9)}\n" + "token=abcdefgh12345678" * (i % 20 == 0)) for i in range(1, 801)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4, "doc_id").withColumn(
        "part", F.spark_partition_id()).write.partitionBy("part").parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = STEPS[step](spark.read.parquet(f"{tmp_path}/docs")).select("part", F.spark_partition_id().alias("now")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    places = defaultdict(Counter)
    for r in found:
        places[r.part][r.now] += 1
    most = {part: now.most_common(1)[0] for part, now in places.items()}
    assert len({now for now, _ in most.values()}) == 4
    assert sum(n for _, n in most.values()) > 0.9 * len(found)
