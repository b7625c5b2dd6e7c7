"""Identity clusters against a union-find over the same records, and basket
pairs against a direct count, including baskets too large to expand."""

import itertools
from collections import Counter

import pytest
from starhouse.plans import analytics, analytics_sql
from starhouse.plans.customers_graph import customer_identity_clusters
from tests.compare import assert_same, duck_connection
from tests.conftest import data_dir


def _clean(x):
    if x is None:
        return None
    if x[:3].upper() == "NAS":
        x = x[3:]
    x = x.replace("-", "").strip(" ").upper()
    return x or None


def brute_force_identities(spark, folder):
    crm = spark.read.parquet(f"{folder}/crm_cust_info.parquet").collect()
    demo = spark.read.parquet(f"{folder}/erp_cust_az12.parquet").collect()
    loc = spark.read.parquet(f"{folder}/erp_loc_a101.parquet").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    records = []
    for r in crm:
        n, i = _clean(r.cst_key), r.cst_id
        records.append(("crm", n, i))
        if n is not None:
            find(("0", n))
        if i is not None:
            find(("1", str(i)))
        if n is not None and i is not None:
            union(("0", n), ("1", str(i)))
    for src, rows, col in (("demo", demo, "cst_cid"), ("loc", loc, "loc_cid")):
        for r in rows:
            n = _clean(r[col])
            records.append((src, n, None))
            if n is not None:
                find(("0", n))
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    out = Counter()
    for root, members in groups.items():
        nums = [m[1] for m in members if m[0] == "0"]
        if not nums:
            continue
        ids = [m for m in members if m[0] == "1"]
        counts = Counter()
        for src, n, i in records:
            v = ("0", n) if n is not None else (("1", str(i)) if i is not None else None)
            if v is not None and find(v) == root:
                counts[src] += 1
        out[(min(nums), len(nums), len(ids), counts["crm"], counts["demo"], counts["loc"])] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    got = Counter(tuple(r) for r in customer_identity_clusters(spark, data_dir(folder)).collect())
    assert got == brute_force_identities(spark, data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_market_basket_pairs_match_sql(spark, folder):
    assert_same(analytics.market_basket_pairs(spark, data_dir(folder)), duck_connection(data_dir(folder)),
                analytics_sql.MARKET_BASKET_PAIRS_SQL)
