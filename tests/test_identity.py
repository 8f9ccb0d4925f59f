"""Customer identity clusters against a brute-force union-find over the same latest rows."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from starforge.operators.identity import cluster_sizes, components
from starforge.operators.sales import sales_lines
from starforge.plans import identity
from starforge.plans.identity import customer_identity_clusters, identity_keys
from starforge.sources.shop import read_table

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 1, 2)


def _union_find(keys_by_node):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for node, keys in keys_by_node.items():
        parent.setdefault(node, node)
        for k in keys:
            if k in owner:
                a, b = find(node), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def _brute_force(folder):
    con = duckdb.connect()
    customers = con.sql(
        f"""select id, lower(trim(email)) as email from (
              select *, row_number() over (partition by id order by _loaded_at desc) rn
              from read_parquet('{folder}/customers.parquet')) where rn = 1"""
    ).fetchall()
    addresses = con.sql(
        f"""select customer_id, street, zip_code from (
              select *, row_number() over (partition by id order by _loaded_at desc) rn
              from read_parquet('{folder}/addresses.parquet')) where rn = 1"""
    ).fetchall()
    keys = {cid: set() for cid, _ in customers}
    for cid, email in customers:
        if email is not None:
            keys[cid].add(("email", email))
    for cid, street, zip_code in addresses:
        if cid not in keys or street is None or zip_code is None:
            continue
        s = " ".join(street.lower().split())
        z = "".join(ch for ch in zip_code if ch in "0123456789")
        if s and z:
            keys[cid].add(("address", s, z))
    return _union_find(keys)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {
        r.customer_id: (r.cluster_id, r.cluster_size)
        for r in customer_identity_clusters(spark, folder).collect()
    }
    assert got == _brute_force(folder)


def test_transitive_links_and_odd_rows(spark):
    # Made-up customers for the test: 1-2 share an email (one with spaces and capitals), 2-3 share
    # an address written differently, 4's older email matched 1 but its latest does not, 5 has
    # no email, and address 99 belongs to an unknown customer.
    customers = spark.createDataFrame(
        [
            (1, "A@x.com", T0),
            (2, "  a@x.com ", T0),
            (3, "c@x.com", T0),
            (4, "a@x.com", T0),
            (4, "d@x.com", T1),
            (4, "d@x.com", T1),
            (5, None, T0),
            (6, "f@x.com", T0),
        ],
        "id long, email string, _loaded_at timestamp",
    )
    addresses = spark.createDataFrame(
        [
            (10, 2, "1 Main   St ", "12345-000", T0),
            (11, 3, "1 main st", "12.345.000", T0),
            (12, 5, "9 Side Rd", "", T0),
            (13, 6, "9 side rd", "000", T0),
            (13, 6, "7 Old Rd", "111", T1),
            (14, 99, "7 old rd", "111", T0),
            (15, 5, None, "111", T0),
        ],
        "id long, customer_id long, street string, zip_code string, _loaded_at timestamp",
    )
    labels = cluster_sizes(components(identity_keys(customers, addresses)))
    got = sorted((r.node, r.label, r.cluster_size) for r in labels.collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_long_chain_settles(spark):
    # A path 0-1-2-...-40 where each neighbour pair shares one key, smallest id at the far end.
    n = 41
    rows = [(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)]
    memberships = spark.createDataFrame(rows, "node long, key string")
    labels = {r.node: r.label for r in components(memberships).collect()}
    assert labels == {i: 0 for i in range(n)}


def test_hot_key_shared_by_a_third_of_customers(spark):
    # Made-up memberships: 3000 of 9000 customers share one key, the rest pair up on their own keys.
    hot = spark.range(0, 9000, 3).select(F.col("id").alias("node"), F.lit("hot").alias("key"))
    pairs = spark.range(1, 9000).where(F.col("id") % 3 != 0).select(
        F.col("id").alias("node"), F.concat(F.lit("p"), ((F.col("id") - 1) / 3).cast("long")).alias("key")
    )
    labels = cluster_sizes(components(hot.unionByName(pairs)))
    sizes = {r.label: r.cluster_size for r in labels.groupBy("label", "cluster_size").count().collect()}
    assert sizes[0] == 3000
    assert len(sizes) == 1 + 3000
    assert all(size == 2 for label, size in sizes.items() if label != 0)


def test_customer_master_keeps_every_id_and_sale_once(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = {r.person_id: r for r in identity.customer_master(spark, source).collect()}
    versions = {}
    for r in read_table(spark, source, "customers").orderBy("_loaded_at").collect():
        versions[r.id] = r
    person = {i: i for i in versions}
    person |= {r.customer_id: r.cluster_id for r in identity.customer_identity_clusters(spark, source).collect()}
    orders, revenue = {}, {}
    fact = sales_lines(read_table(spark, source, "shop_orders"), read_table(spark, source, "order_items"))
    for r in fact.where("customer_id IS NOT NULL").collect():
        if r.customer_id in person:
            p = person[r.customer_id]
            orders.setdefault(p, set()).add(r.order_id)
            if r.quantity is not None and r.price is not None:
                revenue[p] = revenue.get(p, 0) + r.quantity * r.price
    assert set(rows) == set(person.values())
    for p, r in rows.items():
        ids = sorted((v for i, v in versions.items() if person[i] == p), key=lambda v: (-v._loaded_at.timestamp(), v.id))
        assert r.customer_ids == len(ids)
        assert r.name == next((v.name for v in ids if v.name is not None), None)
        assert r.email == next((v.email.strip(" ").lower() for v in ids if v.email is not None), None)
        assert (r.orders, r.revenue) == (len(orders.get(p, ())), revenue.get(p))
