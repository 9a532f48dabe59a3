"""Generic operators: latest row, dense keys, components, contracts, atomic publishing."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelake import lakehouse
from carelake.operators.components import connected_components
from carelake.operators.contract import validate_contract
from carelake.operators.keys import assign_dense_keys, drop_outdated, latest_per_key
from carelake.plans.comparisons import double_counted_measures
from carelake.plans.feeds import READMISSION
from carelake.plans.quality import duplicate_row_report
from carelake.plans.silver import clean_readmission, latest_inputs


def test_latest_per_key_prefers_latest_and_ignores_null(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([("k", t1, "a"), ("k", t2, "b"), ("k", None, "c"), ("j", None, "d")],
                               "key string, ts timestamp, v string")
    got = {r.key: r.v for r in latest_per_key(df, "key", ["ts", "v"]).collect()}
    assert got == {"k": "b", "j": "d"}


def test_drop_outdated_keeps_the_latest_row_of_each_key(spark):
    rows = [(None if i % 7 == 0 else f"k{i % 7}", i * 37 % 101, None if i % 3 else "x", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, ts int, v string, n int").repartition(3)
    order = ["ts", "v", "n"]
    want = sorted(latest_per_key(df, "key", order).collect(), key=str)
    for run_bytes in (1, 1 << 12, 1 << 25):
        left = drop_outdated(df, "key", order, run_bytes)
        assert sorted(latest_per_key(left, "key", order).collect(), key=str) == want
    assert left.count() <= 7 * 3  # one row for each key and task


@pytest.mark.parametrize("job, holding", [
    (lambda bronze: latest_inputs(clean_readmission(bronze), READMISSION), "Sort ["),
    (double_counted_measures, "Sort ["),
    (lambda bronze: duplicate_row_report(bronze, "readmission"), "HashAggregate("),
])
def test_bronze_rows_are_dealt_out_before_a_task_holds_them(spark, job, holding):
    names = [*READMISSION.inputs, "source_data", "source_code"]
    bronze = spark.createDataFrame([["x"] * len(names)], names).withColumn("load_timestamp", F.current_timestamp())
    plan = job(bronze)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex(holding)  # the scan comes last


def test_latest_per_key_ignores_partitioning(spark):
    rows = [(f"k{i % 7}", i % 5, f"v{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "key string, o int, v string")
    a = sorted(latest_per_key(df.repartition(1), "key", ["o", "v"]).collect())
    b = sorted(latest_per_key(df.repartition(13), "key", ["o", "v"]).collect())
    assert a == b


def test_dense_keys_are_one_to_n(spark):
    df = spark.range(5000).select(F.md5(F.col("id").cast("string")).alias("h"))
    keyed = assign_dense_keys(df.repartition(7), "h", "sk")
    got = keyed.orderBy("h").collect()
    assert [r.sk for r in got] == list(range(1, 5001))


def test_components_match_union_find(spark):
    random.seed(5)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(random.choice(nodes), f"l{random.randrange(40)}") for _ in range(70)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {}
    for n in nodes:
        expected.setdefault(find(n), []).append(n)
    expected_ids = {n: min(g) for g in expected.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "node string, link string"))
    assert {r.node: r.group_id for r in got.collect()} == expected_ids


def test_validate_contract_reports_missing_and_nulls(spark):
    df = spark.createDataFrame([(None, "x")], "k_sk bigint, name string")
    report = {r.column_name: r for r in validate_contract(
        df, "t", [("k_sk", "bigint"), ("name", "string"), ("absent", "int")], ["k_sk"]).collect()}
    assert not report["k_sk"].ok and report["k_sk"].nulls == 1
    assert report["name"].ok
    assert not report["absent"].ok and report["absent"].actual_type is None


def test_failed_publish_keeps_previous_version(spark):
    good = spark.createDataFrame([(1,), (2,)], "k bigint")
    lakehouse.publish(spark, good, "scratch", "guarded", checks=[lakehouse.not_null_check(["k"])])
    # a made-up refresh with a NULL key, which the check must refuse
    bad = spark.createDataFrame([(None,), (3,)], "k bigint")
    with pytest.raises(lakehouse.PublishError):
        lakehouse.publish(spark, bad, "scratch", "guarded", checks=[lakehouse.not_null_check(["k"])])
    assert sorted(r.k for r in spark.table("scratch.guarded").collect()) == [1, 2]


def test_components_follow_a_chain_to_its_end(spark):
    # more links than the propagation used to take rounds
    n = 104
    nodes = spark.createDataFrame([(f"{i:03d}",) for i in range(n)], ["node"]).coalesce(1)
    edges = spark.createDataFrame([(f"{i + k:03d}", i) for i in range(n - 1) for k in (0, 1)], "node string, link int")
    assert connected_components(nodes, edges.coalesce(1)).select("group_id").distinct().count() == 1
