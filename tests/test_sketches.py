"""Approximate and sampling queries checked against exact brute-force answers."""

import collections

import pytest
from pyspark.sql import functions as F

from carelake.functions.cleaning import known_ratio
from carelake.plans import checks
from carelake.plans.silver import silver_frames
from carelake.sources.bronze import read_table


@pytest.fixture(scope="module")
def data_dir(sf):
    return sf("sf0.01")


def test_distinct_hospitals_within_bounds(spark, data_dir):
    silver = silver_frames(spark, data_dir, ("readmission",))["readmission"]
    exact = {(r.performance_year, r.state_code): r.n for r in silver.filter(F.col("performance_year").isNotNull())
             .groupBy("performance_year", "state_code").agg(F.count_distinct("facility_id").alias("n")).collect()}
    got = {(r.performance_year, r.state_code): r.est_hospitals
           for r in checks.approx_distinct_hospitals_by_state(silver).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 20 else abs(got[k] - n) <= 0.05 * n


def test_percentiles_are_members_within_rank_error(spark, data_dir):
    silver = silver_frames(spark, data_dir, ("readmission",))["readmission"]
    rows = (silver.filter(F.col("performance_year").isNotNull() & F.col("condition_code").isNotNull())
            .select("performance_year", "condition_code", known_ratio("excess_readmission_ratio").alias("k"))
            .filter(F.col("k").isNotNull()).collect())
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r.performance_year, r.condition_code)].append(r.k)
    for r in checks.approx_ratio_percentiles_by_condition(silver).collect():
        values = groups[(r.performance_year, r.condition_code)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in values
            assert sum(x <= v for x in values) >= q * n - 0.01 * n
            assert sum(x < v for x in values) <= q * n + 0.01 * n


def test_heavy_hitters_exact(spark, data_dir):
    bronze = read_table(spark, data_dir, "readmission_raw")
    ids = [r.facility_id for r in bronze.select("facility_id").collect()]
    n = len(ids)
    counts = collections.Counter(i for i in ids if i is not None)
    got = {r.facility_id: r.est_rows for r in checks.heavy_hitter_facilities(bronze).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.005 * n and abs(got[i] - counts[i]) <= 0.001 * n for i in got)


def test_audit_sample_sizes_and_weights(spark, data_dir):
    bronze = read_table(spark, data_dir, "readmission_raw")
    sizes = {r.source_data: r.n for r in bronze.groupBy("source_data").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = checks.sample_rows_for_audit(bronze, rate=0.05, seed=3).cache()
    got = collections.Counter(r.source_data for r in sample.select("source_data").collect())
    for f, n in sizes.items():
        assert got[f] == max(1, int(n * 0.05 + 0.5))
    weights = {r.source_data: r.w for r in sample.groupBy("source_data").agg(F.sum("sample_weight").alias("w")).collect()}
    assert all(abs(weights[f] - n) < 1e-6 for f, n in sizes.items())
    cols = ["source_data", "facility_id", "measure_name", "end_date", "excess_readmission_ratio", "load_timestamp"]
    assert sample.select(*cols).exceptAll(bronze.select(*cols)).count() == 0
    again = checks.sample_rows_for_audit(bronze, rate=0.05, seed=3)
    assert sample.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert again.select(*cols).exceptAll(sample.select(*cols)).count() == 0
