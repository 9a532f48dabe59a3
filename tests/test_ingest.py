"""Ingest that remembers what it loaded, and reports on deliveries."""

import datetime

from pyspark.sql import functions as F

from carelake.plans.checks import sample_rows_for_audit
from carelake.plans.providers import provider_changes_between_deliveries


def test_delivery_without_provider_numbers_still_counts(spark, sf):
    raw = spark.read.parquet(f"{sf('sf0.001')}/provider_raw.parquet")
    row = raw.filter("prvdr_num IS NOT NULL").limit(1)
    days = [datetime.datetime(2024, 1, day) for day in (1, 2, 3)]
    first, second, third = (row.withColumns({"source_data": F.lit(name), "load_timestamp": F.lit(day)})
                            for name, day in zip("abc", days))
    bronze = first.unionByName(second.withColumn("prvdr_num", F.lit(None).cast("string"))).unionByName(third)
    found = {r.source_data: (r.previous, r.added, r.removed) for r in provider_changes_between_deliveries(bronze).collect()}
    assert found == {"b": ("a", 0, 1), "c": ("b", 1, 0)}


def test_audit_sample_does_not_depend_on_how_files_are_split(spark, sf):
    bronze = spark.read.parquet(f"{sf('sf0.01')}/readmission_raw.parquet")
    whole = sample_rows_for_audit(bronze, rate=0.05).collect()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split = sample_rows_for_audit(spark.read.parquet(f"{sf('sf0.01')}/readmission_raw.parquet"), rate=0.05).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(str, whole)) == sorted(map(str, split))
