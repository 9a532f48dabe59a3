"""Ingest of newly landed files, feed by feed, with a report of what each run appended.

The work is done by :mod:`carelake.sources.bronze_tables`. The jobs here start from the names
of the files that the delivered bronze rows came from, so that those are skipped, and append
to bronze tables of their own; no delivered row is copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.lakehouse import Layers
from carelake.plans.feeds import FEEDS
from carelake.sources.bronze import read_bronze
from carelake.sources.bronze_tables import BronzeTable, create_bronze, ingest_landed_lines, skip_files
from carelake.sources.landing import bronze_columns_before_rescue, landing_glob


def tables_after_history(spark: SparkSession, data_dir: str, feeds: Sequence[str] = tuple(FEEDS),
                         layers: Layers | None = None) -> dict[str, BronzeTable]:
    """Empty bronze tables that know which files the rows in ``data_dir`` came from."""
    layers, tables = layers or Layers.trial(), {}
    for feed in feeds:
        delivered = read_bronze(spark, data_dir, feed)
        tables[feed] = BronzeTable(FEEDS[feed], layers.bronze)
        create_bronze(spark, tables[feed], bronze_columns_before_rescue(delivered))
        skip_files(spark, tables[feed], delivered.select("source_data").distinct())
    return tables


def ingest_report(landing: DataFrame, tables: dict[str, BronzeTable]) -> DataFrame:
    """Per feed: files loaded and skipped, rows appended and rescued."""
    spark, parts = landing.sparkSession, []
    for feed, table in tables.items():
        landed = landing.filter(F.col("feed") == feed).select("file_name").distinct()
        skipped = spark.table(table.files).filter("NOT by_line").select("file_name", F.lit(1).alias("seen")).distinct()
        files = landed.join(skipped, "file_name", "left").agg(
            F.count_if(F.col("seen").isNull()).alias("files_loaded"), F.count("seen").alias("files_skipped"))
        rows = spark.table(table.name).agg(F.count("*").alias("rows_appended"), F.count("rescued_data").alias("rows_rescued"))
        parts.append(files.withColumn("feed", F.lit(feed)).join(rows.withColumn("feed", F.lit(feed)), "feed"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------- jobs
def ingest_feed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Append the feed's newly landed files to bronze; return the appended rows."""
    [table] = tables_after_history(spark, data_dir, (feed,)).values()
    ingest_landed_lines(spark, table, landing_glob(data_dir))
    return spark.table(table.name).drop("delivery")


def ingest_readmission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed_files(spark, data_dir, "readmission")


def ingest_provider_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed_files(spark, data_dir, "provider")


def ingest_geovar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_feed_files(spark, data_dir, "medicare")


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three feeds and report what each appended."""
    tables = tables_after_history(spark, data_dir)
    for table in tables.values():
        ingest_landed_lines(spark, table, landing_glob(data_dir))
    return ingest_report(spark.read.parquet(landing_glob(data_dir)), tables)
