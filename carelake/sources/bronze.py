"""Readers for bronze tables and landed lines kept as Parquet in one folder.

``data_dir`` is a folder holding ``<table>.parquet`` for each table. Reading is lazy:
Catalyst prunes to the columns a job uses and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.feeds import FEEDS, FeedSpec

LANDING_TABLE = "landing_lines"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_bronze(spark: SparkSession, data_dir: str, feed: str | FeedSpec) -> DataFrame:
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return read_table(spark, data_dir, spec.bronze_table)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_TABLE)
