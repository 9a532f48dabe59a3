"""Data-quality reports over the bronze feeds.

These explain what the silver rules do to real deliveries: which tokens become NULL,
which values fail their type, how dates parse, which keys collide, how contested the
latest-row choice is, which files repeat rows or arrive late.

Reports that inspect many columns unpivot them into (column, value) rows and aggregate
by (column, value) first. That partial aggregation collapses repeated values before
the shuffle, so a report costs about one pass over the feed whatever its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import lakehouse
from carelake.functions.cleaning import (
    business_key_hash,
    cast_value,
    date_format_matched,
    nullify,
    parse_date,
    proper_case,
    utc_date,
)
from carelake.plans.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION, FeedSpec
from carelake.plans.silver import (
    clean_readmission,
    derive_county_name,
    derive_performance_year,
    derive_state_code,
    extract_condition_code,
    flag_excess_readmission,
    lookup_condition_name,
    recode_urban_rural,
)
from carelake.sources.bronze import read_bronze

FEED_ORDER = ("readmission", "provider", "medicare")


def _unpivot(bronze: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    return bronze.select(*ids, *columns).unpivot(list(ids), list(columns), "column_name", "value")


def _type_case(spec: FeedSpec, value: Column, columns: Sequence[str]) -> Column:
    """Silver type name of the current ``column_name`` ('string' for text columns)."""
    expr = F.lit("string")
    for c in columns:
        t = spec.type_of_input(c)
        if t != "string":
            expr = F.when(F.col("column_name") == c, F.lit(t)).otherwise(expr)
    return expr


def _cast_fails(spec: FeedSpec, value: Column, columns: Sequence[str]) -> Column:
    """True when ``value`` is present but its column's silver cast gives NULL."""
    expr = F.lit(False)
    for c in columns:
        t = spec.type_of_input(c)
        if t != "string":
            expr = F.when(F.col("column_name") == c,
                          value.isNotNull() & cast_value(value, t).isNull()).otherwise(expr)
    return expr


# --------------------------------------------------------------------------- token and type reports
def nullify_feed_tokens(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows per (column, token) that the feed's token rule turns into NULL."""
    return (
        _unpivot(bronze, spec.inputs)
        .filter(F.col("value").isin(list(spec.null_tokens)))
        .groupBy("column_name", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.feed).alias("feed"), "column_name", "token", "rows")
    )


def feed_quality_report(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per kept column: rows, raw NULLs, token NULLs, cast failures, distinct values."""
    values = (_unpivot(bronze, spec.inputs)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    nulled = nullify(F.col("value"), spec.null_tokens)
    is_token = F.col("value").isNotNull() & nulled.isNull()
    fails = _cast_fails(spec, nulled, spec.inputs)
    return (
        values.groupBy("column_name")
        .agg(F.sum("n").alias("rows"),
             F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_raw"),
             F.coalesce(F.sum(F.when(is_token, F.col("n"))), F.lit(0)).alias("null_tokens"),
             F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("cast_failures"),
             F.count("value").alias("distinct_values"))
        .select(F.lit(spec.feed).alias("feed"), "column_name",
                *[F.col(c).cast("bigint").alias(c) for c in
                  ("rows", "null_raw", "null_tokens", "cast_failures", "distinct_values")])
    )


def quarantine_uncastable_values(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw values that survive token nulling but fail their silver type, per file."""
    typed = [c for c in spec.inputs if spec.type_of_input(c) != "string"]
    nulled = nullify(F.col("value"), spec.null_tokens)
    return (
        _unpivot(bronze, typed, ids=("source_data",))
        .filter(_cast_fails(spec, nulled, typed))
        .groupBy("source_data", "column_name", F.col("value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.feed).alias("feed"), "source_data", "column_name", "raw_value",
                _type_case(spec, F.col("raw_value"), typed).alias("target_type"), "rows")
    )


def parse_feed_dates(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every distinct raw date string, the date it parses to and the layout that matched."""
    return (
        _unpivot(bronze, spec.date_columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.feed).alias("feed"), "column_name", "raw",
                parse_date("raw").alias("parsed"), date_format_matched("raw").alias("fmt"), "rows")
    )


# --------------------------------------------------------------------------- derivation reports
def _nulled(c: str, spec: FeedSpec = READMISSION) -> Column:
    return nullify(F.col(c), spec.null_tokens)


def extract_condition_code_report(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy(_nulled("measure_name").alias("measure_name"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("measure_name", extract_condition_code("measure_name").alias("condition_code"), "rows"))


def lookup_condition_name_report(bronze: DataFrame) -> DataFrame:
    codes = (bronze.groupBy(extract_condition_code(_nulled("measure_name")).alias("condition_code"))
             .agg(F.count(F.lit(1)).alias("rows")))
    return lookup_condition_name(codes).select("condition_code", "condition_name", "rows")


def derive_performance_year_report(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy(_nulled("end_date").alias("end_date"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("end_date", derive_performance_year("end_date").alias("performance_year"),
                    F.year(parse_date("end_date")).alias("end_year"), "rows"))


def flag_excess_readmission_report(bronze: DataFrame) -> DataFrame:
    ratio = cast_value(F.col("excess_readmission_ratio"), "float")
    return (bronze.groupBy(_nulled("excess_readmission_ratio").alias("excess_readmission_ratio"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("excess_readmission_ratio", ratio.alias("ratio"),
                    flag_excess_readmission(ratio).alias("is_excess"), "rows"))


def recode_urban_rural_report(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy("cbsa_urbn_rrl_ind").agg(F.count(F.lit(1)).alias("rows"))
            .select("cbsa_urbn_rrl_ind", recode_urban_rural("cbsa_urbn_rrl_ind").alias("std"),
                    nullify(F.col("cbsa_urbn_rrl_ind"), PROVIDER.null_tokens).alias("nulled"), "rows"))


def derive_state_and_county_report(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy("bene_geo_lvl", "bene_geo_desc").agg(F.count(F.lit(1)).alias("rows"))
            .select("bene_geo_lvl", "bene_geo_desc",
                    derive_state_code("bene_geo_lvl", "bene_geo_desc").alias("state_code"),
                    derive_county_name("bene_geo_lvl", "bene_geo_desc").alias("county_name"), "rows"))


def apply_name_case_report(bronze: DataFrame, columns: Sequence[str] = ("fac_name", "city_name")) -> DataFrame:
    return (
        _unpivot(bronze, columns).filter(F.col("value").isNotNull())
        .select("column_name", "value").distinct()
        .select("column_name", "value", F.upper("value").alias("upper"),
                F.lower("value").alias("lower"), proper_case("value").alias("proper"))
    )


# --------------------------------------------------------------------------- keys and versions
def hash_business_keys(bronze: DataFrame) -> DataFrame:
    """Distinct cleaned readmission keys, their hash, and how many tuples share the hash."""
    keys = ["facility_id", "condition_code", "start_date", "end_date"]
    tuples = (clean_readmission(bronze).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("bk_hash", business_key_hash(keys)))
    per_hash = tuples.groupBy("bk_hash").agg(F.count(F.lit(1)).alias("tuples_on_hash"))
    return tuples.join(per_hash, "bk_hash").select(*keys, "bk_hash", "rows", "tuples_on_hash")


VERSION_COLUMNS = ("excess_readmission_ratio", "predicted_readmission_rate",
                   "expected_readmission_rate", "number_of_discharges", "number_of_readmissions")


def latest_per_business_key(bronze: DataFrame) -> DataFrame:
    """Per key hash: rows, the winning row's lineage, rows tied on its load time, versions.

    Three aggregates joined on the hash; each has a partial step before its shuffle, so
    a key holding a large share of the feed is reduced on the map side.
    """
    rows = clean_readmission(bronze)
    h = READMISSION.hash_column
    top = rows.groupBy(h).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.struct("load_timestamp", "source_data", "__raw")).alias("__w"))
    ties = rows.groupBy(h, "load_timestamp").agg(F.count(F.lit(1)).alias("tied_rows"))
    versions = (rows.groupBy(h, *VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
                .groupBy(h).agg(F.count(F.lit(1)).alias("versions")))
    return (
        top.select(h, "rows", F.col("__w.load_timestamp").alias("winner_load_timestamp"),
                   F.col("__w.source_data").alias("winner_source_data"))
        .join(ties.withColumnRenamed("load_timestamp", "winner_load_timestamp"),
              [h, "winner_load_timestamp"], "left")
        .join(versions, h)
        .select(h, "rows", "winner_load_timestamp", "winner_source_data",
                F.coalesce("tied_rows", F.lit(0)).alias("tied_rows"), "versions")
    )


CHANGE_COLUMNS = ("number_of_discharges", "number_of_readmissions", "excess_readmission_ratio",
                  "predicted_readmission_rate", "expected_readmission_rate", "footnote")


def restated_measure_changes(bronze: DataFrame) -> DataFrame:
    """Each time a later delivery restated a measure with different values.

    Exact repeats are collapsed by an aggregate first (they can never form a differing
    pair), so the window per key only sees distinct deliveries of that key.
    """
    h = READMISSION.hash_column
    distinct_rows = (clean_readmission(bronze)
                     .select(h, "load_timestamp", "source_data", *CHANGE_COLUMNS).distinct())
    w = Window.partitionBy(h).orderBy("load_timestamp", "source_data", *CHANGE_COLUMNS)
    prev = {c: F.lag(c).over(w) for c in CHANGE_COLUMNS}
    with_prev = distinct_rows.select(
        h, "load_timestamp", "source_data",
        F.lag("load_timestamp").over(w).alias("from_load"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("__has_prev"),
        *[(~F.col(c).eqNullSafe(prev[c])).alias(f"__d_{c}") for c in CHANGE_COLUMNS],
    )
    changed = F.filter(F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in CHANGE_COLUMNS]),
                       lambda x: x.isNotNull())
    return (
        with_prev.filter(F.col("__has_prev")).withColumn("changed", changed)
        .filter(F.size("changed") > 0)
        .select(h, "from_load", F.col("load_timestamp").alias("to_load"),
                F.col("source_data").alias("to_source"), "changed")
    )


# --------------------------------------------------------------------------- file reports
def late_file_report(bronze: DataFrame, max_lag_days: int = 1200) -> DataFrame:
    """Files loaded long after the end of the period they report.

    ``newer_before`` asks whether any file with a later period end was loaded earlier.
    It is answered with a running minimum over the distinct period ends (a list bounded
    by the calendar), joined back to the files.
    """
    files = bronze.groupBy("source_data").agg(
        F.max(parse_date("end_date")).alias("period_end"),
        F.min("load_timestamp").alias("first_load"))
    known = files.filter(F.col("period_end").isNotNull())
    by_end = known.groupBy("period_end").agg(F.min("first_load").alias("__first"))
    later = Window.orderBy(F.desc("period_end")).rowsBetween(Window.unboundedPreceding, -1)
    earliest_later = by_end.select("period_end", F.min("__first").over(later).alias("__later_first"))
    return (
        known.withColumn("lag_days", F.datediff(utc_date("first_load"), F.col("period_end")))
        .filter(F.col("lag_days") > max_lag_days)
        .join(earliest_later, "period_end")
        .select("source_data", "period_end", "first_load", F.col("lag_days").cast("int"),
                F.coalesce(F.col("__later_first") < F.col("first_load"), F.lit(False)).alias("newer_before"))
    )


def duplicate_row_report(bronze: DataFrame, feed: str) -> DataFrame:
    """Per file with repeats: rows, distinct rows, repeated rows, largest copy count.

    Rows are dealt out before they are counted. Few of them repeat, so counting them in the tasks
    that read them would hold nearly all that a task reads.
    """
    copies = bronze.repartition(*bronze.columns).groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        copies.groupBy("source_data")
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
             F.max("__n").alias("max_copies"))
        .filter(F.col("rows") > F.col("distinct_rows"))
        .select(F.lit(feed).alias("feed"), "source_data", F.col("rows").cast("bigint"),
                "distinct_rows", (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
                F.col("max_copies").cast("bigint"))
    )


def bronze_file_inventory(bronze: DataFrame, feed: str) -> DataFrame:
    return (
        bronze.groupBy("source_data")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("load_timestamp").alias("first_load"),
             F.max("load_timestamp").alias("last_load"),
             F.count("rescued_data").alias("rescued_rows"),
             F.count_distinct("load_timestamp").alias("loads"))
        .select(F.lit(feed).alias("feed"), "source_data", "rows", "first_load", "last_load",
                "rescued_rows", "loads")
    )


# --------------------------------------------------------------------------- jobs
def _all_feeds(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    out = None
    for feed in FEED_ORDER:
        part = fn(read_bronze(spark, data_dir, FEEDS[feed]), FEEDS[feed])
        out = part if out is None else out.unionByName(part)
    return out


def nullify_feed_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_feeds(spark, data_dir, nullify_feed_tokens)


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_feeds(spark, data_dir, feed_quality_report)


def quarantine_uncastable_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uncastable values of all feeds to the quarantine side table."""
    df = _all_feeds(spark, data_dir, quarantine_uncastable_values)
    return lakehouse.publish(spark, df, "quarantine", "uncastable_values")


def parse_feed_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return (parse_feed_dates(read_bronze(spark, data_dir, READMISSION), READMISSION)
            .unionByName(parse_feed_dates(read_bronze(spark, data_dir, PROVIDER), PROVIDER)))


def extract_condition_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_condition_code_report(read_bronze(spark, data_dir, READMISSION))


def lookup_condition_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_condition_name_report(read_bronze(spark, data_dir, READMISSION))


def derive_performance_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_performance_year_report(read_bronze(spark, data_dir, READMISSION))


def flag_excess_readmission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_excess_readmission_report(read_bronze(spark, data_dir, READMISSION))


def recode_urban_rural_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recode_urban_rural_report(read_bronze(spark, data_dir, PROVIDER))


def derive_state_and_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_state_and_county_report(read_bronze(spark, data_dir, MEDICARE))


def apply_name_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_name_case_report(read_bronze(spark, data_dir, PROVIDER))


def hash_business_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_business_keys(read_bronze(spark, data_dir, READMISSION))


def latest_per_business_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_business_key(read_bronze(spark, data_dir, READMISSION))


def restated_measure_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_measure_changes(read_bronze(spark, data_dir, READMISSION))


def late_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_file_report(read_bronze(spark, data_dir, READMISSION))


def duplicate_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_feeds(spark, data_dir, lambda df, spec: duplicate_row_report(df, spec.feed))


def bronze_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_feeds(spark, data_dir, lambda df, spec: bronze_file_inventory(df, spec.feed))
