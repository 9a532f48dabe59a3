"""The gold model behind the dashboard: readmission facts with three dimensions.

``gold.fact_readmission`` holds the measures, ``gold.dim_hospital``, ``gold.dim_condition`` and
``gold.dim_county`` the names and attributes. Every fact names one member of each dimension;
where nothing matches, that is the member 'unknown' with key 0.

A member keeps its key for as long as its dimension has it; only new members are numbered, after
the greatest key so far. So the tables can be replaced one after the other, dimensions first,
and readers never find a key that means something else in the meantime. The facts are checked
on their written files before they are published: each key must have its member.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import lakehouse
from carelake.lakehouse import Layers
from carelake.operators.keys import assign_dense_keys
from carelake.plans.checks import county_latest_profile
from carelake.plans.feeds import FEEDS
from carelake.plans.silver import lookup_condition_name, publish_silver, silver_frames

UNKNOWN = 0


def hospital_members(readmission: DataFrame, provider: DataFrame) -> DataFrame:
    """A member for each facility id of either table; provider attributes where they are known."""
    reported = readmission.filter("facility_id IS NOT NULL").groupBy("facility_id").agg(
        F.max("facility_name").alias("reported_name"))
    listed = provider.filter("provider_number IS NOT NULL").select(
        F.col("provider_number").alias("facility_id"), "facility_name", "city_name", "state_code", "bed_count",
        F.col("cbsa_urban_rural_ind_std").alias("urban_rural"), "program_termination_code")
    return (reported.join(listed, "facility_id", "full")
            .withColumn("facility_name", F.coalesce("facility_name", "reported_name")).drop("reported_name"))


def condition_members(readmission: DataFrame) -> DataFrame:
    codes = readmission.filter("condition_code IS NOT NULL").select("condition_code").distinct()
    return lookup_condition_name(codes)


def keyed_members(spark: SparkSession, members: DataFrame, member: str, key: str, layer: str, name: str) -> DataFrame:
    """``members`` with their keys in the dimension as published, new ones numbered after them."""
    if spark.catalog.tableExists(f"{layer}.{name}"):
        known = spark.table(f"{layer}.{name}").filter(F.col(key) != UNKNOWN).select(member, key)
    else:
        known = spark.createDataFrame([], f"{member} string, {key} bigint")
    greatest = known.agg(F.max(key)).first()[0] or UNKNOWN
    new = assign_dense_keys(members.join(known, member, "left_anti").select(member, F.md5(member).alias("hash")),
                            "hash", key).select(member, (F.col(key) + greatest).alias(key))
    unknown = spark.createDataFrame([(UNKNOWN,)], f"{key} bigint")
    keyed = members.join(known.unionByName(new), member)
    return keyed.unionByName(unknown, allowMissingColumns=True).select(key, *members.columns)


def members_exist(dimensions: dict[str, DataFrame]) -> Callable[[DataFrame], list[str]]:
    """A publishing check: every key column of the facts holds only keys of its dimension."""

    def check(facts: DataFrame) -> list[str]:
        missing = {key: facts.select(key).distinct().join(dimension, key, "left_anti").count()
                   for key, dimension in dimensions.items()}
        return [f"{count} values of {key} have no member" for key, count in missing.items() if count]

    return check


def _look_up(facts: DataFrame, dimension: DataFrame, member: str, key: str, value: Column) -> DataFrame:
    """``facts`` with the key of the member that equals ``value``.

    Facts without a value match no member. They get values of their own, so that they don't all
    meet in one task of the join.
    """
    apart = F.concat(F.lit("\0"), "readmission_bk_hash")
    keys = dimension.filter(F.col(key) != UNKNOWN).select(F.col(member).alias("wanted"), key)
    return (facts.withColumn("wanted", F.coalesce(value, apart)).join(keys, "wanted", "left").drop("wanted")
            .withColumn(key, F.coalesce(key, F.lit(UNKNOWN).cast("bigint"))))


def publish_model(spark: SparkSession, readmission: DataFrame, provider: DataFrame, medicare: DataFrame,
                  layers: Layers = Layers()) -> DataFrame:
    """Publish the three dimensions, then the facts; returns the published facts."""
    dimensions = {}
    for name, member, key, members in (
            ("dim_hospital", "facility_id", "hospital_key", hospital_members(readmission, provider)),
            ("dim_condition", "condition_code", "condition_key", condition_members(readmission)),
            ("dim_county", "geography_code", "county_key", county_latest_profile(medicare))):
        keyed = keyed_members(spark, members, member, key, layers.gold, name)
        dimensions[key] = lakehouse.publish(spark, keyed, layers.gold, name, [lakehouse.not_null_check([key])])

    located = provider.filter("provider_number IS NOT NULL").select(
        F.col("provider_number").alias("facility_id"),
        F.concat("fips_state_code", "fips_county_code").alias("county"))
    hospitals = dimensions["hospital_key"].join(located, "facility_id", "left").select("hospital_key", "county")
    measures = readmission.select(
        "readmission_bk_hash", "facility_id", "condition_code", "performance_year", "start_date", "end_date",
        "number_of_discharges", "number_of_readmissions", "excess_readmission_ratio", "predicted_readmission_rate",
        "expected_readmission_rate", "is_excess_readmission")
    facts = _look_up(measures, dimensions["hospital_key"], "facility_id", "hospital_key", F.col("facility_id"))
    facts = _look_up(facts, dimensions["condition_key"], "condition_code", "condition_key", F.col("condition_code"))
    facts = _look_up(facts.join(hospitals, "hospital_key", "left"), dimensions["county_key"], "geography_code",
                     "county_key", F.col("county"))
    return lakehouse.publish(spark, facts.drop("facility_id", "condition_code", "county"), layers.gold,
                             "fact_readmission", [members_exist(dimensions)])


def with_members(spark: SparkSession, facts: DataFrame, layers: Layers = Layers()) -> DataFrame:
    """Each fact's keys and the members they name, as the dashboard reads them."""
    hospital, condition, county = (spark.table(f"{layers.gold}.dim_{d}") for d in ("hospital", "condition", "county"))
    return (facts.join(hospital.select("hospital_key", "facility_id"), "hospital_key")
            .join(condition.select("condition_key", "condition_code"), "condition_key")
            .join(county.select("county_key", F.col("geography_code").alias("county_code")), "county_key")
            .select("readmission_bk_hash", "hospital_key", "condition_key", "county_key", "facility_id",
                    "condition_code", "county_code"))


def publish_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's tables; returns each fact with its members.

    Silver is written once, in layers of its own, since every table reads it several times.
    """
    own = Layers.trial().silver
    silver = {feed: publish_silver(spark, frame, FEEDS[feed], own) for feed, frame in silver_frames(spark, data_dir).items()}
    facts = publish_model(spark, silver["readmission"], silver["provider"], silver["medicare"])
    return with_members(spark, facts)
