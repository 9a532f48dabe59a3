"""Comparisons of hospitals and counties that build on the gold answers.

Each explains or extends one of them: which urban hospital a rural one should be measured
against, where measures drop out between the answers, which counties lack hospitals, and
which measures the totals count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.cleaning import known_ratio
from carelake.plans.checks import county_latest_profile
from carelake.plans.feeds import READMISSION
from carelake.plans.gold import hospital_outcomes, publish_gold
from carelake.plans.silver import (
    clean_readmission,
    extract_condition_code,
    latest_inputs,
    lookup_condition_name,
    silver_frames,
)
from carelake.sources.bronze import read_bronze


def rural_hospital_counterparts(readmission: DataFrame, provider: DataFrame) -> DataFrame:
    """Each rural hospital's mean excess ratio beside that of the urban one nearest in size.

    The counterpart is found in the same year and state by least difference in beds, ties by
    facility id. No pairs are formed: hospitals are sorted by beds, and each rural one reads the
    nearest urban one on either side. Urban hospitals of equal size are first cut to the one
    with the least id. A window holds one state's hospitals of one year.
    """
    known = known_ratio("excess_readmission_ratio")
    yearly = (readmission.filter("performance_year IS NOT NULL AND facility_id IS NOT NULL")
              .groupBy("performance_year", "facility_id").agg(F.avg(known).alias("ratio")).filter("ratio IS NOT NULL"))
    places = provider.filter("state_code IS NOT NULL AND bed_count IS NOT NULL").select(
        F.col("provider_number").alias("facility_id"), "state_code", "bed_count",
        F.col("cbsa_urban_rural_ind_std").alias("kind"))
    hospitals = yearly.join(places.filter(F.col("kind").isin("U", "R")), "facility_id")

    group = ["performance_year", "state_code"]
    urban = (hospitals.filter("kind = 'U'").groupBy(*group, "bed_count")
             .agg(F.min(F.struct(F.col("facility_id").alias("id"), F.col("bed_count").alias("beds"), "ratio")).alias("urban")))
    rural = hospitals.filter("kind = 'R'").drop("kind")
    by_beds = Window.partitionBy(*group).orderBy("bed_count")  # rows of equal size see each other
    smaller = by_beds.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    larger = by_beds.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    sides = (rural.unionByName(urban, allowMissingColumns=True)
             .withColumns({"below": F.last("urban", ignorenulls=True).over(smaller),
                           "above": F.first("urban", ignorenulls=True).over(larger)})
             .filter("facility_id IS NOT NULL"))

    def distance(side: str):
        return F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(f"{side}.beds") - F.col("bed_count")).alias("apart"),
                                                        F.col(f"{side}.id"), F.col(f"{side}.beds"), F.col(f"{side}.ratio")))

    return sides.withColumn("nearest", F.least(distance("below"), distance("above"))).select(
        "performance_year", "facility_id", "bed_count", "ratio", F.col("nearest.id").alias("counterpart_id"),
        F.col("nearest.beds").alias("counterpart_beds"), F.col("nearest.ratio").alias("counterpart_ratio"),
        (F.col("ratio") - F.col("nearest.ratio")).alias("gap"))


def hospital_condition_funnel(outcomes: DataFrame) -> DataFrame:
    """Per hospital and year, how many measures reach each of the gold answers."""
    known = F.col("excess_ratio").isNotNull() & ~F.isnan("excess_ratio")
    return outcomes.groupBy("facility_id", "performance_year").agg(
        F.count("*").alias("measures"),
        F.count_if(F.col("number_of_readmissions").isNull()).alias("suppressed"),
        F.count_if(known).alias("known_ratio"),
        F.count_if(known & F.col("is_excess_readmission")).alias("excess"),
        F.count_if(known & F.col("urban_rural").isin("U", "R")).alias("classed"),
        F.count_if(known & F.col("dual_eligible_pct").isNotNull()).alias("with_dual_share"))


def underserved_county_profile(readmission: DataFrame, provider: DataFrame, medicare: DataFrame) -> DataFrame:
    """Each county's spending and dual share beside its hospitals, beds and excess readmissions.

    Excess readmissions are those above what the expected rate allows, summed over the measures
    of the county's hospitals in the year of its profile.
    """
    counties = county_latest_profile(medicare).select(
        "geography_code", "performance_year", "total_beneficiaries", "dual_eligible_pct",
        F.col("standardized_medicare_payment_per_capita").alias("std_payment_per_capita"))
    located = provider.withColumn("geography_code", F.concat("fips_state_code", "fips_county_code")).filter(
        "geography_code IS NOT NULL")
    active = F.col("program_termination_code") == "00"
    supply = located.groupBy("geography_code").agg(
        F.count_if(active).alias("active_hospitals"),
        F.count_if(active & (F.col("cbsa_urban_rural_ind_std") == "R")).alias("rural_hospitals"),
        F.sum(F.when(active, F.col("bed_count"))).alias("beds"))

    rates = [F.col(c).cast("double") for c in ("predicted_readmission_rate", "expected_readmission_rate")]
    above = F.col("number_of_discharges") * (rates[0] - rates[1]) / 100
    # summed by hospital before anything is joined, so that busy hospitals don't move row by row
    yearly = (readmission.filter(F.col("facility_id").isNotNull() & above.isNotNull() & ~F.isnan(above))
              .groupBy("facility_id", "performance_year").agg(F.sum(above).alias("above")))
    excess = (yearly.join(located.select(F.col("provider_number").alias("facility_id"), "geography_code"), "facility_id")
              .groupBy("geography_code", "performance_year").agg(F.sum("above").alias("excess_readmissions")))
    none = F.lit(0).cast("bigint")
    return (counties.join(supply, "geography_code", "left").join(excess, ["geography_code", "performance_year"], "left")
            .withColumns({c: F.coalesce(c, none) for c in ("active_hospitals", "rural_hospitals", "beds")})
            .select("geography_code", "performance_year", "total_beneficiaries", "dual_eligible_pct",
                    "std_payment_per_capita", "active_hospitals", "rural_hospitals", "beds",
                    F.try_divide(F.col("total_beneficiaries").cast("double"), F.col("beds")).alias("beneficiaries_per_bed"),
                    "excess_readmissions"))


def double_counted_measures(bronze: DataFrame) -> DataFrame:
    """Measures that silver holds several times because their keys were written differently.

    Hospitals are matched without outer spaces and with lost leading zeros restored, conditions
    by name, whatever the case of the measure's name.
    """
    latest = clean_readmission(latest_inputs(clean_readmission(bronze), READMISSION))
    bare = F.trim("facility_id")
    padded = F.when(bare.rlike("^[0-9]{1,5}$"), F.lpad(bare, 6, "0")).otherwise(bare)
    rows = lookup_condition_name(
        latest.filter("facility_id IS NOT NULL AND performance_year IS NOT NULL").select(
            padded.alias("hospital_id"), "performance_year", "readmission_bk_hash", "number_of_readmissions",
            "load_timestamp", "source_data", extract_condition_code(F.upper("measure_name")).alias("condition_code")))
    last = F.max(F.struct("load_timestamp", "source_data", "number_of_readmissions"))["number_of_readmissions"]
    return (rows.filter("condition_name IS NOT NULL").groupBy("hospital_id", "condition_name", "performance_year")
            .agg(F.sort_array(F.collect_list("readmission_bk_hash")).alias("bk_hashes"),
                 F.coalesce(F.sum("number_of_readmissions"), F.lit(0)).alias("readmissions"),
                 last.alias("latest_readmissions"))
            .filter("size(bk_hashes) > 1")
            .withColumn("overcounted", F.col("readmissions") - F.coalesce("latest_readmissions", F.lit(0))))


# --------------------------------------------------------------------------- jobs
def rural_hospital_counterparts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.rural_hospital_counterparts: rural hospitals against urban ones of their size."""
    silver = silver_frames(spark, data_dir, ("readmission", "provider"))
    return publish_gold(spark, rural_hospital_counterparts(silver["readmission"], silver["provider"]),
                        "rural_hospital_counterparts")


def hospital_condition_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_frames(spark, data_dir)
    return hospital_condition_funnel(hospital_outcomes(silver["readmission"], silver["provider"], silver["medicare"]))


def underserved_county_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.underserved_county_profile: where spending is high and hospitals are few."""
    silver = silver_frames(spark, data_dir)
    return publish_gold(spark, underserved_county_profile(silver["readmission"], silver["provider"], silver["medicare"]),
                        "underserved_county_profile")


def double_counted_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_counted_measures(read_bronze(spark, data_dir, READMISSION))
