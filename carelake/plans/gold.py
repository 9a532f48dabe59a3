"""Gold tables: outcome comparisons built on the silver tables.

All functions take silver DataFrames and return lazy plans made of aggregations, joins
and windows. Windows are only partitioned by keys whose groups are naturally bounded
(a hospital's years, a state's hospitals, a year's counties); totals that span many
rows are computed as aggregates first and joined back, so no single task receives a
whole table. Small dimension-like results (per-year medians, per condition-year means)
are joined without hints and left to adaptive execution, which broadcasts them only
after measuring their size.

The ``<name>(spark, data_dir)`` jobs at the bottom build silver from the bronze tables
in ``data_dir``, compute the gold result and publish it as ``gold.<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import lakehouse
from carelake.functions.cleaning import known_ratio
from carelake.operators.keys import latest_per_key
from carelake.plans.silver import silver_frames

HIP_KNEE = ("HIP-KNEE", "THA/TKA")


def _ratio(df: DataFrame, column: str = "excess_readmission_ratio") -> DataFrame:
    """Add ``known_ratio``: the ratio widened to DOUBLE, NULL when NULL or NaN."""
    return df.withColumn("known_ratio", known_ratio(column))


def _share(numerator, denominator):
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _excess_share():
    return _share(F.count_if(F.col("is_excess_readmission")),
                  F.count("is_excess_readmission"))


def _both_known(a: str = "number_of_readmissions", b: str = "number_of_discharges"):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def _pooled_sums():
    both = _both_known()
    return [
        F.coalesce(F.sum(F.when(both, F.col("number_of_readmissions"))), F.lit(0)).cast("bigint").alias("readmissions"),
        F.coalesce(F.sum(F.when(both, F.col("number_of_discharges"))), F.lit(0)).cast("bigint").alias("discharges"),
    ]


# --------------------------------------------------------------------------- outcomes base
def county_dimension(medicare: DataFrame) -> DataFrame:
    """All-ages county rows, one per (performance_year, geography_code).

    When several rows share a code and year, the greatest geography_name wins.
    """
    counties = medicare.filter(
        (F.lower("geography_level") == "county") & (F.col("beneficiary_age_level") == "All")
        & F.col("geography_code").isNotNull() & F.col("performance_year").isNotNull()
    ).select("performance_year", "geography_code", "geography_name", "dual_eligible_pct",
             "acute_readmission_pct", "standardized_medicare_payment_per_capita")
    return latest_per_key(counties, ["performance_year", "geography_code"], ["geography_name"])


def hospital_outcomes(readmission: DataFrame, provider: DataFrame, medicare: DataFrame) -> DataFrame:
    """Every silver readmission row with its provider and county attributes.

    Two left equi-joins, so the row count is that of silver readmission: the provider
    side is unique on provider_number and the county side is reduced to one row per
    year and code before joining.
    """
    prov = provider.filter(F.col("provider_number").isNotNull()).select(
        F.col("provider_number").alias("facility_id"),
        F.lit(True).alias("provider_matched"),
        F.col("cbsa_urban_rural_ind_std").alias("__ind"),
        "bed_count",
        F.concat("fips_state_code", "fips_county_code").alias("__county"),
    )
    county = county_dimension(medicare).select(
        "performance_year",
        F.col("geography_code").alias("__county"),
        F.col("geography_code").alias("county_code"),
        "dual_eligible_pct", "acute_readmission_pct",
        F.col("standardized_medicare_payment_per_capita").alias("std_payment_per_capita"),
    )
    base = readmission.select(
        "readmission_bk_hash", "facility_id", "condition_code", "condition_name",
        "performance_year",
        F.col("excess_readmission_ratio").cast("double").alias("excess_ratio"),
        "is_excess_readmission", "number_of_discharges", "number_of_readmissions",
    )
    joined = (
        base.join(prov, "facility_id", "left")
        .join(county, ["performance_year", "__county"], "left")
    )
    return joined.select(
        "readmission_bk_hash", "facility_id", "condition_code", "condition_name",
        "performance_year", "excess_ratio", "is_excess_readmission",
        "number_of_discharges", "number_of_readmissions",
        F.coalesce(F.col("provider_matched"), F.lit(False)).alias("provider_matched"),
        F.when(F.col("__ind").isin("U", "R"), F.col("__ind")).otherwise(F.lit("unknown")).alias("urban_rural"),
        "bed_count", "county_code", "dual_eligible_pct", "acute_readmission_pct",
        "std_payment_per_capita",
    )


# --------------------------------------------------------------------------- the four questions
def top_hospitals_by_excess_ratio(readmission: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the k hospitals with the highest mean excess ratio.

    ``row_number() <= k`` lets Spark keep only k rows per year in each task before the
    shuffle (a partial group limit), so a year never moves whole to one task.
    """
    per_hospital = (
        _ratio(readmission)
        .filter(F.col("performance_year").isNotNull() & F.col("facility_id").isNotNull()
                & F.col("known_ratio").isNotNull())
        .groupBy("performance_year", "facility_id")
        .agg(F.max("facility_name").alias("facility_name"),
             F.avg("known_ratio").alias("mean_excess_ratio"),
             F.count("known_ratio").alias("measures"),
             F.count_if(F.col("known_ratio") > 1).alias("excess_measures"))
    )
    w = Window.partitionBy("performance_year").orderBy(F.desc("mean_excess_ratio"), F.asc("facility_id"))
    return (
        per_hospital.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("performance_year", F.col("rank").cast("int"), "facility_id", "facility_name",
                "mean_excess_ratio", "measures", "excess_measures")
    )


def rural_vs_urban(outcomes: DataFrame) -> DataFrame:
    """Urban, rural and unknown-class hospitals compared per year."""
    both = _both_known()
    return (
        _ratio(outcomes, "excess_ratio")
        .filter(F.col("performance_year").isNotNull())
        .groupBy("performance_year", "urban_rural")
        .agg(F.count_distinct("facility_id").alias("hospitals"),
             F.avg("known_ratio").alias("mean_excess_ratio"),
             _excess_share().alias("excess_share"),
             F.sum(F.when(both, F.col("number_of_readmissions"))).alias("__r"),
             F.sum(F.when(both, F.col("number_of_discharges"))).alias("__d"))
        .select("performance_year", "urban_rural", "hospitals", "mean_excess_ratio",
                "excess_share", _share(F.col("__r"), F.nullif(F.col("__d"), F.lit(0))).alias("pooled_readmission_rate"))
    )


def readmissions_by_condition(readmission: DataFrame) -> DataFrame:
    """Per year and condition: readmissions, share of the year, rank, suppressed rows."""
    per_condition = (
        readmission.filter(F.col("performance_year").isNotNull())
        .groupBy("performance_year", "condition_name")
        .agg(F.coalesce(F.sum("number_of_readmissions"), F.lit(0)).cast("bigint").alias("readmissions"),
             F.count_if(F.col("number_of_readmissions").isNull()).alias("suppressed_rows"),
             F.count(F.lit(1)).alias("rows"))
    )
    # A year has one row per condition name here, so these windows are small.
    year = Window.partitionBy("performance_year")
    return per_condition.select(
        "performance_year", "condition_name", "readmissions",
        _share(F.col("readmissions"), F.nullif(F.sum("readmissions").over(year), F.lit(0))).alias("share"),
        F.rank().over(year.orderBy(F.desc("readmissions"))).cast("int").alias("rank"),
        "suppressed_rows", "rows",
    )


def _corr_and_slope(x: str, y: str, suffix: str) -> list:
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(pair, F.col(x)), F.when(pair, F.col(y))
    n = F.count_if(pair)
    sd = F.stddev_samp(xs) * F.stddev_samp(ys)
    corr = F.when(n >= 2, F.try_divide(F.covar_samp(xs, ys), F.nullif(sd, F.lit(0.0))))
    slope = F.when(n >= 2, F.try_divide(F.covar_samp(xs, ys), F.nullif(F.var_samp(xs), F.lit(0.0))))
    return [n.alias(f"n_{suffix}"), corr.alias(f"corr_{suffix}"), slope.alias(f"slope_{suffix}")]


def medicaid_outcome_correlation(outcomes: DataFrame) -> DataFrame:
    """Per year: correlation and slope of county outcomes on county dual-eligible share.

    Two-level aggregate: first one point per (year, county), then moments per year.
    """
    points = (
        _ratio(outcomes, "excess_ratio")
        .filter(F.col("performance_year").isNotNull() & F.col("county_code").isNotNull())
        .groupBy("performance_year", "county_code")
        .agg(F.max("dual_eligible_pct").alias("x"),
             F.avg("known_ratio").alias("y_err"),
             F.max("acute_readmission_pct").alias("y_acute"))
    )
    return (
        points.groupBy("performance_year")
        .agg(*_corr_and_slope("x", "y_err", "err"), *_corr_and_slope("x", "y_acute", "acute"))
        .select("performance_year", "n_err", "corr_err", "slope_err",
                "n_acute", "corr_acute", "slope_acute")
    )


def rural_medicaid_spending(outcomes: DataFrame) -> DataFrame:
    """Per year, class and high/low county dual share: mean ratio and mean payment per head.

    The per-year median is exact over the year's distinct counties (one value each), a
    set bounded by the number of counties.
    """
    rows = _ratio(outcomes, "excess_ratio").filter(
        F.col("performance_year").isNotNull() & F.col("county_code").isNotNull()
        & F.col("dual_eligible_pct").isNotNull())
    counties = rows.groupBy("performance_year", "county_code").agg(
        F.max("dual_eligible_pct").alias("dual"),
        F.max("std_payment_per_capita").alias("payment"))
    medians = counties.groupBy("performance_year").agg(F.median("dual").alias("__m"))
    grouped_counties = counties.join(medians, "performance_year").select(
        "performance_year", "county_code", "payment",
        F.when(F.col("dual") >= F.col("__m"), F.lit("high")).otherwise(F.lit("low")).alias("dual_group"))
    tagged = rows.join(grouped_counties.select("performance_year", "county_code", "dual_group"),
                       ["performance_year", "county_code"])
    per_group = tagged.groupBy("performance_year", "urban_rural", "dual_group").agg(
        F.count_distinct("facility_id").alias("hospitals"),
        F.count_distinct("county_code").alias("counties"),
        F.avg("known_ratio").alias("mean_excess_ratio"))
    payments = (
        tagged.select("performance_year", "urban_rural", "dual_group", "county_code").distinct()
        .join(grouped_counties.select("performance_year", "county_code", "payment"),
              ["performance_year", "county_code"])
        .groupBy("performance_year", "urban_rural", "dual_group")
        .agg(F.avg("payment").alias("mean_std_payment"))
    )
    return per_group.join(payments, ["performance_year", "urban_rural", "dual_group"], "left").select(
        "performance_year", "urban_rural", "dual_group", "hospitals", "counties",
        "mean_excess_ratio", "mean_std_payment")


# --------------------------------------------------------------------------- more reports
def state_readmission_summary(readmission: DataFrame) -> DataFrame:
    return (
        _ratio(readmission).filter(F.col("performance_year").isNotNull())
        .groupBy("performance_year", "state_code")
        .agg(F.count_distinct("facility_id").alias("hospitals"),
             F.count(F.lit(1)).alias("rows"),
             F.avg("known_ratio").alias("mean_excess_ratio"),
             F.count_if(F.col("is_excess_readmission")).alias("excess_rows"),
             F.count_if(F.col("number_of_readmissions").isNull()).alias("suppressed_rows"),
             *_pooled_sums())
        .select("performance_year", "state_code", "hospitals", "rows", "mean_excess_ratio",
                "excess_rows", "suppressed_rows", "discharges", "readmissions")
    )


def _hospital_year_means(readmission: DataFrame, *keys: str) -> DataFrame:
    cond = F.col("known_ratio").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (_ratio(readmission).filter(cond).groupBy(*keys)
            .agg(F.avg("known_ratio").alias("mean_excess_ratio")))


def hospital_rank_within_state(readmission: DataFrame) -> DataFrame:
    """Rank hospitals within state and year by mean excess ratio (ties share a rank)."""
    means = _hospital_year_means(readmission, "performance_year", "state_code", "facility_id")
    w = Window.partitionBy("performance_year", "state_code")
    ordered = w.orderBy(F.desc("mean_excess_ratio"))
    return means.select(
        "performance_year", "state_code", "facility_id", "mean_excess_ratio",
        F.rank().over(ordered).cast("int").alias("state_rank"),
        F.count(F.lit(1)).over(w).alias("hospitals_in_state"),
        F.percent_rank().over(ordered).alias("pct_rank"),
    )


def hospital_err_trend(readmission: DataFrame) -> DataFrame:
    """Change of each hospital's yearly mean ratio per condition against its previous reported year."""
    means = _hospital_year_means(readmission, "facility_id", "condition_code", "performance_year")
    w = Window.partitionBy("facility_id", "condition_code").orderBy("performance_year")
    return (
        means.select("facility_id", "condition_code", "performance_year",
                     F.col("mean_excess_ratio").alias("ratio"),
                     F.lag("performance_year").over(w).alias("prev_year"),
                     F.lag("mean_excess_ratio").over(w).alias("prev_ratio"))
        .withColumn("change", F.col("ratio") - F.col("prev_ratio"))
    )


def persistent_excess_hospitals(readmission: DataFrame, min_years: int = 3) -> DataFrame:
    """Maximal runs of consecutive years whose mean ratio is above 1, at least ``min_years`` long."""
    yearly = _hospital_year_means(readmission, "facility_id", "performance_year")
    excess = yearly.filter(F.col("mean_excess_ratio") > 1)
    w = Window.partitionBy("facility_id").orderBy("performance_year")
    runs = excess.withColumn("__run", F.col("performance_year") - F.row_number().over(w))
    return (
        runs.groupBy("facility_id", "__run")
        .agg(F.min("performance_year").alias("first_year"),
             F.max("performance_year").alias("last_year"),
             F.count(F.lit(1)).alias("__n"),
             F.avg("mean_excess_ratio").alias("mean_excess_ratio"))
        .filter(F.col("__n") >= min_years)
        .select("facility_id", F.col("first_year").cast("int"), F.col("last_year").cast("int"),
                (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("years"),
                "mean_excess_ratio")
    )


def hospital_vs_national_by_condition(readmission: DataFrame) -> DataFrame:
    rows = _ratio(readmission).filter(
        F.col("facility_id").isNotNull() & F.col("condition_code").isNotNull()
        & F.col("performance_year").isNotNull() & F.col("known_ratio").isNotNull())
    keys = ["condition_code", "performance_year"]
    national = rows.groupBy(*keys).agg(F.avg("known_ratio").alias("national_mean"),
                                       F.count_distinct("facility_id").alias("hospitals"))
    hospital = rows.groupBy("facility_id", *keys).agg(F.avg("known_ratio").alias("hospital_mean"))
    return hospital.join(national, keys).select(
        "facility_id", "condition_code", "performance_year", "hospital_mean", "national_mean",
        (F.col("hospital_mean") - F.col("national_mean")).alias("difference"), "hospitals")


def readmission_rate_by_hospital_year(readmission: DataFrame) -> DataFrame:
    both = _both_known()
    return (
        readmission.filter(F.col("performance_year").isNotNull() & F.col("facility_id").isNotNull())
        .groupBy("facility_id", "performance_year")
        .agg(F.count_if(both).alias("counted_rows"), *_pooled_sums(),
             F.count_distinct("condition_code").alias("conditions"))
        .select("facility_id", "performance_year", "counted_rows", "readmissions", "discharges",
                _share(F.col("readmissions"), F.nullif(F.col("discharges"), F.lit(0))).alias("rate"),
                "conditions")
    )


def suppression_rates_by_hospital(readmission: DataFrame) -> DataFrame:
    r = F.col("excess_readmission_ratio")
    return (
        readmission.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(F.col("number_of_discharges").isNull()).alias("suppressed_discharges"),
             F.count_if(F.col("number_of_readmissions").isNull()).alias("suppressed_readmissions"),
             F.count_if(r.isNull() | F.isnan(r)).alias("unknown_ratio"))
        .withColumn("share_suppressed", _share(F.col("suppressed_readmissions"), F.col("rows")))
    )


# Output columns of the state-by-condition heat map and the condition codes behind each.
HEATMAP_CONDITIONS = (
    ("ami", ("AMI",)), ("copd", ("COPD",)), ("hf", ("HF",)), ("pn", ("PN",)),
    ("cabg", ("CABG",)), ("hip_knee", HIP_KNEE),
)


def condition_excess_by_state(readmission: DataFrame) -> DataFrame:
    """Share of excess measures per year, state and condition, one column per condition.

    Conditional aggregates in one pass instead of a pivot, so no extra job lists the
    pivot values first.
    """
    codes = [c for _, cs in HEATMAP_CONDITIONS for c in cs]
    rows = readmission.filter(F.col("performance_year").isNotNull()
                              & F.col("condition_code").isin(codes))
    aggs = []
    for name, cs in HEATMAP_CONDITIONS:
        hit = F.col("condition_code").isin(list(cs))
        aggs.append(_share(F.count_if(hit & F.col("is_excess_readmission")),
                           F.count_if(hit & F.col("is_excess_readmission").isNotNull())).alias(name))
    return rows.groupBy("performance_year", "state_code").agg(*aggs)


def readmission_rollup(readmission: DataFrame) -> DataFrame:
    """Readmissions and discharges with subtotals per (year, state), per year and overall."""
    gid = F.col("__gid")
    level = (F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3))
    return (
        readmission.filter(F.col("performance_year").isNotNull())
        .rollup("performance_year", "state_code", "condition_name")
        .agg(*_pooled_sums(), F.count(F.lit(1)).alias("rows"),
             F.grouping_id("performance_year", "state_code", "condition_name").alias("__gid"))
        .select(level.cast("int").alias("level"), "performance_year", "state_code",
                "condition_name", "readmissions", "discharges", "rows")
    )


def bed_size_band(bed_count: str = "bed_count"):
    b = F.col(bed_count)
    return (F.when(b.isNull(), "unknown").when(b < 50, "<50").when(b < 100, "50-99")
            .when(b < 300, "100-299").otherwise("300+"))


def bed_size_band_outcomes(outcomes: DataFrame) -> DataFrame:
    return (
        _ratio(outcomes, "excess_ratio").filter(F.col("performance_year").isNotNull())
        .withColumn("band", bed_size_band())
        .groupBy("performance_year", "band")
        .agg(F.count_distinct("facility_id").alias("hospitals"),
             F.avg("known_ratio").alias("mean_excess_ratio"),
             _excess_share().alias("excess_share"))
    )


def dual_share_quintile_outcomes(outcomes: DataFrame, groups: int = 5) -> DataFrame:
    """Counties of each year cut into equal-count groups by dual share (``ntile``)."""
    rows = _ratio(outcomes, "excess_ratio").filter(
        F.col("performance_year").isNotNull() & F.col("county_code").isNotNull()
        & F.col("dual_eligible_pct").isNotNull())
    counties = rows.groupBy("performance_year", "county_code").agg(F.max("dual_eligible_pct").alias("dual"))
    # One row per county of the year: bounded by the number of counties.
    w = Window.partitionBy("performance_year").orderBy("dual", "county_code")
    tiles = counties.withColumn("quintile", F.ntile(groups).over(w).cast("int"))
    per_tile = tiles.groupBy("performance_year", "quintile").agg(
        F.count(F.lit(1)).alias("counties"), F.min("dual").alias("min_dual"),
        F.max("dual").alias("max_dual"))
    per_rows = (rows.join(tiles.select("performance_year", "county_code", "quintile"),
                          ["performance_year", "county_code"])
                .groupBy("performance_year", "quintile")
                .agg(F.count_distinct("facility_id").alias("hospitals"),
                     F.avg("known_ratio").alias("mean_excess_ratio")))
    return per_tile.join(per_rows, ["performance_year", "quintile"], "left").select(
        "performance_year", "quintile", "counties", "min_dual", "max_dual", "hospitals",
        "mean_excess_ratio")


def county_match_coverage(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.groupBy("performance_year")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(F.col("provider_matched")).alias("with_provider"),
             F.count_if(F.col("county_code").isNotNull()).alias("with_county"))
        .withColumn("county_share", _share(F.col("with_county"), F.col("rows")))
    )


def excess_ratio_inputs(outcomes: DataFrame) -> DataFrame:
    """Rows usable by the driver regression: known ratio, dual share, beds > 0, class U or R."""
    return _ratio(outcomes, "excess_ratio").filter(
        F.col("known_ratio").isNotNull() & F.col("dual_eligible_pct").isNotNull()
        & (F.col("bed_count") > 0) & F.col("urban_rural").isin("U", "R")
    ).select(
        F.col("known_ratio").alias("y"),
        F.col("dual_eligible_pct").alias("dual_eligible_pct"),
        (F.col("urban_rural") == "R").cast("double").alias("rural"),
        F.log(F.col("bed_count").cast("double")).alias("log_beds"),
    )


# --------------------------------------------------------------------------- provider checks
def orphan_readmission_facilities(readmission: DataFrame, provider: DataFrame) -> DataFrame:
    """Facility ids without an exact provider match, and whether a repaired id would match."""
    numbers = provider.filter(F.col("provider_number").isNotNull()).select(
        F.col("provider_number").alias("facility_id")).distinct()
    ids = (readmission.filter(F.col("facility_id").isNotNull())
           .groupBy("facility_id").agg(F.count(F.lit(1)).alias("rows")))
    orphans = ids.join(numbers, "facility_id", "left_anti")
    trimmed = F.trim(F.col("facility_id"))
    repaired = F.when(trimmed.rlike("^[0-9]{1,5}$"), F.lpad(trimmed, 6, "0")).otherwise(trimmed)
    candidates = orphans.withColumn("__repaired", repaired)
    hits = numbers.select(F.col("facility_id").alias("__repaired"), F.lit(True).alias("__hit"))
    return candidates.join(hits, "__repaired", "left").select(
        "facility_id", "rows", F.coalesce(F.col("__hit"), F.lit(False)).alias("padded_match"))


def providers_without_measures(readmission: DataFrame, provider: DataFrame) -> DataFrame:
    ids = readmission.filter(F.col("facility_id").isNotNull()).select(
        F.col("facility_id").alias("provider_number"))
    return (provider.filter(F.col("provider_number").isNotNull())
            .join(ids, "provider_number", "left_anti")
            .select("provider_number", "facility_name", "state_code", "bed_count",
                    "program_termination_code"))


def terminated_providers_still_reporting(readmission: DataFrame, provider: DataFrame) -> DataFrame:
    newest = readmission.agg(F.max("performance_year").alias("newest_year"))
    current = (readmission.join(newest, F.col("performance_year") == F.col("newest_year"))
               .groupBy("facility_id", "newest_year").agg(F.count(F.lit(1)).alias("rows")))
    terminated = provider.filter(F.col("program_termination_code").isNotNull()
                                 & (F.col("program_termination_code") != "00")
                                 & F.col("provider_number").isNotNull())
    return terminated.join(current, terminated.provider_number == current.facility_id).select(
        "provider_number", "program_termination_code",
        F.col("newest_year").cast("int").alias("newest_year"), "rows")


# --------------------------------------------------------------------------- jobs
def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_frames(spark, data_dir)
    return hospital_outcomes(s["readmission"], s["provider"], s["medicare"])


def _readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_frames(spark, data_dir, ("readmission",))["readmission"]


def publish_gold(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return lakehouse.publish(spark, df, "gold", name)


def hospital_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.hospital_outcomes: the joined base of all outcome comparisons."""
    return publish_gold(spark, _outcomes(spark, data_dir), "hospital_outcomes")


def top_hospitals_by_excess_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.top_hospitals_by_excess_ratio: which hospitals have the highest excess ratios."""
    return publish_gold(spark, top_hospitals_by_excess_ratio(_readmission(spark, data_dir)),
                        "top_hospitals_by_excess_ratio")


def rural_vs_urban_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.rural_vs_urban: do rural hospitals perform worse than urban ones."""
    return publish_gold(spark, rural_vs_urban(_outcomes(spark, data_dir)), "rural_vs_urban")


def readmissions_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.readmissions_by_condition: which conditions drive the most readmissions."""
    return publish_gold(spark, readmissions_by_condition(_readmission(spark, data_dir)),
                        "readmissions_by_condition")


def medicaid_outcome_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.medicaid_outcome_correlation: do high-Medicaid counties have worse outcomes."""
    return publish_gold(spark, medicaid_outcome_correlation(_outcomes(spark, data_dir)),
                        "medicaid_outcome_correlation")


def rural_medicaid_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """gold.rural_medicaid_spending: excess ratio and spending by class and dual share."""
    return publish_gold(spark, rural_medicaid_spending(_outcomes(spark, data_dir)),
                        "rural_medicaid_spending")


def state_readmission_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_readmission_summary(_readmission(spark, data_dir))


def hospital_rank_within_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_rank_within_state(_readmission(spark, data_dir))


def hospital_err_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_err_trend(_readmission(spark, data_dir))


def persistent_excess_hospitals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistent_excess_hospitals(_readmission(spark, data_dir))


def hospital_vs_national_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_vs_national_by_condition(_readmission(spark, data_dir))


def readmission_rate_by_hospital_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission_rate_by_hospital_year(_readmission(spark, data_dir))


def suppression_rates_by_hospital_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppression_rates_by_hospital(_readmission(spark, data_dir))


def condition_excess_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_excess_by_state(_readmission(spark, data_dir))


def readmission_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission_rollup(_readmission(spark, data_dir))


def bed_size_band_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bed_size_band_outcomes(_outcomes(spark, data_dir))


def dual_share_quintile_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dual_share_quintile_outcomes(_outcomes(spark, data_dir))


def county_match_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_match_coverage(_outcomes(spark, data_dir))


def orphan_readmission_facilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_frames(spark, data_dir, ("readmission", "provider"))
    return orphan_readmission_facilities(s["readmission"], s["provider"])


def providers_without_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_frames(spark, data_dir, ("readmission", "provider"))
    return providers_without_measures(s["readmission"], s["provider"])


def terminated_providers_still_reporting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver_frames(spark, data_dir, ("readmission", "provider"))
    return terminated_providers_still_reporting(s["readmission"], s["provider"])
