"""Consistency checks, county dimension and scalable approximate summaries.

Checks look for rows that contradict each other (age bands against the all-ages row,
counties against their state, an excess ratio against its own rates). The approximate
summaries use fixed-size sketches (HyperLogLog, quantile summaries) whose memory does
not grow with the data, so dashboards stay cheap at full scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.cleaning import known_ratio
from carelake.operators.keys import latest_per_key
from carelake.plans.feeds import READMISSION
from carelake.plans.silver import silver_frames
from carelake.sources.bronze import read_bronze

AGE_BANDS = ("<65", "65-74", "75-84", ">84")


def _div(a, b):
    return F.try_divide(a.cast("double"), F.nullif(b, F.lit(0)).cast("double"))


# --------------------------------------------------------------------------- medicare checks
def age_band_consistency_check(medicare: DataFrame) -> DataFrame:
    """All-ages beneficiaries against the sum of the four age bands, per year and geography."""
    age = F.col("beneficiary_age_level")
    band = age.isin(list(AGE_BANDS))
    return (
        medicare.filter((age == "All") | band)
        .groupBy("performance_year", "geography_name")
        .agg(F.max(F.when(age == "All", F.col("total_beneficiaries"))).alias("all_total"),
             F.sum(F.when(band, F.col("total_beneficiaries"))).alias("bands_total"),
             F.count_if(band).cast("int").alias("bands_present"))
        .select("performance_year", "geography_name", F.col("all_total").cast("bigint"),
                F.col("bands_total").cast("bigint"), "bands_present",
                _div(F.col("bands_total") - F.col("all_total"), F.col("all_total")).alias("diff_ratio"))
    )


def geography_rollup_check(medicare: DataFrame) -> DataFrame:
    """A state's all-ages total against the sum over its counties, per year."""
    lvl = F.lower("geography_level")
    rows = medicare.filter((F.col("beneficiary_age_level") == "All") & F.col("performance_year").isNotNull()
                           & F.col("state_code").isNotNull() & lvl.isin("state", "county"))
    return (
        rows.groupBy("performance_year", "state_code")
        .agg(F.sum(F.when(lvl == "state", F.col("total_beneficiaries"))).cast("bigint").alias("state_total"),
             F.sum(F.when(lvl == "county", F.col("total_beneficiaries"))).cast("bigint").alias("county_total"),
             F.count_if(lvl == "county").alias("counties"))
        .withColumn("ratio", _div(F.col("county_total"), F.col("state_total")))
    )


def county_payment_outliers(medicare: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Counties whose standardised payment per head has |z| >= threshold within state and year."""
    pay = "standardized_medicare_payment_per_capita"
    rows = medicare.filter(
        (F.lower("geography_level") == "county") & (F.col("beneficiary_age_level") == "All")
        & F.col("state_code").isNotNull() & F.col("performance_year").isNotNull() & F.col(pay).isNotNull())
    keys = ["performance_year", "state_code"]
    stats = rows.groupBy(*keys).agg(F.avg(pay).alias("state_mean"), F.stddev_samp(pay).alias("__sd"),
                                    F.count(F.lit(1)).alias("__n"))
    z = (F.col(pay) - F.col("state_mean")) / F.col("__sd")
    return (
        rows.join(stats.filter((F.col("__n") >= 3) & (F.col("__sd") > 0)), keys)
        .select("performance_year", "state_code", "geography_name", F.col(pay).alias("payment"),
                "state_mean", z.alias("z"))
        .filter(F.abs("z") >= threshold)
    )


def county_latest_profile(medicare: DataFrame) -> DataFrame:
    """Each county's latest all-ages row: greatest year, then greatest name."""
    counties = medicare.filter(
        (F.lower("geography_level") == "county") & (F.col("beneficiary_age_level") == "All")
        & F.col("geography_code").isNotNull() & F.col("performance_year").isNotNull()
    ).select("geography_code", "performance_year", "geography_name", "state_code", "county_name",
             "total_beneficiaries", "dual_eligible_pct", "acute_readmission_pct",
             "standardized_medicare_payment_per_capita")
    return latest_per_key(counties, "geography_code", ["performance_year", "geography_name"])


# --------------------------------------------------------------------------- readmission checks
def err_consistency_check(readmission: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Rows whose excess ratio differs from predicted / expected by more than ``tolerance``."""
    ratio = known_ratio("excess_readmission_ratio")
    pred = F.col("predicted_readmission_rate").cast("double")
    exp = F.col("expected_readmission_rate").cast("double")
    return (
        readmission.select("readmission_bk_hash", "facility_id", "condition_code", "performance_year",
                           ratio.alias("ratio"), (pred / exp).alias("implied"),
                           pred.alias("__p"), exp.alias("__e"))
        .filter(F.col("ratio").isNotNull() & F.col("__p").isNotNull() & (F.col("__e") > 0)
                & (F.abs(F.col("ratio") - F.col("implied")) > tolerance))
        .drop("__p", "__e")
    )


# --------------------------------------------------------------------------- sketches
def approx_distinct_hospitals_by_state(readmission: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct hospitals per year and state (exact row counts)."""
    return (readmission.filter(F.col("performance_year").isNotNull())
            .groupBy("performance_year", "state_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("facility_id", precision)).alias("est_hospitals"),
                 F.count(F.lit(1)).alias("rows")))


def approx_ratio_percentiles_by_condition(readmission: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the known ratios per year and condition.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    1/accuracy) and always returns one of the group's own values.
    """
    rows = readmission.filter(F.col("performance_year").isNotNull() & F.col("condition_code").isNotNull()) \
        .withColumn("k", known_ratio("excess_readmission_ratio")).filter(F.col("k").isNotNull())
    q = F.percentile_approx("k", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("performance_year", "condition_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("performance_year", "condition_code", "n", F.col("__q")[0].alias("p10"),
                    F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90")))


def heavy_hitter_facilities(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Facility ids holding at least ``min_share`` of all raw rows.

    Counts are exact: a grouped count combines on the map side, so even an id holding
    a third of the feed costs one small partial row per task. The total is one scalar.
    """
    total = bronze.count()
    if total == 0:
        return bronze.sparkSession.createDataFrame([], "facility_id string, est_rows bigint, est_share double")
    return (bronze.filter(F.col("facility_id").isNotNull())
            .groupBy("facility_id").agg(F.count(F.lit(1)).alias("est_rows"))
            .filter(F.col("est_rows") >= F.lit(min_share * total))
            .select("facility_id", "est_rows", (F.col("est_rows") / F.lit(float(total))).alias("est_share")))


def sample_rows_for_audit(bronze: DataFrame, rate: float = 0.001, seed: int = 7) -> DataFrame:
    """Per file, a uniform sample of exactly max(1, round(rate * n)) rows without replacement.

    ``bronze`` is read from files. Each row's uniform key follows from the seed and the row's
    place in its file, so a seed gives the same sample however the scan is split. Rows are first thinned with a per-file threshold that
    keeps comfortably more than the needed count (a bounded, mostly map-side filter);
    the smallest keys among the survivors are then taken per file. Files whose survivors
    fall short (very unlikely) are redone with no thinning, so the size is always exact.
    """
    cols = ["source_data", "facility_id", "measure_name", "end_date",
            "excess_readmission_ratio", "load_timestamp"]
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    keyed = bronze.select(*cols, (F.shiftrightunsigned(place, 11) / float(1 << 53)).alias("__u"))
    sizes = (bronze.groupBy("source_data").agg(F.count(F.lit(1)).alias("__n"))
             .withColumn("__k", F.greatest(F.lit(1), F.round(F.col("__n") * rate).cast("bigint")))
             .withColumn("__t", F.least(F.lit(1.0), (F.col("__k") + 5 * F.sqrt("__k") + 10) / F.col("__n"))))

    def take(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy("source_data").orderBy("__u")
        return (rows.withColumn("__r", F.row_number().over(w))
                .filter(F.col("__r") <= F.col("__k")))

    thinned = keyed.join(sizes, "source_data").filter(F.col("__u") <= F.col("__t"))
    picked = take(thinned)
    got = picked.groupBy("source_data").agg(F.count(F.lit(1)).alias("__got"))
    short = (sizes.join(got, "source_data", "left")
             .filter(F.coalesce(F.col("__got"), F.lit(0)) < F.col("__k")).select("source_data"))
    redo = take(keyed.join(sizes, "source_data").join(short, "source_data", "left_semi"))
    done = picked.join(short, "source_data", "left_anti")
    return (done.unionByName(redo)
            .select(*cols, (F.col("__n") / F.col("__k")).cast("double").alias("sample_weight")))


# --------------------------------------------------------------------------- jobs
def _medicare(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_frames(spark, data_dir, ("medicare",))["medicare"]


def _readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_frames(spark, data_dir, ("readmission",))["readmission"]


def age_band_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_band_consistency_check(_medicare(spark, data_dir))


def geography_rollup_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography_rollup_check(_medicare(spark, data_dir))


def county_payment_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_payment_outliers(_medicare(spark, data_dir))


def county_latest_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_latest_profile(_medicare(spark, data_dir))


def err_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return err_consistency_check(_readmission(spark, data_dir))


def approx_distinct_hospitals_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_hospitals_by_state(_readmission(spark, data_dir))


def approx_ratio_percentiles_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ratio_percentiles_by_condition(_readmission(spark, data_dir))


def heavy_hitter_facilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_facilities(read_bronze(spark, data_dir, READMISSION))


def sample_rows_for_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_rows_for_audit(read_bronze(spark, data_dir, READMISSION))

