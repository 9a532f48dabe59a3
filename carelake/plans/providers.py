"""Provider-of-services history: type-2 versions, delivery diffs and identity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import lakehouse
from carelake.operators.components import connected_components
from carelake.operators.keys import latest_per_key
from carelake.plans.feeds import PROVIDER
from carelake.plans.silver import clean_provider, winner_order
from carelake.sources.bronze import read_bronze

TRACKED = ("facility_name", "state_code", "fips_state_code", "fips_county_code",
           "cbsa_urban_rural_ind_std", "bed_count", "program_termination_code")


def _history_order():
    return Window.partitionBy("provider_number").orderBy("load_timestamp", "source_data", *TRACKED)


def _same(cols) -> F.Column:
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(_history_order()))
    return same


def provider_attribute_history(bronze: DataFrame) -> DataFrame:
    """Type-2 versions of each provider's tracked attributes across deliveries.

    A version starts at a provider's first row and wherever the tracked values differ
    from the previous row's. Rows repeated across deliveries are collapsed first, so
    the window per provider sees one row per delivery (bounded by the delivery count).
    """
    rows = (clean_provider(bronze).filter(F.col("provider_number").isNotNull())
            .select("provider_number", "load_timestamp", "source_data", *TRACKED).distinct())
    starts = rows.withColumn("__first", F.lag(F.lit(1)).over(_history_order()).isNull()) \
        .withColumn("__same", _same(TRACKED)) \
        .filter(F.col("__first") | ~F.col("__same"))
    nxt = _history_order()
    return starts.select(
        "provider_number", F.col("load_timestamp").alias("valid_from"),
        F.lead("load_timestamp").over(nxt).alias("valid_to"),
        *TRACKED,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "provider_number", "valid_from", "valid_to", "is_current", *TRACKED)


KEPT = [c for c, _ in PROVIDER.silver_columns
        if c not in ("provider_sk", "provider_bk_hash", "provider_number", "source_code",
                     "source_data", "load_timestamp")]


def provider_changes_between_deliveries(bronze: DataFrame) -> DataFrame:
    """Each delivery against the previous one: providers added, removed, changed, unchanged.

    Deliveries (files) are ordered by first load time, then name; that ordering is a
    window over the file list, one row per delivery. A delivery without any usable provider
    number counts as one that lists nobody. Each delivery's content is its
    latest row per provider. Content is then joined to the previous delivery's content
    on (delivery index, provider), a partitioned full outer join.
    """
    rows = clean_provider(bronze).filter(F.col("provider_number").isNotNull())
    files = bronze.groupBy("source_data").agg(F.min("load_timestamp").alias("__first"))
    ordered = files.select("source_data", F.row_number().over(
        Window.orderBy("__first", "source_data")).alias("idx"))
    content = latest_per_key(rows, ["source_data", "provider_number"], winner_order(PROVIDER)) \
        .join(ordered, "source_data").select("idx", "source_data", "provider_number", *KEPT)
    cur = content.select("idx", "provider_number", *[F.col(c).alias(f"c_{c}") for c in KEPT])
    prev = content.select((F.col("idx") + 1).alias("idx"), "provider_number",
                          *[F.col(c).alias(f"p_{c}") for c in KEPT], F.lit(True).alias("__in_prev"))
    both = cur.withColumn("__in_cur", F.lit(True)).join(prev, ["idx", "provider_number"], "full")
    same = F.lit(True)
    for c in KEPT:
        same = same & F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}"))
    in_cur, in_prev = F.col("__in_cur").isNotNull(), F.col("__in_prev").isNotNull()
    counts = both.groupBy("idx").agg(
        F.count_if(in_cur & ~in_prev).alias("added"),
        F.count_if(~in_cur & in_prev).alias("removed"),
        F.count_if(in_cur & in_prev & ~same).alias("changed"),
        F.count_if(in_cur & in_prev & same).alias("unchanged"))
    names = ordered.select("idx", "source_data")
    previous = ordered.select((F.col("idx") + 1).alias("idx"), F.col("source_data").alias("previous"))
    return (names.join(previous, "idx").join(counts, "idx", "left")
            .select("source_data", "previous",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("added", "removed", "changed", "unchanged")]))


def link_provider_identities(bronze: DataFrame) -> DataFrame:
    """Provider numbers that share a name-and-ZIP key, grouped by transitive closure."""
    name = F.regexp_replace(F.upper(F.trim("fac_name")), r"\s+", " ")
    zip5 = F.substring(F.trim("zip_cd"), 1, 5)
    rows = bronze.filter(F.col("prvdr_num").isNotNull())
    nodes = rows.select(F.col("prvdr_num").alias("node")).distinct()
    edges = (rows.filter(F.col("fac_name").isNotNull() & F.col("zip_cd").isNotNull())
             .select(F.col("prvdr_num").alias("node"), F.concat_ws("|", name, zip5).alias("link"))
             .distinct())
    groups = connected_components(nodes, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("prvdr_num"), "group_id", "group_size")


# --------------------------------------------------------------------------- jobs
def provider_attribute_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provider history table (each changed provider's previous version closed)."""
    history = provider_attribute_history(read_bronze(spark, data_dir, PROVIDER))
    return lakehouse.publish(spark, history, "silver", "provider_history")


def provider_changes_between_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_changes_between_deliveries(read_bronze(spark, data_dir, PROVIDER))


def link_provider_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_provider_identities(read_bronze(spark, data_dir, PROVIDER))



