"""Silver jobs: clean, type, key and deduplicate each bronze feed.

Each feed runs the same chain of one-projection operators, driven by its
:class:`~carelake.plans.feeds.FeedSpec`:

    select inputs -> derive -> null tokens -> rename -> cast -> hash key
        -> keep the latest row per key -> stamp audit columns -> surrogate key

The only shuffle is that of the latest-row rule on the key hash. Readmission also looks
up condition names in a seven-row list, which is broadcast (its size is fixed).

Two entry points exist per feed:

* ``clean_<feed>(bronze)`` returns typed, keyed rows *before* deduplication; reports
  about restatements, history and streaming merges start from it.
* ``build_silver_<feed>(bronze)`` returns the finished silver rows (a lazy plan).

The ``silver_<feed>(spark, data_dir)`` jobs build the table and publish it atomically
with its contract checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import lakehouse
from carelake.functions.cleaning import (
    business_key_hash,
    cast_value,
    nullify,
    parse_date_strict,
)
from carelake.operators.contract import conform, contract_checks
from carelake.operators.keys import assign_dense_keys, assign_distinct_ids, drop_outdated, latest_per_key
from carelake.plans.feeds import (
    CONDITION_NAMES,
    LINEAGE,
    MEASURE_PATTERN,
    MEDICARE,
    PROVIDER,
    READMISSION,
    FeedSpec,
)
from carelake.sources.bronze import read_bronze

RAW = "__raw"


# --------------------------------------------------------------------------- derivations
def extract_condition_code(measure_name: str | Column = "measure_name") -> Column:
    """Group 1 of READM-<days>-<code>-HRRP found anywhere in the value; '' if no match."""
    c = F.col(measure_name) if isinstance(measure_name, str) else measure_name
    return F.regexp_extract(c, MEASURE_PATTERN, 1)


def condition_dimension(spark: SparkSession) -> DataFrame:
    """The fixed condition-code list as a local relation (``VALUES``), planned on the driver."""
    rows = ", ".join("('{}', '{}')".format(code.replace("'", "''"), name.replace("'", "''"))
                     for code, name in CONDITION_NAMES)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(condition_code, condition_name)")


def lookup_condition_name(df: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Left join on condition_code; unknown codes keep their row with a NULL name.

    The default dimension is the seven-row code list, so broadcasting it is bounded.
    """
    dim = dimension if dimension is not None else condition_dimension(df.sparkSession)
    return df.join(F.broadcast(dim), on="condition_code", how="left")


def derive_performance_year(end_date: str | Column = "end_date") -> Column:
    """Year of the end date read strictly as MM/dd/yyyy; other layouts give NULL."""
    return F.year(parse_date_strict(end_date, "MM/dd/yyyy"))


def flag_excess_readmission(ratio: str | Column) -> Column:
    """True above 1, false below 1, NULL at exactly 1 (in 32 bits) or NULL; NaN is above 1."""
    r = (F.col(ratio) if isinstance(ratio, str) else ratio).cast("float")
    one = F.lit(1.0).cast("float")
    return F.when(r > one, F.lit(True)).when(r < one, F.lit(False))


def recode_urban_rural(indicator: str | Column) -> Column:
    """'001' -> 'U', '002' -> 'R', anything else unchanged."""
    c = F.col(indicator) if isinstance(indicator, str) else indicator
    return F.when(c == "001", F.lit("U")).when(c == "002", F.lit("R")).otherwise(c)


def derive_state_code(level: str | Column, desc: str | Column) -> Column:
    """State rows: the description; county rows: its text before the first '-'."""
    lvl = F.lower(F.col(level) if isinstance(level, str) else level)
    d = F.col(desc) if isinstance(desc, str) else desc
    return F.when(lvl == "state", d).when(lvl == "county", F.substring_index(d, "-", 1))


def derive_county_name(level: str | Column, desc: str | Column) -> Column:
    """County rows: the text between the first and second '-', NULL without a '-'."""
    lvl = F.lower(F.col(level) if isinstance(level, str) else level)
    d = F.col(desc) if isinstance(desc, str) else desc
    return F.when((lvl == "county") & d.contains("-"), F.get(F.split(d, "-"), 1))


# --------------------------------------------------------------------------- shared steps
def _raw_struct(spec: FeedSpec) -> Column:
    return F.struct(*[F.col(c) for c in spec.inputs]).alias(RAW)


def _nulled(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """First projection: raw inputs kept aside in ``__raw``, tokens nulled, lineage kept.

    Later projections reference these columns by name, so each value is nulled once
    rather than once per use inside nested expressions.
    """
    return bronze.select(*[nullify(F.col(c), spec.null_tokens).alias(c) for c in spec.inputs],
                         *LINEAGE, _raw_struct(spec))


def _typed(spec: FeedSpec, derived: dict[str, Column]) -> list[Column]:
    """Renamed and cast input columns (already nulled), then the derived ones."""
    out = [cast_value(F.col(raw), spec.type_of_input(raw)).alias(spec.silver_name_of(raw))
           for raw in spec.inputs]
    out.extend(v.alias(k) for k, v in derived.items())
    return out


def _with_hash(df: DataFrame, spec: FeedSpec) -> DataFrame:
    return df.withColumn(spec.hash_column, business_key_hash(spec.business_key))


def winner_order(spec: FeedSpec) -> list[str]:
    """Latest-row rule: greatest load_timestamp, then source_data, then raw inputs in order."""
    return ["load_timestamp", "source_data", RAW]


def latest_inputs(cleaned: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw inputs and lineage of the latest row of each key.

    Rows move without their typed columns, which take more room than the raw ones; the rows
    that stay are cleaned again. They are dealt out by key before they are sorted, since a
    sort of all that one task reads would grow with the files. A key with very many rows is
    cut down before that.
    """
    order = ["load_timestamp", "source_data", *spec.inputs]
    # half as long in binary, and random text does not compress
    rows = cleaned.select(F.unhex(spec.hash_column).alias(spec.hash_column), *LINEAGE, f"{RAW}.*")
    dealt = drop_outdated(rows, spec.hash_column, order).repartition(spec.hash_column)
    return latest_per_key(dealt, spec.hash_column, order).select(*spec.inputs, *LINEAGE)


def finish_silver(
    latest: DataFrame,
    spec: FeedSpec,
    run_time: Column | None = None,
    dense_keys: bool = False,
) -> DataFrame:
    """Stamp audit columns on the cleaned latest rows, add the surrogate key, conform."""
    stamped = latest.withColumns({
        "source_data": F.lit(f"bronze.{spec.feed}"),
        "load_timestamp": run_time if run_time is not None else F.current_timestamp(),
    })
    if dense_keys:
        keyed = assign_dense_keys(stamped.drop(RAW), spec.hash_column, spec.sk_column)
    else:
        keyed = assign_distinct_ids(stamped.drop(RAW), spec.sk_column)
    return conform(keyed, spec.silver_columns)


# --------------------------------------------------------------------------- readmission
def clean_readmission(bronze: DataFrame) -> DataFrame:
    """Typed, keyed readmission rows before deduplication.

    Columns: the silver columns except the surrogate key, with bronze lineage kept, plus
    ``__raw`` (the raw inputs, used to order rows of one key).
    """
    spec = READMISSION
    derived = {
        "condition_code": extract_condition_code("measure_name"),
        "performance_year": derive_performance_year("end_date"),
    }
    typed = _nulled(bronze, spec).select(*_typed(spec, derived), *LINEAGE, RAW)
    flagged = typed.withColumn("is_excess_readmission",
                               flag_excess_readmission("excess_readmission_ratio"))
    return _with_hash(lookup_condition_name(flagged), spec)


def build_silver_readmission(bronze: DataFrame, run_time: Column | None = None,
                             dense_keys: bool = False) -> DataFrame:
    latest = latest_inputs(clean_readmission(bronze), READMISSION)
    return finish_silver(clean_readmission(latest), READMISSION, run_time, dense_keys)


# --------------------------------------------------------------------------- provider
def clean_provider(bronze: DataFrame) -> DataFrame:
    """Typed, keyed provider rows before deduplication (see :func:`clean_readmission`).

    The urban/rural recode reads the raw indicator, before token nulling.
    """
    spec = PROVIDER
    nulled = _nulled(bronze, spec).withColumn(
        "cbsa_urban_rural_ind_std", recode_urban_rural(F.col(RAW + ".cbsa_urbn_rrl_ind")))
    typed = nulled.select(*_typed(spec, {"cbsa_urban_rural_ind_std": F.col("cbsa_urban_rural_ind_std")}),
                          *LINEAGE, RAW)
    return _with_hash(typed, spec)


def build_silver_provider(bronze: DataFrame, run_time: Column | None = None,
                          dense_keys: bool = False) -> DataFrame:
    latest = latest_inputs(clean_provider(bronze), PROVIDER)
    return finish_silver(clean_provider(latest), PROVIDER, run_time, dense_keys)


# --------------------------------------------------------------------------- medicare
def clean_medicare(bronze: DataFrame) -> DataFrame:
    """Typed, keyed Medicare rows before deduplication (see :func:`clean_readmission`).

    State code and county name are derived from the raw level and description, before
    token nulling.
    """
    spec = MEDICARE
    lvl, desc = F.col(RAW + ".bene_geo_lvl"), F.col(RAW + ".bene_geo_desc")
    derived = {
        "state_code": derive_state_code(lvl, desc),
        "county_name": derive_county_name(lvl, desc),
    }
    typed = _nulled(bronze, spec).select(*_typed(spec, derived), *LINEAGE, RAW)
    return _with_hash(typed, spec)


def build_silver_medicare(bronze: DataFrame, run_time: Column | None = None,
                          dense_keys: bool = False) -> DataFrame:
    latest = latest_inputs(clean_medicare(bronze), MEDICARE)
    return finish_silver(clean_medicare(latest), MEDICARE, run_time, dense_keys)


BUILDERS = {
    "readmission": build_silver_readmission,
    "provider": build_silver_provider,
    "medicare": build_silver_medicare,
}
CLEANERS = {
    "readmission": clean_readmission,
    "provider": clean_provider,
    "medicare": clean_medicare,
}


def silver_frames(spark: SparkSession, data_dir: str,
                  feeds: Sequence[str] = ("readmission", "provider", "medicare")) -> dict[str, DataFrame]:
    """Lazy silver plans of the given feeds over the bronze tables in ``data_dir``."""
    from carelake.plans.feeds import FEEDS

    return {f: BUILDERS[f](read_bronze(spark, data_dir, FEEDS[f])) for f in feeds}


def publish_silver(spark: SparkSession, df: DataFrame, spec: FeedSpec, layer: str = "silver") -> DataFrame:
    """Publish a silver table whole; it is refused when its contract checks fail."""
    return lakehouse.publish(spark, df, layer, spec.feed,
                             checks=contract_checks(spec.silver_columns,
                                                    (spec.sk_column, spec.hash_column)))


# --------------------------------------------------------------------------- jobs
def silver_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver.readmission from the bronze readmission table."""
    df = build_silver_readmission(read_bronze(spark, data_dir, READMISSION))
    return publish_silver(spark, df, READMISSION)


def silver_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver.provider from the bronze provider table."""
    df = build_silver_provider(read_bronze(spark, data_dir, PROVIDER))
    return publish_silver(spark, df, PROVIDER)


def silver_medicare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver.medicare from the bronze Medicare geographic-variation table."""
    df = build_silver_medicare(read_bronze(spark, data_dir, MEDICARE))
    return publish_silver(spark, df, MEDICARE)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements that state the silver rows independently of the Spark code, used by
# the tests. They leave out the surrogate key and the run-time load_timestamp, whose
# values are not fixed.
def _sql_null(c: str, tokens: Sequence[str]) -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END"


def _sql_cast(c: str, t: str) -> str:
    if t in ("int", "bigint"):
        sql_t = "INTEGER" if t == "int" else "BIGINT"
        return (f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') "
                f"THEN TRY_CAST(trim({c}) AS {sql_t}) END")
    if t in ("float", "double"):
        sql_t = "FLOAT" if t == "float" else "DOUBLE"
        return (f"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                f"OR regexp_matches(trim({c}), '^[+-]?(NaN|Infinity|inf)$') "
                f"THEN TRY_CAST(trim({c}) AS {sql_t}) END")
    if t == "date":
        return _sql_date(c)
    return c


def _sql_date(c: str) -> str:
    return (f"coalesce("
            f"CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END, "
            f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END, "
            f"CASE WHEN regexp_matches({c}, '^[0-9]{{8}}$') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END)")


def _sql_strict_mdy(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _sql_typed(spec: FeedSpec) -> str:
    out = []
    for raw in spec.inputs:
        nulled = _sql_null(raw, spec.null_tokens)
        out.append(f"{_sql_cast('(' + nulled + ')', spec.type_of_input(raw))} AS {spec.silver_name_of(raw)}")
    return ",\n  ".join(out)


def _sql_dedup(spec: FeedSpec, cleaned: str) -> str:
    order = ", ".join(["load_timestamp DESC", "source_data DESC"]
                      + [f"r_{c} DESC NULLS LAST" for c in spec.inputs])
    cols = ", ".join(c for c, _ in spec.silver_columns
                     if c not in (spec.sk_column, "source_data", "load_timestamp"))
    return (f"SELECT {cols}, 'bronze.{spec.feed}' AS source_data FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {spec.hash_column} ORDER BY {order}) AS rn FROM ({cleaned})) WHERE rn = 1")


def _sql_raw(spec: FeedSpec) -> str:
    return ", ".join(f"{c} AS r_{c}" for c in spec.inputs)


_CONDITION_CASE = "CASE condition_code " + " ".join(
    f"WHEN '{code}' THEN '{name}'" for code, name in CONDITION_NAMES) + " END"

CLEAN_READMISSION_SQL = f"""
SELECT *, {_CONDITION_CASE} AS condition_name,
  md5(concat_ws('|', facility_id, condition_code, CAST(start_date AS VARCHAR), CAST(end_date AS VARCHAR))) AS readmission_bk_hash
FROM (
 SELECT
  {_sql_typed(READMISSION)},
  regexp_extract({_sql_null('measure_name', READMISSION.null_tokens)}, '{MEASURE_PATTERN}', 1) AS condition_code,
  CAST(year({_sql_strict_mdy('(' + _sql_null('end_date', READMISSION.null_tokens) + ')')}) AS INTEGER) AS performance_year,
  CASE WHEN {_sql_cast('(' + _sql_null('excess_readmission_ratio', READMISSION.null_tokens) + ')', 'float')} > 1 THEN true
       WHEN {_sql_cast('(' + _sql_null('excess_readmission_ratio', READMISSION.null_tokens) + ')', 'float')} < 1 THEN false END
    AS is_excess_readmission,
  source_data, source_code, load_timestamp, {_sql_raw(READMISSION)}
 FROM readmission_raw)
"""

SILVER_READMISSION_SQL = _sql_dedup(READMISSION, CLEAN_READMISSION_SQL)

CLEAN_PROVIDER_SQL = f"""
SELECT *, md5(concat_ws('|', provider_number)) AS provider_bk_hash
FROM (
 SELECT
  {_sql_typed(PROVIDER)},
  CASE WHEN cbsa_urbn_rrl_ind = '001' THEN 'U' WHEN cbsa_urbn_rrl_ind = '002' THEN 'R'
       ELSE cbsa_urbn_rrl_ind END AS cbsa_urban_rural_ind_std,
  source_data, source_code, load_timestamp, {_sql_raw(PROVIDER)}
 FROM provider_raw)
"""

SILVER_PROVIDER_SQL = _sql_dedup(PROVIDER, CLEAN_PROVIDER_SQL)

CLEAN_MEDICARE_SQL = f"""
SELECT *, md5(concat_ws('|', CAST(performance_year AS VARCHAR), geography_name, beneficiary_age_level)) AS medicare_bk_hash
FROM (
 SELECT
  {_sql_typed(MEDICARE)},
  CASE lower(bene_geo_lvl) WHEN 'state' THEN bene_geo_desc
       WHEN 'county' THEN split_part(bene_geo_desc, '-', 1) END AS state_code,
  CASE WHEN lower(bene_geo_lvl) = 'county' AND contains(bene_geo_desc, '-')
       THEN split_part(bene_geo_desc, '-', 2) END AS county_name,
  source_data, source_code, load_timestamp, {_sql_raw(MEDICARE)}
 FROM geovar_raw)
"""

SILVER_MEDICARE_SQL = _sql_dedup(MEDICARE, CLEAN_MEDICARE_SQL)
