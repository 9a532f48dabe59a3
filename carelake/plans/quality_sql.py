"""Reference SQL (DuckDB dialect) for the reports in :mod:`carelake.plans.quality`."""

from __future__ import annotations

from carelake.plans.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION, FeedSpec
from carelake.plans.silver import (
    CLEAN_READMISSION_SQL,
    MEASURE_PATTERN,
    _CONDITION_CASE,
    _sql_cast,
    _sql_date,
    _sql_null,
    _sql_strict_mdy,
)

FEED_ORDER = ("readmission", "provider", "medicare")


def _long(spec: FeedSpec, columns, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {extra}'{c}' AS column_name, {c} AS value FROM {spec.bronze_table}" for c in columns)


def _fails(spec: FeedSpec, columns, value: str) -> str:
    parts = []
    for c in columns:
        t = spec.type_of_input(c)
        if t != "string":
            parts.append(f"WHEN column_name = '{c}' THEN {value} IS NOT NULL AND ({_sql_cast(value, t)}) IS NULL")
    return "CASE " + " ".join(parts) + " ELSE false END" if parts else "false"


def _nullify_tokens(spec: FeedSpec) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in spec.null_tokens)
    return (f"SELECT '{spec.feed}' AS feed, column_name, value AS token, count(*) AS rows "
            f"FROM ({_long(spec, spec.inputs)}) WHERE value IN ({tokens}) GROUP BY 1, 2, 3")


NULLIFY_FEED_TOKENS_SQL = " UNION ALL ".join(_nullify_tokens(FEEDS[f]) for f in FEED_ORDER)


def _quality(spec: FeedSpec) -> str:
    nulled = _sql_null("value", spec.null_tokens)
    return (f"SELECT '{spec.feed}' AS feed, column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE value IS NULL) AS null_raw, "
            f"count(*) FILTER (WHERE value IS NOT NULL AND ({nulled}) IS NULL) AS null_tokens, "
            f"count(*) FILTER (WHERE {_fails(spec, spec.inputs, '(' + nulled + ')')}) AS cast_failures, "
            f"count(DISTINCT value) AS distinct_values "
            f"FROM ({_long(spec, spec.inputs)}) GROUP BY 1, 2")


FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(_quality(FEEDS[f]) for f in FEED_ORDER)


def _quarantine(spec: FeedSpec) -> str:
    typed = [c for c in spec.inputs if spec.type_of_input(c) != "string"]
    nulled = "(" + _sql_null("value", spec.null_tokens) + ")"
    types = " ".join(f"WHEN '{c}' THEN '{spec.type_of_input(c)}'" for c in typed)
    return (f"SELECT '{spec.feed}' AS feed, source_data, column_name, value AS raw_value, "
            f"CASE column_name {types} END AS target_type, count(*) AS rows "
            f"FROM ({_long(spec, typed, 'source_data, ')}) WHERE {_fails(spec, typed, nulled)} "
            f"GROUP BY 1, 2, 3, 4, 5")


QUARANTINE_UNCASTABLE_VALUES_SQL = " UNION ALL ".join(_quarantine(FEEDS[f]) for f in FEED_ORDER)


def _fmt(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy' "
            f"WHEN regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') AND try_strptime({c}, '%Y/%m/%d') IS NOT NULL THEN 'yyyy/MM/dd' "
            f"WHEN regexp_matches({c}, '^[0-9]{{8}}$') AND try_strptime({c}, '%Y%m%d') IS NOT NULL THEN 'yyyyMMdd' END")


def _dates(spec: FeedSpec) -> str:
    return (f"SELECT '{spec.feed}' AS feed, column_name, value AS raw, {_sql_date('value')} AS parsed, "
            f"{_fmt('value')} AS fmt, count(*) AS rows FROM ({_long(spec, spec.date_columns)}) "
            f"WHERE value IS NOT NULL GROUP BY 1, 2, 3")


PARSE_FEED_DATES_SQL = _dates(READMISSION) + " UNION ALL " + _dates(PROVIDER)

_R = READMISSION.null_tokens

EXTRACT_CONDITION_CODE_SQL = f"""
SELECT measure_name, regexp_extract(measure_name, '{MEASURE_PATTERN}', 1) AS condition_code, count(*) AS rows
FROM (SELECT {_sql_null('measure_name', _R)} AS measure_name FROM readmission_raw) GROUP BY 1
"""

LOOKUP_CONDITION_NAME_SQL = f"""
SELECT condition_code, {_CONDITION_CASE} AS condition_name, count(*) AS rows
FROM (SELECT regexp_extract({_sql_null('measure_name', _R)}, '{MEASURE_PATTERN}', 1) AS condition_code
      FROM readmission_raw) GROUP BY 1
"""

DERIVE_PERFORMANCE_YEAR_SQL = f"""
SELECT end_date, CAST(year({_sql_strict_mdy('end_date')}) AS INTEGER) AS performance_year,
       CAST(year({_sql_date('end_date')}) AS INTEGER) AS end_year, count(*) AS rows
FROM (SELECT {_sql_null('end_date', _R)} AS end_date FROM readmission_raw) GROUP BY 1
"""

FLAG_EXCESS_READMISSION_SQL = f"""
SELECT excess_readmission_ratio, {_sql_cast('excess_readmission_ratio', 'float')} AS ratio,
       CASE WHEN {_sql_cast('excess_readmission_ratio', 'float')} > 1 THEN true
            WHEN {_sql_cast('excess_readmission_ratio', 'float')} < 1 THEN false END AS is_excess,
       count(*) AS rows
FROM (SELECT {_sql_null('excess_readmission_ratio', _R)} AS excess_readmission_ratio FROM readmission_raw)
GROUP BY 1
"""

RECODE_URBAN_RURAL_SQL = f"""
SELECT cbsa_urbn_rrl_ind,
       CASE WHEN cbsa_urbn_rrl_ind = '001' THEN 'U' WHEN cbsa_urbn_rrl_ind = '002' THEN 'R' ELSE cbsa_urbn_rrl_ind END AS std,
       {_sql_null('cbsa_urbn_rrl_ind', PROVIDER.null_tokens)} AS nulled, count(*) AS rows
FROM provider_raw GROUP BY 1
"""

DERIVE_STATE_AND_COUNTY_SQL = """
SELECT bene_geo_lvl, bene_geo_desc,
       CASE lower(bene_geo_lvl) WHEN 'state' THEN bene_geo_desc
            WHEN 'county' THEN split_part(bene_geo_desc, '-', 1) END AS state_code,
       CASE WHEN lower(bene_geo_lvl) = 'county' AND contains(bene_geo_desc, '-')
            THEN split_part(bene_geo_desc, '-', 2) END AS county_name,
       count(*) AS rows
FROM geovar_raw GROUP BY 1, 2
"""

HASH_BUSINESS_KEYS_SQL = f"""
WITH t AS (SELECT facility_id, condition_code, start_date, end_date, count(*) AS rows,
                  md5(concat_ws('|', facility_id, condition_code, CAST(start_date AS VARCHAR), CAST(end_date AS VARCHAR))) AS bk_hash
           FROM ({CLEAN_READMISSION_SQL}) GROUP BY 1, 2, 3, 4)
SELECT *, count(*) OVER (PARTITION BY bk_hash) AS tuples_on_hash FROM t
"""

LATEST_PER_BUSINESS_KEY_SQL = f"""
WITH c AS ({CLEAN_READMISSION_SQL}),
w AS (SELECT readmission_bk_hash, load_timestamp AS winner_load_timestamp, source_data AS winner_source_data
      FROM (SELECT *, row_number() OVER (PARTITION BY readmission_bk_hash ORDER BY load_timestamp DESC, source_data DESC,
            {", ".join(f"r_{c} DESC NULLS LAST" for c in READMISSION.inputs)}) AS rn FROM c) WHERE rn = 1),
n AS (SELECT readmission_bk_hash, count(*) AS rows FROM c GROUP BY 1),
v AS (SELECT readmission_bk_hash, count(*) AS versions FROM (
        SELECT DISTINCT readmission_bk_hash, excess_readmission_ratio, predicted_readmission_rate,
               expected_readmission_rate, number_of_discharges, number_of_readmissions FROM c) GROUP BY 1)
SELECT w.readmission_bk_hash, n.rows, w.winner_load_timestamp, w.winner_source_data,
       (SELECT count(*) FROM c WHERE c.readmission_bk_hash = w.readmission_bk_hash
          AND c.load_timestamp = w.winner_load_timestamp) AS tied_rows, v.versions
FROM w JOIN n USING (readmission_bk_hash) JOIN v USING (readmission_bk_hash)
"""

_DIFF_COLS = ("number_of_discharges", "number_of_readmissions", "excess_readmission_ratio",
              "predicted_readmission_rate", "expected_readmission_rate", "footnote")

RESTATED_MEASURE_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT readmission_bk_hash, load_timestamp, source_data, {", ".join(_DIFF_COLS)}
           FROM ({CLEAN_READMISSION_SQL})),
p AS (SELECT *, lag(load_timestamp) OVER w AS from_load,
             row_number() OVER w AS rn,
             {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _DIFF_COLS)}
      FROM d WINDOW w AS (PARTITION BY readmission_bk_hash ORDER BY load_timestamp, source_data,
                          {", ".join(f"{c} ASC NULLS FIRST" for c in _DIFF_COLS)})),
x AS (SELECT readmission_bk_hash, from_load, load_timestamp AS to_load, source_data AS to_source,
             list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _DIFF_COLS)}], lambda e: e IS NOT NULL) AS changed
      FROM p WHERE rn > 1)
SELECT * FROM x WHERE len(changed) > 0
"""

LATE_FILE_REPORT_SQL = f"""
WITH f AS (SELECT source_data, max({_sql_date('end_date')}) AS period_end, min(load_timestamp) AS first_load
           FROM readmission_raw GROUP BY 1),
k AS (SELECT * FROM f WHERE period_end IS NOT NULL)
SELECT source_data, period_end, first_load,
       CAST(CAST(CAST(first_load AS TIMESTAMP) AS DATE) - period_end AS INTEGER) AS lag_days,
       EXISTS (SELECT 1 FROM k g WHERE g.period_end > k.period_end AND g.first_load < k.first_load) AS newer_before
FROM k WHERE CAST(CAST(first_load AS TIMESTAMP) AS DATE) - period_end > 1200
"""


def _dups_sql(spec: FeedSpec) -> str:
    return (f"SELECT '{spec.feed}' AS feed, source_data, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
            f"CAST(sum(n) - count(*) AS BIGINT) AS repeated, CAST(max(n) AS BIGINT) AS max_copies FROM "
            f"(SELECT *, count(*) AS n FROM {spec.bronze_table} GROUP BY ALL) "
            f"GROUP BY 1, 2 HAVING sum(n) > count(*)")


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(_dups_sql(FEEDS[f]) for f in FEED_ORDER)

BRONZE_FILE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, source_data, count(*) AS rows, min(load_timestamp) AS first_load, "
    f"max(load_timestamp) AS last_load, count(rescued_data) AS rescued_rows, "
    f"count(DISTINCT load_timestamp) AS loads FROM {FEEDS[f].bronze_table} GROUP BY 1, 2"
    for f in FEED_ORDER)

