"""Reference SQL (DuckDB dialect) for the streaming monitors: the same results in batch."""

from carelake.plans.silver import CLEAN_READMISSION_SQL, _sql_date

STREAM_FILE_ARRIVAL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(load_timestamp AS DATE) AS load_day, count(DISTINCT source_data) AS files, "
    f"count(*) AS rows, count(rescued_data) AS rescued_rows FROM {table} GROUP BY 1, 2"
    for feed, table in (("readmission", "readmission_raw"), ("provider", "provider_raw"), ("medicare", "geovar_raw")))

STREAM_WEEKLY_INGEST_VOLUME_SQL = """
SELECT to_timestamp(floor(epoch(load_timestamp) / 604800) * 604800) AS window_start,
       to_timestamp(floor(epoch(load_timestamp) / 604800) * 604800 + 604800) AS window_end,
       count(*) AS rows, count(DISTINCT facility_id) AS hospitals, count(DISTINCT source_data) AS files
FROM readmission_raw GROUP BY 1, 2
"""

STREAM_EXCESS_ALERTS_SQL = f"""
WITH a AS (SELECT * FROM ({CLEAN_READMISSION_SQL})
           WHERE excess_readmission_ratio IS NOT NULL AND NOT isnan(excess_readmission_ratio)
             AND excess_readmission_ratio >= CAST(1.2 AS FLOAT)),
f AS (SELECT *, row_number() OVER (PARTITION BY readmission_bk_hash ORDER BY load_timestamp, source_data,
                                   excess_readmission_ratio DESC) AS rn,
             count(*) OVER (PARTITION BY readmission_bk_hash) AS alerts FROM a)
SELECT readmission_bk_hash, load_timestamp AS first_alert, facility_id, condition_code, performance_year,
       CAST(excess_readmission_ratio AS DOUBLE) AS ratio, alerts
FROM f WHERE rn = 1
"""

STREAM_LATE_PERIOD_ROWS_SQL = f"""
WITH r AS (SELECT source_data, load_timestamp, {_sql_date('end_date')} AS e FROM readmission_raw),
k AS (SELECT * FROM r WHERE e IS NOT NULL),
pl AS (SELECT load_timestamp, max(e) AS m FROM k GROUP BY 1),
wm AS (SELECT load_timestamp, max(m) OVER (ORDER BY load_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1095 DAY AS watermark FROM pl),
late AS (SELECT k.source_data, k.e, CAST(wm.watermark AS DATE) AS watermark FROM k JOIN wm USING (load_timestamp) WHERE k.e < wm.watermark)
SELECT source_data, count(*) AS late_rows, min(e) AS oldest_end, max(watermark) AS watermark FROM late GROUP BY 1
"""

from carelake.plans.silver import SILVER_PROVIDER_SQL, SILVER_READMISSION_SQL

INCREMENTAL_SILVER_READMISSION_UPSERT_SQL = SILVER_READMISSION_SQL

STREAM_SILVER_PROVIDER_UPSERT_SQL = f"""
SELECT provider_bk_hash, provider_number, facility_name, bed_count, cbsa_urban_rural_ind_std,
       program_termination_code, certification_date FROM ({SILVER_PROVIDER_SQL})
"""
