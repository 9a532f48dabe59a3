"""DuckDB statements for the comparisons of hospitals and counties, stated independently."""

from carelake.plans.checks_sql import COUNTY_LATEST_PROFILE_SQL
from carelake.plans.feeds import CONDITION_NAMES, READMISSION
from carelake.plans.gold_sql import HOSPITAL_OUTCOMES_SQL
from carelake.plans.silver import CLEAN_READMISSION_SQL, SILVER_PROVIDER_SQL, SILVER_READMISSION_SQL

RURAL_HOSPITAL_COUNTERPARTS_SQL = f"""
WITH o AS ({HOSPITAL_OUTCOMES_SQL}), sp AS ({SILVER_PROVIDER_SQL}),
h AS (
  SELECT o.performance_year, o.facility_id, o.urban_rural, o.bed_count, sp.state_code,
         avg(o.excess_ratio) FILTER (WHERE NOT isnan(o.excess_ratio)) AS ratio
  FROM o JOIN sp ON sp.provider_number = o.facility_id
  WHERE o.performance_year IS NOT NULL AND o.bed_count IS NOT NULL AND sp.state_code IS NOT NULL
  GROUP BY ALL HAVING ratio IS NOT NULL)
SELECT r.performance_year, r.facility_id, r.bed_count, r.ratio, u.facility_id AS counterpart_id,
       u.bed_count AS counterpart_beds, u.ratio AS counterpart_ratio, r.ratio - u.ratio AS gap
FROM h r LEFT JOIN h u ON u.urban_rural = 'U' AND u.performance_year = r.performance_year AND u.state_code = r.state_code
WHERE r.urban_rural = 'R'
QUALIFY row_number() OVER (PARTITION BY r.performance_year, r.facility_id
                           ORDER BY abs(u.bed_count - r.bed_count), u.facility_id) = 1
"""

HOSPITAL_CONDITION_FUNNEL_SQL = f"""
WITH o AS (SELECT *, excess_ratio IS NOT NULL AND NOT isnan(excess_ratio) AS known FROM ({HOSPITAL_OUTCOMES_SQL}))
SELECT facility_id, performance_year, count(*) AS measures,
       count(*) FILTER (WHERE number_of_readmissions IS NULL) AS suppressed,
       count(*) FILTER (WHERE known) AS known_ratio,
       count(*) FILTER (WHERE known AND is_excess_readmission) AS excess,
       count(*) FILTER (WHERE known AND urban_rural <> 'unknown') AS classed,
       count(*) FILTER (WHERE known AND dual_eligible_pct IS NOT NULL) AS with_dual_share
FROM o GROUP BY 1, 2
"""

UNDERSERVED_COUNTY_PROFILE_SQL = f"""
WITH c AS ({COUNTY_LATEST_PROFILE_SQL}), sr AS ({SILVER_READMISSION_SQL}),
sp AS (SELECT *, fips_state_code || fips_county_code AS county FROM ({SILVER_PROVIDER_SQL})),
m AS (
  SELECT sp.county, sr.performance_year, sr.number_of_discharges
         * (CAST(predicted_readmission_rate AS DOUBLE) - CAST(expected_readmission_rate AS DOUBLE)) / 100 AS above
  FROM sr JOIN sp ON sp.provider_number = sr.facility_id)
SELECT *, total_beneficiaries / nullif(CAST(beds AS DOUBLE), 0) AS beneficiaries_per_bed FROM (
SELECT geography_code, performance_year, total_beneficiaries, dual_eligible_pct,
       standardized_medicare_payment_per_capita AS std_payment_per_capita,
       (SELECT count(*) FROM sp WHERE county = geography_code AND program_termination_code = '00') AS active_hospitals,
       (SELECT count(*) FROM sp WHERE county = geography_code AND program_termination_code = '00'
          AND cbsa_urban_rural_ind_std = 'R') AS rural_hospitals,
       (SELECT CAST(coalesce(sum(bed_count), 0) AS BIGINT) FROM sp
          WHERE county = geography_code AND program_termination_code = '00') AS beds,
       (SELECT sum(above) FROM m WHERE m.county = geography_code AND m.performance_year = c.performance_year
          AND NOT isnan(above)) AS excess_readmissions
FROM c)
"""

_NAMES = ", ".join(f"('{code}', '{name}')" for code, name in CONDITION_NAMES)
_RAW_ORDER = ", ".join(f"r_{c} DESC NULLS LAST" for c in READMISSION.inputs)

DOUBLE_COUNTED_MEASURES_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (condition_name), regexp_extract(upper(measure_name), 'READM-[0-9]+-(.*)-HRRP', 1) AS code,
         CASE WHEN regexp_matches(trim(facility_id), '^[0-9]{{1,5}}$') THEN lpad(trim(facility_id), 6, '0')
              ELSE trim(facility_id) END AS hospital_id
  FROM ({CLEAN_READMISSION_SQL})
  QUALIFY row_number() OVER (PARTITION BY readmission_bk_hash
                             ORDER BY load_timestamp DESC, source_data DESC, {_RAW_ORDER}) = 1),
named AS (SELECT * FROM latest JOIN (VALUES {_NAMES}) AS n(code, condition_name) USING (code)
          WHERE facility_id IS NOT NULL AND performance_year IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY hospital_id, condition_name, performance_year
    ORDER BY load_timestamp DESC, source_data DESC, number_of_readmissions DESC NULLS LAST) AS place FROM named)
SELECT hospital_id, condition_name, performance_year, list_sort(list(readmission_bk_hash)) AS bk_hashes,
       CAST(coalesce(sum(number_of_readmissions), 0) AS BIGINT) AS readmissions,
       max(number_of_readmissions) FILTER (WHERE place = 1) AS latest_readmissions,
       readmissions - coalesce(latest_readmissions, 0) AS overcounted
FROM placed GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
