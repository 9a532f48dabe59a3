"""Reference SQL (DuckDB dialect) for the gold queries in :mod:`carelake.plans.gold`.

Each constant states what one gold query returns, written independently of the Spark
code, over the bronze tables registered as views under their own names. The tests run
both and compare. Silver rows enter through the silver reference statements.
"""

from __future__ import annotations

from carelake.plans.silver import (
    SILVER_MEDICARE_SQL,
    SILVER_PROVIDER_SQL,
    SILVER_READMISSION_SQL,
)

KNOWN = "CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN CAST({c} AS DOUBLE) END"
KNOWN_RATIO = KNOWN.format(c="excess_readmission_ratio")
KNOWN_EXCESS = KNOWN.format(c="excess_ratio")

WITH_SILVER_READMISSION = f"WITH sr AS ({SILVER_READMISSION_SQL})"

HOSPITAL_OUTCOMES_SQL = f"""
WITH sr AS ({SILVER_READMISSION_SQL}),
sp AS ({SILVER_PROVIDER_SQL}),
sm AS ({SILVER_MEDICARE_SQL}),
county AS (
  SELECT * FROM (
    SELECT performance_year, geography_code, dual_eligible_pct, acute_readmission_pct,
           standardized_medicare_payment_per_capita,
           row_number() OVER (PARTITION BY performance_year, geography_code
                              ORDER BY geography_name DESC NULLS LAST) AS rn
    FROM sm
    WHERE lower(geography_level) = 'county' AND beneficiary_age_level = 'All'
      AND geography_code IS NOT NULL AND performance_year IS NOT NULL)
  WHERE rn = 1)
SELECT r.readmission_bk_hash, r.facility_id, r.condition_code, r.condition_name,
       r.performance_year, CAST(r.excess_readmission_ratio AS DOUBLE) AS excess_ratio,
       r.is_excess_readmission, r.number_of_discharges, r.number_of_readmissions,
       p.provider_number IS NOT NULL AS provider_matched,
       CASE WHEN p.cbsa_urban_rural_ind_std IN ('U', 'R') THEN p.cbsa_urban_rural_ind_std
            ELSE 'unknown' END AS urban_rural,
       p.bed_count, c.geography_code AS county_code, c.dual_eligible_pct,
       c.acute_readmission_pct, c.standardized_medicare_payment_per_capita AS std_payment_per_capita
FROM sr r
LEFT JOIN sp p ON p.provider_number = r.facility_id
LEFT JOIN county c ON c.performance_year = r.performance_year
                  AND c.geography_code = p.fips_state_code || p.fips_county_code
"""

WITH_OUTCOMES = f"WITH o AS ({HOSPITAL_OUTCOMES_SQL})"

TOP_HOSPITALS_BY_EXCESS_RATIO_SQL = f"""
{WITH_SILVER_READMISSION},
h AS (
  SELECT performance_year, facility_id, avg(k) AS mean_excess_ratio, count(k) AS measures,
         count(*) FILTER (WHERE k > 1) AS excess_measures
  FROM (SELECT *, {KNOWN_RATIO} AS k FROM sr)
  WHERE performance_year IS NOT NULL AND facility_id IS NOT NULL AND k IS NOT NULL
  GROUP BY 1, 2)
SELECT performance_year, CAST(rank AS INTEGER) AS rank, facility_id, mean_excess_ratio,
       measures, excess_measures
FROM (SELECT *, row_number() OVER (PARTITION BY performance_year
                                   ORDER BY mean_excess_ratio DESC, facility_id ASC) AS rank FROM h)
WHERE rank <= 10
"""

RURAL_VS_URBAN_SQL = f"""
{WITH_OUTCOMES}
SELECT performance_year, urban_rural, count(DISTINCT facility_id) AS hospitals,
       avg({KNOWN_EXCESS}) AS mean_excess_ratio,
       CAST(count(*) FILTER (WHERE is_excess_readmission) AS DOUBLE)
         / nullif(count(is_excess_readmission), 0) AS excess_share,
       CAST(sum(number_of_readmissions) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL) AS DOUBLE)
         / nullif(sum(number_of_discharges) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0)
         AS pooled_readmission_rate
FROM o WHERE performance_year IS NOT NULL
GROUP BY 1, 2
"""

READMISSIONS_BY_CONDITION_SQL = f"""
{WITH_SILVER_READMISSION},
g AS (
  SELECT performance_year, condition_name,
         CAST(coalesce(sum(number_of_readmissions), 0) AS BIGINT) AS readmissions,
         count(*) FILTER (WHERE number_of_readmissions IS NULL) AS suppressed_rows,
         count(*) AS rows
  FROM sr WHERE performance_year IS NOT NULL GROUP BY 1, 2)
SELECT performance_year, condition_name, readmissions,
       CAST(readmissions AS DOUBLE) / nullif(sum(readmissions) OVER (PARTITION BY performance_year), 0) AS share,
       CAST(rank() OVER (PARTITION BY performance_year ORDER BY readmissions DESC) AS INTEGER) AS rank,
       suppressed_rows, rows
FROM g
"""


def _corr_sql(y: str, suffix: str) -> str:
    pair = f"x IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"count(*) FILTER (WHERE {pair}) AS n_{suffix}, "
        f"CASE WHEN count(*) FILTER (WHERE {pair}) >= 2 THEN "
        f"covar_samp(x, {y}) FILTER (WHERE {pair}) / nullif((stddev_samp(x) FILTER (WHERE {pair})) "
        f"* (stddev_samp({y}) FILTER (WHERE {pair})), 0) END AS corr_{suffix}, "
        f"CASE WHEN count(*) FILTER (WHERE {pair}) >= 2 THEN "
        f"covar_samp(x, {y}) FILTER (WHERE {pair}) / nullif(var_samp(x) FILTER (WHERE {pair}), 0) "
        f"END AS slope_{suffix}"
    )


MEDICAID_OUTCOME_CORRELATION_SQL = f"""
{WITH_OUTCOMES},
p AS (
  SELECT performance_year, county_code, max(dual_eligible_pct) AS x,
         avg({KNOWN_EXCESS}) AS y_err, max(acute_readmission_pct) AS y_acute
  FROM o WHERE performance_year IS NOT NULL AND county_code IS NOT NULL
  GROUP BY 1, 2)
SELECT performance_year, {_corr_sql('y_err', 'err')}, {_corr_sql('y_acute', 'acute')}
FROM p GROUP BY 1
"""

RURAL_MEDICAID_SPENDING_SQL = f"""
{WITH_OUTCOMES},
rows AS (SELECT *, {KNOWN_EXCESS} AS k FROM o
         WHERE performance_year IS NOT NULL AND county_code IS NOT NULL AND dual_eligible_pct IS NOT NULL),
c AS (SELECT performance_year, county_code, max(dual_eligible_pct) AS dual,
             max(std_payment_per_capita) AS payment FROM rows GROUP BY 1, 2),
m AS (SELECT performance_year, median(dual) AS med FROM c GROUP BY 1),
cg AS (SELECT c.*, CASE WHEN dual >= med THEN 'high' ELSE 'low' END AS dual_group
       FROM c JOIN m USING (performance_year)),
t AS (SELECT rows.*, cg.dual_group FROM rows JOIN cg USING (performance_year, county_code)),
pay AS (SELECT performance_year, urban_rural, dual_group, avg(payment) AS mean_std_payment
        FROM (SELECT DISTINCT t.performance_year, t.urban_rural, t.dual_group, t.county_code FROM t) d
        JOIN cg USING (performance_year, county_code, dual_group)
        GROUP BY 1, 2, 3)
SELECT performance_year, urban_rural, dual_group, count(DISTINCT facility_id) AS hospitals,
       count(DISTINCT county_code) AS counties, avg(k) AS mean_excess_ratio, any_value(mean_std_payment) AS mean_std_payment
FROM t LEFT JOIN pay USING (performance_year, urban_rural, dual_group)
GROUP BY 1, 2, 3
"""

STATE_READMISSION_SUMMARY_SQL = f"""
{WITH_SILVER_READMISSION}
SELECT performance_year, state_code, count(DISTINCT facility_id) AS hospitals, count(*) AS rows,
       avg({KNOWN_RATIO}) AS mean_excess_ratio,
       count(*) FILTER (WHERE is_excess_readmission) AS excess_rows,
       count(*) FILTER (WHERE number_of_readmissions IS NULL) AS suppressed_rows,
       CAST(coalesce(sum(number_of_discharges) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0) AS BIGINT) AS discharges,
       CAST(coalesce(sum(number_of_readmissions) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0) AS BIGINT) AS readmissions
FROM sr WHERE performance_year IS NOT NULL GROUP BY 1, 2
"""

HOSPITAL_RANK_WITHIN_STATE_SQL = f"""
{WITH_SILVER_READMISSION},
h AS (SELECT performance_year, state_code, facility_id, avg(k) AS mean_excess_ratio
      FROM (SELECT *, {KNOWN_RATIO} AS k FROM sr)
      WHERE performance_year IS NOT NULL AND state_code IS NOT NULL AND facility_id IS NOT NULL
        AND k IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER w AS INTEGER) AS state_rank,
       count(*) OVER (PARTITION BY performance_year, state_code) AS hospitals_in_state,
       coalesce(CAST(rank() OVER w - 1 AS DOUBLE)
         / nullif(count(*) OVER (PARTITION BY performance_year, state_code) - 1, 0), 0) AS pct_rank
FROM h
WINDOW w AS (PARTITION BY performance_year, state_code ORDER BY mean_excess_ratio DESC)
"""

HOSPITAL_ERR_TREND_SQL = f"""
{WITH_SILVER_READMISSION},
h AS (SELECT facility_id, condition_code, performance_year, avg(k) AS ratio
      FROM (SELECT *, {KNOWN_RATIO} AS k FROM sr)
      WHERE facility_id IS NOT NULL AND condition_code IS NOT NULL
        AND performance_year IS NOT NULL AND k IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT *, lag(performance_year) OVER w AS prev_year, lag(ratio) OVER w AS prev_ratio,
       ratio - lag(ratio) OVER w AS change
FROM h WINDOW w AS (PARTITION BY facility_id, condition_code ORDER BY performance_year)
"""

PERSISTENT_EXCESS_HOSPITALS_SQL = f"""
{WITH_SILVER_READMISSION},
y AS (SELECT facility_id, performance_year, avg(k) AS m
      FROM (SELECT *, {KNOWN_RATIO} AS k FROM sr)
      WHERE facility_id IS NOT NULL AND performance_year IS NOT NULL AND k IS NOT NULL
      GROUP BY 1, 2),
e AS (SELECT *, performance_year - row_number() OVER (PARTITION BY facility_id ORDER BY performance_year) AS grp
      FROM y WHERE m > 1)
SELECT facility_id, CAST(min(performance_year) AS INTEGER) AS first_year,
       CAST(max(performance_year) AS INTEGER) AS last_year,
       CAST(max(performance_year) - min(performance_year) + 1 AS INTEGER) AS years,
       avg(m) AS mean_excess_ratio
FROM e GROUP BY facility_id, grp HAVING count(*) >= 3
"""

HOSPITAL_VS_NATIONAL_BY_CONDITION_SQL = f"""
{WITH_SILVER_READMISSION},
r AS (SELECT *, {KNOWN_RATIO} AS k FROM sr
      WHERE facility_id IS NOT NULL AND condition_code IS NOT NULL AND performance_year IS NOT NULL),
n AS (SELECT condition_code, performance_year, avg(k) AS national_mean,
             count(DISTINCT facility_id) AS hospitals FROM r WHERE k IS NOT NULL GROUP BY 1, 2),
h AS (SELECT facility_id, condition_code, performance_year, avg(k) AS hospital_mean
      FROM r WHERE k IS NOT NULL GROUP BY 1, 2, 3)
SELECT facility_id, condition_code, performance_year, hospital_mean, national_mean,
       hospital_mean - national_mean AS difference, hospitals
FROM h JOIN n USING (condition_code, performance_year)
"""

READMISSION_RATE_BY_HOSPITAL_YEAR_SQL = f"""
{WITH_SILVER_READMISSION}
SELECT facility_id, performance_year,
       count(*) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL) AS counted_rows,
       CAST(coalesce(sum(number_of_readmissions) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0) AS BIGINT) AS readmissions,
       CAST(coalesce(sum(number_of_discharges) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0) AS BIGINT) AS discharges,
       CAST(coalesce(sum(number_of_readmissions) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0) AS DOUBLE)
         / nullif(coalesce(sum(number_of_discharges) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0), 0) AS rate,
       count(DISTINCT condition_code) AS conditions
FROM sr WHERE performance_year IS NOT NULL AND facility_id IS NOT NULL GROUP BY 1, 2
"""

SUPPRESSION_RATES_BY_HOSPITAL_SQL = f"""
{WITH_SILVER_READMISSION}
SELECT facility_id, count(*) AS rows,
       count(*) FILTER (WHERE number_of_discharges IS NULL) AS suppressed_discharges,
       count(*) FILTER (WHERE number_of_readmissions IS NULL) AS suppressed_readmissions,
       count(*) FILTER (WHERE excess_readmission_ratio IS NULL OR isnan(excess_readmission_ratio)) AS unknown_ratio,
       CAST(count(*) FILTER (WHERE number_of_readmissions IS NULL) AS DOUBLE) / count(*) AS share_suppressed
FROM sr WHERE facility_id IS NOT NULL GROUP BY 1
"""


def _heat(name: str, codes: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{c}'" for c in codes)
    return (f"CAST(count(*) FILTER (WHERE condition_code IN ({listed}) AND is_excess_readmission) AS DOUBLE) "
            f"/ nullif(count(*) FILTER (WHERE condition_code IN ({listed}) AND is_excess_readmission IS NOT NULL), 0) AS {name}")


CONDITION_EXCESS_BY_STATE_SQL = f"""
{WITH_SILVER_READMISSION}
SELECT performance_year, state_code,
  {_heat('ami', ('AMI',))}, {_heat('copd', ('COPD',))}, {_heat('hf', ('HF',))},
  {_heat('pn', ('PN',))}, {_heat('cabg', ('CABG',))}, {_heat('hip_knee', ('HIP-KNEE', 'THA/TKA'))}
FROM sr
WHERE performance_year IS NOT NULL
  AND condition_code IN ('AMI', 'COPD', 'HF', 'PN', 'CABG', 'HIP-KNEE', 'THA/TKA')
GROUP BY 1, 2
"""

READMISSION_ROLLUP_SQL = f"""
{WITH_SILVER_READMISSION}
SELECT CAST(CASE grouping(performance_year, state_code, condition_name)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       performance_year, state_code, condition_name,
       CAST(coalesce(sum(number_of_readmissions) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0) AS BIGINT) AS readmissions,
       CAST(coalesce(sum(number_of_discharges) FILTER (WHERE number_of_readmissions IS NOT NULL AND number_of_discharges IS NOT NULL), 0) AS BIGINT) AS discharges,
       count(*) AS rows
FROM sr WHERE performance_year IS NOT NULL
GROUP BY ROLLUP (performance_year, state_code, condition_name)
"""

BED_SIZE_BAND_OUTCOMES_SQL = f"""
{WITH_OUTCOMES}
SELECT performance_year,
       CASE WHEN bed_count IS NULL THEN 'unknown' WHEN bed_count < 50 THEN '<50'
            WHEN bed_count < 100 THEN '50-99' WHEN bed_count < 300 THEN '100-299' ELSE '300+' END AS band,
       count(DISTINCT facility_id) AS hospitals, avg({KNOWN_EXCESS}) AS mean_excess_ratio,
       CAST(count(*) FILTER (WHERE is_excess_readmission) AS DOUBLE)
         / nullif(count(is_excess_readmission), 0) AS excess_share
FROM o WHERE performance_year IS NOT NULL GROUP BY 1, 2
"""

DUAL_SHARE_QUINTILE_OUTCOMES_SQL = f"""
{WITH_OUTCOMES},
rows AS (SELECT *, {KNOWN_EXCESS} AS k FROM o
         WHERE performance_year IS NOT NULL AND county_code IS NOT NULL AND dual_eligible_pct IS NOT NULL),
c AS (SELECT performance_year, county_code, max(dual_eligible_pct) AS dual FROM rows GROUP BY 1, 2),
t AS (SELECT *, CAST(ntile(5) OVER (PARTITION BY performance_year ORDER BY dual, county_code) AS INTEGER) AS quintile FROM c),
pt AS (SELECT performance_year, quintile, count(*) AS counties, min(dual) AS min_dual, max(dual) AS max_dual
       FROM t GROUP BY 1, 2),
pr AS (SELECT performance_year, quintile, count(DISTINCT facility_id) AS hospitals, avg(k) AS mean_excess_ratio
       FROM rows JOIN t USING (performance_year, county_code) GROUP BY 1, 2)
SELECT * FROM pt LEFT JOIN pr USING (performance_year, quintile)
"""

COUNTY_MATCH_COVERAGE_SQL = f"""
{WITH_OUTCOMES}
SELECT performance_year, count(*) AS rows,
       count(*) FILTER (WHERE provider_matched) AS with_provider,
       count(county_code) AS with_county,
       CAST(count(county_code) AS DOUBLE) / count(*) AS county_share
FROM o GROUP BY 1
"""

ORPHAN_READMISSION_FACILITIES_SQL = f"""
WITH sr AS ({SILVER_READMISSION_SQL}), sp AS ({SILVER_PROVIDER_SQL}),
ids AS (SELECT facility_id, count(*) AS rows FROM sr WHERE facility_id IS NOT NULL GROUP BY 1),
orph AS (SELECT * FROM ids WHERE facility_id NOT IN (SELECT provider_number FROM sp WHERE provider_number IS NOT NULL))
SELECT facility_id, rows,
  CASE WHEN regexp_matches(trim(facility_id), '^[0-9]{{1,5}}$') THEN lpad(trim(facility_id), 6, '0')
       ELSE trim(facility_id) END IN (SELECT provider_number FROM sp WHERE provider_number IS NOT NULL) AS padded_match
FROM orph
"""

PROVIDERS_WITHOUT_MEASURES_SQL = f"""
WITH sr AS ({SILVER_READMISSION_SQL}), sp AS ({SILVER_PROVIDER_SQL})
SELECT provider_number, facility_name, state_code, bed_count, program_termination_code
FROM sp WHERE provider_number IS NOT NULL
  AND provider_number NOT IN (SELECT facility_id FROM sr WHERE facility_id IS NOT NULL)
"""

TERMINATED_PROVIDERS_STILL_REPORTING_SQL = f"""
WITH sr AS ({SILVER_READMISSION_SQL}), sp AS ({SILVER_PROVIDER_SQL}),
ny AS (SELECT max(performance_year) AS y FROM sr)
SELECT p.provider_number, p.program_termination_code, CAST(ny.y AS INTEGER) AS newest_year, count(*) AS rows
FROM sp p JOIN sr r ON r.facility_id = p.provider_number
JOIN ny ON r.performance_year = ny.y
WHERE p.program_termination_code IS NOT NULL AND p.program_termination_code <> '00'
GROUP BY 1, 2, 3
"""
