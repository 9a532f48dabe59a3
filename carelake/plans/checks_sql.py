"""Reference SQL (DuckDB dialect) for the checks in :mod:`carelake.plans.checks`."""

from __future__ import annotations

from carelake.plans.silver import SILVER_MEDICARE_SQL, SILVER_READMISSION_SQL

AGE_BAND_CONSISTENCY_CHECK_SQL = f"""
WITH sm AS ({SILVER_MEDICARE_SQL})
SELECT performance_year, geography_name,
       CAST(max(total_beneficiaries) FILTER (WHERE beneficiary_age_level = 'All') AS BIGINT) AS all_total,
       CAST(sum(total_beneficiaries) FILTER (WHERE beneficiary_age_level IN ('<65', '65-74', '75-84', '>84')) AS BIGINT) AS bands_total,
       CAST(count(*) FILTER (WHERE beneficiary_age_level IN ('<65', '65-74', '75-84', '>84')) AS INTEGER) AS bands_present,
       CAST(sum(total_beneficiaries) FILTER (WHERE beneficiary_age_level IN ('<65', '65-74', '75-84', '>84'))
            - max(total_beneficiaries) FILTER (WHERE beneficiary_age_level = 'All') AS DOUBLE)
         / nullif(max(total_beneficiaries) FILTER (WHERE beneficiary_age_level = 'All'), 0) AS diff_ratio
FROM sm WHERE beneficiary_age_level IN ('All', '<65', '65-74', '75-84', '>84')
GROUP BY 1, 2
"""

GEOGRAPHY_ROLLUP_CHECK_SQL = f"""
WITH sm AS ({SILVER_MEDICARE_SQL}),
g AS (SELECT performance_year, state_code,
             CAST(sum(total_beneficiaries) FILTER (WHERE lower(geography_level) = 'state') AS BIGINT) AS state_total,
             CAST(sum(total_beneficiaries) FILTER (WHERE lower(geography_level) = 'county') AS BIGINT) AS county_total,
             count(*) FILTER (WHERE lower(geography_level) = 'county') AS counties
      FROM sm WHERE beneficiary_age_level = 'All' AND performance_year IS NOT NULL AND state_code IS NOT NULL
        AND lower(geography_level) IN ('state', 'county')
      GROUP BY 1, 2)
SELECT *, CAST(county_total AS DOUBLE) / nullif(state_total, 0) AS ratio FROM g
"""

COUNTY_PAYMENT_OUTLIERS_SQL = f"""
WITH sm AS ({SILVER_MEDICARE_SQL}),
r AS (SELECT * FROM sm WHERE lower(geography_level) = 'county' AND beneficiary_age_level = 'All'
        AND state_code IS NOT NULL AND performance_year IS NOT NULL
        AND standardized_medicare_payment_per_capita IS NOT NULL),
s AS (SELECT performance_year, state_code, avg(standardized_medicare_payment_per_capita) AS m,
             stddev_samp(standardized_medicare_payment_per_capita) AS sd, count(*) AS n FROM r GROUP BY 1, 2)
SELECT performance_year, state_code, geography_name, standardized_medicare_payment_per_capita AS payment,
       m AS state_mean, (standardized_medicare_payment_per_capita - m) / sd AS z
FROM r JOIN s USING (performance_year, state_code)
WHERE n >= 3 AND sd > 0 AND abs((standardized_medicare_payment_per_capita - m) / sd) >= 2
"""

COUNTY_LATEST_PROFILE_SQL = f"""
WITH sm AS ({SILVER_MEDICARE_SQL})
SELECT geography_code, performance_year, geography_name, state_code, county_name, total_beneficiaries,
       dual_eligible_pct, acute_readmission_pct, standardized_medicare_payment_per_capita
FROM (SELECT *, row_number() OVER (PARTITION BY geography_code ORDER BY performance_year DESC, geography_name DESC NULLS LAST) AS rn
      FROM sm WHERE lower(geography_level) = 'county' AND beneficiary_age_level = 'All'
        AND geography_code IS NOT NULL AND performance_year IS NOT NULL)
WHERE rn = 1
"""

ERR_CONSISTENCY_CHECK_SQL = f"""
WITH sr AS ({SILVER_READMISSION_SQL})
SELECT readmission_bk_hash, facility_id, condition_code, performance_year,
       CAST(excess_readmission_ratio AS DOUBLE) AS ratio,
       CAST(predicted_readmission_rate AS DOUBLE) / CAST(expected_readmission_rate AS DOUBLE) AS implied
FROM sr
WHERE excess_readmission_ratio IS NOT NULL AND NOT isnan(excess_readmission_ratio)
  AND predicted_readmission_rate IS NOT NULL AND expected_readmission_rate > 0
  AND abs(CAST(excess_readmission_ratio AS DOUBLE)
          - CAST(predicted_readmission_rate AS DOUBLE) / CAST(expected_readmission_rate AS DOUBLE)) > 0.001
"""
