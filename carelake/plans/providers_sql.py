"""Reference SQL (DuckDB dialect) for the provider history reports."""

from carelake.plans.feeds import PROVIDER
from carelake.plans.silver import CLEAN_PROVIDER_SQL

_TRACKED = ("facility_name", "state_code", "fips_state_code", "fips_county_code",
            "cbsa_urban_rural_ind_std", "bed_count", "program_termination_code")
_KEPT = [c for c, _ in PROVIDER.silver_columns
         if c not in ("provider_sk", "provider_bk_hash", "provider_number", "source_code",
                      "source_data", "load_timestamp")]

PROVIDER_ATTRIBUTE_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT provider_number, load_timestamp, source_data, {", ".join(_TRACKED)}
           FROM ({CLEAN_PROVIDER_SQL}) WHERE provider_number IS NOT NULL),
l AS (SELECT *, row_number() OVER w AS rn, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED)}
      FROM r WINDOW w AS (PARTITION BY provider_number ORDER BY load_timestamp, source_data,
                          {", ".join(f"{c} ASC NULLS FIRST" for c in _TRACKED)})),
s AS (SELECT * FROM l WHERE rn = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _TRACKED)})
SELECT provider_number, load_timestamp AS valid_from,
       lead(load_timestamp) OVER (PARTITION BY provider_number ORDER BY load_timestamp, source_data,
                                  {", ".join(f"{c} ASC NULLS FIRST" for c in _TRACKED)}) AS valid_to,
       lead(load_timestamp) OVER (PARTITION BY provider_number ORDER BY load_timestamp, source_data,
                                  {", ".join(f"{c} ASC NULLS FIRST" for c in _TRACKED)}) IS NULL AS is_current,
       {", ".join(_TRACKED)}
FROM s
"""

PROVIDER_CHANGES_BETWEEN_DELIVERIES_SQL = f"""
WITH d AS (SELECT * FROM ({CLEAN_PROVIDER_SQL})),
c AS (SELECT * FROM d WHERE provider_number IS NOT NULL),
f AS (SELECT source_data, row_number() OVER (ORDER BY min(load_timestamp), source_data) AS idx
      FROM d GROUP BY source_data),
k AS (SELECT * FROM (SELECT c.*, f.idx, row_number() OVER (PARTITION BY c.source_data, provider_number
        ORDER BY load_timestamp DESC, c.source_data DESC, {", ".join(f"r_{x} DESC NULLS LAST" for x in PROVIDER.inputs)}) AS rn
      FROM c JOIN f USING (source_data)) WHERE rn = 1),
j AS (SELECT coalesce(a.idx, b.idx + 1) AS idx, a.provider_number IS NOT NULL AS in_cur,
             b.provider_number IS NOT NULL AS in_prev,
             {" AND ".join(f"a.{x} IS NOT DISTINCT FROM b.{x}" for x in _KEPT)} AS same
      FROM k a FULL JOIN k b ON a.provider_number = b.provider_number AND a.idx = b.idx + 1)
SELECT f.source_data, p.source_data AS previous,
       count(*) FILTER (WHERE in_cur AND NOT in_prev) AS added,
       count(*) FILTER (WHERE in_prev AND NOT in_cur) AS removed,
       count(*) FILTER (WHERE in_cur AND in_prev AND NOT same) AS changed,
       count(*) FILTER (WHERE in_cur AND in_prev AND same) AS unchanged
FROM f JOIN f p ON p.idx = f.idx - 1 LEFT JOIN j ON j.idx = f.idx
GROUP BY 1, 2
"""
