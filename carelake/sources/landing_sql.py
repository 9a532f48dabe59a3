"""Reference SQL (DuckDB dialect) for the landing reports that need no CSV splitting."""

SKIP_ALREADY_LOADED_FILES_SQL = """
WITH f AS (SELECT feed, file_name, min(landed_at) AS landed_at FROM landing_lines GROUP BY 1, 2),
b AS (SELECT 'readmission' AS feed, source_data AS file_name, min(load_timestamp) AS first_loaded, count(*) AS loaded_rows FROM readmission_raw GROUP BY 1, 2
      UNION ALL SELECT 'provider', source_data, min(load_timestamp), count(*) FROM provider_raw GROUP BY 1, 2
      UNION ALL SELECT 'medicare', source_data, min(load_timestamp), count(*) FROM geovar_raw GROUP BY 1, 2)
SELECT f.feed, f.file_name, b.first_loaded, b.loaded_rows, f.landed_at FROM f JOIN b USING (feed, file_name)
"""
