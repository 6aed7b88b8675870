"""DuckDB SQL equivalents of the lakehouse queries."""

from wattlake.queries.shared_sql import (
    GOLD_COLUMNS,
    IS_COMPLETE,
    IS_FIRST_OCCURRENCE,
    READING_SELECT_LIST,
    SILVER_CTE,
    TOPIC_SILVER_CTES,
    VALIDATED_CTES,
    merged,
    utc_date,
)

BRONZE_STRICT_LOAD_SQL = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete_rows,
  min(seq) FILTER (NOT ({IS_COMPLETE})) AS first_bad_seq, if(incomplete_rows = 0, row_count, 0) AS loaded_rows
FROM meter_readings GROUP BY batch_id
"""

LOAD_BRONZE_JOB_SQL = f"""
WITH {VALIDATED_CTES},
judged AS (
  SELECT *, CASE WHEN record IS NULL THEN 'record' WHEN meter IS NULL THEN 'meter_id' WHEN place IS NULL THEN 'building'
    WHEN bare_kwh IS NULL THEN 'consumption_kwh' WHEN iso_time IS NULL THEN 'timestamp' END AS misfit
  FROM feed_fields
)
SELECT seq, meter AS meter_id, place AS building, bare_kwh AS consumption_kwh, iso_time AS reading_ts, misfit
FROM judged WHERE misfit IS NULL
UNION ALL BY NAME SELECT seq, misfit FROM judged WHERE misfit IS NOT NULL
"""

DEDUP_READINGS_SQL = f"""
SELECT seq, {READING_SELECT_LIST}, count(*) OVER (PARTITION BY meter_id, reading_ts) AS copies
FROM meter_readings QUALIFY {IS_FIRST_OCCURRENCE}
"""

SILVER_READINGS_SQL = f"WITH {SILVER_CTE} SELECT seq, {READING_SELECT_LIST} FROM silver"

BRONZE_SILVER_JOB_SQL = f"WITH {TOPIC_SILVER_CTES} SELECT * FROM silver"

GOLD_JOB_SQL = f"WITH {SILVER_CTE} SELECT {GOLD_COLUMNS} FROM silver GROUP BY building"

LAKEHOUSE_JOB_SQL = f"""
WITH silver AS (
  SELECT * FROM (SELECT * FROM meter_readings WHERE {IS_COMPLETE} QUALIFY {IS_FIRST_OCCURRENCE}) WHERE consumption_kwh > 0
),
{merged(("meter_id",), IS_COMPLETE)}
SELECT {GOLD_COLUMNS} FROM merged GROUP BY building
"""

PUBLISH_STANDARD_TABLES_JOB_SQL = f"""
WITH silver AS (
  SELECT * FROM (SELECT * FROM meter_readings WHERE {IS_COMPLETE} QUALIFY {IS_FIRST_OCCURRENCE}) WHERE consumption_kwh > 0
),
{merged(("meter_id",), IS_COMPLETE)}
SELECT unnest(['parquet', 'orc']) AS table_format, {GOLD_COLUMNS}, count(*) AS silver_rows,
  count(DISTINCT meter_id) AS meters, max(reading_ts) AS last_reading_ts
FROM merged GROUP BY building
"""

UPSERT_BY_METER_SQL = f"WITH {SILVER_CTE}, {merged(('meter_id',))} SELECT change_type, seq, {READING_SELECT_LIST} FROM merged"

UPSERT_BY_READING_SQL = f"""
WITH {SILVER_CTE}, {merged(("meter_id", "reading_ts"))} SELECT change_type, seq, {READING_SELECT_LIST}, previous_kwh FROM merged
"""

UPSERT_CONFLICTS_SQL = f"""
WITH {SILVER_CTE}
SELECT meter_id, count(*) AS source_rows, max(stored) AS target_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM reading_corrections JOIN (SELECT meter_id, count(*) AS stored FROM silver GROUP BY meter_id) USING (meter_id)
GROUP BY meter_id HAVING source_rows > 1
"""

INCREMENTAL_SILVER_LOAD_SQL = f"""
WITH {SILVER_CTE}
SELECT {utc_date("reading_ts")} AS reading_day, count(*) AS row_count,
  count(*) FILTER (ingested_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00') AS added_rows,
  count(DISTINCT meter_id) AS meters, coalesce(sum(consumption_kwh) FILTER (isfinite(consumption_kwh)), 0) AS finite_kwh
FROM silver GROUP BY reading_day
"""

INCREMENTAL_GOLD_REFRESH_SQL = f"""
WITH {SILVER_CTE}, {merged(("meter_id", "reading_ts"))},
touched AS (SELECT DISTINCT unnest([building, previous_building]) AS name FROM merged WHERE change_type <> 'kept'),
gold AS (SELECT {GOLD_COLUMNS} FROM merged GROUP BY building)
SELECT *, EXISTS (SELECT 1 FROM touched WHERE name IS NOT DISTINCT FROM building) AS refreshed FROM gold
"""
