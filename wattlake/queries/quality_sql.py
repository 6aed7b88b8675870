"""DuckDB SQL equivalents of the data quality queries."""

from wattlake.queries.shared_sql import (
    GATE_METRICS,
    GATE_DUPLICATE_COUNT,
    GATE_VERDICT,
    GOLD_COLUMNS,
    IS_FIRST_OCCURRENCE,
    SILVER_CTE,
)

QUALITY_GATE_JOB_SQL = f"WITH {SILVER_CTE} SELECT {GATE_METRICS}, {GATE_DUPLICATE_COUNT}, {GATE_VERDICT} FROM silver"

GATE_NULL_RATIOS_SQL = """
WITH counted AS (
  SELECT unnest(['meter_id', 'building', 'consumption_kwh', 'reading_ts']) AS column_name, count(*) AS row_count,
    count(*) - unnest(
      [count(meter_id), count(building), count(*) FILTER (NOT isnan(consumption_kwh)), count(reading_ts)]
    ) AS null_count
  FROM meter_readings
)
SELECT *, coalesce(null_count / nullif(row_count, 0), 0) AS null_ratio, null_ratio > 0.05 AS over_limit FROM counted
"""

GATE_FAILURE_CASES_SQL = """
WITH checked AS (
  SELECT seq, unnest(['meter_id', 'building', 'consumption_kwh']) AS column_name, batch_id, consumption_kwh,
    unnest([
      CASE WHEN meter_id IS NULL THEN 'not_null' WHEN meter_id = '' THEN 'min_length' END,
      CASE WHEN building IS NULL THEN 'not_null' END,
      CASE WHEN consumption_kwh IS NULL OR isnan(consumption_kwh) THEN 'not_null'
        WHEN consumption_kwh <= 0 THEN 'greater_than_zero' END
    ]) AS failed_check
  FROM meter_readings
)
SELECT DISTINCT seq, column_name, batch_id, failed_check,
  if(failed_check = 'greater_than_zero', consumption_kwh, NULL) AS bad_kwh
FROM checked WHERE failed_check IS NOT NULL
"""

GATE_DUPLICATE_METERS_SQL = f"""
WITH {SILVER_CTE}
SELECT meter_id, count(*) - 1 AS extra_rows, count(*) / (SELECT count(*) FROM silver) AS share_of_rows
FROM silver GROUP BY meter_id HAVING extra_rows > 0
"""

GATE_BY_BATCH_SQL = f"""
SELECT batch_id, {GATE_METRICS}, {GATE_DUPLICATE_COUNT}, {GATE_VERDICT} FROM meter_readings GROUP BY batch_id
"""

PROMOTE_PASSING_BATCHES_SQL = f"""
WITH passing AS (SELECT batch_id FROM ({GATE_BY_BATCH_SQL}) WHERE verdict = 'passed'),
silver AS (SELECT * FROM meter_readings JOIN passing USING (batch_id) QUALIFY {IS_FIRST_OCCURRENCE})
SELECT {GOLD_COLUMNS} FROM silver GROUP BY building
"""
