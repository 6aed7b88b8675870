"""DuckDB SQL equivalents of the pipeline run and lineage queries."""

from wattlake.queries.shared_sql import (
    FEED_SILVER_CTES,
    GATE_METRICS,
    GATE_VERDICT,
    GOLD_COLUMNS,
    IS_COMPLETE,
    merged,
    utc_date,
)

GATED_STAGES_JOB_SQL = (
    f"WITH {FEED_SILVER_CTES} SELECT {GOLD_COLUMNS} FROM silver GROUP BY building"
)

TRUSTED_BUILDING_TOTALS_SQL = GATED_STAGES_JOB_SQL

END_TO_END_JOB_SQL = f"""
WITH {FEED_SILVER_CTES}, {merged(("meter_id",), IS_COMPLETE)},
gate AS (SELECT {GATE_METRICS}, {GATE_VERDICT} FROM merged)
SELECT {GOLD_COLUMNS}, (SELECT verdict = 'passed' FROM gate) AS gate_passed FROM merged GROUP BY building
"""

RESUME_STOPPED_JOB_SQL = f"""
WITH {FEED_SILVER_CTES}
SELECT 'messages' AS output_name, count(*) AS row_count, sum(consumption_kwh) AS total_kwh
FROM validated WHERE errors = ''
UNION ALL SELECT 'dead_letters', count(*), NULL FROM validated WHERE errors <> ''
UNION ALL SELECT 'silver', count(*), sum(consumption_kwh) FROM silver
UNION ALL SELECT 'gold', count(DISTINCT building), sum(consumption_kwh) FROM silver
"""

RUN_STATUS_SQL = """
SELECT job_namespace, job_name, run_id, min(event_time) FILTER (event_type = 'START') AS started_at,
  max(event_time) FILTER (event_type IN ('COMPLETE', 'FAIL')) AS ended_at,
  coalesce(last(event_type ORDER BY event_time, event_type) FILTER (event_type IN ('COMPLETE', 'FAIL')), 'RUNNING')
    AS run_state,
  (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
  count(DISTINCT (event_type, event_time)) AS event_count
FROM lineage_events GROUP BY job_namespace, job_name, run_id
"""

PAIR_STAGE_EVENTS_SQL = """
WITH neighbours AS (
  SELECT *, lead(run_id) OVER stage AS next_id, lead(event_time) OVER stage AS next_time,
    nullif(lead(event_type) OVER stage, 'START') AS ending
  FROM (SELECT DISTINCT * FROM lineage_events WHERE event_type IN ('START', 'COMPLETE', 'FAIL'))
  WINDOW stage AS (
    PARTITION BY job_namespace, job_name, producer
    ORDER BY event_time, list_position(['START', 'FAIL', 'COMPLETE'], event_type), run_id
  )
)
SELECT job_namespace, job_name, producer, run_id AS start_run_id, event_time AS started_at,
  if(ending IS NULL, NULL, next_id) AS end_run_id, if(ending IS NULL, NULL, next_time) AS ended_at,
  coalesce(ending, 'UNFINISHED') AS outcome
FROM neighbours WHERE event_type = 'START'
"""

STAGE_HEALTH_SQL = f"""
WITH runs AS (
  SELECT *, if(outcome = 'COMPLETE', (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL) AS took
  FROM ({PAIR_STAGE_EVENTS_SQL})
)
SELECT job_name, {utc_date("started_at")} AS start_day, count(*) FILTER (outcome = 'COMPLETE') AS completed,
  count(*) FILTER (outcome = 'FAIL') AS failed, count(*) FILTER (outcome = 'UNFINISHED') AS unfinished,
  failed / nullif(completed + failed, 0) AS failure_rate, median(took) AS median_seconds, max(took) AS max_seconds
FROM runs GROUP BY job_name, start_day
"""

GATE_BYPASS_AUDIT_SQL = """
WITH starts AS (
  SELECT DISTINCT job_namespace, job_name, run_id, event_time AS started_at
  FROM lineage_events WHERE event_type = 'START' AND job_name IN ('gold', 'rag')
),
gates AS (
  SELECT job_namespace AS installation, event_time AS gate_time,
    arg_max(event_type, list_position(['START', 'COMPLETE', 'FAIL'], event_type)) AS gate_state
  FROM lineage_events WHERE job_name = 'quality_gate' AND event_type IN ('START', 'COMPLETE', 'FAIL') GROUP BY ALL
)
SELECT starts.*, gate_state, gate_time
FROM starts ASOF LEFT JOIN gates ON job_namespace = installation AND started_at >= gate_time
WHERE gate_state IS DISTINCT FROM 'COMPLETE'
"""
