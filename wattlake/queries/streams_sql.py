"""DuckDB reference SQL for the final state of the streaming queries."""

from wattlake.queries.ingestion_sql import INGEST_READINGS_JOB_SQL
from wattlake.queries.lakehouse_sql import BRONZE_SILVER_JOB_SQL
from wattlake.queries.runs_sql import GATED_STAGES_JOB_SQL, RUN_STATUS_SQL
from wattlake.queries.search_sql import ANSWER_FROM_STORE_SQL
from wattlake.queries.shared_sql import (
    GATE_METRICS,
    GATE_VERDICT,
    GOLD_COLUMNS,
    IS_COMPLETE,
    IS_FIRST_OCCURRENCE,
    READING_SELECT_LIST,
    SILVER_CTE,
    TOPIC_SILVER_CTES,
    VALIDATED_CTES,
    merged,
    utc_floor,
)

STREAM_INGEST_SQL = f"SELECT * EXCLUDE (meter_key) FROM ({INGEST_READINGS_JOB_SQL})"

STREAM_SILVER_SQL = BRONZE_SILVER_JOB_SQL

STREAM_GOLD_SQL = GATED_STAGES_JOB_SQL

STREAM_ANSWER_QUESTIONS_SQL = ANSWER_FROM_STORE_SQL

STREAM_BOUNDED_DEDUP_SQL = f"""
SELECT seq, {READING_SELECT_LIST} FROM meter_readings WHERE epoch_us(ingested_at) - epoch_us(reading_ts) <= 6 * 3600000000
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY ingested_at, seq) = 1
"""

BACKFILL_LATE_READINGS_SQL = f"""
SELECT seq, {READING_SELECT_LIST} FROM meter_readings
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY ingested_at, seq) = 1
"""

STREAM_UPSERT_SQL = f"WITH {SILVER_CTE}, {merged(('meter_id',))} SELECT {READING_SELECT_LIST}, correction_seq FROM merged"

LIVE_LAKEHOUSE_JOB_SQL = f"""
WITH {VALIDATED_CTES},
kept AS (SELECT seq, received_at, {READING_SELECT_LIST} FROM validated WHERE errors = '' QUALIFY {IS_FIRST_OCCURRENCE}),
fixes AS (SELECT * FROM reading_corrections WHERE {IS_COMPLETE}),
chosen AS (
  SELECT kept.seq AS record_seq, max(fixes.seq) AS fix_seq
  FROM kept JOIN fixes ON fixes.meter_id = kept.meter_id AND issued_at >= received_at GROUP BY kept.seq
  UNION ALL
  SELECT NULL, fix_seq FROM (SELECT meter_id, max(seq) AS fix_seq, min(issued_at) AS earliest FROM fixes GROUP BY ALL) f
  ANTI JOIN kept ON kept.meter_id = f.meter_id AND received_at <= earliest
),
silver AS (
  SELECT {READING_SELECT_LIST}, false AS corrected FROM kept ANTI JOIN chosen ON record_seq = seq
  UNION ALL
  SELECT {READING_SELECT_LIST}, true FROM chosen JOIN fixes ON fix_seq = seq
)
SELECT {GOLD_COLUMNS}, count(*) FILTER (corrected) AS corrected_readings FROM silver GROUP BY building
"""

STREAM_HOURLY_CONSUMPTION_SQL = f"""
WITH {TOPIC_SILVER_CTES}
SELECT building, {utc_floor("reading_ts", 60)} AS hour_start, count(*) AS readings, sum(consumption_kwh) AS total_kwh,
  max(consumption_kwh) AS max_kwh
FROM silver GROUP BY ALL
"""

STREAM_QUALITY_GATE_SQL = f"""
WITH windowed AS (
  SELECT *, {utc_floor("ingested_at", 15)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM meter_readings
)
SELECT window_start, {GATE_METRICS}, {GATE_VERDICT} FROM windowed GROUP BY window_start
"""

STREAM_METER_STATUS_SQL = """
SELECT meter_id, seq, building, consumption_kwh, reading_ts,
  max(ingested_at) OVER (PARTITION BY meter_id) AS last_heard_at,
  epoch_us(max(reading_ts) OVER ()) - epoch_us(reading_ts) > 48 * 3600000000 AS silent
FROM meter_readings WHERE meter_id <> '' AND reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts DESC, seq) = 1
"""

STREAM_RUN_STATUS_SQL = f"""
SELECT job_namespace, job_name, run_id, started_at, ended_at,
  if(ended_at IS NULL AND (SELECT epoch_us(max(event_time)) FROM lineage_events) - epoch_us(started_at) > 3600000000,
    'STALLED', run_state) AS run_state
FROM ({RUN_STATUS_SQL})
"""
