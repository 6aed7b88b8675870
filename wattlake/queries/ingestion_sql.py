"""DuckDB SQL equivalents of the ingestion queries."""

from wattlake.queries.shared_sql import (
    DECODED_CTES,
    IS_COMPLETE,
    READING_SELECT_LIST,
    VALIDATED_CTES,
    utc_date,
)

VALIDATE_READINGS_SQL = (
    f"WITH {VALIDATED_CTES} SELECT seq, {READING_SELECT_LIST}, errors FROM validated"
)

INGEST_READINGS_JOB_SQL = f"""
WITH {VALIDATED_CTES}
SELECT seq, 'readings' AS destination, meter_id AS meter_key, {READING_SELECT_LIST}, NULL AS data, NULL AS error
FROM validated WHERE errors = ''
UNION ALL
SELECT seq, 'dead_letter', NULL, NULL, NULL, NULL, NULL, payload, errors FROM validated WHERE errors <> ''
"""

CONSUME_READINGS_JOB_SQL = f"WITH {DECODED_CTES} SELECT * FROM decoded"

FIRST_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS message_no, * FROM reading_messages QUALIFY message_no <= 4
"""

INGEST_COUNTS_SQL = f"""
WITH {VALIDATED_CTES},
arrivals AS (
  SELECT {utc_date("received_at")} AS arrival_day, if(errors = '', 'accepted', 'rejected') AS kind FROM validated
  UNION ALL
  SELECT {utc_date("broker_ts")}, 'consumed' FROM reading_messages
)
SELECT arrival_day, count(*) FILTER (kind = 'accepted') AS accepted, count(*) FILTER (kind = 'rejected') AS rejected,
  count(*) FILTER (kind = 'consumed') AS consumed, rejected / nullif(accepted + rejected, 0) AS reject_share
FROM arrivals GROUP BY arrival_day
"""

REJECT_REASONS_DAILY_SQL = f"""
WITH {VALIDATED_CTES},
days AS (
  SELECT seq, errors, {utc_date("received_at")} AS arrival_day, count(*) OVER (PARTITION BY arrival_day) AS day_rows
  FROM validated
),
codes AS (SELECT *, unnest(string_split(errors, ';')) AS error_code FROM days WHERE errors <> '')
SELECT arrival_day, error_code, count(*) AS records, count(*) / max(day_rows) AS share_of_day, min(seq) AS first_seq
FROM codes GROUP BY arrival_day, error_code
"""

REPLAY_DEAD_LETTERS_SQL = f"""
WITH {VALIDATED_CTES},
letters AS (
  SELECT *, if(regexp_full_match(errors, 'building:[a-z]+'), meter_id, NULL) AS asking FROM validated WHERE errors <> ''
),
donors AS (SELECT * FROM validated WHERE errors = '')
SELECT letters.seq, letters.errors, donors.seq IS NOT NULL AS recovered, donors.seq AS donor_seq, donors.meter_id,
  donors.building, if(recovered, letters.consumption_kwh, NULL) AS consumption_kwh,
  if(recovered, letters.reading_ts, NULL) AS reading_ts
FROM letters ASOF LEFT JOIN donors ON letters.asking = donors.meter_id AND letters.seq > donors.seq
"""

PREFILTER_READINGS_SQL = f"""
SELECT seq, {READING_SELECT_LIST} FROM meter_readings WHERE meter_id <> '' AND consumption_kwh > 0 AND NOT isnan(consumption_kwh)
"""

RULE_SET_COMPARISON_SQL = f"""
WITH judged AS (
  SELECT seq, {IS_COMPLETE} AS bronze_ok,
    coalesce(meter_id IS NOT NULL AND building IS NOT NULL AND consumption_kwh > 0, false) AS silver_ok,
    silver_ok AND meter_id <> '' AND NOT isnan(consumption_kwh) AS gate_ok,
    gate_ok AND bronze_ok AND building <> '' AS contract_ok
  FROM meter_readings
)
SELECT contract_ok, bronze_ok, silver_ok, gate_ok, count(*) AS row_count, min(seq) AS first_seq FROM judged GROUP BY ALL
"""

ARRIVAL_DELAY_PROFILE_SQL = """
WITH used AS (
  SELECT CAST(floor((epoch_us(ingested_at) - epoch_us(reading_ts)) / 3600000000) AS BIGINT) AS delay_hours,
    seq > min(seq) OVER (PARTITION BY meter_id, reading_ts) AS is_resend
  FROM (SELECT DISTINCT * FROM meter_readings WHERE reading_ts IS NOT NULL)
)
SELECT delay_hours, count(*) AS arrivals, count(*) FILTER (is_resend) AS resends,
  sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS cumulative_share
FROM used GROUP BY delay_hours
"""

CONFLICTING_DUPLICATES_SQL = """
SELECT meter_id, reading_ts, count(DISTINCT seq) AS deliveries, count(DISTINCT (building, consumption_kwh)) AS versions,
  min(seq) AS first_seq, max(seq) AS last_seq,
  first(consumption_kwh ORDER BY seq) AS first_kwh, last(consumption_kwh ORDER BY seq) AS last_kwh
FROM meter_readings WHERE meter_id IS NOT NULL AND reading_ts IS NOT NULL
GROUP BY meter_id, reading_ts HAVING versions > 1
"""

LAYER_RECONCILIATION_SQL = f"""
WITH classed AS (
  SELECT {utc_date("ingested_at")} AS arrival_day,
    CASE WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'redelivered'
      WHEN seq > min(seq) OVER (PARTITION BY meter_id, reading_ts) THEN 'superseded'
      WHEN meter_id IS NULL OR building IS NULL THEN 'null_name'
      WHEN consumption_kwh IS NULL OR consumption_kwh <= 0 THEN 'bad_value' ELSE 'in_silver' END AS fate
  FROM meter_readings
)
SELECT arrival_day, count(*) AS landed, count(*) FILTER (fate = 'redelivered') AS redelivered,
  count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'null_name') AS null_name,
  count(*) FILTER (fate = 'bad_value') AS bad_value, count(*) FILTER (fate = 'in_silver') AS in_silver
FROM classed GROUP BY arrival_day
"""
