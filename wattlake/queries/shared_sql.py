"""DuckDB common table expressions (CTEs) and SQL fragments shared by the reference queries."""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)
_TIMEZONE_SUFFIX_PATTERN = r"(Z|[+-]\d\d:\d\d)$"
_JSON_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def utc_date(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def utc_floor(timestamp_expr: str, minutes: int) -> str:
    """Return a SQL expression that rounds a timestamp down to a multiple of ``minutes``."""
    return f"to_timestamp(floor(epoch_us({timestamp_expr}) / {minutes * 60_000_000}) * {minutes * 60})"


def _string_field(field: str) -> str:
    return f"CASE WHEN json_type(record, '$.{field}') = 'VARCHAR' THEN record ->> '$.{field}' END"


def _json_object(text_expr: str) -> str:
    return f"CASE WHEN json_valid({text_expr}) THEN CASE WHEN json_type({text_expr}) = 'OBJECT' THEN {text_expr} END END"


def _error_code(
    field: str, value_expr: str, constraint_clause: str = "WHEN false THEN NULL"
) -> str:
    is_missing = f"coalesce(json_type(record, '$.{field}'), 'NULL') = 'NULL'"
    return f"'{field}:' || CASE WHEN {is_missing} THEN 'missing' WHEN {value_expr} IS NULL THEN 'type' {constraint_clause} END"


_JSON_FIELD_COLUMNS = f"""
    {_string_field("meter_id")} AS meter, {_string_field("building")} AS place,
    {_string_field("consumption_kwh")} AS kwh_text, {_string_field("timestamp")} AS time_text,
    CASE WHEN json_type(record, '$.consumption_kwh') IN {_NUMBER_TYPES}
      THEN CAST(record ->> '$.consumption_kwh' AS DOUBLE) END AS bare_kwh,
    CASE WHEN json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(record ->> '$.timestamp' AS BIGINT) END AS epoch_number,
    CASE WHEN regexp_full_match(time_text, '{_ISO_TIMESTAMP_PATTERN}')
      THEN TRY_CAST(time_text || if(regexp_matches(time_text, '{_TIMEZONE_SUFFIX_PATTERN}'), '', 'Z') AS TIMESTAMPTZ)
    END AS iso_time"""

VALIDATED_CTES = f"""
feed_fields AS (
  SELECT *, {_JSON_FIELD_COLUMNS},
    coalesce(bare_kwh, CASE WHEN regexp_full_match(kwh_text, '{_JSON_NUMBER_PATTERN}') THEN CAST(kwh_text AS DOUBLE) END)
      AS kwh,
    coalesce(iso_time, make_timestamptz(epoch_number * if(epoch_number > 2e10, 1000, 1000000))) AS measured
  FROM (SELECT *, {_json_object("payload")} AS record FROM reading_feed)
),
validated AS (
  SELECT seq, received_at, payload, nullif(meter, '') AS meter_id, nullif(place, '') AS building,
    CASE WHEN kwh > 0 THEN kwh END AS consumption_kwh, measured AS reading_ts,
    if(record IS NULL, 'record:malformed', concat_ws(';',
      {_error_code("meter_id", "meter", "WHEN meter = '' THEN 'empty'")},
      {_error_code("building", "place", "WHEN place = '' THEN 'empty'")},
      {_error_code("consumption_kwh", "kwh", "WHEN kwh <= 0 THEN 'not_positive'")},
      {_error_code("timestamp", "measured")})) AS errors
  FROM feed_fields
)"""

DECODED_CTES = f"""
message_fields AS (
  SELECT *, {_JSON_FIELD_COLUMNS},
    meter IS NOT NULL AND place IS NOT NULL AND bare_kwh IS NOT NULL AND iso_time IS NOT NULL AS fits
  FROM (SELECT *, try(decode(msg_value)) AS body, {_json_object("body")} AS record FROM reading_messages)
),
decoded AS (
  SELECT seq, try(decode(msg_key)) AS meter_key,
    CASE WHEN record IS NULL THEN 'undecodable' WHEN fits THEN 'ok' ELSE 'unfit' END AS status,
    if(fits, meter, NULL) AS meter_id, if(fits, place, NULL) AS building,
    if(fits, bare_kwh, NULL) AS consumption_kwh, if(fits, iso_time, NULL) AS reading_ts
  FROM message_fields
)"""

READING_SELECT_LIST = "meter_id, building, consumption_kwh, reading_ts"
IS_FIRST_OCCURRENCE = (
    "row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY seq) = 1"
)
IS_COMPLETE = "meter_id IS NOT NULL AND building IS NOT NULL AND consumption_kwh IS NOT NULL AND reading_ts IS NOT NULL"

SILVER_CTE = f"""
silver AS (
  SELECT * FROM (SELECT * FROM meter_readings QUALIFY {IS_FIRST_OCCURRENCE})
  WHERE meter_id IS NOT NULL AND building IS NOT NULL AND consumption_kwh > 0
)"""

CLEAN_CTES = f"""{SILVER_CTE},
clean AS (
  SELECT * FROM silver WHERE meter_id <> '' AND building <> '' AND reading_ts IS NOT NULL AND isfinite(consumption_kwh)
)"""

FEED_SILVER_CTES = f"""{VALIDATED_CTES},
silver AS (SELECT seq, {READING_SELECT_LIST} FROM validated WHERE errors = '' QUALIFY {IS_FIRST_OCCURRENCE})"""

TOPIC_SILVER_CTES = f"""{DECODED_CTES},
silver AS (
  SELECT seq, {READING_SELECT_LIST} FROM (SELECT * FROM decoded WHERE status = 'ok' QUALIFY {IS_FIRST_OCCURRENCE})
  WHERE consumption_kwh > 0
)"""

GOLD_COLUMNS = """building, count(meter_id) AS total_readings, avg(consumption_kwh) AS average_consumption,
  sum(consumption_kwh) AS total_consumption, max(consumption_kwh) AS max_consumption,
  min(consumption_kwh) AS min_consumption"""

GATE_METRICS = """count(*) AS row_count,
  coalesce(greatest(
    count(*) - count(meter_id), count(*) - count(building), count(*) - count(reading_ts),
    count(*) FILTER (consumption_kwh IS NULL OR isnan(consumption_kwh))) / nullif(count(*), 0), 0) AS null_ratio,
  count(*) FILTER (coalesce(meter_id, '') = '') + count(*) FILTER (building IS NULL)
    + count(*) FILTER (consumption_kwh IS NULL OR isnan(consumption_kwh) OR consumption_kwh <= 0) AS failure_cases"""

GATE_DUPLICATE_COUNT = "count(*) - count(DISTINCT [meter_id]) AS duplicate_meter_ids"

GATE_VERDICT = """CASE WHEN row_count < 1 THEN 'too_few_rows' WHEN null_ratio > 0.05 THEN 'too_many_nulls'
  WHEN failure_cases > 0 THEN 'bad_values' ELSE 'passed' END AS verdict"""


def merged(keys: tuple[str, ...], corrections_filter: str = "true") -> str:
    """Return CTEs that upsert the latest correction for each key into ``silver``, producing ``merged``."""
    join_condition = " AND ".join(f"silver.{key} = latest.{key}" for key in keys)
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    merged_columns = ", ".join(
        f"if(latest.seq IS NULL, silver.{name}, latest.{name}) AS {name}"
        for name in READING_SELECT_LIST.split(", ")
    )
    return f"""
latest AS (
  SELECT * FROM reading_corrections WHERE {corrections_filter}
  QUALIFY {has_null_key} OR seq = max(seq) OVER (PARTITION BY {", ".join(keys)})
),
merged AS (
  SELECT if(latest.seq IS NULL, 'kept', 'updated') AS change_type, silver.seq, {merged_columns}, latest.seq AS correction_seq,
    if(latest.seq IS NULL, NULL, silver.consumption_kwh) AS previous_kwh, silver.building AS previous_building
  FROM silver LEFT JOIN latest ON {join_condition}
  UNION ALL
  SELECT 'inserted', seq, {READING_SELECT_LIST}, seq, NULL, building FROM latest ANTI JOIN silver ON {join_condition}
)"""
