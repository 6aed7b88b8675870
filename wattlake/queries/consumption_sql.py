"""DuckDB SQL equivalents of the consumption queries."""

from wattlake.queries.shared_sql import CLEAN_CTES, utc_date, utc_floor

BUILDING_DAILY_CONSUMPTION_SQL = f"""
WITH {CLEAN_CTES},
daily AS (
  SELECT building, {utc_date("reading_ts")} AS reading_day, count(*) AS readings, count(DISTINCT meter_id) AS meters,
    sum(consumption_kwh) AS total_kwh
  FROM clean GROUP BY ALL
)
SELECT *,
  sum(total_kwh) OVER (PARTITION BY building ORDER BY reading_day RANGE INTERVAL 6 DAYS PRECEDING) AS week_kwh,
  total_kwh / sum(total_kwh) OVER (PARTITION BY reading_day) AS share_of_day
FROM daily
"""

BUILDING_PEAK_HOURS_SQL = f"""
WITH {CLEAN_CTES},
hours AS (
  SELECT building, {utc_floor("reading_ts", 60)} AS hour_start, sum(consumption_kwh) AS kwh FROM clean GROUP BY ALL
)
SELECT building, first(hour_start ORDER BY round(kwh, 6) DESC, hour_start) AS peak_hour,
  first(kwh ORDER BY round(kwh, 6) DESC, hour_start) AS peak_kwh, count(*) AS active_hours, avg(kwh) AS mean_hour_kwh
FROM hours GROUP BY building
"""

READING_GAPS_SQL = f"""
WITH {CLEAN_CTES},
steps AS (
  SELECT meter_id, reading_ts AS gap_start,
    lead(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS gap_end,
    epoch_us(gap_end) - epoch_us(gap_start) AS micros
  FROM clean
),
rhythms AS (SELECT meter_id, quantile_disc(micros, 0.5) AS usual FROM steps GROUP BY meter_id)
SELECT meter_id, gap_start, gap_end, usual / 1e6 AS usual_seconds, micros / 1e6 AS gap_seconds
FROM steps JOIN rhythms USING (meter_id) WHERE micros > 3 * usual
"""

METER_BUILDING_HISTORY_SQL = f"""
WITH {CLEAN_CTES},
moves AS (
  SELECT *, building IS DISTINCT FROM lag(building) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS has_moved
  FROM clean
),
spells AS (
  SELECT *, CAST(sum(has_moved::INTEGER) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS INTEGER) AS spell_no
  FROM moves
)
SELECT meter_id, spell_no, building, min(reading_ts) AS valid_from,
  lead(min(reading_ts)) OVER (PARTITION BY meter_id ORDER BY spell_no) AS valid_to,
  count(*) AS readings, sum(consumption_kwh) AS total_kwh
FROM spells GROUP BY meter_id, spell_no, building
"""

METER_BASELINES_SQL = f"""
WITH RECURSIVE {CLEAN_CTES},
clipping AS (
  SELECT meter_id, 0 AS removals, count(*) AS at_first, list(consumption_kwh) AS remaining FROM clean GROUP BY meter_id
  UNION ALL
  SELECT meter_id, removals + 1, at_first, list_filter(remaining, lambda kwh: abs(kwh - mean) <= reach) AS survivors
  FROM (SELECT *, list_avg(remaining) AS mean, 3 * list_stddev_pop(remaining) + 1e-9 AS reach FROM clipping)
  WHERE len(survivors) < len(remaining)
)
SELECT meter_id, removals AS rounds, len(remaining) AS kept, at_first - len(remaining) AS removed,
  list_avg(remaining) AS mean_kwh, list_min(remaining) AS min_kwh, list_max(remaining) AS max_kwh
FROM clipping QUALIFY removals = max(removals) OVER (PARTITION BY meter_id)
"""
