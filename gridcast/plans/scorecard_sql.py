"""Reference SQL of the scorecards and audits, in DuckDB's dialect, over the stored tables as views."""

from __future__ import annotations

from gridcast.plans.reference_sql import _ACTIVITY, _ALIGNED, _CELLS, _DRIVERS, _FORECASTS, _GRID, _with

_PAIRED = r""",
paired AS (
  SELECT k.*, b.rel_err AS base_rel_err FROM {kept} k JOIN baseline b USING (run_name, valid_ts, lat, lon)
  WHERE b.baseline >= 0 AND b.abs_err > 0
)"""
_BANDED = _with(_ALIGNED) + _PAIRED.format(kept="kept")

FORECAST_SKILL_BY_LEAD = _BANDED + r""",
g AS (
  SELECT run_name, CAST(pred_minute AS INTEGER) AS pred_minute, median(rel_err) AS model_err,
         median(base_rel_err) AS base_err, count(*) AS n
  FROM paired GROUP BY ALL
)
SELECT run_name, pred_minute, model_err, base_err, base_err / model_err AS skill,
       min(CASE WHEN base_err / model_err <= 1 THEN pred_minute END) OVER (PARTITION BY run_name) AS stops_at, n
FROM g"""

REGIONAL_SCORECARD = _with(_ALIGNED) + _PAIRED.format(kept="kept_unbanded") + r""",
ranges AS (SELECT * FROM (VALUES (-110.0, -76.0), (-74.0, -38.0), (-36.0, -2.0), (0.0, 34.0)) t(lon_lo, lon_hi)),
lat_bands AS (SELECT 10.0 * i AS band_lo, 10.0 * (i + 1) AS band_hi FROM range(1, 9) t(i))
SELECT run_name, CAST(lon_lo AS DOUBLE) AS lon_lo, CAST(lon_hi AS DOUBLE) AS lon_hi, CAST(band_lo AS DOUBLE) AS band_lo,
       CAST(band_hi AS DOUBLE) AS band_hi, CAST(pred_minute AS INTEGER) AS pred_minute,
       median(rel_err) AS model_err, median(base_rel_err) AS base_err, median(base_rel_err) / median(rel_err) AS skill,
       avg(pred - truth) AS bias, count(*) AS n
FROM paired JOIN ranges ON lon BETWEEN lon_lo AND lon_hi JOIN lat_bands ON lat > band_lo AND lat <= band_hi
GROUP BY ALL"""

STORM_SCORECARD = _BANDED + "," + _ACTIVITY + r""",
low AS (SELECT ts, level, epoch(ts) // 3600 - row_number() OVER (ORDER BY ts) AS g FROM activity WHERE level < -50),
storms AS (
  SELECT min(ts) AS storm_start, max(ts) AS storm_end, min(level) AS min_level,
         (SELECT min(l.ts) FROM low l WHERE l.g = low.g AND l.level = min(low.level)) AS min_ts
  FROM low GROUP BY g
),
tagged AS (
  SELECT p.*, s.storm_start, s.min_level, CASE WHEN valid_ts < s.min_ts + INTERVAL 1 HOUR THEN 'main' ELSE 'recovery' END AS phase
  FROM paired p LEFT JOIN storms s ON p.valid_ts >= s.storm_start AND p.valid_ts < s.storm_end + INTERVAL 1 HOUR
),
quiet AS (SELECT run_name, median(rel_err) AS quiet_err FROM tagged WHERE storm_start IS NULL GROUP BY run_name)
SELECT t.run_name, storm_start, phase, min_level, median(rel_err) AS model_err, median(base_rel_err) AS base_err,
       median(base_rel_err) / median(rel_err) AS skill, q.quiet_err, median(rel_err) / q.quiet_err AS storm_factor, count(*) AS n
FROM tagged t LEFT JOIN quiet q USING (run_name) WHERE storm_start IS NOT NULL
GROUP BY t.run_name, storm_start, phase, min_level, q.quiet_err"""

_SETTINGS = ("batch", "epoch", "resnet", "nresfltr", "nfltr", "of", "otec", "cf", "csl", "pf", "psl", "tf", "tsl", "gs", "ks", "exo", "nrm", "w")
_DIFFERS = ", ".join(
    f"CASE WHEN regexp_extract(a.run_name, '(?:^|_){p}({v})(?:_|$)', 1) <> regexp_extract(b.run_name, '(?:^|_){p}({v})(?:_|$)', 1) THEN '{p}' END"
    for p in _SETTINGS
    for v in ["[TF]" if p in ("exo", "nrm") else "[0-9]+"]
)

HEAD_TO_HEAD_RUNS = _with(_ALIGNED) + rf"""
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n, median(a.rel_err) AS err_a, median(b.rel_err) AS err_b,
       count(*) FILTER (WHERE a.rel_err < b.rel_err) AS wins_a, count(*) FILTER (WHERE b.rel_err < a.rel_err) AS wins_b,
       list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS differs
FROM kept a JOIN kept b USING (origin, lead, lat, lon) WHERE a.run_name < b.run_name
GROUP BY a.run_name, b.run_name"""

FRAME_GAP_FILL_AUDIT = _with(_CELLS) + r""",
seen AS (SELECT DISTINCT ts FROM cells),
spine AS (
  SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) AS TIMESTAMP),
                                CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) + INTERVAL 1435 MINUTE, INTERVAL 5 MINUTE)) AS ts FROM cells
),
missing AS (
  SELECT ts, epoch(ts) // 300 - row_number() OVER (ORDER BY ts) AS g FROM spine WHERE ts NOT IN (SELECT ts FROM seen)
),
sized AS (SELECT ts, count(*) OVER (PARTITION BY g) AS gap_slots FROM missing),
sourced AS (
  SELECT ts, gap_slots, coalesce(
           (SELECT max(s.ts) FROM seen s WHERE s.ts < sized.ts),
           (SELECT min(s.ts) FROM seen s WHERE s.ts <= sized.ts + INTERVAL 15 MINUTE)) AS source_ts
  FROM sized
),
away AS (SELECT *, CAST(abs(epoch(ts) - epoch(source_ts)) / 60 AS INTEGER) AS minutes_away FROM sourced WHERE source_ts IS NOT NULL)
SELECT ts, source_ts, minutes_away, CAST(gap_slots AS INTEGER) AS gap_slots, minutes_away > 15 AS chained,
       minutes_away > 15 AND gap_slots > 12 AS long_chain
FROM away"""

DRIVER_RESPONSE = _with(_CELLS, _DRIVERS) + r""",
usual AS (
  SELECT lat, lon, hour(ts) * 60 + minute(ts) AS m, avg(value) AS usual FROM cells WHERE value > 0 GROUP BY ALL
),
departures AS (
  SELECT c.ts, avg(c.value / u.usual - 1) AS departure
  FROM cells c JOIN usual u ON c.lat = u.lat AND c.lon = u.lon AND hour(c.ts) * 60 + minute(c.ts) = u.m WHERE c.value > 0 GROUP BY c.ts
),
long_drivers AS (
  SELECT ts, unnest(['b_y', 'b_z', 'v_x', 'n_p']) AS driver, unnest([b_y, b_z, v_x, n_p]) AS x FROM drivers
),
wanted AS (SELECT driver, CAST(lag AS INTEGER) AS lag_hours FROM (SELECT unnest(['b_y', 'b_z', 'v_x', 'n_p']) AS driver), range(25) t(lag))
SELECT w.driver, w.lag_hours,
       CASE WHEN min(x) < max(x) AND min(departure) < max(departure) THEN corr(x, departure) END AS corr, count(x) AS n
FROM wanted w
LEFT JOIN (SELECT l.driver, l.x, d.departure, CAST((epoch(d.ts) - epoch(l.ts)) / 3600 AS INTEGER) AS lag_hours
           FROM long_drivers l JOIN departures d ON d.ts >= l.ts AND d.ts <= l.ts + INTERVAL 24 HOUR
                AND (epoch(d.ts) - epoch(l.ts)) % 3600 = 0 WHERE l.x IS NOT NULL) j USING (driver, lag_hours)
GROUP BY w.driver, w.lag_hours"""

ARCHIVE_UPDATES = _with(_CELLS) + r""",
per_file AS (SELECT file_name, ts, lat, lon, count(*) AS n_lines, max(value) AS value FROM inside GROUP BY ALL),
steps AS (
  SELECT *, row_number() OVER w = 1 AS is_new, max(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM per_file WINDOW w AS (PARTITION BY ts, lat, lon ORDER BY file_name)
),
g AS (
  SELECT file_name, CAST(ts AS DATE) AS day, CAST(sum(n_lines) AS BIGINT) AS n_lines, count(*) FILTER (WHERE is_new) AS n_new,
         count(*) FILTER (WHERE NOT is_new AND value IS NOT NULL AND (before IS NULL OR value > before)) AS n_changed
  FROM steps GROUP BY ALL
)
SELECT *, CAST(sum(n_new) OVER (PARTITION BY day ORDER BY file_name) AS BIGINT) AS n_cells FROM g"""


VERIFICATION_REPORT = _BANDED + "," + _ACTIVITY + r""",
parts AS (
  SELECT run_name, rel_err, base_rel_err, 'all' AS report, 0 AS part FROM paired
  UNION ALL SELECT run_name, rel_err, base_rel_err, 'lead', pred_minute FROM paired
  UNION ALL SELECT run_name, rel_err, base_rel_err, 'band', ceil(lat / 10) * 10 FROM paired
  UNION ALL SELECT run_name, rel_err, base_rel_err, 'hour', ceil((hour(valid_ts) * 60 + minute(valid_ts)) / 60.0) - 1 FROM paired
            WHERE ceil((hour(valid_ts) * 60 + minute(valid_ts)) / 60.0) - 1 IN (0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22)
  UNION ALL SELECT run_name, rel_err, base_rel_err, 'activity', band_lo FROM paired
            JOIN activity ON ts = date_trunc('hour', valid_ts) JOIN bands ON level >= band_lo AND level < band_hi
)
SELECT run_name, report, CAST(part AS INTEGER) AS part, median(rel_err) AS model_err, median(base_rel_err) AS base_err,
       median(base_rel_err) / median(rel_err) AS skill, count(*) AS n
FROM parts GROUP BY ALL"""

LATITUDE_PROFILES = _with(_CELLS, _GRID) + r"""
SELECT ts, g.lat, list(value ORDER BY g.lon) AS "values", CAST(count(value) AS INTEGER) AS n_cells, median(value) AS median,
       min(g.lon) FILTER (WHERE value = top) AS peak_lon
FROM (SELECT DISTINCT ts FROM cells) t CROSS JOIN grid g
LEFT JOIN cells c USING (ts, lat, lon)
LEFT JOIN (SELECT ts, lat, max(value) AS top FROM cells JOIN grid USING (lat, lon) GROUP BY ALL) m USING (ts, lat)
GROUP BY ts, g.lat HAVING count(value) > 0"""

BLEND_RUNS = _with(_CELLS, _FORECASTS) + r""",
votes AS (
  SELECT run_name, valid_ts, lat, lon, greatest(pred, 0) AS pred FROM fc WHERE pred > -0.5 AND NOT isnan(pred)
  QUALIFY row_number() OVER (PARTITION BY run_name, valid_ts, lat, lon ORDER BY lead) = 1
)
SELECT valid_ts, votes.lat, votes.lon, CAST(count(*) AS INTEGER) AS n_runs, median(pred) AS pred, min(pred) AS low, max(pred) AS high, value AS truth,
       CASE WHEN value <> 0 THEN abs(median(pred) - value) / abs(value) END AS rel_err,
       avg(CASE WHEN value <> 0 THEN abs(pred - value) / abs(value) END) AS runs_err
FROM votes LEFT JOIN cells ON ts = valid_ts AND cells.lat = votes.lat AND cells.lon = votes.lon
GROUP BY valid_ts, votes.lat, votes.lon, value"""

FORECAST_INTERVALS = _with(_ALIGNED) + r""",
origins AS (
  SELECT run_name, origin, row_number() OVER (PARTITION BY run_name ORDER BY origin) <= round_even(0.8 * count(*) OVER (PARTITION BY run_name), 0) AS fits
  FROM (SELECT DISTINCT run_name, origin FROM fc)
),
ratios AS (
  SELECT run_name, CAST((lead - 1) * 10 AS INTEGER) AS pred_minute, fits, truth / pred AS ratio
  FROM masked JOIN origins USING (run_name, origin) WHERE pred > 0 AND truth > 0
),
ranges AS (
  SELECT run_name, pred_minute, quantile_cont(ratio, 0.1) AS low, quantile_cont(ratio, 0.9) AS high, count(*) AS n_fit
  FROM ratios WHERE fits GROUP BY ALL
)
SELECT g.run_name, g.pred_minute, low, high, n_fit, count(ratio) AS n_check,
       avg(CASE WHEN ratio IS NOT NULL THEN CAST(ratio BETWEEN low AND high AS INTEGER) END) AS coverage
FROM ranges g LEFT JOIN (SELECT * FROM ratios WHERE NOT fits) r USING (run_name, pred_minute) GROUP BY ALL"""


def scorecard_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL that gives the same rows."""
    return {
        "forecast_skill_by_lead": FORECAST_SKILL_BY_LEAD,
        "regional_scorecard": REGIONAL_SCORECARD,
        "storm_scorecard": STORM_SCORECARD,
        "head_to_head_runs": HEAD_TO_HEAD_RUNS,
        "frame_gap_fill_audit": FRAME_GAP_FILL_AUDIT,
        "driver_response": DRIVER_RESPONSE,
        "archive_updates": ARCHIVE_UPDATES,
        "verification_report": VERIFICATION_REPORT,
        "latitude_profiles": LATITUDE_PROFILES,
        "blend_runs": BLEND_RUNS,
        "forecast_intervals": FORECAST_INTERVALS,
    }
