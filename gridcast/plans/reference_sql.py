"""Reference SQL for the jobs, in DuckDB's dialect, over the stored tables as views.

Each query is written from the job's definition, independently of the DataFrame code, so
that the two implementations check each other (``tests/`` runs both).  Shared steps are
common-table-expression fragments: parsing the raw lines, clean cells, the deduplicated
forecasts, the coverage mask, band edges and the aligned rows.  Timestamps are compared
as naive UTC.
"""

from __future__ import annotations

# Raw lines split on runs of white space after trimming, then classified.
_LINES = r"""
split_lines AS (
  SELECT file_name, line_no, line,
         regexp_split_to_array(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[ \t\r\n\f]+') AS f
  FROM tec_obs_lines
),
checked AS (
  SELECT *,
    CASE
      WHEN len(f) = 1 AND f[1] = '' THEN 'blank'
      WHEN len(f) <> 7 THEN 'field_count'
      WHEN NOT (regexp_matches(f[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
            AND regexp_matches(f[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
            AND regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
            AND regexp_matches(f[4], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
            AND (regexp_matches(f[5], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') OR regexp_matches(f[5], '^(?i)nan$'))
            AND regexp_matches(f[6], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
            AND regexp_matches(f[7], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) THEN 'not_numeric'
      WHEN NOT (regexp_matches(f[1], '^[0-9]{8}$') AND try_strptime(f[1], '%Y%m%d') IS NOT NULL
            AND regexp_matches(f[2], '^[0-9]+$')
            AND coalesce(try_cast(f[2] AS BIGINT) < 2400 AND try_cast(f[2] AS BIGINT) % 100 < 60, false)) THEN 'bad_time'
    END AS reason
  FROM split_lines
),
parsed AS (
  SELECT file_name, line_no,
         CAST(strptime(f[1], '%Y%m%d') AS TIMESTAMP)
           + to_hours(CAST(f[2] AS BIGINT) // 100) + to_minutes(CAST(f[2] AS BIGINT) % 100) AS ts,
         CAST(f[3] AS DOUBLE) AS mlat,
         CAST(f[4] AS DOUBLE) AS mlon,
         CASE WHEN CAST(f[4] AS DOUBLE) > 180 THEN CAST(f[4] AS DOUBLE) - 360 ELSE CAST(f[4] AS DOUBLE) END AS lon,
         CASE WHEN regexp_matches(f[5], '^(?i)nan$') THEN NULL ELSE CAST(f[5] AS DOUBLE) END AS value,
         CAST(f[6] AS DOUBLE) AS dlat,
         CAST(f[7] AS DOUBLE) AS dlon
  FROM checked WHERE reason IS NULL
)"""

_CELLS = _LINES + r""",
inside AS (
  SELECT *, mlat AS lat FROM parsed WHERE mlat BETWEEN 15 AND 89 AND lon BETWEEN -110 AND 34
),
cells AS (
  SELECT ts, lat, lon, max(value) AS value FROM inside GROUP BY ts, lat, lon
)"""

_GRID = r"""
grid AS (
  SELECT CAST(15 + i // 73 AS DOUBLE) AS lat, CAST(-110 + 2 * (i % 73) AS DOUBLE) AS lon
  FROM range(5475) t(i)
)"""

_MASK = _CELLS + "," + _GRID + r""",
coverage AS (
  SELECT c.lat, c.lon, count(*) AS n_obs
  FROM cells c JOIN grid g ON c.lat = g.lat AND c.lon = g.lon
  WHERE c.value IS NOT NULL
  GROUP BY c.lat, c.lon
),
coverage_pct AS (
  SELECT lat, lon, n_obs, n_obs * 100.0 / max(n_obs) OVER () AS pct FROM coverage
),
mask AS (
  SELECT g.lat, g.lon, CASE WHEN p.pct >= 80 THEN 1.0 ELSE 0.0 END AS mask
  FROM grid g LEFT JOIN coverage_pct p ON g.lat = p.lat AND g.lon = p.lon
)"""

_FORECASTS = r"""
fc_raw AS (
  SELECT run_name, timezone('UTC', origin) AS origin, lead, mlat, mlon, pred, close, period, trend
  FROM tec_forecasts
),
fc AS (
  SELECT run_name, origin, lead, mlat AS lat, mlon AS lon,
         origin + to_minutes(lead * 10) AS valid_ts,
         CAST(origin + to_minutes(lead * 10) AS DATE) AS day,
         pred, close, period, trend
  FROM fc_raw
  QUALIFY row_number() OVER (PARTITION BY run_name, origin, lead, mlat, mlon
                             ORDER BY pred DESC, close DESC NULLS LAST, period DESC NULLS LAST, trend DESC NULLS LAST) = 1
),
bounds AS (
  SELECT run_name, 10 * round_even(min(lat) / 10, 0) AS lo, 10 * round_even(max(lat) / 10, 0) AS hi
  FROM fc GROUP BY run_name
)"""

_ALIGNED = _MASK + "," + _FORECASTS + r""",
aligned AS (
  SELECT f.run_name, f.origin, f.lead, f.valid_ts, f.lat, f.lon, f.pred, c.value AS truth,
         abs(f.pred - c.value) AS abs_err,
         CASE WHEN c.value = 0 THEN NULL ELSE abs(f.pred - c.value) / abs(c.value) END AS rel_err
  FROM fc f JOIN cells c ON f.valid_ts = c.ts AND f.lat = c.lat AND f.lon = c.lon
  WHERE c.value IS NOT NULL
),
baseline AS (
  SELECT k.run_name, k.valid_ts, k.lat, k.lon, p.value AS baseline, t.value AS truth,
         abs(p.value - t.value) AS abs_err,
         CASE WHEN t.value = 0 THEN NULL ELSE abs(p.value - t.value) / abs(t.value) END AS rel_err
  FROM (SELECT DISTINCT run_name, valid_ts, lat, lon FROM fc) k
  JOIN cells t ON t.ts = k.valid_ts AND t.lat = k.lat AND t.lon = k.lon AND t.value IS NOT NULL
  JOIN cells p ON p.ts = k.valid_ts - INTERVAL 24 HOUR AND p.lat = k.lat AND p.lon = k.lon AND p.value IS NOT NULL
),
masked AS (
  SELECT a.* FROM aligned a JOIN mask m ON a.lat = m.lat AND a.lon = m.lon WHERE m.mask <> 0
),
kept_unbanded AS (
  SELECT *, (lead - 1) * 10 AS pred_minute FROM masked
  WHERE pred >= 0 AND truth >= 0 AND abs_err > 0 AND truth > 0
),
kept AS (
  SELECT k.* FROM kept_unbanded k JOIN bounds b USING (run_name) WHERE k.lat > b.lo AND k.lat <= b.hi
),
base_rows AS (
  SELECT a.run_name, a.origin, a.lead, a.valid_ts, a.lat, a.lon, b.baseline AS pred, a.truth,
         abs(b.baseline - a.truth) AS abs_err,
         CASE WHEN a.truth = 0 THEN NULL ELSE abs(b.baseline - a.truth) / abs(a.truth) END AS rel_err
  FROM aligned a JOIN baseline b USING (run_name, valid_ts, lat, lon)
),
base_kept AS (
  SELECT r.*, (r.lead - 1) * 10 AS pred_minute
  FROM base_rows r JOIN mask m ON r.lat = m.lat AND r.lon = m.lon JOIN bounds b USING (run_name)
  WHERE m.mask <> 0 AND r.pred >= 0 AND r.truth >= 0 AND r.lat > b.lo AND r.lat <= b.hi
    AND r.abs_err > 0 AND r.truth > 0
)"""

_ACTIVITY = r"""
activity AS (
  SELECT timezone('UTC', hour_ts) AS ts, avg(DISTINCT CASE WHEN isnan(dst) THEN NULL ELSE dst END) AS level
  FROM dst_index GROUP BY 1
),
bands AS (
  SELECT * FROM (VALUES (-20, 20), (-50, -20), (-100, -50), (-500, -100)) t(band_lo, band_hi)
)"""

_DRIVERS = r"""
drv_on AS (
  SELECT timezone('UTC', obs_ts) AS ts,
         CASE WHEN isnan(b_y) OR isinf(b_y) THEN NULL ELSE b_y END AS b_y,
         CASE WHEN isnan(b_z) OR isinf(b_z) THEN NULL ELSE b_z END AS b_z,
         CASE WHEN isnan(v_x) OR isinf(v_x) THEN NULL ELSE v_x END AS v_x,
         CASE WHEN isnan(n_p) OR isinf(n_p) THEN NULL ELSE n_p END AS n_p
  FROM imf_drivers WHERE epoch(obs_ts) % 300 = 0
),
drv_merged AS (
  SELECT ts, avg(DISTINCT b_y) AS b_y, avg(DISTINCT b_z) AS b_z, avg(DISTINCT v_x) AS v_x, avg(DISTINCT n_p) AS n_p
  FROM drv_on GROUP BY ts
),
drv_spine AS (
  SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 5 MINUTE)) AS ts FROM drv_merged
),
drivers AS (
  SELECT s.ts,
         last_value(m.b_y IGNORE NULLS) OVER w AS b_y,
         last_value(m.b_z IGNORE NULLS) OVER w AS b_z,
         last_value(m.v_x IGNORE NULLS) OVER w AS v_x,
         last_value(m.n_p IGNORE NULLS) OVER w AS n_p
  FROM drv_spine s LEFT JOIN drv_merged m USING (ts)
  WINDOW w AS (ORDER BY s.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
scaler AS (
  SELECT 'b_y' AS feature, avg(b_y) AS mean, stddev_samp(b_y) AS std, count(b_y) AS n FROM drivers
  UNION ALL SELECT 'b_z', avg(b_z), stddev_samp(b_z), count(b_z) FROM drivers
  UNION ALL SELECT 'v_x', avg(v_x), stddev_samp(v_x), count(v_x) FROM drivers
  UNION ALL SELECT 'n_p', avg(n_p), stddev_samp(n_p), count(n_p) FROM drivers
)"""

_LOSSES = r"""
raw_losses AS (
  SELECT run_name, epoch, split, step, loss, timezone('UTC', logged_at) AS logged_at FROM train_losses
),
history AS (
  SELECT run_name, epoch, split, step, loss, logged_at,
         CAST(count(*) OVER (PARTITION BY run_name, epoch, split, step) AS INTEGER) AS n_copies
  FROM raw_losses
  QUALIFY row_number() OVER (PARTITION BY run_name, epoch, split, step ORDER BY logged_at DESC, loss DESC NULLS LAST) = 1
),
counted AS (
  SELECT *, count(loss) OVER (PARTITION BY run_name, epoch ORDER BY step) AS c
  FROM history WHERE split = 'train'
),
smoothed AS (
  SELECT a.run_name, a.epoch, a.step,
         coalesce(sum(CASE WHEN b.loss IS NULL THEN 0 ELSE 0.5 * b.loss * pow(0.5, a.c - b.c) END), 0) AS smoothed
  FROM counted a JOIN counted b ON a.run_name = b.run_name AND a.epoch = b.epoch AND b.step <= a.step
  GROUP BY a.run_name, a.epoch, a.step
)"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(f.strip().rstrip(",") for f in fragments)


PARSE_OBSERVATIONS = _with(_LINES) + " SELECT * FROM parsed"

QUARANTINE_BAD_LINES = _with(_LINES) + " SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"

OBS_CELLS = _with(_CELLS) + " SELECT * FROM cells"

OBSERVATION_FILE_HEALTH = _with(_LINES) + r""",
usable AS (SELECT p.*, mlat BETWEEN 15 AND 89 AND lon BETWEEN -110 AND 34 AS inside FROM parsed p),
fday AS (SELECT DISTINCT file_name,
           CAST(try_strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_day
         FROM tec_obs_lines),
counts AS (
  SELECT c.file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_usable,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad
  FROM checked c GROUP BY c.file_name
),
u AS (
  SELECT u.file_name, count(*) FILTER (WHERE NOT inside) AS n_outside,
         count(*) FILTER (WHERE CAST(ts AS DATE) <> d.file_day) AS n_late
  FROM usable u JOIN fday d USING (file_name) GROUP BY u.file_name
),
rep AS (
  SELECT file_name, sum(k - 1) AS n_repeats FROM (
    SELECT file_name, count(*) AS k FROM usable GROUP BY file_name, ts, mlat, mlon, value, dlat, dlon) GROUP BY file_name
),
conf AS (
  SELECT file_name, count(*) FILTER (WHERE nv >= 2) AS n_conflicts FROM (
    SELECT file_name, count(DISTINCT value) AS nv FROM usable WHERE inside GROUP BY file_name, ts, mlat, lon) GROUP BY file_name
)
SELECT c.file_name, d.file_day, c.n_lines, c.n_usable, c.n_bad,
       coalesce(u.n_outside, 0) AS n_outside, coalesce(u.n_late, 0) AS n_late,
       CAST(coalesce(r.n_repeats, 0) AS BIGINT) AS n_repeats, CAST(coalesce(f.n_conflicts, 0) AS BIGINT) AS n_conflicts
FROM counts c JOIN fday d USING (file_name) LEFT JOIN u USING (file_name) LEFT JOIN rep r USING (file_name)
LEFT JOIN conf f USING (file_name)"""

LATE_OBSERVATIONS = _with(_LINES) + r"""
SELECT file_name, line_no, file_day, ts, CAST(file_day - CAST(ts AS DATE) AS INTEGER) AS days_late FROM (
  SELECT p.*, CAST(try_strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_day FROM parsed p)
WHERE CAST(ts AS DATE) <> file_day"""

CONFLICTING_OBSERVATIONS = _with(_CELLS) + r"""
SELECT ts, lat, lon, count(*) AS n_lines, count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM inside GROUP BY ts, lat, lon HAVING count(DISTINCT value) >= 2"""

CELL_COVERAGE = _with(_MASK) + " SELECT lat, lon, n_obs, pct FROM coverage_pct"

COVERAGE_MASK = _with(_MASK) + " SELECT lat, lon, mask FROM mask"

REGION_WEIGHTS = _with(_GRID) + r"""
SELECT lat, lon, CASE WHEN lat BETWEEN 80 AND 90 THEN 2.0 WHEN lat BETWEEN 45 AND 70 THEN 2.0 ELSE 1.0 END AS weight FROM grid"""

FRAME_CATALOG = _with(_CELLS) + r""",
per_ts AS (SELECT ts, CAST(count(value) AS INTEGER) AS n FROM cells GROUP BY ts),
spine AS (
  SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) AS TIMESTAMP),
                                CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) + INTERVAL 1435 MINUTE,
                                INTERVAL 5 MINUTE)) AS ts FROM cells
)
SELECT s.ts, CAST(s.ts AS DATE) AS day, p.n IS NOT NULL AS present, coalesce(p.n, 0) AS n_cells
FROM spine s LEFT JOIN per_ts p USING (ts)"""

MISSING_FRAMES = _with(_CELLS) + r""",
per_ts AS (SELECT DISTINCT ts FROM cells),
spine AS (
  SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) AS TIMESTAMP),
                                CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) + INTERVAL 1435 MINUTE,
                                INTERVAL 5 MINUTE)) AS ts FROM cells
),
miss AS (
  SELECT s.ts, epoch(s.ts) // 300 AS k FROM spine s WHERE s.ts NOT IN (SELECT ts FROM per_ts)
),
grp AS (SELECT ts, k - row_number() OVER (ORDER BY k) AS g FROM miss)
SELECT min(ts) AS gap_start, max(ts) AS gap_end, CAST(count(*) AS INTEGER) AS n_slots FROM grp GROUP BY g"""

INGEST_FORECASTS = _with(_FORECASTS) + " SELECT * FROM fc"

VALIDATE_FORECASTS = _with(_FORECASTS) + r""",
per_key AS (
  SELECT run_name, origin, lead, mlat, mlon, count(*) AS k, min(pred) AS lo, max(pred) AS hi
  FROM fc_raw GROUP BY ALL
),
per_origin AS (
  SELECT run_name, origin, sum(k) AS n_rows, count(*) AS n_keys,
         CAST(count(DISTINCT lead) AS INTEGER) AS n_leads,
         CAST(count(DISTINCT (mlat, mlon)) AS INTEGER) AS n_cells,
         count(*) FILTER (WHERE lo <> hi) AS n_conflicts,
         count(*) FILTER (WHERE hi <= -0.5) AS n_missing,
         min(lead) AS min_lead, max(lead) AS max_lead
  FROM per_key GROUP BY run_name, origin
)
SELECT run_name, origin, CAST(n_rows AS BIGINT) AS n_rows, n_keys, n_leads, n_cells, n_conflicts, n_missing,
       CAST(nullif(regexp_extract(run_name, '(?:^|_)otec([0-9]+)(?:_|$)', 1), '') AS INTEGER) AS otec,
       coalesce(n_leads = otec AND min_lead = 1 AND max_lead = otec AND n_keys = n_leads * n_cells, false) AS complete
FROM per_origin"""

SNAP_FORECASTS = _with(_FORECASTS) + r"""
SELECT run_name, origin, lead, lat, lon,
       CASE WHEN pred <= -0.5 THEN -1.0 WHEN pred < 0 THEN 0.0 ELSE pred END AS value FROM fc"""

AVAILABLE_FORECASTS = _with(_FORECASTS) + r"""
SELECT run_name, valid_ts, CAST(count(DISTINCT (lat, lon)) AS INTEGER) AS n_cells FROM fc GROUP BY run_name, valid_ts"""

ALIGN_FORECAST_TRUTH = _with(_ALIGNED) + " SELECT * FROM aligned"

PERSISTENCE_BASELINE = _with(_ALIGNED) + " SELECT * FROM baseline"

BRANCH_OUTPUTS = _with(_CELLS, _FORECASTS) + r"""
SELECT f.run_name, f.origin, f.lead, f.lat, f.lon, f.pred, f.close, f.period, f.trend, c.value AS truth
FROM fc f LEFT JOIN cells c ON f.valid_ts = c.ts AND f.lat = c.lat AND f.lon = c.lon"""

ERROR_BY_LEAD = _with(_ALIGNED) + r"""
SELECT run_name, CAST(pred_minute AS INTEGER) AS pred_minute, median(rel_err) AS mean_rel_err,
       stddev_samp(rel_err) AS std_rel_err, count(*) AS n
FROM kept GROUP BY run_name, pred_minute"""

BASELINE_ERROR_BY_LEAD = _with(_ALIGNED) + r"""
SELECT run_name, CAST(pred_minute AS INTEGER) AS pred_minute, median(rel_err) AS mean_rel_err,
       stddev_samp(rel_err) AS std_rel_err, count(*) AS n
FROM base_kept GROUP BY run_name, pred_minute"""

ERROR_HISTOGRAM = _with(_ALIGNED) + r""",
binned AS (
  SELECT run_name, CASE WHEN rel_err >= 0 AND rel_err < 1 THEN CAST(floor(rel_err * 99) AS INTEGER) + 1
                        WHEN rel_err = 1 THEN 99 END AS bin FROM kept_unbanded
),
tot AS (SELECT run_name, count(*) AS n FROM binned GROUP BY run_name),
cnt AS (SELECT run_name, bin, count(*) AS c FROM binned WHERE bin IS NOT NULL GROUP BY ALL),
spine AS (SELECT run_name, n, CAST(unnest(generate_series(1, 99)) AS INTEGER) AS bin FROM tot)
SELECT s.run_name, s.bin, s.bin / 99.0 AS edge, coalesce(c.c, 0) / s.n AS share
FROM spine s LEFT JOIN cnt c USING (run_name, bin)"""

ERROR_QUANTILES = _with(_ALIGNED) + r""",
stacked AS (
  SELECT run_name, 'rel' AS measure, rel_err AS x FROM kept_unbanded
  UNION ALL SELECT run_name, 'abs', abs_err FROM kept_unbanded
)
SELECT run_name, measure, quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.9) AS p90, count(x) AS n
FROM stacked WHERE x IS NOT NULL GROUP BY run_name, measure"""

ERROR_DENSITY = _with(_ALIGNED) + r""",
st AS (
  SELECT run_name, stddev_samp(rel_err) * pow(count(rel_err), -0.2) AS h FROM kept_unbanded
  GROUP BY run_name HAVING count(rel_err) >= 2 AND stddev_samp(rel_err) > 0
),
pts AS (SELECT CAST(unnest(generate_series(0, 99)) AS INTEGER) AS j)
SELECT k.run_name, p.j, p.j / 99.0 AS x,
       avg(exp(-0.5 * pow((p.j / 99.0 - k.rel_err) / s.h, 2))) / (s.h * sqrt(2 * pi())) AS density
FROM kept_unbanded k JOIN st s USING (run_name) CROSS JOIN pts p
GROUP BY k.run_name, p.j, s.h"""

ERROR_BY_FRAME = _with(_ALIGNED) + r"""
SELECT run_name, valid_ts, avg(abs_err) AS abs_mean, stddev_pop(abs_err) AS abs_std, min(abs_err) AS abs_min,
       max(abs_err) AS abs_max, avg(rel_err) AS rel_mean, stddev_pop(rel_err) AS rel_std, min(rel_err) AS rel_min,
       max(rel_err) AS rel_max, count(*) AS n
FROM aligned GROUP BY run_name, valid_ts"""

ERROR_BY_CELL = _with(_ALIGNED) + r"""
SELECT run_name, lat, lon, median(truth) AS truth_stat, median(pred) AS pred_stat, median(abs_err) AS abs_stat,
       median(rel_err) AS rel_stat, stddev_pop(abs_err) AS abs_std, min(abs_err) AS abs_min, max(abs_err) AS abs_max,
       count(*) AS n
FROM aligned GROUP BY run_name, lat, lon"""

_BY_HOUR = r""",
both_sources AS (
  SELECT run_name, 'model' AS source, valid_ts, lat, lon, abs_err, rel_err FROM aligned
  UNION ALL SELECT run_name, 'baseline', valid_ts, lat, lon, abs_err, rel_err FROM baseline
),
windowed AS (
  SELECT b.*, CAST(ceil((hour(valid_ts) * 60 + minute(valid_ts)) / 60.0) - 1 AS INTEGER) AS window_start
  FROM both_sources b JOIN mask m ON b.lat = m.lat AND b.lon = m.lon WHERE m.mask <> 0
),
by_hour AS (
  SELECT run_name, source, window_start, lat, lon, median(rel_err) AS median_rel_err,
         median(abs_err) AS median_abs_err, count(*) AS n
  FROM windowed WHERE window_start BETWEEN 0 AND 22 AND window_start % 2 = 0
  GROUP BY run_name, source, window_start, lat, lon
)"""

ERROR_BY_HOUR = _with(_ALIGNED) + _BY_HOUR + " SELECT * FROM by_hour"

SKILL_RATIO = _with(_ALIGNED) + _BY_HOUR + r"""
SELECT m.run_name, m.window_start, m.lat, m.lon, m.median_rel_err AS model_err, b.median_rel_err AS base_err,
       CASE WHEN m.median_rel_err = 0 THEN NULL ELSE b.median_rel_err / m.median_rel_err END AS ratio
FROM by_hour m JOIN by_hour b ON m.run_name = b.run_name AND m.window_start = b.window_start
  AND m.lat = b.lat AND m.lon = b.lon AND m.source = 'model' AND b.source = 'baseline'"""

_BAND_SERIES = r""",
band_rows AS (
  SELECT m.*, CAST(ceil(m.lat / 10) * 10 AS INTEGER) AS band_hi
  FROM masked m JOIN bounds b USING (run_name) WHERE m.lat > b.lo AND m.lat <= b.hi
),
band_stats AS (
  SELECT run_name, band_hi, valid_ts, median(pred) FILTER (WHERE pred >= 0) AS pred_stat,
         median(truth) FILTER (WHERE truth >= 0) AS truth_stat
  FROM band_rows GROUP BY run_name, band_hi, valid_ts
),
series AS (
  SELECT run_name, band_hi, valid_ts, pred_stat, truth_stat, abs(pred_stat - truth_stat) AS abs_err,
         CASE WHEN truth_stat = 0 THEN NULL ELSE abs(pred_stat - truth_stat) / truth_stat END AS rel_err
  FROM band_stats WHERE pred_stat IS NOT NULL AND truth_stat IS NOT NULL
)"""

BAND_SERIES = _with(_ALIGNED) + _BAND_SERIES + " SELECT * FROM series"

BAND_BOX_STATS = _with(_ALIGNED) + _BAND_SERIES + r""",
r AS (SELECT * FROM series WHERE pred_stat > 0 AND truth_stat > 0 AND rel_err IS NOT NULL),
q AS (
  SELECT run_name, band_hi, quantile_cont(rel_err, 0.25) AS q1, quantile_cont(rel_err, 0.5) AS median,
         quantile_cont(rel_err, 0.75) AS q3 FROM r GROUP BY run_name, band_hi
)
SELECT q.run_name, q.band_hi, q.q1, q.median, q.q3,
       min(r.rel_err) FILTER (WHERE r.rel_err >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo_whisker,
       max(r.rel_err) FILTER (WHERE r.rel_err <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi_whisker,
       count(*) FILTER (WHERE r.rel_err < q.q1 - 1.5 * (q.q3 - q.q1) OR r.rel_err > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers,
       count(*) AS n
FROM q JOIN r USING (run_name, band_hi) GROUP BY q.run_name, q.band_hi, q.q1, q.median, q.q3"""

RUN_LEADERBOARD = _with(_ALIGNED) + r""",
m AS (SELECT run_name, median(rel_err) AS model_err FROM kept GROUP BY run_name),
b AS (SELECT run_name, median(rel_err) AS base_err FROM base_kept GROUP BY run_name)
SELECT m.run_name, CAST(nullif(regexp_extract(m.run_name, '(?:^|_)otec([0-9]+)(?:_|$)', 1), '') AS INTEGER) AS otec,
       m.model_err, b.base_err, CASE WHEN m.model_err = 0 THEN NULL ELSE b.base_err / m.model_err END AS skill,
       CAST(rank() OVER (ORDER BY m.model_err) AS INTEGER) AS rank
FROM m LEFT JOIN b USING (run_name)"""

LEAD_MINUTES = _with(_ALIGNED) + r""",
anchor AS (SELECT run_name, min(valid_ts) AS a FROM aligned WHERE minute(valid_ts) = 10 GROUP BY run_name)
SELECT a.run_name, a.valid_ts, a.lat, a.lon, a.origin,
       CAST(((epoch(a.valid_ts) - epoch(n.a)) // 60) %
            (CAST(regexp_extract(a.run_name, '(?:^|_)otec([0-9]+)(?:_|$)', 1) AS INTEGER) * 10) AS INTEGER) AS pred_minute
FROM aligned a JOIN anchor n USING (run_name) WHERE a.valid_ts >= n.a"""

_TAGGED = "," + _ACTIVITY + r""",
tagged AS (
  SELECT a.*, act.level, bd.band_lo, bd.band_hi
  FROM aligned a JOIN activity act ON act.ts = date_trunc('hour', a.valid_ts)
  JOIN bands bd ON act.level >= bd.band_lo AND act.level < bd.band_hi
  WHERE act.level IS NOT NULL
)"""

TAG_ACTIVITY = _with(_ALIGNED) + _TAGGED + r"""
SELECT run_name, origin, lead, lat, lon, valid_ts, level, band_lo, band_hi FROM tagged"""

ERROR_BY_ACTIVITY = _with(_ALIGNED) + _TAGGED + r"""
SELECT t.run_name, t.band_lo, t.band_hi, t.lat, t.lon, median(t.rel_err) AS median_rel_err, count(t.rel_err) AS n
FROM tagged t JOIN mask m ON t.lat = m.lat AND t.lon = m.lon
WHERE m.mask <> 0 AND t.rel_err IS NOT NULL GROUP BY ALL"""

ERROR_HISTOGRAM_BY_ACTIVITY = _with(_ALIGNED) + _TAGGED + r""",
r AS (
  SELECT t.run_name, t.band_lo, t.band_hi,
         CASE WHEN t.rel_err >= 0 AND t.rel_err < 1 THEN CAST(floor(t.rel_err * 99) AS INTEGER) + 1
              WHEN t.rel_err = 1 THEN 99 END AS bin
  FROM tagged t JOIN mask m ON t.lat = m.lat AND t.lon = m.lon
  WHERE m.mask <> 0 AND t.rel_err > 1e-8 AND t.rel_err < 100
),
tot AS (SELECT run_name, band_lo, band_hi, count(*) AS n FROM r GROUP BY ALL),
cnt AS (SELECT run_name, band_lo, band_hi, bin, count(*) AS c FROM r WHERE bin IS NOT NULL GROUP BY ALL),
spine AS (SELECT *, CAST(unnest(generate_series(1, 99)) AS INTEGER) AS bin FROM tot)
SELECT s.run_name, s.band_lo, s.band_hi, s.bin, (s.bin - 0.5) / 99.0 AS centre, coalesce(c.c, 0) / s.n AS share
FROM spine s LEFT JOIN cnt c USING (run_name, band_lo, band_hi, bin)"""

STORM_ERROR_BY_LEAD = _with(_ALIGNED) + "," + _ACTIVITY + r""",
t AS (
  SELECT k.*, bd.band_lo, bd.band_hi FROM kept k
  JOIN activity act ON act.ts = date_trunc('hour', k.valid_ts)
  JOIN bands bd ON act.level >= bd.band_lo AND act.level < bd.band_hi
)
SELECT run_name, band_lo, band_hi, CAST(pred_minute AS INTEGER) AS pred_minute, median(rel_err) AS median_rel_err,
       stddev_samp(rel_err) AS std_rel_err, count(*) AS n
FROM t GROUP BY run_name, band_lo, band_hi, pred_minute"""

READ_ACTIVITY_INDEX = _with(_ACTIVITY) + " SELECT ts, level FROM activity"

STORM_EVENTS = _with(_ACTIVITY) + r""",
s AS (SELECT ts, level, epoch(ts) // 3600 AS k FROM activity WHERE level < -50),
g AS (SELECT *, k - row_number() OVER (ORDER BY k) AS grp FROM s)
SELECT min(ts) AS storm_start, max(ts) AS storm_end, CAST(count(*) AS INTEGER) AS n_hours, min(level) AS min_level,
       arg_min(ts, (level, ts)) AS min_ts
FROM g GROUP BY grp"""

PREPARE_DRIVERS = _with(_DRIVERS) + " SELECT * FROM drivers"

DRIVER_GAPS = _with(_DRIVERS) + r""",
seen AS (SELECT DISTINCT timezone('UTC', obs_ts) AS ts FROM imf_drivers),
miss AS (SELECT ts, epoch(ts) // 300 AS k FROM drv_spine WHERE ts NOT IN (SELECT ts FROM seen)),
g AS (SELECT *, k - row_number() OVER (ORDER BY k) AS grp FROM miss)
SELECT min(ts) AS gap_start, max(ts) AS gap_end, CAST(count(*) AS INTEGER) AS n_slots FROM g GROUP BY grp"""

FIT_SCALER = _with(_DRIVERS) + " SELECT feature, mean, CASE WHEN n >= 2 THEN std END AS std, n FROM scaler"

APPLY_SCALER = _with(_DRIVERS) + r""",
s AS (SELECT * FROM scaler PIVOT (first(mean) AS m, first(std) AS s FOR feature IN ('b_y', 'b_z', 'v_x', 'n_p')))
SELECT d.ts,
       (d.b_y - s.b_y_m) / nullif(s.b_y_s, 0) AS b_y, (d.b_z - s.b_z_m) / nullif(s.b_z_s, 0) AS b_z,
       (d.v_x - s.v_x_m) / nullif(s.v_x_s, 0) AS v_x, (d.n_p - s.n_p_m) / nullif(s.n_p_s, 0) AS n_p
FROM drivers d CROSS JOIN s"""

_ORIGINS = r""",
obs_bounds AS (SELECT min(ts) AS s, max(ts) AS e FROM parsed),
batches AS (
  SELECT s, unnest(generate_series(0, CAST(floor((epoch(e) - epoch(s)) / (64 * 600)) AS BIGINT))) AS batch_id FROM obs_bounds
),
origins AS (
  SELECT batch_id, CAST(pos AS INTEGER) AS pos, s + to_seconds((batch_id * 64 + pos) * 600) AS origin
  FROM (SELECT s, batch_id, unnest(generate_series(0, 63)) AS pos FROM batches)
)"""

SAMPLE_ORIGINS = _with(_LINES) + _ORIGINS + " SELECT batch_id, pos, origin FROM origins"

SAMPLE_SCHEDULE = _with(_LINES) + _ORIGINS + r""",
offs AS (
  SELECT 'closeness' AS branch, CAST(i AS INTEGER) AS pos, -i * 2 AS off FROM range(72) t(i)
  UNION ALL SELECT 'period', CAST(i AS INTEGER), -i * 12 FROM range(72) t(i)
  UNION ALL SELECT 'target', CAST(i AS INTEGER), i * 2 FROM range(1, 25) t(i)
)
SELECT o.batch_id, o.origin, f.branch, f.pos, o.origin + to_minutes(f.off * 5) AS ts FROM origins o CROSS JOIN offs f"""

CHRONOLOGICAL_SPLIT = _with(_LINES) + _ORIGINS + r""",
b AS (SELECT DISTINCT batch_id FROM origins),
r AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS rn, count(*) OVER () AS n FROM b)
SELECT batch_id, CASE WHEN rn <= round_even(0.8 * n, 0) THEN 'train' ELSE 'validation' END AS split FROM r"""

BACKTEST_ORIGINS = _with(_LINES) + r""",
b AS (SELECT min(ts) AS s, CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 14400) AS BIGINT) AS n FROM parsed)
SELECT CAST(k AS INTEGER) AS k, s + to_seconds(k * 14400) AS origin
FROM (SELECT s, unnest(generate_series(0, n - 1)) AS k FROM b WHERE n > 0)"""

LOSS_HISTORY = _with(_LOSSES) + " SELECT * FROM history"

SMOOTHED_LOSS = _with(_LOSSES) + " SELECT run_name, epoch, step, smoothed FROM smoothed"

LOSS_CURVES = _with(_LOSSES) + r""",
per AS (
  SELECT run_name, epoch, coalesce(avg(loss) FILTER (WHERE split = 'validation'), 0) AS val_loss,
         CAST(count(*) FILTER (WHERE split = 'train') AS INTEGER) AS n_train,
         CAST(count(*) FILTER (WHERE split = 'validation') AS INTEGER) AS n_val
  FROM history GROUP BY run_name, epoch
),
last AS (SELECT run_name, epoch, arg_max(smoothed, step) AS train_loss FROM smoothed GROUP BY run_name, epoch)
SELECT p.run_name, p.epoch, l.train_loss, p.val_loss, p.n_train, p.n_val FROM per p LEFT JOIN last l USING (run_name, epoch)"""

LEARNING_CURVE = _with(_LOSSES) + r""",
sz AS (
  SELECT run_name, CAST(max(c) AS INTEGER) AS train_size FROM (
    SELECT run_name, epoch, count(*) AS c FROM history WHERE split = 'train' GROUP BY run_name, epoch) GROUP BY run_name
)
SELECT h.run_name, avg(loss) FILTER (WHERE split = 'train') AS mean_train,
       avg(loss) FILTER (WHERE split = 'validation') AS mean_val, s.train_size,
       CAST(count(DISTINCT epoch) AS INTEGER) AS n_epochs
FROM history h LEFT JOIN sz s USING (run_name) GROUP BY h.run_name, s.train_size"""

RESUME_POINTS = _with(_LOSSES) + r""",
o AS (
  SELECT run_name, epoch, logged_at,
         lag(epoch) OVER w AS pe, lag(logged_at) OVER w AS pt
  FROM raw_losses
  WINDOW w AS (PARTITION BY run_name ORDER BY logged_at, epoch, CASE WHEN split = 'train' THEN 0 ELSE 1 END, step)
)
SELECT run_name, CAST(pe AS INTEGER) AS stopped_epoch, pt AS stopped_at, CAST(epoch AS INTEGER) AS resumed_epoch,
       logged_at AS resumed_at
FROM o WHERE epoch < pe"""

CHECKPOINT_EPOCHS = _with(_LOSSES) + r""",
c AS (SELECT DISTINCT run_name, epoch FROM history WHERE split = 'validation'),
t AS (SELECT run_name, max(epoch) AS top FROM c GROUP BY run_name)
SELECT c.run_name, CAST(c.epoch AS INTEGER) AS epoch, c.epoch = t.top AS latest
FROM c JOIN t USING (run_name) WHERE c.epoch % 3 = 0 OR c.epoch = t.top"""

_TOKEN = "CAST(nullif(regexp_extract(run_name, '(?:^|_){p}([0-9]+)(?:_|$)', 1), '') AS INTEGER) AS {p}"

RUN_CATALOG = r"""
WITH f AS (SELECT run_name, count(*) AS nf FROM tec_forecasts GROUP BY run_name),
l AS (SELECT run_name, count(*) AS nl FROM train_losses GROUP BY run_name),
r AS (SELECT coalesce(f.run_name, l.run_name) AS run_name, coalesce(nf, 0) AS nf, coalesce(nl, 0) AS nl
      FROM f FULL JOIN l USING (run_name))
SELECT run_name, """ + ", ".join(
    _TOKEN.format(p=p)
    for p in ("batch", "epoch", "resnet", "nresfltr", "nfltr", "of", "otec", "cf", "csl", "pf", "psl", "tf", "tsl", "gs", "ks")
) + r""",
  CASE regexp_extract(run_name, '(?:^|_)exo([TF])(?:_|$)', 1) WHEN 'T' THEN true WHEN 'F' THEN false END AS exo,
  CASE regexp_extract(run_name, '(?:^|_)nrm([TF])(?:_|$)', 1) WHEN 'T' THEN true WHEN 'F' THEN false END AS nrm,
  CAST(nullif(regexp_extract(run_name, '(?:^|_)w([0-9]+)(?:_|$)', 1), '') AS INTEGER) AS w,
  try_cast(string_split(run_name, '_')[-1] AS DOUBLE) AS load_seconds,
  CAST(nf AS BIGINT) AS n_forecast_rows, CAST(nl AS BIGINT) AS n_loss_rows
FROM r"""


# The gap-filled series: every slot of the observed days takes the latest observed slot at
# or before it, or the first observed slot when that lies at most 3 slots later.
_PREPARED = _CELLS + r""",
present AS (SELECT DISTINCT ts FROM cells),
slot_spine AS (
  SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) AS TIMESTAMP),
                                CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) + INTERVAL 1435 MINUTE,
                                INTERVAL 5 MINUTE)) AS ts FROM cells
),
first_seen AS (SELECT min(s.ts) AS f FROM slot_spine s JOIN present p USING (ts)),
slot_source AS (
  SELECT s.ts, coalesce(
           max(CASE WHEN p.ts IS NOT NULL THEN s.ts END) OVER (ORDER BY s.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           CASE WHEN f.f >= s.ts AND epoch(f.f) - epoch(s.ts) <= 900 THEN f.f END) AS source_ts
  FROM slot_spine s LEFT JOIN present p USING (ts) CROSS JOIN first_seen f
),
grid_cells AS (
  SELECT c.* FROM cells c
  WHERE c.value IS NOT NULL AND c.lat = floor(c.lat) AND (c.lon + 110) % 2 = 0
)"""

VALUE_RANGE = _with(_PREPARED) + r""",
mapped AS (SELECT * FROM slot_source WHERE source_ts IS NOT NULL),
vals AS (SELECT m.ts, g.value FROM mapped m JOIN grid_cells g ON g.ts = m.source_ts WHERE g.value > -1)
SELECT (SELECT count(*) FROM mapped) AS n_frames, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM vals"""

COMPARE_FORECASTS = _with(_PREPARED, _FORECASTS) + r""",
elem AS (
  SELECT m.ts, m.source_ts FROM slot_source m WHERE m.source_ts IS NOT NULL
),
t AS (
  SELECT f.*, e.ts IS NOT NULL AS has_t, g.value AS tv
  FROM fc f LEFT JOIN elem e ON e.ts = f.valid_ts
  LEFT JOIN grid_cells g ON g.ts = e.source_ts AND g.lat = f.lat AND g.lon = f.lon
),
b AS (
  SELECT t.*, e.ts IS NOT NULL AS has_b, g.value AS bv
  FROM t LEFT JOIN elem e ON e.ts = t.valid_ts - INTERVAL 24 HOUR
  LEFT JOIN grid_cells g ON g.ts = e.source_ts AND g.lat = t.lat AND g.lon = t.lon
),
v AS (
  SELECT run_name, origin, lead, valid_ts, lat, lon,
         CASE WHEN pred > 0 THEN pred END AS model,
         CASE WHEN has_t AND coalesce(tv, -1) > -1 THEN coalesce(tv, -1) END AS truth,
         CASE WHEN has_b AND coalesce(bv, -1) > -1 THEN coalesce(bv, -1) END AS baseline
  FROM b
)
SELECT *, CASE WHEN truth = 0 THEN NULL ELSE abs(model - truth) / truth END AS model_rel_err,
          CASE WHEN truth = 0 THEN NULL ELSE abs(baseline - truth) / truth END AS base_rel_err
FROM v"""

WEIGHTED_LOSS = _with(_PREPARED, _FORECASTS) + r""",
pairs AS (
  SELECT f.run_name, f.origin, f.lead, f.pred, coalesce(g.value, -1) AS truth,
         CASE WHEN f.lat BETWEEN 80 AND 90 THEN 2.0 WHEN f.lat BETWEEN 45 AND 70 THEN 2.0 ELSE 1.0 END AS w
  FROM fc f JOIN slot_source m ON m.ts = f.valid_ts AND m.source_ts IS NOT NULL
  LEFT JOIN grid_cells g ON g.ts = m.source_ts AND g.lat = f.lat AND g.lon = f.lon
  WHERE f.lat = floor(f.lat) AND f.lat BETWEEN 15 AND 89 AND f.lon BETWEEN -110 AND 34 AND (f.lon + 110) % 2 = 0
)
SELECT run_name, origin, sum(w * (pred - truth) * (pred - truth)) / count(DISTINCT lead) AS loss,
       CAST(count(DISTINCT lead) AS INTEGER) AS n_leads
FROM pairs GROUP BY run_name, origin"""

MISSING_AXES = _with(_CELLS) + "," + _GRID + r""",
times AS (SELECT DISTINCT ts FROM cells),
seen AS (
  SELECT c.ts, c.lat, c.lon FROM cells c JOIN grid g ON c.lat = g.lat AND c.lon = g.lon WHERE c.value IS NOT NULL
),
lats AS (SELECT DISTINCT lat FROM grid),
lons AS (SELECT DISTINCT lon FROM grid)
SELECT t.ts, 'lat' AS axis, l.lat AS coord FROM times t CROSS JOIN lats l
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.ts = t.ts AND s.lat = l.lat)
UNION ALL
SELECT t.ts, 'lon', l.lon FROM times t CROSS JOIN lons l
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.ts = t.ts AND s.lon = l.lon)"""

ATTACH_DRIVER_FEATURES = _with(_LINES) + _ORIGINS + "," + _DRIVERS + r""",
st AS (SELECT * FROM scaler PIVOT (first(mean) AS m, first(std) AS s FOR feature IN ('b_y', 'b_z', 'v_x', 'n_p'))),
scaled AS (
  SELECT d.ts,
         (d.b_y - st.b_y_m) / nullif(st.b_y_s, 0) AS b_y, (d.b_z - st.b_z_m) / nullif(st.b_z_s, 0) AS b_z,
         (d.v_x - st.v_x_m) / nullif(st.v_x_s, 0) AS v_x, (d.n_p - st.n_p_m) / nullif(st.n_p_s, 0) AS n_p
  FROM drivers d CROSS JOIN st
),
win AS (
  SELECT o.origin, s.* FROM (SELECT DISTINCT origin FROM origins) o
  JOIN scaled s ON s.ts BETWEEN o.origin - INTERVAL 1435 MINUTE AND o.origin
),
full_win AS (SELECT origin FROM win GROUP BY origin HAVING count(*) = 288)
SELECT w.origin,
       max(CASE WHEN w.ts = w.origin THEN b_y END) AS b_y_last, avg(b_y) AS b_y_mean,
       max(CASE WHEN w.ts = w.origin THEN b_z END) AS b_z_last, avg(b_z) AS b_z_mean,
       max(CASE WHEN w.ts = w.origin THEN v_x END) AS v_x_last, avg(v_x) AS v_x_mean,
       max(CASE WHEN w.ts = w.origin THEN n_p END) AS n_p_last, avg(n_p) AS n_p_mean
FROM win w JOIN full_win f USING (origin) GROUP BY w.origin"""

STREAM_OBS_CELLS = OBS_CELLS

STREAM_SLOT_COUNTS = _with(_CELLS) + r"""
SELECT c.ts, c.n_cells, l.n_lines FROM
  (SELECT ts, count(value) AS n_cells FROM cells GROUP BY ts) c
  JOIN (SELECT ts, count(*) AS n_lines FROM inside GROUP BY ts) l USING (ts)"""

STREAM_FORECAST_ERRORS = ERROR_BY_LEAD.replace("median(rel_err) AS mean_rel_err", "avg(rel_err) AS mean_rel_err")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every job whose result the SQL states exactly."""
    names = [
        "parse_observations", "quarantine_bad_lines", "obs_cells", "observation_file_health",
        "late_observations", "conflicting_observations", "cell_coverage", "coverage_mask",
        "region_weights", "frame_catalog", "missing_frames", "ingest_forecasts",
        "validate_forecasts", "snap_forecasts", "available_forecasts", "align_forecast_truth",
        "persistence_baseline", "branch_outputs", "error_by_lead", "baseline_error_by_lead",
        "error_histogram", "error_quantiles", "error_density", "error_by_frame", "error_by_cell",
        "error_by_hour", "skill_ratio", "band_series", "band_box_stats", "run_leaderboard",
        "lead_minutes", "tag_activity", "error_by_activity", "error_histogram_by_activity",
        "storm_error_by_lead", "read_activity_index", "storm_events", "prepare_drivers",
        "driver_gaps", "fit_scaler", "apply_scaler", "sample_origins", "sample_schedule",
        "chronological_split", "backtest_origins", "loss_history", "smoothed_loss",
        "loss_curves", "learning_curve", "resume_points", "checkpoint_epochs", "run_catalog",
        "stream_obs_cells", "stream_slot_counts", "stream_forecast_errors",
        "value_range", "compare_forecasts", "weighted_loss", "missing_axes", "attach_driver_features",
    ]
    g = globals()
    return {n: g[n.upper()] for n in names}
