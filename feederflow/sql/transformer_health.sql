-- Gold transformer health per transformer and 15-minute window, exact half-up rounding.
WITH s AS (
    SELECT CAST(transformer_id AS INTEGER) AS transformer_id,
           epoch_us(event_time) - (epoch_us(event_time) % 900000000) AS ws_us,
           CAST(load_kw AS DECIMAL(18, 6)) AS kw,
           CASE WHEN capacity_kva IS NULL OR capacity_kva = 0 OR load_kw IS NULL THEN NULL ELSE
               CAST(sign(CAST(CAST(load_kw AS DECIMAL(18, 2)) * 100 AS HUGEINT)) * ((2 * abs(CAST(CAST(load_kw AS DECIMAL(18, 2)) * 100 AS HUGEINT)) * 100 + capacity_kva) // (2 * abs(capacity_kva))) * sign(capacity_kva) AS DECIMAL(20, 2)) / 100
           END AS pct,
           coalesce(status = 'offline', false) AS off
    FROM transformer_snapshots
),
w AS (
    SELECT transformer_id, ws_us,
           CAST(SUM(pct) * 100 AS HUGEINT) AS pct_units, COUNT(pct) AS pct_n, MAX(pct) AS pct_max,
           CAST(SUM(kw) * 1000000 AS HUGEINT) AS kw_units, COUNT(kw) AS kw_n, MAX(kw) AS kw_max,
           COUNT(*) FILTER (WHERE off) AS off_n, COUNT(*) AS snapshot_count
    FROM s GROUP BY transformer_id, ws_us
),
r AS (
    SELECT *,
           -- offline minutes = round(off_n * 30 / 60, 1): tenths = (2*off_n*300 + 60) // 120
           CAST((2 * off_n * 300 + 60) // 120 AS DECIMAL(20, 1)) / 10 AS offline_minutes
    FROM w
)
SELECT r.transformer_id, l.area_name, l.service_band,
       make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 900000000) AS window_end,
       CASE WHEN pct_n > 0 THEN CAST(sign(pct_units) * ((2 * abs(pct_units) * 100 + pct_n * 100) // (2 * pct_n * 100)) AS DOUBLE) / 100 END AS avg_load_pct,
       CAST(ROUND(pct_max, 2) AS DOUBLE) AS peak_load_pct,
       CASE WHEN kw_n > 0 THEN CAST(sign(kw_units) * ((2 * abs(kw_units) * 100 + kw_n * 1000000) // (2 * kw_n * 1000000)) AS DOUBLE) / 100 END AS avg_load_kw,
       CAST(ROUND(kw_max, 2) AS DOUBLE) AS peak_load_kw,
       CAST(offline_minutes AS DOUBLE) AS offline_minutes,
       -- uptime = round((15 - off) * 100 / 15, 2) with off in tenths: (150 - t) * 10000 / 150 hundredths
       CAST(sign(150 - CAST(offline_minutes * 10 AS HUGEINT)) * ((2 * abs(150 - CAST(offline_minutes * 10 AS HUGEINT)) * 10000 + 150) // 300) AS DOUBLE) / 100 AS uptime_pct,
       snapshot_count
FROM r LEFT JOIN (SELECT CAST(transformer_id AS INTEGER) AS transformer_id, area_name, service_band FROM feeder_locations) l
USING (transformer_id)
