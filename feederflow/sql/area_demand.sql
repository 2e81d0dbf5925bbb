-- Gold area demand per transformer and 15-minute window, exact half-up rounding.
WITH m AS (
    SELECT CAST(transformer_id AS INTEGER) AS transformer_id,
           CAST(meter_id AS INTEGER) AS meter_id,
           epoch_us(event_time) - (epoch_us(event_time) % 900000000) AS ws_us,
           CAST(power_kw AS DECIMAL(18, 6)) AS p,
           CAST(energy_kwh_interval AS DECIMAL(18, 8)) AS e,
           CAST(voltage_v AS DECIMAL(18, 6)) AS v,
           CAST(power_factor AS DECIMAL(18, 6)) AS pf
    FROM meter_readings
),
w AS (
    SELECT transformer_id, ws_us,
           ROUND(SUM(p), 2) AS load_dec,
           ROUND(SUM(e), 4) AS energy_dec,
           COUNT(DISTINCT meter_id) AS active_meter_count,
           CAST(SUM(v) * 1000000 AS HUGEINT) AS v_units, COUNT(v) AS v_n,
           CAST(SUM(pf) * 1000000 AS HUGEINT) AS pf_units, COUNT(pf) AS pf_n
    FROM m GROUP BY transformer_id, ws_us
),
r AS (
    SELECT transformer_id, ws_us, load_dec, energy_dec, active_meter_count,
           CASE WHEN v_n > 0 THEN CAST(sign(v_units) * ((2 * abs(v_units) * 100 + v_n * 1000000) // (2 * v_n * 1000000)) AS DECIMAL(20, 2)) / 100 END AS v_avg,
           CASE WHEN pf_n > 0 THEN CAST(sign(pf_units) * ((2 * abs(pf_units) * 1000 + pf_n * 1000000) // (2 * pf_n * 1000000)) AS DECIMAL(20, 3)) / 1000 END AS pf_avg
    FROM w
),
cap AS (
    SELECT CAST(transformer_id AS INTEGER) AS transformer_id, CAST(MAX(capacity_kva) AS INTEGER) AS capacity_kva
    FROM transformer_snapshots GROUP BY 1
),
j AS (
    SELECT r.*, cap.capacity_kva,
           CAST(CASE WHEN r.pf_avg > 0 THEN r.pf_avg ELSE 1 END AS DECIMAL(18, 3)) AS f
    FROM r LEFT JOIN cap USING (transformer_id)
),
a AS (
    SELECT j.*,
           -- apparent = round(load / f, 2), computed on integers: load*100 and f*1000
           CAST(sign(CAST(load_dec * 100 AS HUGEINT)) * ((2 * abs(CAST(load_dec * 100 AS HUGEINT)) * 1000 + CAST(f * 1000 AS HUGEINT)) // (2 * CAST(f * 1000 AS HUGEINT))) AS DECIMAL(20, 2)) / 100 AS apparent
    FROM j
)
SELECT a.transformer_id, l.area_name, l.service_band, l.latitude, l.longitude,
       make_timestamp(a.ws_us) AS window_start,
       make_timestamp(a.ws_us + 900000000) AS window_end,
       CAST(a.load_dec AS DOUBLE) AS total_load_kw,
       CAST(a.apparent AS DOUBLE) AS apparent_load_kva,
       CAST(a.energy_dec AS DOUBLE) AS total_energy_kwh,
       CASE WHEN a.capacity_kva IS NOT NULL AND a.capacity_kva <> 0 AND a.apparent IS NOT NULL THEN
           CAST(sign(CAST(a.apparent * 100 AS HUGEINT)) * ((2 * abs(CAST(a.apparent * 100 AS HUGEINT)) * 100 + a.capacity_kva) // (2 * a.capacity_kva)) AS DOUBLE) / 100
       END AS load_pct,
       CAST(ROUND(a.capacity_kva - a.apparent, 2) AS DOUBLE) AS headroom_kva,
       CAST(ROUND(a.capacity_kva * a.pf_avg - a.load_dec, 2) AS DOUBLE) AS headroom_kw,
       a.capacity_kva,
       a.active_meter_count,
       CAST(a.v_avg AS DOUBLE) AS avg_voltage_v,
       CAST(a.pf_avg AS DOUBLE) AS avg_power_factor
FROM a LEFT JOIN (SELECT CAST(transformer_id AS INTEGER) AS transformer_id, area_name, service_band, latitude, longitude FROM feeder_locations) l
USING (transformer_id)
