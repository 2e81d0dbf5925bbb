-- Area demand whose load is the sum of each meter's mean power in the window.
-- Means are kept as counts of 1e-18 kW, so that ties round half up.
WITH demand AS {area_demand},
means AS (
    SELECT CAST(transformer_id AS INTEGER) AS transformer_id,
           make_timestamp(epoch_us(event_time) - (epoch_us(event_time) % 900000000)) AS window_start,
           CAST(SUM(CAST(power_kw AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) * 1000000000000 // COUNT(power_kw) AS mean_units
    FROM meter_readings WHERE power_kw IS NOT NULL GROUP BY 1, 2, meter_id
),
loads AS (
    SELECT transformer_id, window_start,
           CAST(sign(SUM(mean_units)) * ((2 * abs(SUM(mean_units)) + 10000000000000000) // 20000000000000000) AS HUGEINT) AS load_cents
    FROM means GROUP BY 1, 2
),
j AS (
    SELECT d.*, l.load_cents, CAST(ROUND(CASE WHEN d.avg_power_factor > 0 THEN d.avg_power_factor ELSE 1 END * 1000) AS HUGEINT) AS f
    FROM demand d LEFT JOIN loads l USING (transformer_id, window_start)
),
a AS (
    SELECT *, sign(load_cents) * ((2 * abs(load_cents) * 1000 + f) // (2 * f)) AS apparent_cents FROM j
)
SELECT transformer_id, area_name, service_band, latitude, longitude, window_start, window_end,
       CAST(load_cents AS DOUBLE) / 100 AS total_load_kw,
       CAST(apparent_cents AS DOUBLE) / 100 AS apparent_load_kva,
       total_energy_kwh,
       CASE WHEN capacity_kva <> 0 THEN
           CAST(sign(apparent_cents) * ((2 * abs(apparent_cents) * 100 + capacity_kva) // (2 * capacity_kva)) AS DOUBLE) / 100
       END AS load_pct,
       CAST(capacity_kva * 100 - apparent_cents AS DOUBLE) / 100 AS headroom_kva,
       CAST(ROUND(capacity_kva * CAST(avg_power_factor AS DECIMAL(18, 3)) - CAST(load_cents AS DECIMAL(18, 0)) / CAST(100 AS DECIMAL(5, 0)), 2) AS DOUBLE) AS headroom_kw,
       capacity_kva, active_meter_count, avg_voltage_v, avg_power_factor
FROM a
