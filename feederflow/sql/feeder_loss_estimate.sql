-- Reported vs metered energy over the 30 s intervals that have both; the latest row of each device counts.
WITH s AS (
    SELECT transformer_id, epoch_us(event_time) // 30000000 AS slot,
           last(CAST(load_kw AS DECIMAL(18, 6)) ORDER BY event_time, load_kw) AS load
    FROM transformer_snapshots WHERE load_kw IS NOT NULL GROUP BY 1, 2
),
m AS (
    SELECT transformer_id, epoch_us(event_time) // 30000000 AS slot, meter_id,
           last(CAST(energy_kwh_interval AS DECIMAL(18, 8)) ORDER BY event_time, energy_kwh_interval) AS kwh
    FROM meter_readings WHERE energy_kwh_interval IS NOT NULL GROUP BY 1, 2, 3
),
t AS (SELECT transformer_id, slot, SUM(kwh) AS kwh FROM m GROUP BY 1, 2),
d AS (
    SELECT transformer_id, CAST(make_timestamp(slot * 30000000) AS DATE) AS date, COUNT(*) AS matched_intervals,
           CAST(SUM(load) * 1000000 AS HUGEINT) * 30 AS u, CAST(ROUND(SUM(kwh), 4) * 10000 AS HUGEINT) AS met
    FROM s JOIN t USING (transformer_id, slot) GROUP BY 1, 2
),
r AS (SELECT *, sign(u) * ((2 * abs(u) * 10000 + 3600000000) // 7200000000) AS rep FROM d)
SELECT transformer_id, date, matched_intervals, CAST(rep AS DOUBLE) / 10000 AS reported_kwh,
       CAST(met AS DOUBLE) / 10000 AS metered_kwh, CAST(rep - met AS DOUBLE) / 10000 AS loss_kwh,
       CASE WHEN rep > 0 THEN CAST(sign(rep - met) * ((2 * abs(rep - met) * 10000 + rep) // (2 * rep)) AS DOUBLE) / 100 END AS loss_pct
FROM r
