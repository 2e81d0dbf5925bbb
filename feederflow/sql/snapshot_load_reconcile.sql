-- Reported transformer load against summed meter power per 30-second interval.
WITH s AS (
    SELECT transformer_id, epoch_us(event_time) - epoch_us(event_time) % 30000000 AS iv,
           CAST(SUM(CAST(load_kw AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS u, COUNT(load_kw) AS n
    FROM transformer_snapshots GROUP BY 1, 2
),
m AS (
    SELECT transformer_id, epoch_us(event_time) - epoch_us(event_time) % 30000000 AS iv,
           ROUND(SUM(CAST(power_kw AS DECIMAL(18, 6))), 2) AS kw
    FROM meter_readings GROUP BY 1, 2
),
j AS (
    SELECT s.transformer_id, s.iv,
           CASE WHEN n > 0 THEN CAST(sign(u) * ((2 * abs(u) * 100 + n * 1000000) // (2 * n * 1000000)) AS DECIMAL(20, 2)) / 100 END AS snap,
           m.kw
    FROM s LEFT JOIN m ON s.transformer_id = m.transformer_id AND s.iv = m.iv
)
SELECT transformer_id, make_timestamp(iv) AS interval_start, CAST(snap AS DOUBLE) AS snapshot_load_kw,
       CAST(kw AS DOUBLE) AS meter_load_kw, CAST(snap - kw AS DOUBLE) AS difference_kw
FROM j
