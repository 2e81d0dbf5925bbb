-- Summed meter power per transformer and 30-second epoch interval.
SELECT transformer_id, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 30000000) AS interval_start,
       CAST(ROUND(SUM(CAST(power_kw AS DECIMAL(18, 6))), 2) AS DOUBLE) AS load_kw,
       COUNT(*) AS reading_count, COUNT(DISTINCT meter_id) AS meter_count
FROM meter_readings GROUP BY 1, 2
