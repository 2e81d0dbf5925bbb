-- Completeness of each meter's 15-minute windows (30 readings expected).
SELECT meter_id, transformer_id, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 900000000) AS window_start,
       COUNT(*) AS reading_count, COUNT(DISTINCT event_time) AS distinct_times,
       CAST((2 * COUNT(DISTINCT event_time) * 10000 + 30) // 60 AS DOUBLE) / 100 AS coverage_pct,
       COUNT(*) FILTER (WHERE power_kw IS NULL) AS null_power_count
FROM meter_readings GROUP BY 1, 2, 3
